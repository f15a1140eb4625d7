"""Sort the suffixes within a bucket and find those that need cross-bucket comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tailrace.llm.batches import TextBatch, sliding_byte_view
from tailrace.llm.ragged import run_start_mask, sizes_to_offsets, parent_indices, ranges
from tailrace.llm.repeats.pieces import anchor_prefix_length

TOKEN_BYTES = 40


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, length: int, partition_ids: np.ndarray
) -> np.ndarray:
    """Rank the strings ``data[start:start + length]`` by partition, then lexicographically.

    Equal strings in a partition share a rank. Following Bentley and Sedgewick (1997), each
    partition is split three ways on one token of a random pivot, and only the equal partition
    advances to the next token. Each pass is vectorised across all partitions.
    """
    width = min(TOKEN_BYTES, length)
    token_view = sliding_byte_view(data, f"S{width}")
    ranks = np.empty(len(starts), np.int64)
    indices = np.random.default_rng(0).permutation(len(starts))
    partition = partition_ids[indices]
    sizes = np.bincount(partition_ids)
    offsets = sizes_to_offsets(sizes)[:-1]
    depth = np.zeros(len(sizes), np.int64)
    while True:
        ranks[indices] = offsets[partition]
        is_unsorted = (sizes > 1) & (depth < length)
        is_active = is_unsorted[partition]
        indices = indices[is_active]
        partition = (np.cumsum(is_unsorted) - 1)[partition[is_active]]
        if not indices.size:
            return ranks
        offsets = offsets[is_unsorted]
        depth = depth[is_unsorted]
        tokens = token_view[
            starts[indices] + np.minimum(depth, length - width)[partition]
        ]
        pivot_idx = np.empty(len(offsets), np.int64)
        pivot_idx[partition] = np.arange(len(indices))
        pivots = tokens[pivot_idx[partition]]
        partition = 3 * partition + (tokens >= pivots) + (tokens > pivots)
        sizes = np.bincount(partition, minlength=3 * len(offsets))
        split_sizes = sizes.reshape(-1, 3)
        offsets = (offsets[:, None] + split_sizes.cumsum(axis=1) - split_sizes).ravel()
        depth = (depth[:, None] + [0, width, 0]).ravel()


class SuffixBucket:
    """A contiguous range of pieces, sorted by the suffix at each piece's anchor.

    Public methods return rows of ``doc, start, stop, anchor, copies, context``. A row with a null
    context represents a span of repeated bytes.
    """

    def __init__(self, pieces: pa.RecordBatch, length: int):
        self._length = length
        contexts = pieces["context"]
        is_run_start = np.append(True, pc.not_equal(contexts[1:], contexts[:-1]))
        context_ids = np.cumsum(is_run_start) - 1
        is_duplicated = np.bincount(context_ids, pieces["copies"].to_numpy()) > 1
        self._copied = pieces.filter(is_duplicated[context_ids])
        self._is_copied = is_duplicated

        self._pieces = pieces.filter(is_run_start)
        texts = TextBatch.of(self._pieces["context"])
        self._data = np.pad(texts.data, (0, length))
        self._offsets = texts.offsets
        self._anchors = texts.offsets[:-1] + self._pieces["anchor"].to_numpy()
        self._common = self._common_prefixes()
        self._piece, self._windows, self._ranks = self._sort_windows()

    def repeated_spans(self) -> list[pa.RecordBatch]:
        """Return the spans covered by windows that have a duplicate within the bucket."""
        is_duplicated = np.bincount(self._ranks)[self._ranks] > 1
        piece_ids = self._piece[is_duplicated]
        windows = self._windows[is_duplicated]
        run_starts = np.flatnonzero(run_start_mask(windows - np.arange(len(windows))))
        start = self._position(piece_ids[run_starts], windows[run_starts])
        stop = start + np.diff(run_starts, append=len(windows)) + self._length - 1
        duplicates = self._copied
        return [
            self._rows(self._pieces["doc"].take(piece_ids[run_starts]), start, stop),
            self._rows(duplicates["doc"], duplicates["start"], duplicates["stop"]),
        ]

    def mirrored_open_pieces(self) -> pa.RecordBatch:
        """Return the open windows as pieces of the reversed text, with negated positions."""
        piece_ids, sizes = self._open_contexts()
        offsets = self._offsets[piece_ids]
        contexts = TextBatch(
            self._data[-ranges(1 - offsets - sizes, sizes)], sizes_to_offsets(sizes)
        )
        start = self._position(piece_ids, offsets)
        anchor = (
            offsets
            + sizes
            - self._anchors[piece_ids]
            - anchor_prefix_length(self._length)
        )
        docs = self._pieces["doc"].take(piece_ids)
        return self._rows(
            docs, -start - sizes, -start, anchor, np.ones_like(start), contexts
        )

    def open_windows(self) -> pa.RecordBatch:
        """Return each distinct open window with its occurrence count in the bucket."""
        piece_ids, sizes = self._open_contexts()
        counts = sizes - self._length + 1
        piece_ids, windows = np.repeat(piece_ids, counts), ranges(
            self._offsets[piece_ids], counts
        )
        partition_ids = self._anchors[piece_ids] - windows
        ranks = multikey_quicksort(self._data, windows, self._length, partition_ids)
        unique_ranks, first_idx = np.unique(ranks, return_index=True)
        copies = np.bincount(ranks, 1 + self._is_copied[piece_ids])[
            unique_ranks
        ].astype(np.int64)
        piece_ids = piece_ids[first_idx]
        windows = windows[first_idx]
        data = sliding_window_view(self._data, self._length)[windows].ravel()
        contexts = TextBatch(data, np.arange(len(windows) + 1) * self._length)
        start = self._position(piece_ids, windows)
        docs = self._pieces["doc"].take(piece_ids)
        return self._rows(docs, start, start + self._length, None, copies, contexts)

    def _common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in bytes, of adjacent anchor suffixes."""
        suffixes = sliding_window_view(self._data, self._length)[self._anchors]
        sizes = self._offsets[1:] - self._anchors
        mismatches = suffixes[1:] != suffixes[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self._length)
        return np.minimum(lcp, np.minimum(sizes[1:], sizes[:-1]))

    def _sort_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rank the windows that match an adjacent piece from the anchor to the window's end."""
        max_lcp = np.maximum(np.append(0, self._common), np.append(self._common, 0))
        counts = np.maximum(
            self._anchors + max_lcp - self._offsets[:-1] - self._length + 1, 0
        )
        piece_ids = parent_indices(counts)
        windows = ranges(self._offsets[:-1], counts)
        prefix_ids = sizes_to_offsets(self._common < anchor_prefix_length(self._length))
        partition_ids = (
            np.cumsum(run_start_mask(prefix_ids[piece_ids])) * self._length
            + self._anchors[piece_ids]
            - windows
        )
        return (
            piece_ids,
            windows,
            multikey_quicksort(self._data, windows, self._length, partition_ids),
        )

    def _open_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of pieces with open windows, and how many bytes those windows cover.

        A window is open if it could have a duplicate in another bucket. In that case all suffixes
        sorted between the two match up to the window's end, including this bucket's first or last.
        """
        sizes = self._offsets[1:] - self._anchors
        lcp_with_first = np.minimum.accumulate(np.append(sizes[0], self._common))
        lcp_with_last = np.minimum.accumulate(np.append(self._common, sizes[-1])[::-1])[
            ::-1
        ]
        covered_bytes = (
            self._anchors
            - self._offsets[:-1]
            + np.maximum(lcp_with_first, lcp_with_last)
        )
        piece_ids = np.flatnonzero(covered_bytes >= self._length)
        return piece_ids, covered_bytes[piece_ids]

    def _position(self, piece_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert offsets in the bucket's buffer to offsets in the source documents."""
        return (
            self._pieces["start"].to_numpy()[piece_ids]
            + offsets
            - self._offsets[piece_ids]
        )

    def _rows(
        self, docs, start, stop, anchor=None, copies=None, contexts=None
    ) -> pa.RecordBatch:
        columns = [docs, start, stop, anchor, copies, contexts and contexts.to_arrow()]
        columns = [
            pa.nulls(len(docs)) if column is None else column for column in columns
        ]
        return pa.record_batch(columns, schema=self._pieces.schema)
