"""Group the suffixes of a text into pieces that can be shuffled as single rows.

Only the first ``window_size`` bytes of a suffix, its window, are compared. A window's anchor is its
minimizer: the position in the window whose short, fixed-length prefix has the smallest hash. Equal
windows therefore have their anchors at the same offset, and adjacent windows usually share one.
A piece is a run of windows with the same anchor, and its context is the text they cover. This
takes about three bytes per suffix instead of ``window_size``.
"""

from __future__ import annotations

import numpy as np

from tailrace.llm.batches import TextBatch, sliding_byte_view
from tailrace.llm.ragged import run_start_mask, sizes_to_offsets
from tailrace.llm.words import GOLDEN_RATIO_64

MIN_PREFIX_LENGTH = 8
WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def anchor_prefix_length(window_size: int) -> int:
    """Return the anchor prefix length for a window size.

    Longer prefixes match by chance less often, but produce more pieces.
    """
    prefix_length = MIN_PREFIX_LENGTH
    while 8 * prefix_length <= window_size:
        prefix_length *= 2
    return prefix_length


def split_into_pieces(texts: TextBatch, window_size: int) -> dict[str, np.ndarray]:
    """Assign every window of every text to exactly one piece.

    Each piece has the ``row`` of its text, the ``start`` and ``size`` of its context, the offset of
    its ``anchor`` in that context, the anchor's prefix hash (``lead``) and a ``copies`` count. The
    count exceeds one when periodic text repeats the piece consecutively.
    """
    run_start, anchor, prefix_hash = _anchor_runs(texts.data, window_size)
    run_stop = np.append(run_start, len(texts.data))[1:]
    row = np.searchsorted(texts.offsets, anchor, "right") - 1
    start = np.maximum(run_start, texts.offsets[row])
    window_counts = (
        np.minimum(run_stop, texts.offsets[row + 1] - window_size + 1) - start
    )
    runs = np.stack([row, start, window_counts, anchor, prefix_hash])
    row, start, window_counts, anchor, prefix_hash = runs[:, window_counts > 0]

    is_candidate = ~(
        run_start_mask(row)
        | run_start_mask(window_counts)
        | run_start_mask(prefix_hash)
    )
    first_copies = np.flatnonzero(
        ~_equals_previous(texts.data, start, window_counts, window_size, is_candidate)
    )
    return {
        "row": row[first_copies],
        "lead": prefix_hash[first_copies],
        "start": (start - texts.offsets[row])[first_copies],
        "size": window_counts[first_copies] + window_size - 1,
        "anchor": (anchor - start)[first_copies],
        "copies": np.diff(first_copies, append=len(row)),
    }


def _anchor_runs(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the first window, anchor and prefix hash of each run, ignoring text boundaries."""
    prefix_length = anchor_prefix_length(window_size)
    prefixes_per_window = window_size - prefix_length + 1
    runs = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(data) - window_size + 1, WINDOWS_PER_BLOCK):
        hashes = _prefix_hashes(
            data[block_start : block_start + WINDOWS_PER_BLOCK + window_size - 1],
            prefix_length,
        )
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, prefixes_per_window - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        run_start = np.flatnonzero(run_start_mask(minimizers))
        anchor = (minimizers[run_start] & _POSITION_MASK).view(np.int64)
        runs.append(
            np.stack(
                [
                    block_start + run_start,
                    block_start + anchor,
                    hashes[anchor].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(runs, axis=1)
    return runs[:, run_start_mask(runs[1])]


def _prefix_hashes(data: np.ndarray, prefix_length: int) -> np.ndarray:
    """Hash the ``prefix_length`` bytes at every position, doubling the width in each step."""
    hashes = sliding_byte_view(data, "<u8") * GOLDEN_RATIO_64
    width = MIN_PREFIX_LENGTH
    while width < prefix_length:
        left = hashes[:-width]
        hashes = (left ^ (left >> np.uint64(29))) * GOLDEN_RATIO_64 + hashes[width:]
        width = 2 * width
    return hashes


def _equals_previous(
    data: np.ndarray,
    start: np.ndarray,
    window_counts: np.ndarray,
    window_size: int,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """Return a mask of the candidate pieces that are byte-identical to the previous piece."""
    is_duplicate = np.zeros(len(start), bool)
    for period in np.unique(window_counts[is_candidate]):
        indices = np.flatnonzero(is_candidate & (window_counts == period))
        size = period + window_size - 1
        low = start[indices[0]]
        high = start[indices[-1]] + size
        mismatches = sizes_to_offsets(
            data[low:high] != data[low - period : high - period]
        )
        is_duplicate[indices] = (
            mismatches[start[indices] - low] == mismatches[start[indices] - low + size]
        )
    return is_duplicate
