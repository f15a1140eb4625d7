"""N-best encoding and decoding of text columns."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import (
    TextBatch,
    map_text_batches,
    text_or_empty,
    with_struct_fields,
)
from tailrace.llm.ragged import to_list_array, sizes_to_offsets, chunk_slices
from tailrace.llm.segmentation.lattice import Lattice
from tailrace.llm.segmentation.vocabulary import PieceVocabulary

# Each distinct word is segmented once per chunk, so chunks are larger here than elsewhere.
PORTION_BYTES = 4 << 20
LATTICE_BYTES = 1 << 16

ENCODING_FIELDS = """
    ids array<int>, score double,
    alternatives array<struct<
        score: double, edits: array<struct<start: int, stop: int, ids: array<int>>>
    >>,
    round_trip boolean
"""


def encode_nbest(docs: DataFrame, vocabulary: PieceVocabulary, n: int = 4) -> DataFrame:
    """Add the ``n`` best segmentations of each full ``text``, without a shuffle.

    ``ids`` and ``score`` describe the best segmentation. ``alternatives`` lists the rest in rank
    order, each as a score and the ``edits`` that replace ``ids[start:stop]`` with other ``ids``;
    use ``segmentation`` to reconstruct one. ``round_trip`` is true if decoding ``ids`` reproduces
    the text.

    Null text is treated as empty and has a single segmentation with no pieces. Ties are broken
    deterministically, so duplicate rows get the same result. Other columns are preserved unless
    their name matches an output column. Empty input produces an empty result.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def encode_batch(texts: pa.Array) -> tuple:
        words = _SegmentedWords(TextBatch.of(texts), vocabulary)
        ids = words.ids()
        return (
            ids,
            words.scores,
            words.alternatives(n - 1),
            pc.equal(vocabulary.decode(ids), texts),
        )

    text = text_or_empty().cast("binary")
    return with_struct_fields(
        docs, map_text_batches(encode_batch, ENCODING_FIELDS, text, PORTION_BYTES)
    )


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at ``rank`` (1-based), or null if absent."""
    if rank == 1:
        return F.col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["stop"] + 1, F.size(ids) - edit["stop"])
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 2)["edits"]), "ids", apply_edit
    )


def decode(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode ids to text. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists).cast(pa.binary())

    return F.make_valid_utf8(F.arrow_udf(decode_ids, "binary")(ids).cast("string"))


class _SegmentedWords:
    """Texts as sequences of words, with the best segmentation of each distinct word.

    No piece extends from a word into the spaces that follow it. A text's lattice is therefore the
    concatenation of its words' lattices, and its best path is the concatenation of their best paths.
    """

    def __init__(self, texts: TextBatch, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        has_text = texts.sizes > 0
        data = np.insert(texts.data, texts.offsets[:-1][has_text], ord(" "))
        offsets = texts.offsets + sizes_to_offsets(has_text)
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:] &= ~is_word_start[:-1] & vocabulary.splits_at_spaces
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        encoded = TextBatch(data, starts).to_arrow().dictionary_encode()
        self._distinct = encoded.dictionary
        self._word = encoded.indices.to_numpy()
        self._text_bounds = np.searchsorted(starts, offsets)

        paths = [lattice.best_paths() for _, lattice in self._lattices(self._distinct)]
        ids, counts, scores, gaps = map(np.concatenate, zip(*paths))
        self._piece_bounds = sizes_to_offsets(counts[self._word])
        self._ids = (
            to_list_array(sizes_to_offsets(counts), ids)
            .take(self._word)
            .values.to_numpy()
        )
        self._gaps = gaps[self._word]
        self.scores = np.diff(
            np.append(0, np.cumsum(scores[self._word]))[self._text_bounds]
        )

    def ids(self) -> pa.ListArray:
        return to_list_array(self._piece_bounds[self._text_bounds], self._ids)

    def alternatives(self, count: int) -> list[list[tuple]]:
        """Return up to ``count`` next-best paths for each text.

        These can differ from the best path only in the ``count`` words with the smallest score gap
        to their second-best segmentation: changing any other word scores no better than each of
        those ``count`` single-word changes. A* therefore searches only the concatenation of these
        words, regardless of text length.
        """
        candidate_words = [
            start + np.sort(np.argsort(self._gaps[start:stop], kind="stable")[:count])
            for start, stop in pairwise(self._text_bounds.tolist())
        ]
        words = TextBatch.of(
            self._distinct.take(self._word[np.concatenate(candidate_words)])
        )
        word_bounds = sizes_to_offsets(list(map(len, candidate_words)))
        concatenated = TextBatch(words.data, words.offsets[word_bounds])
        sizes = words.sizes.tolist()
        results = []
        for rows, lattice in self._lattices(concatenated.to_arrow()):
            for text_index in range(rows.start, rows.stop):
                word_ends = list(
                    accumulate(
                        sizes[word_bounds[text_index] : word_bounds[text_index + 1]]
                    )
                )
                paths = lattice.ranked_paths(text_index - rows.start)
                alternatives = self._as_edits(
                    text_index, candidate_words[text_index], word_ends, paths
                )
                results.append(list(islice(alternatives, count)))
        return results

    def _as_edits(
        self,
        text_index: int,
        word_indices: np.ndarray,
        word_ends: list[int],
        paths: Iterator[tuple],
    ) -> Iterator[tuple]:
        """Yield each alternative path through the words as a score and edits to the best path."""
        base = self._piece_bounds[self._text_bounds[text_index]]
        spans = (self._piece_bounds[word_indices[:, None] + (0, 1)] - base).tolist()
        best_ids = [
            self._ids[base + start : base + stop].tolist() for start, stop in spans
        ]
        for score_gap, steps in paths:
            path_ids = [[] for _ in spans]
            for end, piece_id in steps:
                path_ids[bisect_left(word_ends, end)].append(piece_id)
            edits = [
                (*span, new)
                for span, old, new in zip(spans, best_ids, path_ids)
                if new != old
            ]
            if edits:
                yield self.scores[text_index] - score_gap, edits

    def _lattices(self, texts: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for rows in list(
            chunk_slices(TextBatch.of(texts).sizes + 1, LATTICE_BYTES)
        ) or [slice(0, 0)]:
            yield rows, Lattice(TextBatch.of(texts[rows]), self._vocabulary)
