"""Overlapping word passages and their TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tailrace.llm.ragged import sizes_to_offsets, parent_indices, ranges
from tailrace.llm.words import RaggedHashes

# Passages are sliding windows two strides long, so consecutive passages overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Strides of context included on each side of a candidate during verification.
MARGIN = 2
PADDING = 0

FREQUENCY_BITS = 18
TERM_BITS = 22


@dataclass(frozen=True)
class Passages:
    """Word hashes stored one stride per row, with padding between texts.

    Passage ``i`` belongs to text ``owner[i]`` and starts at row ``first[i]``.
    """

    strides: np.ndarray
    first: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, words: RaggedHashes) -> Passages:
        counts = np.maximum(-(-words.sizes // STRIDE) - 1, words.sizes > 0)
        row_offsets = sizes_to_offsets(counts + 1 + MARGIN) + MARGIN
        strides = np.full((row_offsets[-1], STRIDE), PADDING, np.uint64)
        strides.ravel()[ranges(row_offsets[:-1] * STRIDE, words.sizes)] = words.values
        return cls(strides, ranges(row_offsets[:-1], counts), parent_indices(counts))

    def __len__(self) -> int:
        return len(self.first)

    def in_runs_of(self, size: int) -> list[Passages]:
        """Split into batches of at most ``size`` passages to bound memory use on long texts."""
        batches = []
        for i in range(0, len(self), size):
            first = self.first[i : i + size]
            strides = self.strides[first[0] - MARGIN : first[-1] + 2 + MARGIN]
            batches.append(
                Passages(strides, first - first[0] + MARGIN, self.owner[i : i + size])
            )
        return batches

    def words(
        self, indices: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return a row of word hashes per selected passage, plus ``margin`` strides per side."""
        rows = self.first[indices, None] + np.arange(-margin, 2 + margin)
        return self.strides[rows].reshape(len(rows), (2 + 2 * margin) * STRIDE)

    def frequencies(self) -> np.ndarray:
        """Return the document frequency of each hash bucket, treating passages as documents."""
        slots, is_first = self._sorted_slots()
        return np.bincount(slots[is_first], minlength=1 << FREQUENCY_BITS)

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector over all its words."""
        slots, is_first = self._sorted_slots()
        positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
        prior_counts = positions - np.maximum.accumulate(positions * is_first, axis=1)
        # The first n odd numbers sum to n**2, which gives the squared term frequency.
        weights = idf.take(slots)
        return np.sqrt(np.einsum("ij,ij->i", weights, weights * (2 * prior_counts + 1)))

    def _sorted_slots(self) -> tuple[np.ndarray, np.ndarray]:
        slots = frequency_slots(self.strides)
        slots = np.hstack([slots[self.first], slots[self.first + 1]])
        slots.sort(axis=1)
        is_first = np.ones(slots.shape, bool)
        is_first[:, 1:] = slots[:, 1:] != slots[:, :-1]
        return slots, is_first


def frequency_slots(words: np.ndarray) -> np.ndarray:
    """Map word hashes to buckets for frequency counting. Bucket 0 is reserved for padding."""
    slots = (words >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int32)
    return np.maximum(slots, words != PADDING, out=slots)


def inverse_frequencies(frequencies: np.ndarray, num_passages: float) -> np.ndarray:
    """Return the smoothed passage-level IDF of each hash bucket. Padding has zero weight."""
    idf = np.log1p((num_passages + 1) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    return idf


class Vocabulary:
    """Maps benchmark words to columns of the TF-IDF matrix.

    Out-of-vocabulary words cannot increase a passage's similarity to an item. They map to
    column 0, which has zero weight, and contribute only to the passage's norm.
    """

    def __init__(self, words: np.ndarray, idf: np.ndarray):
        self.idf = idf
        self._keys, first_indices = np.unique(self._key(words), return_index=True)
        self.weights = np.append(
            np.float32(0), idf[frequency_slots(words[first_indices])]
        )
        self.column_type = np.min_scalar_type(len(self))
        self._columns = None

    def __len__(self) -> int:
        return len(self.weights)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_columns": None}

    def columns(self, words: np.ndarray) -> np.ndarray:
        if self._columns is None:
            self._columns = np.zeros(1 << TERM_BITS, self.column_type)
            self._columns[self._keys] = np.arange(1, len(self))
        return self._columns.take(self._key(words))

    def project(self, passages: Passages, weighted_basis: np.ndarray) -> np.ndarray:
        """Project L2-normalized passage vectors onto a basis already scaled by the IDF weights."""
        sums = np.zeros(
            (len(passages.strides), weighted_basis.shape[1]), weighted_basis.dtype
        )
        for columns in self.columns(passages.strides).T:
            sums += weighted_basis.take(columns, axis=0)
        return (sums[passages.first] + sums[passages.first + 1]) / passages.norms(
            self.idf
        )[:, None]

    @staticmethod
    def _key(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(64 - TERM_BITS)).view(np.int64)
