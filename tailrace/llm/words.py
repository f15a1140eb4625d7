"""Tokenize batches of texts into words, representing each word as a 64-bit hash."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailrace.llm.batches import TextBatch, sliding_byte_view
from tailrace.llm.ragged import sizes_to_offsets, ranges

SPACE = ord(" ")
# The increment of the SplitMix64 generator, whose output function is ``mix64``.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """Return a translation table that maps ASCII ``separators`` to spaces and lowercases A-Z."""
    return bytes.maketrans(separators.encode(), b" " * len(separators)).lower()


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class RaggedHashes:
    """A ragged array of hashes, where text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: TextBatch, table: bytes) -> RaggedHashes:
    """Translate the bytes with ``table`` and hash each space-delimited word."""
    delimited = np.insert(texts.data, texts.offsets[:-1], SPACE)
    data = np.frombuffer(delimited.tobytes().translate(table) + b" " * 8, np.uint8)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    offsets = np.searchsorted(starts, texts.offsets + np.arange(len(texts.offsets)))
    return RaggedHashes(_hash_spans(data, starts, boundaries[1::2] - starts), offsets)


def hash_normalized_words(column: pa.Array) -> RaggedHashes:
    """Hash words, ignoring case and both ASCII and typographic punctuation."""
    texts = TextBatch.of(pc.utf8_lower(column))
    data = texts.data.copy()
    # In UTF-8, Latin-1 symbols start with C2, and general punctuation with E2 80 or E2 81.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] <= 0x81]
    data[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = SPACE
    return hash_words(TextBatch(data, texts.offsets), PUNCTUATION_TABLE)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the hashes of each span's eight-byte chunks, salted by their distance from its end."""
    chunks = sliding_byte_view(data, "<u8")

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    if long_spans.size:
        counts = (sizes[long_spans] - 1) >> 3
        span = np.repeat(long_spans, counts)
        chunk_offsets = ranges(1, counts) << 3
        tail_hashes = hash_chunks(
            starts[span] + chunk_offsets, sizes[span] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(counts)[:-1]
        )
    return hashes
