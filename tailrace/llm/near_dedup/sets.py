"""Shingle sets, SuperMinHash signatures and exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tailrace.llm.batches import TextBatch
from tailrace.llm.ragged import run_start_mask, sizes_to_offsets, parent_indices, ranges
from tailrace.llm.words import (
    WHITESPACE_TABLE,
    GOLDEN_RATIO_64,
    RaggedHashes,
    mix64,
    hash_words,
)

MAX_MATRIX_CELLS = 1 << 22
_HALF_WORD_BITS = np.uint64(32)


def shingle_sets(texts: pa.Array, width: int) -> RaggedHashes:
    """Hash each text's distinct ``width``-word shingles. A shorter text is a single shingle."""
    words = hash_words(TextBatch.of(texts), WHITESPACE_TABLE)
    starts = words.offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.values) + len(texts) * width, np.uint64)
    padded[ranges(starts, words.sizes)] = words.values
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[i : i + len(hashes)]

    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    hashes = hashes[ranges(starts, counts)]
    offsets = sizes_to_offsets(counts)
    for row_hashes in RaggedHashes(hashes, offsets).rows():
        row_hashes.sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return RaggedHashes(hashes[is_distinct], sizes_to_offsets(is_distinct)[offsets])


def super_minhash(sets: RaggedHashes, num_slots: int) -> np.ndarray:
    """Compute the SuperMinHash signature of each set (Ertl, 2017).

    Each element generates its own permutation of the slots. Its candidate value for the slot at
    rank ``j`` is ``j`` plus a random fraction, and each slot keeps the minimum. An element cannot
    rank first in two slots, so the per-slot errors partly cancel. A set exits early once all its
    slots are filled, since later ranks cannot lower them; large sets exit after rank 0.

    Values are fixed-point with 32 fractional bits. For an empty set they all equal ``num_slots``.
    """
    sentinel = num_slots << 32
    signatures = np.full((len(sets.sizes), num_slots), sentinel)
    seeds = sets.values
    set_ids = parent_indices(sets.sizes)
    for rank in range(num_slots):
        seeds = seeds + GOLDEN_RATIO_64
        random_bits = mix64(seeds)
        swap_idx = rank + (
            (random_bits >> _HALF_WORD_BITS) * np.uint64(num_slots - rank)
            >> _HALF_WORD_BITS
        ).view(np.int64)
        slot = swap_idx if rank == 0 else permutations[row, swap_idx]
        candidates = (rank << 32) + (random_bits.view(np.int64) & 0xFFFFFFFF)
        np.minimum.at(signatures.ravel(), set_ids * num_slots + slot, candidates)

        active_sets = set_ids[run_start_mask(set_ids)]
        has_empty_slot = np.zeros(len(signatures), bool)
        has_empty_slot[active_sets] = signatures[active_sets].max(axis=1) == sentinel
        remaining = np.flatnonzero(has_empty_slot[set_ids])
        if not remaining.size:
            break
        seeds = seeds[remaining]
        set_ids = set_ids[remaining]
        swap_idx = swap_idx[remaining]
        if rank == 0:
            identity = np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1))
            permutations = np.tile(identity, (len(seeds), 1))
            row = np.arange(len(seeds))
        else:
            row = row[remaining]
        permutations[row, swap_idx] = permutations[row, rank]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band, salted by its position, to an LSH bucket key."""
    salts = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(signatures.view(np.uint64) + salts)
    return hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size matrix for a few sets. The diagonal is not meaningful."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row = parent_indices(sizes)[order[is_shared]]
    column = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = MAX_MATRIX_CELLS // len(sizes)
    num_columns = column.max(initial=-1) + 1
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(column, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[row[chunk], column[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
