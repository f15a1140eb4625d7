"""Tests that SuperMinHash finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrace.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    job,
    near_duplicates,
)
from tailrace.llm.near_dedup.sets import super_minhash
from tailrace.llm.queries import near_duplicate_groups
from tailrace.llm.ragged import sizes_to_offsets
from tailrace.llm.words import GOLDEN_RATIO_64, RaggedHashes, mix64
from tests.llm.support import make_documents, make_text, words
from tests.support.compare import assert_same_rows


def brute_force_near_dedup(rows, shingle_size):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {tuple(tokens[i : i + shingle_size]) for i in starts}

    shingle_sets = {doc_id: set(map(hash, get_shingles(text))) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if None not in (a, b) and min_size and 5 * min_size >= 4 * max_size:
            overlap = len(left & right)
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n, _ in rows
    ]


def apply_edits(base, seed, num_edits):
    rng, edited = random.Random(seed), list(base)
    for i in rng.sample(range(len(base)), num_edits):
        edited[i] = f"edit{seed}x{i}"
    return edited


def to_hashes(*sets):
    return RaggedHashes(
        np.concatenate(sets).astype(np.uint64), sizes_to_offsets(list(map(len, sets)))
    )


def test_early_stopping_does_not_change_signature():
    def reference_signature(elements, num_slots):
        signature = [num_slots << 32] * num_slots
        for element in elements.astype(np.uint64):
            permutation = list(range(num_slots))
            draws = mix64(
                element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist()
            for rank, draw in enumerate(draws):
                swap_idx = rank + ((draw >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_idx] = (
                    permutation[swap_idx],
                    permutation[rank],
                )
                candidate = (rank << 32) + draw % 2**32
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], candidate
                )
        return signature

    sets = [
        np.random.default_rng(size).integers(2**62, size=size)
        for size in (0, 1, 2, 9, 300)
    ]
    assert super_minhash(to_hashes(*sets), 24).tolist() == [
        reference_signature(s, 24) for s in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**62, size=(2_000, 60))
    left, right = (
        super_minhash(to_hashes(*subsets), 128)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


def test_edge_cases(spark):
    base = words("base", 103)
    long_doc = words("long", 60_000)
    rows = [
        (1, " ".join(base)),
        (2, " ".join(base[:83])),
        (3, " ".join(base[:67])),
        (4, " ".join(base[:54])),
        (5, "Two Words"),
        (6, "\ttwo \x0b words\r\n"),
        (7, "two\xa0words"),
        (8, "École"),
        (9, "école"),
        (10, None),
        (11, " "),
        (12, ""),
        (13, " ".join(long_doc)),
        (-14, " ".join(apply_edits(long_doc, 1, 500))),
        (15, make_text(15, 30)),
        (15, make_text(15, 30)),
        (16, "a a a a a a"),
        (17, "a a a a"),
        (None, "two words"),
    ]
    result = near_duplicates(make_documents(spark, rows), Similarity(shingle_words=4))
    expected = brute_force_near_dedup(rows, 4)
    assert [row[2] for row in expected[:4]] == [1, 1, 1, 4]
    assert_same_rows(result, expected)


def test_candidate_groups_exceeding_block_size_match_brute_force(spark, uncoalesced):
    base = words("base", 150)
    passage = words("passage", 100)
    texts = [apply_edits(base, n, n % 7) for n in range(1, 60)]
    texts += [apply_edits(text, 100 + n, 1) for n, text in enumerate(texts)]
    texts += [
        passage + words(n % 25, 14 + n % 25) + words(("end", n), 3) for n in range(50)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    similarity = Similarity(bands=24, slots_per_band=1, block_documents=8)
    assert_same_rows(
        near_duplicates(make_documents(spark, rows), similarity),
        brute_force_near_dedup(rows, 5),
    )


def test_documents_that_only_share_a_passage_are_verified_in_one_pass(
    spark, monkeypatch
):
    verify_calls, original_verify = [], job._verify
    monkeypatch.setattr(
        job,
        "_verify",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )
    docs = make_documents(
        spark,
        ((n, f"{make_text('passage', 100)} {make_text(n, 20)}") for n in range(400)),
    )
    assert (
        near_duplicates(docs, Similarity(block_documents=16)).filter("kept").count()
        == 400
    )
    assert len(verify_calls) == 1


def test_drop_near_duplicates_preserves_columns_and_accepts_empty_table(spark):
    docs = make_documents(
        spark, [(1, make_text(1, 50)), (2, make_text(1, 51)), (3, None)]
    )
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("kept", "node", "size", "digest")}
    )
    assert (
        sorted(drop_near_duplicates(docs).collect())
        == docs.filter("doc_id != 2").collect()
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_drops_near_duplicates_without_broadcast_joins(spark, without_broadcasts):
    rows = [
        (n, " ".join(apply_edits(words(n % 5, 150), n, n % 7))) for n in range(60)
    ] + [(60, None)]
    expected = [
        row
        for row, (*_, is_kept) in zip(rows, brute_force_near_dedup(rows, 5))
        if is_kept
    ]
    assert 6 < len(expected) < len(rows)
    assert_same_rows(drop_near_duplicates(make_documents(spark, rows)), expected)


def test_stored_documents_match_brute_force(spark, corpus_dir, stored):
    expected = brute_force_near_dedup(
        [(row["doc_id"], row["text"]) for row in stored("documents")], 4
    )
    assert_same_rows(near_duplicate_groups(spark, corpus_dir), expected)
