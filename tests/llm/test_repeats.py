"""Tests that suffix sorting removes the same repeated spans as brute-force window counting."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tailrace.llm.batches import TextBatch
from tailrace.llm.queries import repeated_spans
from tailrace.llm.repeats import job, remove_repeats
from tailrace.llm.repeats.buckets import multikey_quicksort
from tailrace.llm.repeats.pieces import split_into_pieces
from tailrace.session import default_settings
from tests.llm.support import make_documents, get_final_plan, make_text


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]

    def iter_windows(text):
        return (text[i : i + length] for i in range(len(text) - length + 1))

    counts = Counter(hash(window) for text in texts for window in iter_windows(text))
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i, window in enumerate(iter_windows(text)):
            if counts[hash(window)] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def assert_matches_brute_force(spark, rows, length):
    result = remove_repeats(make_documents(spark, rows), length).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept_bytes) for r in result
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, length))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00\x00\x00a\xff"), min_size=130), st.integers(1, 120)
)
def test_multikey_quicksort_matches_builtin_sort(data, length):
    data = bytes(data)
    starts = np.arange(len(data) - length + 1)
    keys = [(start % 2, data[start : start + length]) for start in starts]
    ranks = multikey_quicksort(
        np.frombuffer(data, np.uint8), starts, length, starts % 2
    )
    assert ranks.tolist() == [sorted(keys).index(key) for key in keys]


def test_periodic_text_splits_into_few_pieces_covering_all_windows():
    texts = ["a" * 100_000, "abc" * 40_000, make_text(1, 9_000)]
    pieces = split_into_pieces(TextBatch.of(pa.array(texts)), 400)
    window_counts = np.bincount(
        pieces["row"], (pieces["size"] - 399) * pieces["copies"]
    )
    assert window_counts.tolist() == [len(text) - 399 for text in texts]
    assert np.bincount(pieces["row"])[:2].max() <= 3


def test_edge_cases(spark):
    shared = make_text("s", 90)[:400]
    too_short = make_text("a", 90)[:399]
    split_text = make_text("h", 90)[:500]
    rows = [
        (1, f"<{shared}>"),
        (2, f"[{shared}]"),
        (3, f"<{too_short}>"),
        (4, f"[{too_short}]"),
        (5, split_text[:250]),
        (6, split_text[250:]),
        (7, split_text),
        (8, None),
        (9, ""),
        (10, "a" * 400),
        (11, "b" * 401),
        (12, "é" * 5_000 + make_text(12, 80) + "xyz" * 300),
        (
            13,
            "é"
            + make_text(13, 70)
            + "ü"
            + make_text(14, 40_000)
            + "©"
            + make_text(13, 70)
            + "ö",
        ),
        (14, make_text(15, 80)),
        (14, make_text(15, 80)),
        (14, make_text(16, 80)),
        (None, shared + "!"),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(8, 200), (24, 500), (70, 1), (70, 3_000)]
)
def test_finds_repeats_across_buckets(
    spark, uncoalesced, monkeypatch, length, bucket_bytes
):
    monkeypatch.setattr(job, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(length)

    def random_text(count, alphabet="abc"):
        return "".join(rng.choices(alphabet, k=count))

    shared = random_text(length + 9, "abcdefgh")
    too_short = random_text(length - 5, "abcdefgh")
    rows = [
        (
            n,
            random_text(20)
            + (shared, too_short, random_text(30))[n % 3]
            + random_text(20),
        )
        for n in range(90)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_empty_table_and_column_name_collisions(spark):
    docs = make_documents(spark, [(1, "x" * 500)])
    colliding_df = docs.withColumns(
        {name: F.lit(1) for name in ("doc", "bytes", "spans", "start")}
    )
    assert remove_repeats(colliding_df).first().kept_bytes == b""
    assert remove_repeats(docs.limit(0)).count() == 0


def test_stored_documents_match_brute_force_and_shuffle_is_reused(
    spark, corpus_dir, stored
):
    rows = [(row["doc_id"], row["text"]) for row in stored("documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(rows, 400)
    ]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = repeated_spans(spark, corpus_dir)
        assert "ReusedExchange" in get_final_plan(result)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
