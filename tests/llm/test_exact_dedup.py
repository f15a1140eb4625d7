"""Tests for streaming exact deduplication across batches, failures and digest collisions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tailrace.llm import exact_dedup
from tailrace.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tailrace.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicate_groups
from tailrace.streaming.runner import DRAIN
from tests.llm.support import run_corpus_sql, make_documents, make_text
from tests.support.compare import assert_same_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Append a file to a source whose path has special characters, then restart the stream."""

    def ingest(rows, **settings):
        source = tmp_path / "crawl 100%"
        make_documents(spark, rows).coalesce(1).write.mode("append").parquet(
            str(source / "day[1]")
        )
        deduplicator = ExactDeduplicator(
            spark, str(source), str(tmp_path / "job"), **settings
        )
        deduplicator.start(DRAIN).awaitTermination()
        return deduplicator

    return ingest


def get_decisions(deduplicator):
    return deduplicator.decisions().select("doc_id", "keep_id", "group_size", "kept")


def test_state_persists_across_batches_and_retries_are_idempotent(arrive, monkeypatch):
    arrive([(5, "Alpha"), (6, "beta"), (7, None)])
    with monkeypatch.context() as patch:
        original_commit = exact_dedup.commit_rows
        patch.setattr(
            exact_dedup, "commit_rows", lambda *args: (original_commit(*args), 1 / 0)
        )
        with pytest.raises(StreamingQueryException):
            arrive([(1, "ALPHA"), (9, "Beta"), (8, "gamma")])
    deduplicator = arrive([(2, ""), (3, "alpha")])
    first_ids = dict(deduplicator.ledger().select("doc_id", "first_id").collect())
    assert first_ids == {5: 5, 6: 6, 7: 7, 1: 5, 9: 6, 8: 8, 2: 7, 3: 5}
    expected = [
        (1, 5, 3),
        (3, 5, 3),
        (5, 5, 3),
        (6, 9, 2),
        (9, 9, 2),
        (2, 7, 2),
        (7, 7, 2),
    ]
    expected = [(*row, row[0] == row[1]) for row in [*expected, (8, 8, 1)]]
    assert_same_rows(get_decisions(deduplicator), expected)


def test_digest_collisions_are_resolved_by_byte_comparison(arrive):
    arrive([(1, "one"), (2, "two")], digest=lambda text: b"same")
    deduplicator = arrive(
        [(3, "TWO"), (4, "One"), (5, "")], digest=lambda text: b"same"
    )
    expected = [(1, 4, 2, False), (4, 4, 2, True), (2, 3, 2, False), (3, 3, 2, True)]
    assert_same_rows(get_decisions(deduplicator), [*expected, (5, 5, 1, True)])


def test_groups_duplicates_without_broadcast_joins(arrive, without_broadcasts):
    arrive([(n, f"text {n % 3}") for n in range(30)])
    deduplicator = arrive([(30, "TEXT 0"), (31, None), (32, ""), (33, "alone")])
    groups = [
        [*range(0, 31, 3)],
        [*range(1, 30, 3)],
        [*range(2, 30, 3)],
        [31, 32],
        [33],
    ]
    expected = [(n, ids[-1], len(ids), n == ids[-1]) for ids in groups for n in ids]
    assert_same_rows(get_decisions(deduplicator), expected)


def test_uses_rocksdb_state_store(spark, corpus_dir, tmp_path):
    query = ExactDeduplicator(
        spark, f"{corpus_dir}/documents.parquet", str(tmp_path)
    ).start(DRAIN)
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert state.numRowsRemoved == 0 < state.customMetrics["rocksdbPutCount"]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    long_text = make_text(1, 200_000)
    unique_rows = [
        (2, long_text),
        (3, long_text + "."),
        (4, "É"),
        (5, "é"),
        (7, None),
        (8, "twice"),
        (None, "own"),
    ]
    duplicate_rows = [(1, long_text.upper()), (6, ""), (8, "twice"), (None, "twice")]

    def with_colliding_columns(rows):
        names = ("locator", "digest", "kept", "_metadata", "a.b")
        return make_documents(spark, rows).select(
            "*", *(F.lit(name).alias(name) for name in names)
        )

    result = drop_exact_duplicates(with_colliding_columns(unique_rows + duplicate_rows))
    assert result.dtypes == with_colliding_columns(unique_rows).dtypes
    assert_same_rows(result, with_colliding_columns(unique_rows))
    assert drop_exact_duplicates(with_colliding_columns([])).count() == 0


def test_stored_documents_match_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, EXACT_DUPLICATES_SQL)
    assert_same_rows(exact_duplicate_groups(spark, corpus_dir), expected)
