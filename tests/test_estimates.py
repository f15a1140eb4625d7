"""Tests that approximate aggregations and ML models stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tailrace.plans import log_health, models, permits
from tests.support.awkward import write_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_values import instant

SPLIT_TIME = datetime(2025, 5, 1, tzinfo=UTC)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_key_counts_are_within_tolerance(spark, tables):
    keys = defaultdict(list)
    for message in tables.log:
        if message.key is not None:
            for period in (f"{instant(message.time):%Y-%m}", "all"):
                keys[message.topic, period].append(message.key)
    result = collect_rows(log_health.distinct_keys_approx(spark, tables.folder))
    assert sorted(result) == [
        (*group, len(k), approx_count(len(set(k)))) for group, k in sorted(keys.items())
    ]


def test_hot_keys_include_frequent_and_exclude_rare_keys(spark, tables):
    counts = Counter(m.key.hex().upper() for m in tables.log if m.key is not None)
    total = counts.total()
    result = collect_rows(log_health.hot_keys_approx(spark, tables.folder))
    assert {key for key in counts if counts[key] >= 0.002 * total} <= {
        row[0] for row in result
    }
    for key, estimate, keyed_count in result:
        assert counts[key] >= 0.001 * total
        assert (estimate, keyed_count) == (
            pytest.approx(counts[key], abs=0.001 * total),
            total,
        )


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    keys = (
        [b"hot"] * 30_000
        + [b""] * 201
        + [b"warm"] * 99
        + [b"%d" % n for n in range(69_700)]
    )
    write_table(
        tmp_path,
        "topic_log",
        [("t", 0, n, SPLIT_TIME, key, None) for n, key in enumerate(keys)],
    )
    result = {
        key: count
        for key, count, _ in collect_rows(
            log_health.hot_keys_approx(spark, str(tmp_path))
        )
    }
    assert result == {
        "686F74": pytest.approx(30_000, abs=100),
        "": pytest.approx(201, abs=100),
    }


def test_lag_percentiles_are_within_rank_error(spark, tables):
    weekly_lags = defaultdict(dict)
    for name, table in (("accounts", "account_changes"), ("permits", "permit_changes")):
        for row in tables.rows(table):
            envelope = row.get("payload") or row
            commit_ms = (envelope["source"] or {}).get("ts_ms")
            if None not in (commit_ms, envelope["ts_ms"]) and envelope["op"] != "r":
                day = instant(commit_ms * 1000).date()
                weekly_lags[name, day - timedelta(day.weekday())][row["log_offset"]] = (
                    envelope["ts_ms"] - commit_ms
                )
    result = collect_rows(log_health.capture_lag_quantiles(spark, tables.folder))
    assert len(result) == len(weekly_lags)
    for name, week_start, change_count, max_lag, *percentiles in result:
        lags = sorted(weekly_lags[name, week_start].values())
        assert (change_count, max_lag, percentiles) == (
            len(lags),
            lags[-1],
            sorted(percentiles),
        )
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [rank for rank, value in enumerate(lags, 1) if value == lag]
            assert any(
                abs(rank - quantile * change_count) <= 0.005 * change_count + 1
                for rank in ranks
            )


def test_column_profile_is_exact_except_for_distinct_counts(spark, tables):
    images = list(
        filter(
            None,
            ((row["payload"] or row)["after"] for row in tables.rows("permit_changes")),
        )
    )
    expected = []
    for name in sorted(images[0], key=str.lower):
        values = [str(image[name]) for image in images if image[name] is not None]
        counts = (
            len(images),
            len(images) - len(values),
            sum(not value.strip(" ") for value in values),
        )
        expected.append(
            (
                name.lower(),
                *counts,
                max(map(len, values), default=None),
                approx_count(len(set(values))),
            )
        )
    assert (
        sorted(collect_rows(permits.silver_column_profile(spark, tables.folder)))
        == expected
    )


def test_failure_model_meets_auc_and_calibration_bounds_on_holdout(
    spark, sample_tables
):
    _, failed, probability = map(
        np.array,
        zip(*collect_rows(models.txn_failure_model(spark, sample_tables.folder))),
    )
    area_under_roc = (probability[failed][:, None] > probability[~failed]).mean()
    assert area_under_roc >= 0.72
    assert probability.mean() == pytest.approx(failed.mean(), abs=0.02)


def test_failure_model_avoids_label_leakage_and_handles_unseen_categories(
    spark, awkward_tables, tmp_path_factory
):
    txns = awkward_tables.rows("bank_txns")
    scores = []
    for status in ("FAILED", "POSTED"):
        folder = tmp_path_factory.mktemp(status)
        overrides = {"status": status, "channel": "UNSEEN"}
        write_table(
            folder,
            "bank_txns",
            [t | overrides if t["txn_date"] >= SPLIT_TIME else t for t in txns],
        )
        scores.append(
            collect_rows(models.txn_failure_model(spark, str(folder)).drop("failed"))
        )
    assert_same_rows(*scores)
    assert {row[0] for row in scores[0]} == {
        t["txn_id"] for t in txns if t["txn_date"] >= SPLIT_TIME
    }
    assert all(0 <= probability <= 1 for _, probability in scores[0])


@pytest.mark.parametrize(
    ("learned_from", "lowest", "highest"),
    [("false", 0.499, 0.501), ("status = 'POSTED'", 0, 0.05)],
)
def test_model_trained_without_failures_scores_all_rows(
    spark, sample_tables, tmp_path, learned_from, lowest, highest
):
    txns_df = spark.read.parquet(f"{sample_tables.folder}/bank_txns.parquet")
    models.train_failure_model(txns_df.filter(learned_from), str(tmp_path / "model"))
    scores = collect_rows(models.score_failures(txns_df, str(tmp_path / "model")))
    assert len(scores) == txns_df.count()
    assert all(lowest < probability < highest for *_, probability in scores)


def test_account_segments_have_expected_features_and_compact_clusters(spark, tables):
    txns_by_account = defaultdict(list)
    for txn in tables.rows("bank_txns"):
        txns_by_account[txn["account_id"]].append(txn)
    expected = [
        (
            account_id,
            math.log(len(txns)),
            math.log1p(sum(abs(txn["amount_etb"]) for txn in txns) / len(txns)),
            sum(txn["txn_type"] == "TRANSFER" for txn in txns) / len(txns),
        )
        for account_id, txns in txns_by_account.items()
    ]
    result = collect_rows(models.account_segments(spark, tables.folder))
    assert_same_rows([row[:4] for row in result], expected)

    features = np.array([row[1:4] for row in result])
    segments = np.array([row[4] for row in result])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((scaled - centroids[segments]) ** 2).sum() <= 0.55 * (scaled**2).sum()
