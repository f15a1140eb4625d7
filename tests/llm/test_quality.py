"""Tests that the ordinal quality model ranks synthetic grades and matches held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrace.llm import quality
from tailrace.llm.quality import TrainingSettings, fit_quality_model
from tailrace.llm.queries import CLEAN, quality_grades, load_ratings
from tailrace.llm.tables import read_corpus
from tests.llm.support import collect_by_id, make_documents, words

GRADES = (1, 2, 4, 5)


def make_graded_text(seed, grade, length=150):
    """Generate synthetic text with fewer spam tokens at higher grades."""
    rng = random.Random(seed)
    vocabulary = words("vocabulary", 300)
    spam_rate = 0.6 - 0.2 * GRADES.index(grade)
    return " ".join(
        "BUY!!" if rng.random() < spam_rate else rng.choice(vocabulary)
        for _ in range(length)
    )


def make_graded_documents(spark, ids):
    docs = make_documents(spark, ((n, make_graded_text(n, GRADES[n % 4])) for n in ids))
    grades = [(n, GRADES[n % 4]) for n in ids] + [(None, 1), (ids[0], None), (-1, 9)]
    return docs, spark.createDataFrame(grades, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*make_graded_documents(spark, range(400)))


def test_thresholds_increase_and_predictions_match_held_out_grades(spark, model):
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    result = model.grade(
        make_graded_documents(spark, range(400, 600))[0], min_grade=4
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in result])
        < 0.15
    )
    assert np.mean([row.kept == (GRADES[row.doc_id % 4] >= 4) for row in result]) > 0.97


def test_expected_grade_equals_sum_of_tail_probabilities(spark, model):
    docs = make_documents(spark, [(1, make_graded_text(1, 2) + make_graded_text(2, 4))])
    rows = [model.grade(docs, min_grade).first() for min_grade in range(1, 7)]
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True) and tail_probs[-1] == 0
    assert rows[0].expected_grade == pytest.approx(sum(tail_probs))


def test_gradient_matches_finite_differences_and_sample_size_is_bounded(
    spark, monkeypatch
):
    def check_gradient(objective, start, steps):
        point, direction = np.random.default_rng(0).normal(size=(2, len(start)))
        loss_plus, loss_minus = (
            objective(point + step * direction)[0] for step in (1e-3, -1e-3)
        )
        slope = (loss_plus - loss_minus) / 2e-3
        assert objective(point)[1] @ direction == pytest.approx(slope, rel=1e-2)
        return start

    sample_sizes, original_fit = [], quality._fit
    monkeypatch.setattr(quality, "minimize", check_gradient)
    monkeypatch.setattr(
        quality,
        "_fit",
        lambda *args: sample_sizes.append(len(args[0])) or original_fit(*args),
    )
    fit_quality_model(
        *make_graded_documents(spark, range(400)), TrainingSettings(max_documents=50)
    )
    fit_quality_model(
        *make_graded_documents(spark, range(400)), TrainingSettings(max_entries=4_000)
    )
    assert 45 < sample_sizes[0] <= 50 and 20 < sample_sizes[1] < 80


def test_model_is_invariant_to_partitioning_and_duplicate_rows(
    spark, without_broadcasts, monkeypatch
):
    docs, ratings = make_graded_documents(spark, range(200))
    docs = docs.union(make_documents(spark, [(-1, None)]))
    settings = TrainingSettings(steps=4)
    expected = fit_quality_model(docs, ratings, settings)
    for name in ("ENTRIES_PER_RUN", "ENTRIES_WORTH_A_TASK"):
        monkeypatch.setattr(quality, name, 300)
    monkeypatch.setattr(quality, "GRADIENTS_PER_SUM", 2)
    actual = fit_quality_model(
        docs.union(docs.limit(50)), ratings.union(ratings), settings
    )
    assert actual.features.tolist() == expected.features.tolist() != []
    np.testing.assert_allclose(actual.thresholds, expected.thresholds, atol=1e-9)
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-9)


def test_edge_cases(spark, model):
    long_text = make_graded_text(1, 5, 100_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, long_text),
        (3, long_text),
        (None, make_graded_text(2, 5)),
    ]
    rows += [(4, long_text[:2_000] + " " + make_graded_text(3, 1, 50_000))]
    docs = make_documents(spark, rows).withColumns(
        {"kept": F.lit("own"), "expected_grade": F.lit(0)}
    )
    result = collect_by_id(model.grade(docs, min_grade=4))
    assert [tuple(result[n])[2:] for n in (1, 2)] == [(1, 0, False)] * 2
    assert result[3].kept and result[None].kept and not result[4].kept
    selected = model.select(docs, min_grade=4)
    assert selected.columns == docs.columns and selected.count() == 3
    assert model.grade(docs.limit(0), min_grade=4).count() == 0


def test_training_with_no_labels_or_single_grade(spark):
    docs, ratings = make_graded_documents(spark, range(8))
    assert (
        fit_quality_model(docs, ratings.limit(0)).select(docs, min_grade=4).count() == 8
    )
    assert (
        fit_quality_model(docs, ratings.filter("grade = 2")).select(docs, 4).count()
        == 0
    )


def test_selection_matches_held_out_stored_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    docs = read_corpus(spark, data_dir, "documents")
    ratings = load_ratings(spark, data_dir)
    model = fit_quality_model(docs, ratings.filter("doc_id % 3 != 0"))
    graded = model.grade(docs.join(ratings.filter("doc_id % 3 = 0"), "doc_id"), CLEAN)
    keep_rates = (
        graded.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).orderBy("grade")
    )
    toxic_rate, junk_rate, clean_rate = (rate for _, rate in keep_rates.collect())
    assert junk_rate < 0.02 and toxic_rate < 0.1 and clean_rate > 0.98


def test_every_stored_document_is_graded(spark, corpus_dir, stored):
    result = collect_by_id(quality_grades(spark, corpus_dir))
    assert result.keys() == {row["doc_id"] for row in stored("documents")}
    is_clean = {
        row["doc_id"]: row["quality"] > row["toxic"] for row in stored("labels")
    }
    is_correct = [result[doc_id].kept == clean for doc_id, clean in is_clean.items()]
    assert np.mean(is_correct) > 0.98
