"""Tests that each stage of the corpus pipeline drops exactly the expected documents."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tailrace.llm.decontamination.latent import right_singular_vectors
from tailrace.llm.quality import extract_text_features
from tailrace.llm.tables import SCHEMAS
from tailrace.session import materialize
from tests.llm.support import collect_by_id, make_documents, make_text


def test_each_stage_drops_expected_documents(spark, corpus_dir, stored):
    texts = {row["doc_id"]: row["text"] for row in stored("documents")}
    quotes = [row["text"] for row in stored("benchmark")]

    def get_longest_texts(*label):
        ids = [
            row["doc_id"]
            for row in stored("labels")
            if (row["quality"], row["toxic"]) == label
        ]
        uncontaminated = (
            texts[n] for n in ids if not any(quote in texts[n] for quote in quotes)
        )
        return sorted(uncontaminated, key=len, reverse=True)

    # Build exact duplicates, a near duplicate and a benchmark leak from the stored texts.
    first, second, third = get_longest_texts(1, 0)[:30:10]
    cases = [(1, first), (1, first), (2, second), (3, second), (4, first + " and more")]
    cases += [
        (5, f"{third} {quotes[0]}"),
        (6, get_longest_texts(0, 0)[0]),
        (7, get_longest_texts(1, 1)[0]),
    ]
    cases += [(8, None), (9, "")]
    rows = [(*row, None, None, None) for row in cases]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("kept", "leaks", "locator", "ids")}
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [[1, 1, 2, 3, 4, 5], [1, 3, 4, 5], [1, 3, 5], [1, 3], [1, 3]]
    assert all(row.round_trip and row.ids for row in docs.collect())


def test_quality_filter_trains_on_all_labels(spark, tmp_path):
    # Synthetic words with distinct hashes. Each has five labels; four are too few to classify it.
    words = [f"word{n}" for n in range(6_100)]
    words = [
        *dict(
            zip(map(tuple, extract_text_features(pa.array(words)).rows()), words)
        ).values()
    ]
    docs = make_documents(spark, ((n, words[n % 6_000]) for n in range(30_000)))
    labels = spark.createDataFrame(
        [(n, n % 2, 0) for n in range(30_000)], SCHEMAS["labels"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    result = collect_by_id(
        corpus_pipeline.filter_by_quality(spark, docs, str(tmp_path))
    )
    num_misclassified = len(result.keys() ^ range(1, 30_000, 2))
    assert num_misclassified == 0


def test_decontamination_trains_on_all_documents(spark, monkeypatch, tmp_path):
    training_texts = []

    def singular_vectors_spy(texts, vocabulary, settings):
        training_texts.extend(row.text for row in texts.collect())
        return right_singular_vectors(texts, vocabulary, settings)

    monkeypatch.setattr(
        "tailrace.llm.decontamination.job.right_singular_vectors", singular_vectors_spy
    )
    # The benchmark item and the documents are synthetic.
    item = make_text("item", 30)
    texts = [
        f"{make_text('leak', 40)} {item}",
        *(make_text(n, 16_000) for n in range(40)),
    ]
    benchmark = spark.createDataFrame([(1, item)], SCHEMAS["benchmark"])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = make_documents(spark, enumerate(texts))
    result = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert sorted(collect_by_id(result)) == list(range(1, len(texts)))
    assert len(training_texts) == len(texts) + 1
    assert set(training_texts) == {item, *texts}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_accepts_empty_table(spark, corpus_dir, name):
    empty_df = spark.createDataFrame([], SCHEMAS["documents"])
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus_dir).count() == 0


def test_end_to_end_on_stored_documents(spark, corpus_dir, stored):
    result = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    texts = [row["text"] for row in stored("documents") if row["doc_id"] in result]
    assert len(set(texts)) == len(texts) > 0.55 * len(stored("documents"))
    assert not any(
        item["text"] in text for item in stored("benchmark") for text in texts
    )
    assert not any(
        row["doc_id"] in result for row in stored("labels") if not row["quality"]
    )
