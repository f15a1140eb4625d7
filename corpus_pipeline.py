"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained documents with all columns,
except the last, which returns their encodings. ``sf_dir`` is the directory of the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.llm.decontamination import drop_contaminated
from tailrace.llm.exact_dedup import drop_exact_duplicates
from tailrace.llm.near_dedup import Similarity, drop_near_duplicates
from tailrace.llm.queries import CLEAN, fit_quality_model_from_labels, load_vocabulary
from tailrace.llm.segmentation import encode_nbest
from tailrace.llm.tables import read_corpus, read_corpus_repartitioned
from tailrace.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the stored labels and drop junk, toxic, null and blank documents."""
    return fit_quality_model_from_labels(spark, sf_dir).select(docs, min_grade=CLEAN)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its four best segmentations. Null text produces no tokens."""
    return encode_nbest(docs, load_vocabulary(), n=4).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("minhash_near_dedup", deduplicate_near),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet."""
    docs = read_corpus_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
