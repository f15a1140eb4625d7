"""Queries that run the operators with production settings on the corpus tables in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.llm.decontamination import find_contamination
from tailrace.llm.exact_dedup import find_exact_duplicates
from tailrace.llm.language_id import fit_language_model
from tailrace.llm.near_dedup import Similarity, near_duplicates
from tailrace.llm.quality import QualityModel, fit_quality_model
from tailrace.llm.repeats import remove_repeats
from tailrace.llm.segmentation import PieceVocabulary, encode_nbest
from tailrace.llm.tables import read_corpus, read_corpus_repartitioned
from tailrace.sources.tables import table_path

TOXIC, JUNK, CLEAN = range(3)
PIECE_MODEL = "piece_bpe_32k.model"

EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
    FROM (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lowered
        FROM documents
    )
    WINDOW same AS (PARTITION BY lowered)
"""


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table and map it to three grades: toxic, junk and clean."""
    grade_sql = f"""
        CASE WHEN toxic = 1 THEN {TOXIC} WHEN quality = 0 THEN {JUNK}
            WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END AS grade
    """
    return read_corpus(spark, data_dir, "labels").selectExpr("doc_id", grade_sql)


def fit_quality_model_from_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model to the labelled documents in the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    return fit_quality_model(docs, load_ratings(spark, data_dir))


def load_vocabulary(model_dir: str | None = None) -> PieceVocabulary:
    """Load the SentencePiece model from ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceVocabulary.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing repeated spans of at least 400 bytes."""
    return remove_repeats(
        read_corpus(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as its four best segmentations, and check that the best round-trips."""
    docs = read_corpus_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return encode_nbest(docs, load_vocabulary(), n=4).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and leaked benchmark items."""
    docs = read_corpus_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    contamination = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    return contamination.select("doc_id", "contaminated", "leaks")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(spark, table_path(data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, marking it ``kept`` if it is at least 50% likely to be clean."""
    docs = read_corpus_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return (
        fit_quality_model_from_labels(spark, data_dir)
        .grade(docs, min_grade=CLEAN)
        .drop("text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(
        read_corpus(spark, data_dir, "documents").filter(~is_held_out)
    )
    docs = read_corpus_repartitioned(spark, data_dir, "documents")
    return model.predict(
        docs.select("doc_id", is_held_out.alias("held_out"), "text")
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 80%."""
    docs = read_corpus_repartitioned(spark, data_dir, "documents")
    return near_duplicates(docs, Similarity(shingle_words=4, percent=80))
