"""Score and filter documents by quality, using ordinal regression on hashed text features."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import (
    TextBatch,
    map_text_batches,
    valid_utf8_text,
    with_struct_fields,
)
from tailrace.llm.learning import minimize, sigmoid
from tailrace.llm.ragged import (
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
)
from tailrace.llm.sampling import uniform_hash
from tailrace.llm.words import RaggedHashes, hash_normalized_words, hash_words
from tailrace.session import broadcast_if_small, materialize

FEATURE_BITS = 22
NUM_FEATURES = 1 << FEATURE_BITS
ENTRIES_PER_RUN = 1 << 17
ENTRIES_WORTH_A_TASK = 1 << 20
# Approximate fan-in of the tree reduction that sums the per-task gradients.
GRADIENTS_PER_SUM = 16
OCCURRENCES_FOR_HALF_SCALE = 20

# Word shapes preserve case and punctuation, but map letters, digits and symbols to their class.
_CHARACTER_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
    b"#": b"#$%&*+<=>@[\\]^_`{|}~",
    b" ": string.whitespace.encode(),
}
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHARACTER_CLASSES.values()),
    b"".join(symbol * len(chars) for symbol, chars in _CHARACTER_CLASSES.items()),
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. By default, all rated documents are used.

    A feature is selected if its association with the grade, measured as a log-likelihood ratio,
    is at least ``min_evidence``. For trial runs, limit the training set to ``max_documents``
    rated documents, or sample it down to about ``max_entries`` feature entries in total.
    """

    max_documents: int | None = None
    max_entries: int | None = None
    min_evidence: float = 3.0
    penalty: float = 0.01
    steps: int = 150


@dataclass(frozen=True)
class QualityModel:
    """A cumulative-link model: ``P(grade > grades[k]) = sigmoid(weights @ x - thresholds[k])``.

    ``x`` is the text's feature vector. Weights are shared across grades and thresholds are
    increasing, so the cumulative probabilities are monotonic.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Score the ``text`` column, adding ``expected_grade``, ``tail_probability`` and ``kept``.

        ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least
        ``min_probability``. Texts are scored in full, without a shuffle. Null or blank texts get
        the lowest known grade and a tail probability of 0. Duplicate rows get the same result.
        Input columns are preserved unless an output column has the same name. Empty input
        produces an empty result.
        """
        graded = with_struct_fields(docs.drop("kept"), self._scores(min_grade))
        return graded.withColumn("kept", F.col("tail_probability") >= min_probability)

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``grade`` marks as ``kept``, with only the input columns."""
        return docs.filter(
            self._scores(min_grade)["tail_probability"] >= min_probability
        )

    def _scores(self, min_grade: int) -> Column:
        grades = self.grades if self.grades.size else np.array([min_grade])

        def score_batch(texts: pa.Array) -> tuple:
            rows = extract_text_features(texts)
            prob_above = sigmoid(
                _row_sums(rows, self._all_weights)[:, None] - self.thresholds
            )
            probabilities = -np.diff(prob_above, axis=1, prepend=1, append=0)
            tail_prob = probabilities[:, grades >= min_grade].sum(axis=1).clip(0, 1)
            has_text = rows.sizes > 0
            return (
                np.where(has_text, probabilities @ grades, grades[0]),
                tail_prob * has_text,
            )

        return map_text_batches(
            score_batch,
            "expected_grade double, tail_probability double",
            valid_utf8_text(),
        )

    @cached_property
    def _all_weights(self) -> np.ndarray:
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[self.features] = self.weights
        return weights


@dataclass(frozen=True)
class _TrainingExamples:
    """Materialized ``grade, features`` rows, with the sorted grades and their row counts."""

    rows: DataFrame
    grades: np.ndarray
    counts: np.ndarray
    entries: int

    @classmethod
    def of(cls, rows: DataFrame) -> _TrainingExamples:
        rows = materialize(rows)
        totals = rows.groupBy("grade").agg(F.count("*"), F.sum(F.size("features") + 1))
        grades, counts, entries = (
            np.array(sorted(totals.collect()), np.int64).reshape(-1, 3).T
        )
        return cls(rows, grades, counts, int(entries.sum()))

    def __len__(self) -> int:
        return int(self.counts.sum())


def extract_text_features(texts: pa.Array) -> RaggedHashes:
    """Extract hashed words, frequency-bucketed word shapes and repetition features per text."""
    words = hash_normalized_words(texts)
    shapes = _word_shapes(TextBatch.of(texts))
    word_rows, word_ids, word_freqs = _distinct(words)
    shape_rows, shape_ids, shape_freqs = _distinct(shapes)

    rows = np.flatnonzero(words.sizes)
    max_word_freq = np.maximum.reduceat(word_freqs, np.searchsorted(word_rows, rows))
    type_token_ratio = np.bincount(word_rows)[rows] / words.sizes[rows]
    repeats_previous = ~(
        run_start_mask(words.values) | run_start_mask(parent_indices(words.sizes))
    )
    repeat_ratio = (
        np.add.reduceat(repeats_previous, words.offsets[rows]) / words.sizes[rows]
    )
    repetition_features = (
        _bucketize_ratios(type_token_ratio),
        4 + _bucketize_ratios(max_word_freq),
        8 + _bucketize_ratios(repeat_ratio),
    )
    packed_keys = np.concatenate(
        [
            word_rows << FEATURE_BITS | word_ids,
            shape_rows << FEATURE_BITS | shape_ids ^ _bucketize_ratios(shape_freqs),
            *(rows << FEATURE_BITS | feature for feature in repetition_features),
        ]
    )
    packed_keys.sort(kind="stable")
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return RaggedHashes((packed_keys & NUM_FEATURES - 1).astype(np.int32), offsets)


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Fit a model to ``doc_id, text`` and integer ratings ``doc_id, grade``; higher is better.

    Feature counts and the per-iteration loss over all rated documents are computed on the
    executors. Only model-sized aggregates are collected to the driver.

    Ratings with nulls or no matching document are ignored, duplicate rows count once, and each
    distinct rating of a document is a separate example. With a single grade, the model predicts
    it for every text. With no ratings there is no basis for rejecting a text, so the model
    predicts the requested ``min_grade``.
    """

    def featurize(texts: pa.Array) -> tuple:
        rows = extract_text_features(texts)
        return (to_list_array(rows.offsets, rows.values),)

    ratings = ratings.select("doc_id", F.col("grade").cast("bigint")).dropna()
    if settings.max_documents is not None:
        ratings = ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(
            settings.max_documents
        )
    features = map_text_batches(featurize, "features array<int>", valid_utf8_text())[
        "features"
    ]
    rated_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(ratings), "doc_id"
    )
    rated_docs = rated_docs.select("doc_id", "grade", features.alias("features"))
    if settings.max_entries is not None:
        rated_docs = materialize(rated_docs)
        num_entries = rated_docs.selectExpr("sum(size(features) + 1)").first()[0] or 0
        rated_docs = rated_docs.filter(
            uniform_hash("doc_id", "grade") * num_entries < settings.max_entries
        )
    return _fit(
        _TrainingExamples.of(rated_docs.distinct().select("grade", "features")),
        settings,
    )


def _word_shapes(texts: TextBatch) -> RaggedHashes:
    shapes = np.frombuffer(texts.data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8)
    run_starts = run_start_mask(shapes)
    run_starts[texts.offsets[:-1][texts.sizes > 0]] = True
    run_starts = np.flatnonzero(run_starts)
    return hash_words(
        TextBatch(shapes[run_starts], np.searchsorted(run_starts, texts.offsets)),
        _WORD_SHAPE_TABLE,
    )


def _distinct(tokens: RaggedHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature id and relative frequency of each row's distinct tokens."""
    packed_keys = (
        parent_indices(tokens.sizes) << FEATURE_BITS
        | tokens.values.view(np.int64) & NUM_FEATURES - 1
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    row_ids = packed_keys >> FEATURE_BITS
    return row_ids, packed_keys & NUM_FEATURES - 1, counts / tokens.sizes[row_ids]


def _bucketize_ratios(ratios: np.ndarray) -> np.ndarray:
    """Map ratios to buckets 0 to 3. Finer buckets would be too sparse to learn from."""
    return np.searchsorted([1 / 64, 1 / 16, 1 / 4], ratios)


def _row_sums(rows: RaggedHashes, weights: np.ndarray) -> np.ndarray:
    terms = np.append(weights[rows.values], 0.0)
    return np.add.reduceat(terms, rows.offsets[:-1]) * (rows.sizes > 0)


def _fit(examples: _TrainingExamples, settings: TrainingSettings) -> QualityModel:
    grades = examples.grades
    num_thresholds = len(examples.grades) - 1
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    features, scales = _select_and_scale_features(examples, settings.min_evidence)
    chunks = _project_features(examples, features).persist(StorageLevel.MEMORY_AND_DISK)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        gaps = parameters[:num_thresholds]
        raw_weights = parameters[num_thresholds:]
        sums = _aggregate_loss(chunks, _gaps_to_thresholds(gaps), raw_weights * scales)
        (loss,), grad_thresholds, grad_weights = np.split(sums, [1, 1 + num_thresholds])
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, sigmoid(gaps[1:])
        )
        gradient = np.append(
            grad_gaps, grad_weights * scales + settings.penalty * raw_weights
        )
        return loss + settings.penalty / 2 * raw_weights @ raw_weights, gradient

    try:
        solution = minimize(
            objective, np.zeros(num_thresholds + len(features)), settings.steps
        )
    finally:
        chunks.unpersist()
    return QualityModel(
        grades,
        _gaps_to_thresholds(solution[:num_thresholds]),
        features,
        solution[num_thresholds:] * scales,
    )


def _aggregate_loss(
    chunks: RDD, thresholds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the results of ``_loss_and_gradient`` across partitions."""
    model = chunks.context.broadcast((thresholds, weights))
    depth = max(math.ceil(math.log(chunks.getNumPartitions(), GRADIENTS_PER_SUM)), 1)
    try:
        return chunks.mapPartitions(
            lambda partition: [_loss_and_gradient(partition, *model.value)]
        ).treeReduce(np.add, depth)
    finally:
        model.destroy()


def _loss_and_gradient(
    chunks: Iterable[tuple], thresholds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood, followed by its threshold and weight gradients."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    num_classes = len(thresholds) + 1
    loss = 0.0
    grad_thresholds = np.zeros(len(thresholds))
    grad_weights = np.zeros(len(weights))
    for chunk in chunks:
        labels, sizes, indices = (
            np.frombuffer(buffer, np.int32).astype(np.intp) for buffer in chunk
        )
        scores = _row_sums(RaggedHashes(indices, sizes_to_offsets(sizes)), weights)
        logit_below = bounds[labels] - scores
        logit_above = scores - bounds[labels + 1]
        width = np.diff(bounds)[labels]
        loss += (
            np.logaddexp(0, [logit_below, logit_above]).sum()
            - np.log(-np.expm1(-width)).sum()
        )

        grad_below = sigmoid(logit_below)
        grad_above = sigmoid(logit_above)
        grad_width = np.exp(-width) / np.expm1(-width)
        grad_thresholds += np.bincount(labels, grad_below - grad_width, num_classes)[1:]
        grad_thresholds -= np.bincount(labels, grad_above - grad_width, num_classes)[
            :-1
        ]
        np.add.at(grad_weights, indices, np.repeat(grad_above - grad_below, sizes))
    return np.concatenate([[loss], grad_thresholds, grad_weights])


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to increasing thresholds using softplus increments."""
    return np.cumsum(np.append(gaps[0], np.logaddexp(0, gaps[1:])))


def _select_and_scale_features(
    examples: _TrainingExamples, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by log-likelihood ratio and compute the prior scale of each.

    The scale is the smoothed log-likelihood ratio per occurrence. It grows with how unevenly the
    feature is distributed across grades, similar to Wang and Manning (2012), so a few
    discriminative words outweigh thousands of uninformative ones.
    """
    grade_counts = [
        F.count_if(F.col("grade") == grade) for grade in examples.grades.tolist()
    ]
    grade_priors = (examples.counts / len(examples)).tolist()
    total = F.count("*")
    evidence = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (prior * total))
        for count, prior in zip(grade_counts, grade_priors)
    )
    selected = (
        examples.rows.select(
            "grade", F.explode(F.array_distinct("features")).alias("feature")
        )
        .groupBy("feature")
        .agg(total.alias("seen"), evidence.alias("evidence"))
        .filter((F.col("seen") > 1) & (F.col("evidence") >= min_evidence))
        .selectExpr(
            "feature", f"evidence / (seen + {OCCURRENCES_FOR_HALF_SCALE}) AS scale"
        )
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy().astype(np.int64), selected["scale"].to_numpy()


def _project_features(examples: _TrainingExamples, features: np.ndarray) -> RDD:
    """Project each row onto the selected features, reindexed by position in ``features``.

    Rows are packed into chunks of ``levels, sizes, numbers``: grade indices, feature counts per
    row and feature indices.
    """
    grades = examples.grades

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_to_index = np.full(NUM_FEATURES, -1, np.int32)
        feature_to_index[features] = np.arange(len(features))
        for batch in batches:
            for row_slice in chunk_slices(
                batch["features"].value_lengths().to_numpy() + 1, ENTRIES_PER_RUN
            ):
                chunk_features = batch["features"][row_slice]
                labels = np.searchsorted(grades, batch["grade"][row_slice].to_numpy())
                indices = feature_to_index[chunk_features.flatten().to_numpy()]
                row_ids = parent_indices(chunk_features.value_lengths().to_numpy())
                sizes = np.bincount(
                    row_ids[indices >= 0], minlength=len(chunk_features)
                )
                arrays = labels, sizes, indices[indices >= 0]
                chunk = [[array.astype(np.int32).tobytes()] for array in arrays]
                yield pa.record_batch(chunk, ["levels", "sizes", "numbers"])

    parallelism = examples.rows.sparkSession.sparkContext.defaultParallelism
    coalesced = examples.rows.coalesce(
        min(math.ceil(examples.entries / ENTRIES_WORTH_A_TASK), parallelism)
    )
    return coalesced.mapInArrow(
        pack_chunks, "levels binary, sizes binary, numbers binary"
    ).rdd
