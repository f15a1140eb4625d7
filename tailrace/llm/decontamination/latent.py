"""Distributed randomized SVD of the passage TF-IDF matrix."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailrace.llm.batches import sum_partition_arrays, iter_text_chunks
from tailrace.llm.decontamination.passages import Passages, Vocabulary
from tailrace.llm.decontamination.settings import SearchSettings
from tailrace.llm.ragged import sizes_to_offsets, parent_indices
from tailrace.llm.words import hash_normalized_words
from tailrace.session import materialize

PASSAGES_PER_BATCH = 8192
# Each task shuffles a partial product as large as the basis, so amortize that over many batches.
BATCHES_PER_TASK = 64
# About this many rows of a tall-and-skinny matrix fit in the CPU cache while being summed.
ROWS_PER_SUM = 512


def right_singular_vectors(
    texts_df: DataFrame, vocabulary: Vocabulary, settings: SearchSettings
) -> np.ndarray:
    """Return the top right singular vectors of the passage matrix of ``text, weight`` rows.

    Uses the subspace iteration of Halko, Martinsson and Tropp (2011). The matrix A, with one row
    per passage, is materialized once as sparse blocks. Each pass multiplies a tall-and-skinny
    matrix by A^T A. The paper's Nystrom step recovers the vectors from the last product, which
    avoids an extra pass.
    """
    matrix_df = materialize(_build_sparse_matrix(texts_df, vocabulary))
    matrix_df = matrix_df.coalesce(
        max(math.ceil(matrix_df.count() / BATCHES_PER_TASK), 1)
    )
    subspace_dim = min(settings.rank + settings.oversampling, len(vocabulary))
    product = np.random.default_rng(0).standard_normal((len(vocabulary), subspace_dim))
    for _ in range(max(settings.power_iterations, 1)):
        basis = np.linalg.qr(product).Q.astype(np.float32)
        product = _multiply_by_gram_matrix(matrix_df, vocabulary, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    # Clamp near-zero eigenvalues to avoid amplifying rounding errors in the null space.
    eigenvalues = np.maximum(eigenvalues, 1e-6 * eigenvalues.max() or 1.0)
    vectors = np.linalg.svd(
        product @ eigenvectors / np.sqrt(eigenvalues), full_matrices=False
    ).U
    return vectors[:, : settings.rank].astype(np.float32)


def _build_sparse_matrix(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each batch of passages as one row, so later passes don't have to tokenize again.

    ``sizes`` counts the in-vocabulary words in each stride, and ``columns`` lists their indices.
    ``scales`` holds weight / squared norm for the passage starting at each stride, or 0 if none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                weights = batch["weight"][chunk].to_numpy()
                passages = Passages.of(hash_normalized_words(batch["text"][chunk]))
                for passage_batch in passages.in_runs_of(PASSAGES_PER_BATCH):
                    columns = vocabulary.columns(passage_batch.strides)
                    in_vocabulary = columns > 0
                    scales = np.zeros(len(columns), np.float32)
                    scales[passage_batch.first] = (
                        weights[passage_batch.owner]
                        / passage_batch.norms(vocabulary.idf) ** 2
                    )
                    arrays = (
                        in_vocabulary.sum(axis=1, dtype=np.uint8),
                        np.extract(in_vocabulary, columns),
                        scales,
                    )
                    row = [[array.tobytes()] for array in arrays]
                    yield pa.record_batch(row, ["sizes", "columns", "scales"])

    return texts_df.mapInArrow(encode, "sizes binary, columns binary, scales binary")


def _multiply_by_gram_matrix(
    matrix_df: DataFrame, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    weighted_basis = np.ascontiguousarray(basis * vocabulary.weights[:, None])
    dtypes = np.uint8, vocabulary.column_type, np.float32

    def compute_partial_product(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(weighted_basis)
        for batch in batches:
            for row in zip(*batch.columns):
                sizes, columns, scales = map(
                    np.frombuffer, (value.as_py() for value in row), dtypes
                )
                stride_vectors = np.zeros((len(sizes), product.shape[1]), np.float32)
                for segment_ids, sums in _segment_sums(weighted_basis, columns, sizes):
                    stride_vectors[segment_ids] = sums
                # A passage spans two consecutive strides, so its projection is propagated back to both.
                passage_vectors = stride_vectors[:-1] + stride_vectors[1:]
                passage_vectors *= scales[:-1, None]
                np.add(
                    passage_vectors[:-1], passage_vectors[1:], out=stride_vectors[1:-1]
                )
                strides_by_column = parent_indices(sizes)[
                    np.argsort(columns, kind="stable")
                ]
                for segment_ids, sums in _segment_sums(
                    stride_vectors, strides_by_column, np.bincount(columns)
                ):
                    product[segment_ids] += sums
        return product

    product = sum_partition_arrays(
        matrix_df, compute_partial_product, basis.size
    ).reshape(basis.shape)
    return product * vocabulary.weights[:, None]


def _segment_sums(
    matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum ``matrix[row_indices]`` in consecutive segments of ``sizes``. Yield their ids and sums."""
    offsets = sizes_to_offsets(sizes)
    for size in np.unique(sizes[sizes > 0]).tolist():
        segment_ids = np.flatnonzero(sizes == size)
        step = max(ROWS_PER_SUM // size, 1)
        segment_rows = row_indices[offsets[segment_ids] + np.arange(size)[:, None]]
        for start in range(0, len(segment_ids), step):
            yield segment_ids[start : start + step], matrix.take(
                segment_rows[:, start : start + step], axis=0
            ).sum(axis=0)
