"""Language identification with a small byte-level convolutional network."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import (
    TextBatch,
    map_text_batches,
    text_or_empty,
    with_struct_fields,
)
from tailrace.llm.learning import Adam, softmax
from tailrace.llm.ragged import parent_indices, ranges
from tailrace.llm.sampling import uniform_hash
from tailrace.session import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
# Windows overlap so that every byte n-gram up to the widest filter falls entirely within a window.
WINDOW_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. The training sample is capped at roughly ``max_windows`` windows."""

    embedding_size: int = 8
    filters_per_width: int = 32
    max_windows: int = 40_000
    steps: int = 800
    learning_rate: float = 0.02


class ByteCNN:
    """Byte embeddings, filters of several widths, ReLU, max pooling and a softmax layer.

    All filters are stored as columns of a single matrix, with narrower filters zero-padded.
    """

    def __init__(
        self, num_classes: int, settings: NetworkSettings, rng: np.random.Generator
    ):
        widths = np.repeat(FILTER_WIDTHS, settings.filters_per_width)
        byte_offsets = np.repeat(np.arange(max(FILTER_WIDTHS)), settings.embedding_size)
        self._in_filter = byte_offsets[:, None] < widths
        scale = (self._in_filter / np.sqrt(widths * settings.embedding_size)).astype(
            np.float32
        )
        self.embeddings = rng.standard_normal(
            (256, settings.embedding_size), np.float32
        )
        self.filters = rng.standard_normal(scale.shape, np.float32) * scale
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.zeros((len(widths), num_classes), np.float32)
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        _, activations = self._convolve(windows)
        return self._classify(activations.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy loss. Only max-pooled positions get gradients."""
        patches, activations = self._convolve(windows)
        max_pos = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        pooled, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)

        grad_filters = (
            np.einsum("wfk,wf->kf", patches[max_pos, rows], grad_pooled)
            * self._in_filter
        )
        byte_ids = sliding_window_view(windows, max(FILTER_WIDTHS), axis=1)[
            rows, max_pos
        ].ravel()
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            len(byte_ids), -1
        )
        grad_embed = np.column_stack(
            [np.bincount(byte_ids, grad, 256) for grad in grad_patches.T]
        )
        return [
            grad_embed,
            grad_filters,
            grad_pooled.sum(0),
            pooled.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, indexed by position and window."""
        dim, (patch_size, num_filters) = self.embeddings.shape[1], self.filters.shape
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = (
            sliding_window_view(embedded, patch_size, axis=1)[:, ::dim]
            .swapaxes(0, 1)
            .copy()
        )
        activations = patches.reshape(-1, patch_size) @ self.filters
        return patches, activations.reshape(-1, len(windows), num_filters)

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        return pooled, softmax(pooled @ self.output + self.output_bias)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: ByteCNN

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, computed from the ``text`` column only.

        The full text is split into windows. The score is the top language's mean probability, with
        windows weighted by letter count; ties go to the first language by name. Texts that are null
        or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Duplicate rows get the same result. Other columns are preserved unless they share
        a name with an output column. Empty input returns an empty DataFrame.
        """
        text = (
            F.when(_has_letter(), F.col("text").cast("string"))
            .otherwise("")
            .cast("binary")
        )
        return with_struct_fields(
            docs,
            map_text_batches(self._predict, "lang_pred string, score double", text),
        )

    def _predict(self, column: pa.Array) -> tuple:
        scores = np.zeros((len(column), 1 + len(self.languages)))
        if self.languages:
            windows, text_idx = split_into_windows(TextBatch.of(column))
            for start in range(0, len(windows), WINDOWS_PER_BATCH):
                batch = slice(start, start + WINDOWS_PER_BATCH)
                weighted = self.network.probabilities(
                    windows[batch]
                ) * _count_letter_bytes(windows[batch])
                np.add.at(scores[:, 1:], text_idx[batch], weighted)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return predictions, scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9)


def split_into_windows(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into space-padded windows. Return the windows and their source text indices.

    ASCII letters are lowercased so that their case does not affect predictions.
    """
    counts = np.maximum(-((WINDOW_BYTES - texts.sizes) // WINDOW_STRIDE) + 1, 1) * (
        texts.sizes > 0
    )
    text_idx = parent_indices(counts)
    starts = texts.offsets[text_idx] + ranges(0, counts) * WINDOW_STRIDE
    lowercased = np.frombuffer(
        texts.data.tobytes().lower() + bytes(WINDOW_BYTES), np.uint8
    )
    windows = sliding_window_view(lowercased, WINDOW_BYTES)[starts]
    windows[
        np.arange(WINDOW_BYTES) >= (texts.offsets[text_idx + 1] - starts)[:, None]
    ] = ord(" ")
    return windows, text_idx


def fit_language_model(
    train_df: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> LanguageModel:
    """Train on ``text, lang`` rows, ignoring those with a null language or no letters.

    The sample is stratified equally by language and drawn from all positions in all texts.
    """
    train_df = train_df.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"), F.col("text").cast("string").cast("binary")
    )
    train_df = train_df.withColumn(
        "windows", F.ceil(F.length("text") / WINDOW_BYTES).cast("int")
    )
    totals = train_df.groupBy("lang").agg(F.sum("windows"))
    totals = dict(collect_bounded(totals, MAX_LANGUAGES, "languages"))
    rng = np.random.default_rng(0)
    languages = tuple(sorted(totals))
    network = ByteCNN(len(languages), settings, rng)
    if languages:
        sample = _sample_windows(
            train_df, totals, math.ceil(settings.max_windows / len(languages))
        )
        windows, text_idx = split_into_windows(
            TextBatch.of(sample["window"].combine_chunks())
        )
        labels = np.searchsorted(languages, sample["lang"].to_pylist())[text_idx]
        optimizer = Adam(network.parameters)
        for step in range(settings.steps):
            batch = rng.integers(len(windows), size=WINDOWS_PER_BATCH)
            gradients = network.gradients(
                _randomly_truncate(windows[batch], rng), labels[batch]
            )
            optimizer.step(
                gradients, settings.learning_rate * (1 - step / settings.steps)
            )
    return LanguageModel(languages, network)


def _sample_windows(
    train_df: DataFrame, totals: dict[str, int], quota: int
) -> pa.Table:
    """Collect about ``quota`` windows per language, in an order independent of partitioning."""
    total = F.map_from_arrays(F.lit(list(totals)), F.lit(list(totals.values())))[
        F.col("lang")
    ]
    df = train_df.select(
        "*", F.xxhash64("text").alias("seed"), (quota / total).alias("share")
    )
    window_idx = F.sequence(F.lit(0), F.col("windows") - 1)
    sample_idx = F.filter(
        window_idx, lambda i: uniform_hash("seed", i) < F.col("share")
    )
    window = F.substring(
        "text", F.col("number") * WINDOW_BYTES + 1, WINDOW_BYTES
    ).alias("window")
    sample = df.select("lang", "text", F.explode(sample_idx).alias("number")).select(
        "lang", window
    )
    # Duplicate texts are sampled together, so deduplicate to avoid inflating the sample.
    return (
        sample.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Truncate and space-pad about a third of the windows so the network handles short texts."""
    sizes = rng.integers(8, 3 * WINDOW_BYTES, size=(len(windows), 1))
    return np.where(np.arange(WINDOW_BYTES) < sizes, windows, np.uint8(ord(" ")))


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count ASCII letters and non-ASCII bytes, which may be part of a letter, in each window."""
    return (((windows | 32) - ord("a") < 26) | (windows > 127)).sum(
        axis=1, keepdims=True
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
