"""Count word frequencies, fit the latent semantic index, and search the corpus with it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import (
    ROW_BYTES,
    map_text_batches,
    sum_partition_arrays,
    iter_text_chunks,
    temp_column_name,
    valid_utf8_text,
)
from tailrace.llm.decontamination.latent import right_singular_vectors
from tailrace.llm.decontamination.passages import (
    FREQUENCY_BITS,
    Passages,
    Vocabulary,
    inverse_frequencies,
)
from tailrace.llm.decontamination.search import ItemIndex
from tailrace.llm.decontamination.settings import SearchSettings
from tailrace.llm.words import hash_normalized_words
from tailrace.session import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, cosine: double, lcs_share: double, answer_found: boolean>>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns to a DataFrame with a ``text`` column.

    ``benchmark_df`` has ``item_id, text`` and an optional ``answer``. Both inputs are split into
    overlapping 32-word passages, ignoring case and punctuation. Each corpus passage is projected
    onto the singular vectors of the TF-IDF matrix. Passages with high cosine similarity to an
    item's passage are verified as described in ``SearchSettings``. ``leaks`` lists the best match
    per item: ``item_id, cosine, lcs_share, answer_found``. The corpus is scanned without a shuffle.

    Null or empty documents are clean, and null or empty items are ignored. Duplicate rows get the
    same result, and items are deduplicated. Other columns are preserved unless they share a name
    with an output column. An empty benchmark marks every row clean, and an empty corpus gives an
    empty result.
    """
    leaks_col = temp_column_name()
    docs_df = _with_leaks(docs_df, benchmark_df, settings, leaks_col).drop(
        "leaks", "contaminated"
    )
    return docs_df.withColumnRenamed(leaks_col, "leaks").withColumn(
        "contaminated", F.size("leaks") > 0
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    leaks_col = temp_column_name()
    return (
        _with_leaks(docs_df, benchmark_df, settings, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: SearchSettings,
    leaks_col: str,
) -> DataFrame:
    texts_df = docs_df.select(valid_utf8_text())
    frequencies, num_passages = _passage_frequencies(texts_df)
    idf = inverse_frequencies(frequencies, num_passages)

    docs_df = docs_df.withColumn(leaks_col, F.array().cast(LEAKS_TYPE))
    for block_index, (block_df, items) in enumerate(
        _iter_item_blocks(benchmark_df, settings)
    ):
        word_hashes = hash_normalized_words(items["text"])
        vocabulary = Vocabulary(word_hashes.values, idf)
        # Give the corpus the same total weight as the benchmark, whose items the index must distinguish.
        corpus_weight = F.lit(
            len(Passages.of(word_hashes)) / max(num_passages, 1)
        ).alias("weight")
        training_df = texts_df.select("text", corpus_weight).union(
            block_df.select("text", F.lit(1.0))
        )
        basis = right_singular_vectors(training_df, vocabulary, settings)
        # Materialize between blocks so executors hold only one index in memory at a time.
        docs_df = materialize(docs_df) if block_index else docs_df
        block_leaks = _search_leaks(ItemIndex(items, vocabulary, basis, settings))
        docs_df = docs_df.withColumn(
            leaks_col, F.sort_array(F.concat(leaks_col, block_leaks))
        )
    return docs_df


def _search_leaks(index: ItemIndex) -> Column:
    def search(texts: pa.Array) -> tuple:
        return (index.search(texts),)

    return map_text_batches(search, f"leaks {LEAKS_TYPE}", valid_utf8_text())["leaks"]


def _passage_frequencies(texts_df: DataFrame) -> tuple[np.ndarray, float]:
    """Return the passage frequency of each hash bucket, and the total number of passages."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((1 << FREQUENCY_BITS) + 1, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                passages = Passages.of(hash_normalized_words(batch["text"][chunk]))
                counts[:-1] += passages.frequencies()
                counts[-1] += len(passages)
        return counts

    counts = sum_partition_arrays(texts_df, count_partition, (1 << FREQUENCY_BITS) + 1)
    return counts[:-1], float(counts[-1])


def _iter_item_blocks(
    benchmark_df: DataFrame, settings: SearchSettings
) -> Iterator[tuple[DataFrame, pa.RecordBatch]]:
    """Split the benchmark into blocks of about ``block_bytes``.

    Yield each block's DataFrame and a collected batch of its items that meet ``min_item_words``.
    """
    if "answer" not in benchmark_df.columns:
        benchmark_df = benchmark_df.withColumn("answer", F.lit(None))
    item_id = F.col("item_id").cast("bigint")
    items_df = benchmark_df.select(
        item_id, valid_utf8_text(), valid_utf8_text("answer")
    )
    items_df = materialize(items_df.distinct())
    total_bytes_df = items_df.selectExpr(
        f"sum(octet_length(text) + octet_length(answer) + {ROW_BYTES})"
    )
    num_blocks = math.ceil((total_bytes_df.first()[0] or 0) / settings.block_bytes)
    for block_index in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        block_table = block_df.toArrow().sort_by("item_id")
        for batch in block_table.combine_chunks().to_batches():
            if valid_items := batch.filter(
                hash_normalized_words(batch["text"]).sizes >= settings.min_item_words
            ):
                yield block_df, valid_items
