"""The distributed suffix sort, and the removal of what it finds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import TextBatch, text_or_empty, iter_text_chunks
from tailrace.llm.ragged import to_list_array, sizes_to_offsets
from tailrace.llm.repeats.buckets import SuffixBucket
from tailrace.llm.repeats.pieces import MIN_PREFIX_LENGTH, split_into_pieces
from tailrace.session import materialize

BUCKET_BYTES = 1 << 20

_DOC_FIELD = "doc struct<doc_id: bigint, text_hash: bigint>"
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``min_bytes`` that also starts anywhere else.

    Takes ``doc_id, text`` and returns, row for row, ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as half-open byte ranges, and the ``kept_bytes``. All occurrences go, those within
    one document too. Matches are exact and never cross documents; a span may cut a character.

    Suffixes travel in pieces (see ``pieces``), and only those whose leading bytes occur twice.
    Sampled splitters range-partition them, and buckets of bounded size sort them by multikey
    quicksort. Suffixes that agree with a bucket's boundary are sorted once more, reading backwards,
    and the few that then still touch a boundary are compared directly. So a passage that a third
    of all documents share is spread over buckets like any other.

    A null text is empty. Every row is an occurrence, even if its id is null or the whole row is
    repeated. Other columns are ignored, and an empty table gives an empty result.
    """
    if min_bytes < MIN_PREFIX_LENGTH:
        raise ValueError(f"min_bytes must be at least {MIN_PREFIX_LENGTH}")
    text = text_or_empty().cast("binary")
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    doc = F.struct(doc_id, F.xxhash64(text).alias("text_hash"))
    # Both joins with the texts are in one query, so that they share one shuffle of them.
    texts = docs.select(doc.alias("doc"), text.alias("bytes"))

    pieces = _with_contexts(_find_candidate_pieces(texts, min_bytes), texts, min_bytes)
    forwards = _sort_in_buckets(pieces, min_bytes, SuffixBucket.mirrored_open_pieces)
    backwards = _sort_in_buckets(
        _merge_duplicate_rows(forwards), min_bytes, SuffixBucket.open_windows
    )
    found = _compare_across_boundaries(backwards).groupBy("doc")
    found = found.agg(F.sort_array(F.collect_set("span")).alias("found"))

    cut = F.arrow_udf(_remove_spans, f"spans {_SPANS_TYPE}, kept_bytes binary")
    has_spans = F.col("found").isNotNull()
    result = cut(F.when(has_spans, F.col("bytes")).otherwise(F.lit(b"")), "found")
    return texts.join(found, "doc", "left").select(
        "doc.doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        result["spans"].alias("spans"),
        F.when(has_spans, result["kept_bytes"])
        .otherwise(F.col("bytes"))
        .alias("kept_bytes"),
    )


def _find_candidate_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Locate the pieces that may hold a repeat. No text is shuffled for that."""

    def locate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["bytes"]):
                pieces = split_into_pieces(TextBatch.of(batch["bytes"][rows]), length)
                yield pa.record_batch(
                    {"doc": batch["doc"][rows].take(pieces.pop("row")), **pieces}
                )

    schema = f"{_DOC_FIELD}, lead bigint, start bigint, size bigint, anchor bigint, copies bigint"
    pieces = materialize(texts.mapInArrow(locate_pieces, schema))
    shared = (
        pieces.groupBy("lead").agg(F.sum("copies").alias("copies")).filter("copies > 1")
    )
    # With both sides stored, adaptive execution can split the partition of a hot lead.
    return pieces.join(materialize(shared.select("lead")), "lead", "left_semi")


def _with_contexts(pieces: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    wanted = pieces.groupBy("doc").agg(
        F.collect_set(F.struct("start", "size", "anchor", "copies")).alias("pieces")
    )
    return (
        texts.join(wanted, "doc")
        .select("doc", "bytes", F.inline("pieces"))
        .selectExpr(
            "doc",
            "start",
            f"start + size + (copies - 1) * (size - {length - 1}) AS stop",
            "anchor",
            "copies",
            "substring(bytes, int(start) + 1, int(size)) AS context",
        )
    )


def _sort_in_buckets(
    rows: DataFrame, length: int, pass_on: Callable[[SuffixBucket], pa.RecordBatch]
) -> DataFrame:
    """Turn pieces into spans, and into what ``pass_on`` leaves open. Spans pass unchanged."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["context"].is_null())
            pieces = batch.filter(batch["context"].is_valid())
            for members in iter_text_chunks(pieces["context"], BUCKET_BYTES):
                bucket = SuffixBucket(pieces[members], length)
                yield from bucket.repeated_spans()
                yield pass_on(bucket)

    suffix = F.expr("substring(context, int(anchor) + 1)")
    partitioned = rows.repartitionByRange(suffix, "doc", "start")
    ordered = partitioned.sortWithinPartitions(suffix, "context")
    return ordered.mapInArrow(sort_buckets, rows.schema.toNullable())


def _merge_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Merge equal rows. Sampling the next splitters reads this shuffle, and need not sort."""
    groups = rows.groupBy(*rows.drop("copies").columns)
    return groups.agg(F.sum("copies").alias("copies")).select(*rows.columns)


def _compare_across_boundaries(rows: DataFrame) -> DataFrame:
    """Return ``doc, span`` for all spans, and for the open windows that another bucket holds too.

    A window that its own bucket found repeated is only counted, so a hot one makes no long list.
    """
    span = "IF(start < 0, struct(-stop AS start, -start AS stop), struct(start, stop)) AS span"
    return (
        rows.groupBy("context", F.expr("IF(context IS NULL, doc, NULL)"))
        .agg(
            F.sum("copies").alias("copies"),
            F.expr(
                f"collect_list(IF(copies > 1, NULL, struct(doc, {span}))) AS places"
            ),
        )
        .filter("context IS NULL OR copies > 1")
        .select(F.inline("places"))
    )


def _remove_spans(column: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they touch, and cut them out."""
    texts = TextBatch.of(column)
    spans = found.flatten()
    row = found.value_parent_indices().to_numpy()
    # One unused place between texts keeps spans of different texts apart.
    base = texts.offsets[row] + row
    start = base + spans.field("start").to_numpy()
    reached = np.append(
        -1, np.maximum.accumulate(base + spans.field("stop").to_numpy())
    )
    first = np.flatnonzero(start > reached[:-1])
    start, stop = start[first], reached[np.append(first, len(start))[1:]]
    row, base = row[first], base[first]

    bounds = np.concatenate([[0], np.column_stack([start - row, stop - row]).ravel()])
    lengths = np.diff(bounds, append=len(texts.data))
    kept = texts.data[np.repeat(np.arange(len(bounds)) % 2 == 0, lengths)]
    span_offsets = np.searchsorted(row, np.arange(len(column) + 1))
    kept_offsets = texts.offsets - sizes_to_offsets(stop - start)[span_offsets]
    merged = pa.StructArray.from_arrays([start - base, stop - base], ["start", "stop"])
    columns = to_list_array(span_offsets, merged), TextBatch(
        kept, kept_offsets
    ).to_arrow().cast("binary")
    return pa.StructArray.from_arrays(columns, ["spans", "kept_bytes"])
