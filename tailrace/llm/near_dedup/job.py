"""Near-duplicate detection with SuperMinHash: LSH banding, verification and clustering."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import CHUNK_BYTES, TextBatch, map_text_batches, text_or_empty
from tailrace.llm.near_dedup.sets import (
    band_keys,
    pairwise_intersection_sizes,
    shingle_sets,
    super_minhash,
)
from tailrace.llm.ragged import run_start_mask, to_list_array, chunk_slices
from tailrace.operators.components import component_labels, union_find
from tailrace.operators.groups import with_group_aggregates
from tailrace.session import broadcast_if_small, materialize


@dataclass(frozen=True)
class Similarity:
    """Settings for the match threshold, candidate generation and verification.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. With 32 bands of 5 slots, the probability that a pair shares no band
    is below 3e-6 at exactly 80% similarity and below 1e-12 at 90%. Each task verifies blocks of
    about ``block_shingles`` shingles or ``block_documents`` documents, whichever is reached first;
    these two limits affect the execution plan but not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    slots_per_band: int = 5
    block_shingles: int = 1 << 19
    block_documents: int = 512


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    Text is split on ASCII whitespace, with A-Z lower-cased. ``component_id`` is the minimum id in
    the connected component, and that document is ``kept``. Every match is verified against the
    full sets of 64-bit shingle hashes.

    Identical sets are deduplicated before banding. Buckets with the same minimum id are merged
    into a candidate group (a star). Stars are verified in size-bounded blocks, each emitting a
    spanning forest rather than all pairs. Blocks of a large star are then compared with each
    other only where an additional match is possible.

    Null or blank texts never match. Rows with a null id never match either, and are kept with a
    null component. Rows that share an id count as one document and are all returned. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"), text_or_empty().alias("text")
    )
    signatures = materialize(
        texts.select("node", _compute_signature(similarity).alias("s")).select(
            "node", "s.*"
        )
    )
    is_linkable = F.expr("size > 0 AND node IS NOT NULL")
    distinct_sets = (
        signatures.filter(is_linkable)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )
    distinct_sets = materialize(distinct_sets)
    groups = _cluster_star_members(
        _build_stars(distinct_sets, similarity), texts, similarity
    )
    digest_components = (
        distinct_sets.join(groups, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "coalesce(component, node) AS component")
    )
    return (
        signatures.withColumn("digest", F.when(is_linkable, F.col("digest")))
        .join(materialize(digest_components), "digest", "left")
        .selectExpr(
            "node AS doc_id",
            "size AS n_shingles",
            "nvl(component, node) AS component_id",
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as ``kept``, with all input columns."""
    duplicate_ids = materialize(
        near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signature(similarity: Similarity) -> Column:
    """Return a struct with the size, digest and LSH buckets of each text's shingle set."""

    def hash_batch(texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, similarity.shingle_words)
        digests = [hashlib.sha256(shingles).digest() for shingles in sets.rows()]
        signatures = super_minhash(sets, similarity.bands * similarity.slots_per_band)
        keys = band_keys(signatures, similarity.bands).ravel()
        return (
            sets.sizes,
            digests,
            to_list_array(np.arange(len(texts) + 1) * similarity.bands, keys),
        )

    return map_text_batches(
        hash_batch, "size bigint, digest binary, buckets array<bigint>", F.col("text")
    )


def _build_stars(distinct_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Merge buckets with the same minimum node, returning ``star, node, size, blocks, pivot``.

    This verifies a near-duplicate cluster a few times instead of once per band. A multi-block
    star has a pivot: the member in the most buckets, which is therefore similar to most others.
    """
    members = distinct_sets.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("star")
    )
    # Materialize the right side of both joins so adaptive query execution can split skewed keys.
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    stars = materialize(
        members.join(shared_buckets, "bucket").groupBy("star", "node", "size").count()
    )
    star_stats = stars.groupBy("star").agg(
        F.ceil(F.sum(_block_fraction(similarity))).alias("blocks"),
        F.max(F.struct("count", "node"))["node"].alias("pivot"),
    )
    return stars.join(
        materialize(star_stats.filter("blocks > 1")), "star", "left"
    ).fillna({"blocks": 1})


def _block_fraction(similarity: Similarity) -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return F.greatest(
        F.col("size") / similarity.block_shingles, F.lit(1 / similarity.block_documents)
    )


def _cluster_star_members(
    stars: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, component`` for star members with at least one verified match."""
    candidates = broadcast_if_small(stars.select("node"))
    texts = materialize(texts.join(candidates, "node", "left_semi").distinct())
    block_ids_sql = "IF(node = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    blocks = stars.selectExpr("star", f"explode({block_ids_sql}) AS block", "node")
    groups = materialize(component_labels(_verify(blocks, texts, similarity)))

    multi_block_stars = stars.filter("blocks > 1")
    if multi_block_stars.isEmpty():
        return groups
    members = materialize(_filter_unresolved_stars(multi_block_stars, groups))
    if members.isEmpty():
        return groups
    block_pairs = materialize(
        _build_block_pairs(
            _prune_unlinkable_members(members, texts, similarity), similarity
        )
    )
    if block_pairs.isEmpty():
        return groups
    edges = _verify(block_pairs, texts, similarity).union(groups)
    return materialize(component_labels(edges))


def _filter_unresolved_stars(stars: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep stars with members not yet connected to the pivot, flagging those members ``stray``."""
    members = stars.join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    minima = {
        "home": F.expr("IF(node = pivot, component, NULL)"),
        "least": F.col("component"),
        "inverted_greatest": F.bitwise_not("component"),
        "smallest": F.col("size"),
    }
    return (
        with_group_aggregates(members, ["star"], ["node"], minima=minima)
        .filter("least != ~inverted_greatest")
        .selectExpr(
            "star",
            "node",
            "size",
            "smallest",
            "component",
            "component != home AS stray",
        )
    )


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members that provably cannot match a document in another component.

    Only shingles shared with another component can count towards such a match. Documents that
    share just one passage, and heavily edited copies, have too few of those.
    """

    def extract_shingles(column: pa.Array) -> tuple:
        sets = shingle_sets(column, similarity.shingle_words)
        return (to_list_array(sets.offsets, sets.values.view(np.int64)),)

    shingles_col = map_text_batches(
        extract_shingles, "shingles array<bigint>", F.col("text")
    )["shingles"]
    member_texts = members.select("node", "component").distinct().join(texts, "node")
    shingles = materialize(
        member_texts.select("node", "component", shingles_col.alias("shingles"))
    )
    shingles = shingles.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    spans_components = F.expr("min(component) != max(component) AS crosses")
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(spans_components).filter("crosses")
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi").groupBy("node").count()
    )
    # A match needs an intersection of at least percent / (100 + percent) of the summed set sizes.
    percent = similarity.percent
    min_match_size = f"greatest(smallest, size * {percent} DIV 100)"
    can_match = f"count * {100 + percent} >= {percent} * (size + {min_match_size})"
    return materialize(members.join(shared_counts, "node").filter(can_match))


def _build_block_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each block of a star's ``stray`` members with each block of all its members.

    Returns ``star, block, node``, where ``block`` identifies the pair.
    """
    load = _block_fraction(similarity)
    loads = {"stray_load": F.when(F.col("stray"), load), "load": load}
    grid = with_group_aggregates(members, ["star"], ["node"], sums=loads).filter(
        "stray_load > 0"
    )
    grid = grid.withColumns({"rows": F.ceil("stray_load"), "columns": F.ceil("load")})
    column_ids_sql = "transform(sequence(0L, rows - 1), i -> i * columns + pmod(hash(node), columns))"
    row_ids_sql = "transform(sequence(0L, columns - 1), j -> pmod(hash(node), rows) * columns + j)"
    block_ids_sql = (
        f"IF(stray, array_union({column_ids_sql}, {row_ids_sql}), {column_ids_sql})"
    )
    return grid.selectExpr("star", f"explode({block_ids_sql}) AS block", "node")


def _verify(blocks: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare full shingle sets per block; return a spanning forest of ``source, target`` edges."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_block(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            roots = np.arange(len(batch))
            all_sizes = sets.sizes
            for start, stop in pairwise(bounds):
                sizes = all_sizes[start:stop]
                overlap = pairwise_intersection_sizes(
                    sets.values[sets.offsets[start] : sets.offsets[stop]], sizes
                )
                is_match = 100 * overlap >= similarity.percent * (
                    sizes[:, None] + sizes - overlap
                )
                roots[start:stop] = start + union_find(
                    *np.nonzero(np.triu(is_match, 1)), len(sizes)
                )
            nodes = batch["node"].to_numpy()
            has_parent = roots != np.arange(len(batch))
            yield pa.record_batch(
                {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
            )

    block_texts = blocks.join(texts, "node").repartition("star", "block")
    block_texts = block_texts.sortWithinPartitions("star", "block")
    return block_texts.mapInArrow(find_edges, "source bigint, target bigint")


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Regroup sorted rows into batches of complete blocks, yielding each with its block offsets."""
    pending = None
    for batch in batches:
        batch = pa.concat_batches([pending, batch]) if pending else batch
        is_block_start = run_start_mask(batch["star"].to_numpy()) | run_start_mask(
            batch["block"].to_numpy()
        )
        bounds = np.flatnonzero(is_block_start)
        for chunk in chunk_slices(
            np.diff(TextBatch.of(batch["text"]).offsets[bounds]), CHUNK_BYTES
        ):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            yield batch[chunk_bounds[0] : chunk_bounds[-1]], (
                chunk_bounds - chunk_bounds[0]
            ).tolist()
        pending = batch[bounds[-1] :]
    if pending:
        yield pending, [0, len(pending)]
