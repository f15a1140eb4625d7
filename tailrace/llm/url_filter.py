"""Classify URLs using rules and propagated host trust and distrust scores, in pure Spark SQL."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.session import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the target host of an anchor tag with an absolute or scheme-relative URL.
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Split each host's links into shards of about this size so that hubs do not become hot keys.
LINKS_PER_SHARD = 100_000
CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and the thresholds for blocking a host.

    The defaults for ``damping`` and ``steps`` come from TrustRank (Gyöngyi, Garcia-Molina and
    Pedersen, 2004). A host is blocked if its distrust is at least ``min_distrust`` times the mean
    across hosts, and more than ``distrust_ratio`` times its own trust.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.5
    distrust_ratio: float = 2.0


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source, target`` hosts of the links in rows of ``url, html``."""
    targets = F.array_distinct(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINK_PATTERN))
    )
    links = pages.select(
        url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    return links.withColumn("target", _ascii_lower(F.col("target"))).distinct()


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert a small mapping such as ``{"example.com/de/": "block"}`` to ``rule, verdict`` rows."""
    rows = F.arrays_zip(_string_array(verdicts), _string_array(verdicts.values()))
    return spark.range(1).select(F.inline(rows)).toDF("rule", "verdict")


def select_seed_hosts(
    pages: DataFrame, trusted_domains: Sequence[str], blocked_words: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Select seed hosts from ``url``: trusted by domain, and blocked by words in the hostname."""
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    suffixes = _string_array(f".{domain}" for domain in trusted_domains)
    in_trusted_domain = F.exists(
        suffixes, lambda suffix: F.concat(F.lit("."), "host").endswith(suffix)
    )
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), _string_array(blocked_words)
    )
    return hosts.filter(in_trusted_domain & ~has_blocked_word), hosts.filter(
        has_blocked_word
    )


def compute_host_reputation(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host, trust, distrust, verdict`` for every host with a nonzero score.

    Trust is personalized PageRank over the ``source, target`` links, seeded with the ``trusted``
    hosts. Distrust is seeded with the ``blocked`` hosts and uses the reversed links: linking to a
    bad host is penalized, but being linked from one is not. Each score sums to 1, and a random
    walk that reaches a dangling node restarts at a seed.

    Seeds keep their assigned verdict, and a seed on both lists is blocked. Links and seeds are
    deduplicated. Self-links and null or empty hosts are ignored. Without seeds the result is
    empty.
    """
    links = links.select("source", "target").filter(
        "source NOT IN (target, '') AND target != ''"
    )
    bidirectional_expr = (
        "stack(2, true, source, target, false, target, source) AS (forward, host, next)"
    )
    edges, degrees = _shard_edges(links.distinct().selectExpr(bidirectional_expr))
    seeds = trusted.selectExpr("true AS forward", "host").union(
        blocked.selectExpr("false", "host")
    )
    seeds = materialize(seeds.filter("host != ''").distinct())
    scores = _personalized_pagerank(edges, degrees, seeds, settings)

    hosts = (
        scores.groupBy("host")
        .agg(
            F.sum(F.expr("IF(forward, mass, 0)")).alias("trust"),
            F.sum(F.expr("IF(forward, 0, mass)")).alias("distrust"),
            F.bool_and(F.expr("IF(restart > 0, forward, NULL)")).alias("trusted_seed"),
        )
        .filter("trust + distrust > 0")
    )
    totals = hosts.selectExpr("count(*)", "sum(trust)", "sum(distrust)")
    num_hosts, total_trust, total_distrust = (total or 1 for total in totals.first())
    trust = F.col("trust") / total_trust
    distrust = F.col("distrust") / total_distrust
    is_suspect = distrust > settings.distrust_ratio * trust
    is_suspect &= distrust * num_hosts >= settings.min_distrust
    verdict = F.when(F.coalesce("trusted_seed", ~is_suspect), ALLOW).otherwise(BLOCK)
    reputation = hosts.withColumns(
        {"trust": trust, "distrust": distrust, "verdict": verdict}
    )
    return reputation.drop("trusted_seed")


def classify_urls(
    pages: DataFrame, rules: DataFrame, reputation: DataFrame
) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to rows with a ``url``.

    Each row of ``rules`` has a ``rule`` (a host and path such as ``example.com/de/``) and a
    ``verdict``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest match wins; ties go to a blocking rule, then to the lexicographically last one. If
    no rule matches, the verdict comes from the host's ``reputation``. A host with no reputation
    is allowed by default and scores 0.

    A URL that is null or lacks ``://`` has an empty host and path. Rules with a null field are
    ignored, and duplicate rows get the same result. Other columns are preserved unless their name
    matches an output column. Empty input produces an empty result.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "trust", "distrust")
    host = url_host(pages["url"])
    path = url_path(pages["url"])
    hosts = pages.select(host.alias("host")).distinct()
    # Materialize this side of the join so that AQE can split the skewed partition of a hot host.
    host_lookup = materialize(
        _rules_by_host(hosts, rules).join(reputation, "host", "full")
    )

    matching_rules = F.filter(
        host_lookup["rules"], lambda rule: path.startswith(rule["path"])
    )
    best_rule = F.array_max(matching_rules)
    return pages.join(host_lookup, host == host_lookup["host"], "left").select(
        pages["*"],
        host.alias("host"),
        path.alias("path"),
        best_rule["rule"].alias("rule"),
        F.coalesce(best_rule["verdict"], host_lookup["verdict"], F.lit(ALLOW)).alias(
            "verdict"
        ),
        *(
            F.coalesce(host_lookup[name], F.lit(0.0)).alias(name)
            for name in ("trust", "distrust")
        ),
    )


def _url_part(url: Column, group: int) -> Column:
    text = F.coalesce(url.cast("string"), F.lit(""))
    return F.regexp_extract(text, "://([^/?#]*)([^?#]*)", group)


def _string_array(values: Iterable[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains."""
    domain = F.substring_index("rule", "/", 1)
    path = F.substr("rule", F.length(domain) + 1).alias("path")
    ranked_rule = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict", path
    )
    rules = rules.select("rule", "verdict").dropna()
    rules = rules.select(
        _ascii_lower(domain).alias("domain"), ranked_rule.alias("ranked")
    )
    # A domain with more labels than any rule cannot match, so cap the suffixes generated per host.
    max_labels = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    suffixes = F.expr(
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    domains = hosts.select(
        "host", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    return (
        domains.join(rules, "domain")
        .groupBy("host")
        .agg(F.collect_set("ranked").alias("rules"))
    )


def _shard_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges with a weight (``share``) and ``shard``, and per-host link and shard counts."""
    edges = materialize(edges)
    num_shards = F.ceil(F.count("*") / LINKS_PER_SHARD).alias("shards")
    degrees = materialize(
        edges.groupBy("forward", "host").agg(F.count("*").alias("links"), num_shards)
    )
    edges = edges.join(degrees, ["forward", "host"]).selectExpr(
        "forward",
        "host",
        "next",
        "1 / links AS share",
        "1 + pmod(xxhash64(next), shards) AS shard",
    )
    return materialize(edges), degrees


def _personalized_pagerank(
    edges: DataFrame,
    degrees: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings,
) -> DataFrame:
    """Iterate ``mass = restart + damping * inflow`` for both link directions at once.

    Mass at dangling nodes is dropped. Normalizing the result to sum to 1 is equivalent to
    redistributing that mass to the seeds.
    """
    nodes = seeds.selectExpr(
        "forward", "host", "1D AS mass", "1D AS restart", "0L AS shards"
    )
    nodes = nodes.union(degrees.selectExpr("forward", "host", "0D", "0D", "shards"))

    def sum_by_node(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("mass", "restart", "shards"))
        return df.groupBy("forward", "host").agg(*sums)

    scores = nodes = materialize(sum_by_node(nodes))
    for step in range(1, settings.steps + 1):
        sources = scores.filter("mass > 0 AND shards > 0").selectExpr(
            "forward", "host", "mass", "explode(sequence(1L, shards)) AS shard"
        )
        inflow = sources.join(edges, ["forward", "host", "shard"]).selectExpr(
            "forward", "next", f"{settings.damping}D * mass * share", "0D", "0L"
        )
        scores = sum_by_node(nodes.union(inflow))
        if step % CHECKPOINT_INTERVAL == 0 or step == settings.steps:
            scores = materialize(scores)
    return scores
