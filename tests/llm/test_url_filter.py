"""Tests for URL rules, and for trust propagation against a linear solve. Hosts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrace.llm import url_filter
from tailrace.llm.tables import read_corpus
from tailrace.llm.url_filter import (
    PropagationSettings,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    create_rule_table,
    select_seed_hosts,
)
from tests.llm.support import collect_by_id, get_final_plan, uses_python
from tests.support.compare import assert_same_rows


def get_reputation_by_host(spark, links, trusted, blocked, settings):
    links = spark.createDataFrame(links, "source string, target string")
    seeds = (
        spark.createDataFrame(zip(hosts), "host string") for hosts in (trusted, blocked)
    )
    return collect_by_id(compute_host_reputation(links, *seeds, settings), "host")


def solve_page_rank(links, seeds, num_hosts, damping):
    restart, transitions = np.isin(range(num_hosts), seeds) / len(seeds), np.zeros(
        (num_hosts, num_hosts)
    )
    for source, target in links:
        transitions[source, target] = source != target
    transitions = np.array(
        [row / row.sum() if row.any() else restart for row in transitions]
    )
    return np.linalg.solve(
        np.eye(num_hosts) - damping * transitions.T, (1 - damping) * restart
    )


def test_scores_match_personalised_page_rank_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LINKS_PER_SHARD", 4)
    rng = random.Random(0)
    links = [(rng.randrange(25), rng.randrange(30)) for _ in range(60)]
    links += [(0, target) for target in range(20)]
    host_links = [tuple(map(str, link)) for link in links] + [
        (None, "1"),
        ("1", ""),
        ("1", None),
    ]
    settings = PropagationSettings(damping=0.5, steps=14)
    result = get_reputation_by_host(
        spark, host_links, ["0", "1", "1", None], ["2", "29"], settings
    )
    trust = solve_page_rank(links, [0, 1], 30, 0.5)
    distrust = solve_page_rank([link[::-1] for link in links], [2, 29], 30, 0.5)
    for host in range(30):
        scores = tuple(result.get(str(host), (host, 0, 0)))[1:3]
        assert scores == pytest.approx((trust[host], distrust[host]), abs=1e-4)


def test_distrust_propagates_only_to_hosts_linking_to_blocked_hosts(spark):
    links = [
        ("farm", "spam"),
        ("spam", "victim"),
        ("school", "library"),
        ("library", "paper"),
    ]
    result = get_reputation_by_host(
        spark, links, ["school", "both"], ["spam", "both"], PropagationSettings(steps=3)
    )
    blocked = {host for host, row in result.items() if row.verdict == "block"}
    assert blocked == {"spam", "farm", "both"}
    assert result["paper"].trust > 0 and "victim" not in result


def test_extracts_links_and_seed_hosts_from_pages(spark):
    html = """<A class=x HREF="HTTPS://B.test/x"><a href='//c.test?q'><a href=/own><img src=//d>"""
    rows = [
        ("http://a.edu/", html),
        ("http://top-casino.edu", None),
        ("http://casinos.test", ""),
    ]
    pages = spark.createDataFrame([*rows, (None, None)], "url string, html string")
    assert_same_rows(
        extract_host_links(pages), [("a.edu", "b.test"), ("a.edu", "c.test")]
    )
    seeds = [hosts.collect() for hosts in select_seed_hosts(pages, ["edu"], ["casino"])]
    assert seeds == [[("a.edu",)], [("top-casino.edu",)]]


def test_applies_longest_matching_rule_and_falls_back_to_reputation(spark):
    rules = {
        "net/": "block",
        "a.net/en/": "allow",
        "b.org/": "allow",
        "org/fr": "block",
    }
    rules["com/"] = None
    long_path = "/" + "x" * 500_000
    expected = [
        (
            "HTTP://WWW.A.Net/en/1?u=ftp://b#c",
            "www.a.net",
            "/en/1",
            "a.net/en/",
            "allow",
        ),
        ("http://a.net/EN/", "a.net", "/EN/", "net/", "block"),
        ("http://aa.net/en/", "aa.net", "/en/", "net/", "block"),
        ("http://a.net?/en/", "a.net", "", None, "block"),
        ("http://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://b.org/fr/", "b.org", "/fr/", "org/fr", "block"),
        (f"://x.com{long_path}", "x.com", long_path, None, "allow"),
        ("a.net/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    pages = pages.withColumns({name: F.lit(0) for name in ("host", "verdict", "rules")})
    reputation = spark.sql(
        "VALUES ('a.net', 0D, 1D, 'block') AS t(host, trust, distrust, verdict)"
    )
    classified = classify_urls(pages, create_rule_table(spark, rules), reputation)
    assert_same_rows(
        classified.filter("rules = 0").drop("rules", "trust", "distrust"), expected
    )
    assert (
        classify_urls(pages.limit(0), create_rule_table(spark, {}), reputation).count()
        == 0
    )


def test_without_seeds_only_rules_block_and_plan_has_no_python_udfs(
    spark, corpus_dir, stored
):
    pages = read_corpus(spark, corpus_dir, "pages")
    reputation = compute_host_reputation(
        extract_host_links(pages),
        *select_seed_hosts(pages, [], []),
        PropagationSettings(steps=1),
    )
    classified = classify_urls(
        pages, create_rule_table(spark, {"net/": "block"}), reputation
    )
    blocked = classified.filter("verdict = 'block'")
    expected = {page["url"] for page in stored("pages") if ".net/" in page["url"]}
    assert collect_by_id(blocked, "url").keys() == expected
    assert not uses_python(get_final_plan(blocked))
