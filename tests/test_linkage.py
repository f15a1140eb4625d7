"""Tests for graph and record linkage jobs against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tailrace.operators.components import connected_components
from tailrace.operators.page_rank import page_rank
from tailrace.operators.similar_names import (
    LONG_NAME_THRESHOLD,
    _pairs_in_blocks,
    similar_names,
)
from tailrace.plans import linkage
from tailrace.session import materialize
from tests.support.compare import assert_same_rows


def normalize_text(text):
    return re.sub(" +", " ", (text or "").strip(" ")).lower()


def find_connected_components(edges):
    components = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def compute_page_rank(edges, iterations):
    out_degree = Counter(s for s, _ in edges)
    in_degree = Counter(t for _, t in edges)
    nodes = out_degree.keys() | in_degree.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        incoming = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes - out_degree.keys()) / len(nodes)
        )
        for source, target in edges:
            incoming[target] += scores[source] / out_degree[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * incoming[node] for node in nodes}
    return [(node, scores[node], in_degree[node], out_degree[node]) for node in nodes]


def bounded_edit_distance(left, right, max_edits=2):
    """Return the edit distance if it is at most ``max_edits``, else a value above that limit."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not (left and right and max_edits):
        return max(len(left), len(right))
    suffix_pairs = (left[1:], right), (left, right[1:]), (left[1:], right[1:])
    return 1 + min(bounded_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def get_transfer_edges(tables):
    account_id_by_number = {}
    for change in sorted(
        tables.rows("account_changes"), key=lambda row: -row["account_id"]
    ):
        if change["after"] and change["after"]["account_no"] is not None:
            account_id_by_number[change["after"]["account_no"]] = change["account_id"]
    posted_transfers = [
        t
        for t in tables.rows("bank_txns")
        if (t["txn_type"], t["status"]) == ("TRANSFER", "POSTED")
    ]
    edges = [
        (t["account_id"], account_id_by_number[t["counterparty"]])
        for t in posted_transfers
        if t["counterparty"] in account_id_by_number
    ]
    return [(source, target) for source, target in edges if source != target]


def get_latest_customers(tables):
    extracts = tables.rows("customer_extracts")
    latest_date = max(row["extract_date"] for row in extracts)
    return [row for row in extracts if row["extract_date"] == latest_date]


def test_transfer_connected_components_match_reference(spark, tables):
    assert_same_rows(
        linkage.transfer_components(spark, tables.folder),
        find_connected_components(get_transfer_edges(tables)),
    )


def test_transfer_page_rank_matches_reference(spark, tables):
    assert_same_rows(
        linkage.transfer_rank(spark, tables.folder),
        compute_page_rank(get_transfer_edges(tables), 20),
    )


def test_identity_clusters_link_transitively_by_tin_or_name_and_city(spark, tables):
    def matches_on(left, right, *columns):
        return all(
            normalize_text(left[name]) == normalize_text(right[name]) != ""
            for name in columns
        )

    customers = get_latest_customers(tables)
    edges = [(row["customer_id"],) * 2 for row in customers]
    for left, right in combinations(customers, 2):
        if matches_on(left, right, "tin") or matches_on(
            left, right, "full_name", "city"
        ):
            edges.append((left["customer_id"], right["customer_id"]))
    assert_same_rows(
        linkage.customer_identity_clusters(spark, tables.folder),
        find_connected_components(edges),
    )


def test_matching_finds_every_pair_within_two_edits(spark, tables):
    companies = {
        normalize_text(row["company_name"]) for row in tables.rows("trade_permits")
    } - {""}
    expected = [
        (company, row["customer_id"], name, distance)
        for row in get_latest_customers(tables)
        if row["customer_type"] == "CORPORATE"
        and (name := normalize_text(row["full_name"]))
        for company in companies
        if (distance := bounded_edit_distance(company, name)) <= 2
    ]
    assert {row[3] for row in expected} == {0, 1, 2}
    assert_same_rows(linkage.company_customer_matching(spark, tables.folder), expected)


def test_matching_does_not_broadcast_unbounded_inputs(spark, monkeypatch, tmp_path):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(
        "tailrace.operators.similar_names.materialize", capture_plan_and_materialize
    )
    # The company name is fictional.
    name = "kalo minesu textiles plc"
    misspelled_name = "kalo minesu textile plc"
    spark.sql(f"SELECT '{misspelled_name}' AS company_name").write.parquet(
        str(tmp_path / "trade_permits.parquet")
    )
    spark.sql(f"""
        SELECT 7L AS customer_id, DATE '2025-01-01' AS extract_date, '{name}' AS full_name,
            'CORPORATE' AS customer_type
    """).write.parquet(str(tmp_path / "customer_extracts.parquet"))
    matches_df = capture_plan_and_materialize(
        linkage.company_customer_matching(spark, str(tmp_path))
    )
    assert_same_rows(matches_df, [(misspelled_name, 7, name, 1)])
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("small_block", [1_000, 2])
def test_similar_names_finds_all_pairs_across_name_lengths(
    spark, monkeypatch, small_block
):
    monkeypatch.setattr(
        "tailrace.operators.similar_names.PAIRS_PER_SMALL_BLOCK", small_block
    )
    rng = random.Random(3)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", "a", "📦"])
                + name[index + rng.randrange(2) :]
            )
        return name or "a"

    lengths = [
        1,
        2,
        3,
        20,
        *range(LONG_NAME_THRESHOLD - 3, LONG_NAME_THRESHOLD + 5),
        200,
    ]
    names = ["".join(rng.choices("abc é", k=length)) for length in lengths]
    left, right = (
        {add_typos(name) for name in names for _ in range(12)} for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := bounded_edit_distance(a, b)) <= 2
    ]
    input_dfs = (
        spark.createDataFrame(sorted(side), "string") for side in (left, right)
    )
    assert_same_rows(similar_names(*input_dfs), expected)


@pytest.mark.parametrize("length", [12, 48])
def test_repetitive_names_generate_few_candidate_pairs(spark, monkeypatch, length):
    candidate_counts = []

    def spy_pairs_in_blocks(names_df):
        candidate_counts.append(_pairs_in_blocks(names_df).count())
        return _pairs_in_blocks(names_df)

    monkeypatch.setattr(
        "tailrace.operators.similar_names._pairs_in_blocks", spy_pairs_in_blocks
    )
    names = "a" * length, "a" * (length - 1) + "b"
    assert_same_rows(
        similar_names(*(spark.sql(f"SELECT '{n}'") for n in names)), [(*names, 1)]
    )
    assert sum(candidate_counts) < 20


@pytest.mark.usefixtures("uncoalesced")
def test_connected_components_converge_across_partitions(spark):
    nodes = random.Random(1).sample(range(-500, 5000), 900)
    chain = nodes[:400]
    leaves = nodes[400:800]
    isolated = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in leaves),
        *zip(isolated, isolated),
    ]
    edges_df = spark.createDataFrame(edges * 2, "source bigint, target bigint")
    assert_same_rows(connected_components(edges_df), find_connected_components(edges))


def test_page_rank_is_unchanged_by_salting_high_degree_nodes(spark, monkeypatch):
    monkeypatch.setattr("tailrace.operators.page_rank.EDGES_PER_LANE", 4)
    transfers = [(0, n % 30 + 1) for n in range(45)] + [
        (n, n // 2) for n in range(1, 12)
    ]
    edges = [(*pair, weight) for pair, weight in Counter(transfers).items()]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    assert_same_rows(page_rank(edges_df, iterations=7), compute_page_rank(transfers, 7))
