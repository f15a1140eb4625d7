"""Tests for exact message passing and model-based article extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrace.llm.extraction import fit_content_model
from tailrace.llm.extraction.dom import DomForest
from tailrace.llm.extraction.features import observe
from tailrace.llm.extraction.tree_model import NUM_STATES, sum_product
from tests.llm.support import collect_by_id, make_text


def page(seed, article):
    """Build a page whose reader comments differ from article paragraphs only by DOM ancestors."""
    comments = "".join(
        f"<div><p>{make_text((seed, n), 5 + 9 * n)}</p></div>" for n in range(seed % 4)
    )
    return (
        f"<html><head><title>{make_text(seed, 3)}</title></head><body><nav><a href=/>Home</a></nav>"
        f"<div class=story>{article}<div class=talk>{comments}</div></div>"
        f"<footer>{make_text(-seed, 8)}</footer>"
    )


def make_labelled_pages(spark, seeds):
    articles = {
        n: [make_text((n, i, "a"), 1 + 7 * i) for i in range(1 + n % 5)] for n in seeds
    }
    rows = [
        (page(n, "<p>" + "<p>".join(paragraphs)), "\n\n".join(paragraphs))
        for n, paragraphs in articles.items()
    ]
    return spark.createDataFrame(rows, "html string, main_text string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(
        make_labelled_pages(spark, range(60)).union(spark.sql("VALUES (NULL, NULL)"))
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a\n\t b<br>c<p><b>d</b>e<hr>f", ["a b c", "de", "f"]),
        (
            "&amp;lt; &copy; &#233;&#xe9;&nbsp;&nope; &am<i></i>p;",
            ["&lt; © éé &nope; &amp;"],
        ),
        ('<script>a = "</p>"</SCRIPT >b<style>p {}</style><!-- <p>c -->d', ["bd"]),
        ('<div title="a > b">1 < 2 <3</div></span></div>e', ["1 < 2 <3", "e"]),
        ("a<svg/>b<script>never closed<p>c", ["ab"]),
        ('a<div class="never closed', ["a"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("<a " * 50_000, []),
        ("<svg " * 50_000, []),
    ],
    ids=range(9),
)
def test_extracts_text_blocks_from_malformed_html(html, blocks):
    assert [text for text in DomForest([html]).text if text] == blocks


def test_marginals_match_brute_force():
    observations = observe(DomForest(["<div>a<p>b</div>c", "d"]))
    rng = np.random.default_rng(0)
    nodes = np.arange(len(observations.parent))
    node_scores = rng.normal(size=(len(nodes), 3))
    edge_scores = rng.normal(size=(2, 3, 3))
    children = nodes[observations.parent != nodes]
    totals = np.zeros_like(node_scores)
    for states in map(np.array, product(range(NUM_STATES), repeat=len(nodes))):
        pair_scores = edge_scores[
            observations.is_text[children] * 1,
            states[observations.parent[children]],
            states[children],
        ]
        totals[nodes, states] += np.exp(
            node_scores[nodes, states].sum() + pair_scores.sum()
        )
    marginals, joint, log_partition = sum_product(
        observations, node_scores, edge_scores
    )
    np.testing.assert_allclose(marginals, totals / totals[0].sum())
    np.testing.assert_allclose(joint.sum(axis=1)[children], marginals[children])
    assert log_partition == pytest.approx(np.log(totals[0].sum()))


def test_extracts_main_text_from_held_out_pages(spark, model):
    result = model.extract(make_labelled_pages(spark, range(100, 160))).collect()
    assert [row.text for row in result] == [row.main_text for row in result]
    assert min(row.confidence for row in result) > 0.8


def test_edge_cases(spark, model):
    paragraphs = [make_text(n, 20) for n in range(8_000)]
    rows = [(1, None), (2, ""), (3, page(3, "<p>" + "<p>".join(paragraphs)))]
    rows += [
        (4, "<div>" * 5_000),
        (None, page(5, "<p>twice")),
        (None, page(5, "<p>twice")),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").withColumn(
        "text", F.lit(1)
    )
    result = collect_by_id(model.extract(pages), "page_id")
    assert [tuple(result[n])[2:] for n in (1, 2, 4)] == [("", 0, 0)] * 3
    assert result[3].text == "\n\n".join(paragraphs) and result[None].text == "twice"
    assert (
        model.extract(pages).count() == len(rows)
        and model.extract(pages.limit(0)).count() == 0
    )
    untrained = fit_content_model(make_labelled_pages(spark, []))
    assert {row.text for row in untrained.extract(pages).collect()} == {""}
