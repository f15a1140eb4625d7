"""Tests that latent retrieval finds quoted and paraphrased items. All items are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tailrace.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_contamination,
)
from tailrace.llm.decontamination.latent import right_singular_vectors
from tailrace.llm.decontamination.passages import (
    Passages,
    Vocabulary,
    inverse_frequencies,
)
from tailrace.llm.decontamination.search import ItemIndex, weighted_lcs_scores
from tailrace.llm.queries import benchmark_leaks
from tailrace.llm.words import hash_normalized_words
from tests.llm.support import collect_by_id, make_documents, make_text, words


def items(spark, rows):
    return spark.createDataFrame(
        list(rows), "item_id bigint, text string, answer string"
    )


def collect_leaks(result):
    return {
        (row.doc_id, leak.item_id) for row in result.collect() for leak in row.leaks
    }


def replace_words(item, should_keep):
    return " ".join(
        word if should_keep(i) else f"other{i}" for i, word in enumerate(item)
    )


def test_singular_vectors_match_dense_svd(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(words(n % 6, 12), k=40)) for n in range(150)]
    hashed = hash_normalized_words(pa.array(texts))
    passages = Passages.of(hashed)
    idf = inverse_frequencies(passages.frequencies(), len(passages))
    vocabulary = Vocabulary(hashed.values, idf)
    matrix = vocabulary.project(passages, np.diag(vocabulary.weights))
    np.testing.assert_allclose(np.linalg.norm(matrix, axis=1), 1, rtol=1e-5)

    df = spark.createDataFrame(
        [(text, 1.0) for text in texts], "text string, weight double"
    )
    basis = right_singular_vectors(df, vocabulary, SearchSettings(rank=6))
    expected = np.linalg.svd(matrix, compute_uv=False)[:6]
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ basis, axis=0), expected, rtol=1e-3
    )


def test_index_basis_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    index_calls = []

    def item_index_spy(block, vocabulary, basis, settings):
        index_calls.append((vocabulary, basis))
        return ItemIndex(block, vocabulary, basis, settings)

    def mean_gram_matrix(texts):
        passages = Passages.of(hash_normalized_words(pa.array(texts)))
        matrix = vocabulary.project(passages, np.diag(vocabulary.weights.astype(float)))
        return matrix.T @ matrix / len(passages)

    monkeypatch.setattr("tailrace.llm.decontamination.job.ItemIndex", item_index_spy)
    rng, item = random.Random(2), words("item", 20)
    topics = [rng.sample(item, 3) + words(n, 9) for n in range(30)]
    texts = [" ".join(rng.choices(topic, k=20_000)) for topic in topics]
    texts += [texts[0], " ".join(texts[1:6])]
    benchmark = items(spark, [(1, " ".join(item), None)])
    find_contamination(
        make_documents(spark, enumerate(texts)), benchmark, SearchSettings(rank=6)
    )

    ((vocabulary, basis),) = index_calls
    gram = mean_gram_matrix(texts) + mean_gram_matrix([" ".join(item)])
    eigenvalues = np.linalg.eigvalsh(gram)[::-1][:6]
    np.testing.assert_allclose(basis.T @ gram @ basis, np.diag(eigenvalues), atol=1e-5)


def test_weighted_lcs_matches_recursive_definition():
    def lcs_score(left, weights, right):
        if not left or not right:
            return 0
        match_score = (
            weights[0] + lcs_score(left[1:], weights[1:], right[1:])
            if left[0] == right[0]
            else 0
        )
        return max(
            match_score,
            lcs_score(left[1:], weights[1:], right),
            lcs_score(left, weights, right[1:]),
        )

    cases = [
        np.random.default_rng(n).integers(1, 5, (40, 5 + n // 2)) for n in range(3)
    ]
    expected = list(map(lcs_score, *(case.tolist() for case in cases)))
    assert weighted_lcs_scores(*cases).tolist() == expected


def test_detects_quotes_paraphrases_and_answers(spark):
    question = words("question", 30)
    accented_item = "Où est " + make_text("other", 14) + " été"
    partial_quote = replace_words(question, lambda i: i % 9 < 5)
    benchmark = [
        (1, " ".join(question), "forty two"),
        (2, accented_item, None),
        (2, accented_item, None),
    ]
    benchmark += [
        (3, None, None),
        (4, "too short", None),
        (5, make_text("tiny", 6), None),
    ]
    snippets = {
        1: " ".join(question),
        2: replace_words(question, lambda i: i % 5),
        3: f"{partial_quote}? Forty-two.",
        4: f"{partial_quote}? Seven.",
        5: " ".join(reversed(question)),
        6: "“" + accented_item.upper().replace(" ", " | ") + "”",
        7: "too short",
        8: make_text("tiny", 6),
    }
    rows = [
        (n, f"{make_text(n, 32)} {snippet} {make_text(-n, 50)}")
        for n, snippet in snippets.items()
    ]
    rows += [
        (9, f"{make_text(9, 100_000)} {accented_item}"),
        (10, None),
        (11, ""),
        (None, accented_item),
        rows[0],
    ]
    result = find_contamination(make_documents(spark, rows), items(spark, benchmark))
    assert collect_leaks(result) == {
        (1, 1),
        (2, 1),
        (3, 1),
        (6, 2),
        (8, 5),
        (9, 2),
        (None, 2),
    }
    assert result.count() == len(rows)
    rows_by_id = collect_by_id(result)
    assert [leak.lcs_share for leak in rows_by_id[6].leaks] == [1]
    assert rows_by_id[3].leaks[0].answer_found and not rows_by_id[4].contaminated


def test_recall_against_brute_force(spark):
    rng = random.Random(1)
    texts = [words(("item", n), 12 + n % 50) for n in range(300)]
    benchmark = items(
        spark, ((n, " ".join(text), None) for n, text in enumerate(texts))
    )
    leaks = [replace_words(text, lambda i: rng.random() < 0.8) for text in texts[:100]]
    rows = [
        (n, f"{make_text(n, n % 40)} {leak} {make_text(-n, 20)}")
        for n, leak in enumerate(leaks)
    ]
    docs = make_documents(spark, rows)
    settings = SearchSettings(block_bytes=60_000)
    expected = collect_leaks(
        find_contamination(docs, benchmark, replace(settings, min_cosine=-np.inf))
    )
    actual = collect_leaks(find_contamination(docs, benchmark, settings))
    assert actual <= expected <= {(n, n) for n in range(100)}
    assert len(actual) >= 0.97 * len(expected) > 90


def test_empty_tables_and_column_name_collisions(spark):
    benchmark = items(spark, [(1, make_text(1, 20), None)])
    docs = make_documents(spark, [(1, make_text(1, 20)), (2, None)]).withColumn(
        "leaks", F.lit("own")
    )
    assert drop_contaminated(docs, benchmark).collect() == [(2, None, "own")]
    assert collect_leaks(find_contamination(docs, benchmark.limit(0))) == set()
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_stored_documents_match_substring_search(spark, corpus_dir, stored):
    quotes = [
        (item["item_id"], item["text"].casefold()) for item in stored("benchmark")
    ]
    texts = [(doc["doc_id"], doc["text"].casefold()) for doc in stored("documents")]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, quote in quotes
        if quote in text
    }
    assert collect_leaks(benchmark_leaks(spark, corpus_dir)) == expected != set()
