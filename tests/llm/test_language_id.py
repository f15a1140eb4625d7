"""Tests for the byte-level CNN: gradients, window coverage and held-out language ID accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailrace.llm.batches import TextBatch
from tailrace.llm.language_id import (
    ByteCNN,
    NetworkSettings,
    split_into_windows,
    fit_language_model,
)
from tailrace.llm.queries import predicted_languages
from tests.llm.support import collect_by_id, make_documents, make_text


def make_greek_text(seed, count):
    """Return a string of random words in the Greek alphabet."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("αβγδεζηθικλμ", k=5)) for _ in range(count))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(3, NetworkSettings(embedding_size=3, filters_per_width=2), rng)
    network.output += rng.normal(size=network.output.shape)
    windows = rng.integers(0, 256, (6, 20), np.uint8)
    labels = np.arange(6) % 3

    def perturbed_loss(param, step):
        param += step
        loss = -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
        param -= step
        return loss

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_delta = (perturbed_loss(param, step) - perturbed_loss(param, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=0.03)


@pytest.mark.parametrize("size", [5, 127, 128, 129, 252, 253, 1_000])
def test_windows_cover_every_byte_5gram_without_crossing_documents(size):
    text = random.Random(size).randbytes(size).replace(b"\0", b"x")
    windows, doc_indices = split_into_windows(
        TextBatch.of(pa.array([b"", text, b"\0" * 9]))
    )
    ngrams = [text[i : i + 5].lower() for i in range(size - 4)]
    doc_windows = [window.tobytes() for window in windows[doc_indices == 1]]
    assert all(any(ngram in window for window in doc_windows) for ngram in ngrams)
    assert 0 not in doc_indices and b"\0" not in b"".join(doc_windows)


def test_edge_cases(spark):
    text_factories = {"la": make_text, "el": make_greek_text}
    examples = [
        (factory(n, 60), lang)
        for n in range(20)
        for lang, factory in text_factories.items()
    ]
    examples += [(None, "no text"), ("12 34", "no letter"), ("no language", None)]
    labelled = spark.createDataFrame(examples, "text string, lang string")
    model = fit_language_model(labelled, NetworkSettings(steps=60))
    assert model.languages == ("el", "la")

    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (4, make_greek_text(4, 3)),
        (4, make_greek_text(4, 3)),
    ]
    rows += [
        (5, f"{make_text(5, 10_000)} {make_greek_text(5, 30_000)}"),
        (None, make_text(6, 20)),
    ]
    docs = make_documents(spark, rows).withColumns(
        {"score": F.lit("own"), "lang": F.lit("el")}
    )
    result = collect_by_id(model.predict(docs))
    assert [(result[n].lang_pred, result[n].score) for n in (1, 2, 3)] == [
        ("und", 0)
    ] * 3
    assert [result[n].lang_pred for n in (4, 5, None)] == ["el", "el", "la"]
    assert 0.7 < result[5].score < 0.9 < result[None].score <= 1
    assert (
        model.predict(docs).count() == len(rows)
        and model.predict(docs.limit(0)).count() == 0
    )
    untrained = fit_language_model(labelled.limit(0))
    assert {row.lang_pred for row in untrained.predict(docs).collect()} == {"und"}


def test_accuracy_on_held_out_stored_documents(spark, corpus_dir, stored):
    result = collect_by_id(predicted_languages(spark, corpus_dir))
    docs = stored("documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {n for n, row in result.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.96
    )
