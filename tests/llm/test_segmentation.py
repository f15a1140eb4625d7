"""Tests that A* n-best segmentations match brute-force enumeration and decode to the input."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tailrace.llm.batches import TextBatch
from tailrace.llm.queries import PIECE_MODEL, piece_segmentations, load_vocabulary
from tailrace.llm.segmentation import (
    PieceVocabulary,
    decode,
    encode_nbest,
    segmentation,
)
from tailrace.llm.segmentation.lattice import Lattice
from tests.llm.support import collect_by_id, make_documents, make_text

# Synthetic vocabulary with many tied scores. IDs 0 to 255 are byte fallback tokens scoring -15.
SCORES = {
    "▁": -3,
    "a": -2,
    "b": -2,
    "aa": -4,
    "ab": -3.5,
    "▁a": -4.5,
    "▁▁": -5,
    "bab": -5,
    "éa": -4,
}


def make_vocabulary(scores):
    return PieceVocabulary(dict(enumerate(scores.items(), start=256)), range(256))


def enumerate_segmentations(text, scores):
    if not text:
        return [(0, ())]
    candidates = [
        (piece.replace("▁", " "), (n,), scores[piece])
        for n, piece in enumerate(scores, 256)
    ]
    if text[0].replace(" ", "▁") not in scores:
        candidates.append(
            (text[0], tuple(text[0].encode()), -15 * len(text[0].encode()))
        )
    return [
        (score + suffix_score, ids + suffix_ids)
        for piece, ids, score in candidates
        if text.startswith(piece)
        for suffix_score, suffix_ids in enumerate_segmentations(
            text[len(piece) :], scores
        )
    ]


def test_a_star_enumerates_lattice_paths_in_score_order():
    texts = ["aabab aéab", "", "é"]
    lattice = Lattice(TextBatch.of(pa.array(texts)), make_vocabulary(SCORES))
    for i, (text, best_score) in enumerate(zip(texts, lattice.best_paths()[2])):
        paths = lattice.ranked_paths(i)
        actual = [
            (best_score - score_gap, tuple(piece for _, piece in steps))
            for score_gap, steps in paths
        ]
        assert sorted(actual) == sorted(enumerate_segmentations(text, SCORES))
        assert actual == sorted(actual, key=lambda path: -path[0])


@pytest.mark.parametrize(
    "scores", [SCORES, SCORES | {"b▁a": -1}], ids=["by words", "across words"]
)
def test_nbest_segmentations_match_brute_force(spark, scores):
    rng, nbest = random.Random(0), 5
    texts = [
        "".join(rng.choices("aaabb   é", k=rng.randint(1, 22))) for _ in range(300)
    ]
    encoded = encode_nbest(
        make_documents(spark, enumerate(texts)), make_vocabulary(scores), nbest
    )
    nbest_ids = F.array_compact(F.array(*map(segmentation, range(1, nbest + 1)))).alias(
        "spelled"
    )
    for row in encoded.select("*", nbest_ids).collect():
        all_paths = sorted(
            enumerate_segmentations(" " + row.text, scores), reverse=True
        )
        actual_scores = [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        assert actual_scores == [score for score, _ in all_paths[:nbest]]
        assert len(
            set(zip(actual_scores, map(tuple, row.spelled))) & set(all_paths)
        ) == len(actual_scores)


def test_edge_cases_round_trip(spark):
    texts = ["", " ", "  two  spaces ", "a\n\tb\0", "▁ literal", "<s></s><0x41>"]
    texts += ["日本語 😀 \U0010ffff", make_text(1, 700_000), "a" * 20_000, None]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = make_documents(spark, rows).withColumn("ids", F.lit("own"))
    vocabulary = load_vocabulary()
    encoded = encode_nbest(docs, vocabulary, 3).fillna({"text": ""})
    token_ids = F.coalesce(segmentation(3), segmentation(1))
    checks = encoded.select(
        "round_trip", decode(token_ids, vocabulary) == F.col("text")
    )
    assert checks.collect() == [(True, True)] * len(rows)
    assert encode_nbest(docs.limit(0), vocabulary).count() == 0
    assert encode_nbest(docs.filter("text IS NULL"), vocabulary, 1).first()[2:] == (
        [],
        0,
        [],
        True,
    )


def test_decode_skips_invalid_token_ids(spark):
    ids = spark.createDataFrame(
        [(None,), ([257, None, -1, 9_999, 0xFF],)], "ids array<int>"
    )
    assert ids.select(decode("ids", make_vocabulary(SCORES))).collect() == [
        ("",),
        ("a\ufffd",),
    ]


def test_stored_documents_decode_with_sentencepiece(spark, corpus_dir, stored):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    result = collect_by_id(piece_segmentations(spark, corpus_dir))
    scores = load_vocabulary().scores
    for doc in stored("documents"):
        row = result[doc["doc_id"]]
        assert row.round_trip and tokenizer.decode(row.ids) == doc["text"]
        assert (
            scores[row.ids].sum()
            == row.score
            >= scores[tokenizer.encode(doc["text"])].sum()
        )
