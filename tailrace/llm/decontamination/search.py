"""Search passages for a block of benchmark items by cosine similarity, then verify candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tailrace.llm.decontamination.passages import (
    MARGIN,
    PADDING,
    PASSAGE_WORDS,
    Passages,
    Vocabulary,
    frequency_slots,
)
from tailrace.llm.decontamination.settings import SearchSettings
from tailrace.llm.words import hash_normalized_words

PASSAGES_PER_BATCH = 512
CANDIDATES_PER_BATCH = 1024


class ItemIndex:
    """Latent semantic index over the passages of ``item_id, text, answer`` rows."""

    def __init__(
        self,
        items: pa.RecordBatch,
        vocabulary: Vocabulary,
        basis: np.ndarray,
        settings: SearchSettings,
    ):
        self._vocabulary = vocabulary
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._weighted_basis = basis * vocabulary.weights[:, None]

        words = hash_normalized_words(items["text"])
        answers = hash_normalized_words(items["answer"])
        self._answers = [
            answer if answer.size else item_words[-settings.closing_words :]
            for item_words, answer in zip(words.rows(), answers.rows())
        ]
        passages = Passages.of(words)
        self._item = passages.owner
        self._words = passages.words()
        weights = vocabulary.idf[frequency_slots(self._words)]
        self._shares = weights / weights.sum(axis=1, keepdims=True)

        # Low-rank projection shrinks vectors. Rescale so an exact copy of a passage scores 1.
        latent = vocabulary.project(passages, self._weighted_basis)
        self._latent = (
            latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-12)
        ).T.copy()
        # A short item fills only part of a passage, which lowers the similarity of a true match.
        fill_ratio = (self._words != PADDING).sum(axis=1) / PASSAGE_WORDS
        self._min_cosines = (settings.min_cosine * np.sqrt(fill_ratio)).astype(
            np.float32
        )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best match per item: ``item_id, cosine, lcs_share, answer_found``."""
        best_matches = [{} for _ in range(len(texts))]
        for batch in Passages.of(hash_normalized_words(texts)).in_runs_of(
            PASSAGES_PER_BATCH
        ):
            cosines = (
                self._vocabulary.project(batch, self._weighted_basis) @ self._latent
            )
            candidates = np.flatnonzero(cosines >= self._min_cosines)
            for start in range(0, len(candidates), CANDIDATES_PER_BATCH):
                candidate_batch = candidates[start : start + CANDIDATES_PER_BATCH]
                passage, target = np.divmod(candidate_batch, cosines.shape[1])
                for pair, score, answer_found in self._check(
                    batch.words(passage, MARGIN), target
                ):
                    matches, item = (
                        best_matches[batch.owner[passage[pair]]],
                        self._item[target[pair]],
                    )
                    metrics = (
                        score,
                        answer_found,
                        float(cosines.flat[candidate_batch[pair]]),
                    )
                    matches[item] = max(matches.get(item, metrics), metrics)
        return [
            [
                (self._item_ids[item], cosine, score, answer_found)
                for item, (score, answer_found, cosine) in matches.items()
            ]
            for matches in best_matches
        ]

    def _check(
        self, contexts: np.ndarray, target: np.ndarray
    ) -> list[tuple[int, float, bool]]:
        scores = weighted_lcs_scores(
            self._words[target], self._shares[target], contexts
        )
        confirmed = []
        for pair in np.flatnonzero(scores >= self._settings.min_share_with_answer):
            answer = self._answers[self._item[target[pair]]]
            answer_found = answer.tobytes() in contexts[pair].tobytes()
            if answer_found or scores[pair] >= self._settings.min_share:
                confirmed.append((pair, round(float(scores[pair]), 4), answer_found))
        return confirmed


def weighted_lcs_scores(
    words: np.ndarray, weights: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Score the weighted longest common subsequence of each row of ``words`` and ``contexts``.

    Per-word weights keep chance matches of common words from inflating the score.
    """
    dp = np.zeros((len(contexts), contexts.shape[1] + 1), np.float32)
    for word, weight in zip(words.T, weights.T):
        match_scores = (dp[:, :-1] + weight[:, None]) * (contexts == word[:, None])
        dp[:, 1:] = np.maximum.accumulate(np.maximum(dp[:, 1:], match_scores), axis=1)
    return dp[:, -1]
