"""Settings for benchmark contamination search."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SearchSettings:
    """Latent index parameters and contamination thresholds.

    The index has ``rank`` dimensions and is fitted on all benchmark and corpus passages. The
    benchmark is searched in blocks of about ``block_bytes`` of text.

    A passage pair is a candidate if its cosine similarity is at least ``min_cosine``. It is flagged
    as contamination if a common subsequence covers at least ``min_share`` of the benchmark
    passage's TF-IDF weight, or ``min_share_with_answer`` when the item's answer appears verbatim
    nearby. If an item has no answer, its last ``closing_words`` words are used instead. Items with
    fewer than ``min_item_words`` words are too short to indicate contamination.
    """

    rank: int = 128
    oversampling: int = 16
    power_iterations: int = 2
    block_bytes: int = 1 << 20
    min_cosine: float = 0.35
    min_share: float = 0.65
    min_share_with_answer: float = 0.45
    closing_words: int = 4
    min_item_words: int = 5
