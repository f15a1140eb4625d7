"""Detect near-duplicate documents by the Jaccard similarity of their word shingles."""

from tailrace.llm.near_dedup.job import (
    Similarity,
    drop_near_duplicates,
    near_duplicates,
)

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicates"]
