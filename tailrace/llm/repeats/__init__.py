"""Remove repeated substrings from a corpus using suffix sorting."""

from tailrace.llm.repeats.job import remove_repeats

__all__ = ["remove_repeats"]
