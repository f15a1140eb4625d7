"""Find documents that quote or paraphrase benchmark items."""

from tailrace.llm.decontamination.job import drop_contaminated, find_contamination
from tailrace.llm.decontamination.settings import SearchSettings

__all__ = ["SearchSettings", "drop_contaminated", "find_contamination"]
