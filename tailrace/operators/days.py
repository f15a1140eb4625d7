"""Date ranges affected by a batch, for Parquet predicate pushdown on stored state."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DAYS = 100_000
MAX_RANGES = 32


@dataclass(frozen=True)
class AffectedDays:
    """Inclusive ranges of epoch days that cover a batch. ``None`` means all days."""

    ranges: tuple[tuple[int, int], ...] | None

    @classmethod
    def of(
        cls, batch: DataFrame, date_col: Column | str, before: int = 0, after: int = 0
    ) -> AffectedDays:
        """Build padded ranges covering the batch's dates, split at the largest gaps."""
        rows = (
            batch.select(F.unix_date(date_col))
            .dropna()
            .distinct()
            .limit(MAX_DAYS + 1)
            .collect()
        )
        if len(rows) > MAX_DAYS:
            return cls(None)
        days = sorted(day for (day,) in rows)
        gaps = [
            (left, right)
            for left, right in pairwise(days)
            if right - left > before + after + 1
        ]
        largest_gaps = sorted(
            nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        starts = days[:1] + [right for _, right in largest_gaps]
        ends = [left for left, _ in largest_gaps] + days[-1:]
        return cls(
            tuple((start - before, end + after) for start, end in zip(starts, ends))
        )

    def __contains__(self, day: int) -> bool:
        return self.ranges is None or any(
            start <= day <= end for start, end in self.ranges
        )

    def overlap(self, date_col: str) -> str:
        """Return a SQL predicate that checks whether ``date_col`` is within any of the ranges."""
        if self.ranges is None:
            return "true"
        conditions = (
            f"{date_col} BETWEEN date_from_unix_date({start}) AND date_from_unix_date({end})"
            for start, end in self.ranges
        )
        return " OR ".join(conditions) or "false"
