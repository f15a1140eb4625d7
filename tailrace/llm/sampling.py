"""Deterministic hash-based sampling, so that a retried task selects the same rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a value uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
