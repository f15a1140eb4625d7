"""Synthetic text generators and helpers for the corpus operator tests."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tailrace.llm.tables import SCHEMAS

SYLLABLES = "ka lo mi ne su ta ri vo pe du sha gre blo tin mar".split()


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words, with little overlap between different seeds."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def make_documents(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_python(plan: str) -> bool:
    return any(name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD"))


def run_corpus_sql(corpus_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()
