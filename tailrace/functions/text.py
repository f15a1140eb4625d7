"""String and binary helpers."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether a Java regex matches the entire string, as required for topic patterns."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def literal_prefix(pattern: str) -> str:
    """Return a literal prefix of every full match of a pattern, or an empty string if unknown."""
    simplified = re.sub(r"\\[^Q]", "_", pattern)
    outside_groups = re.sub(r"\([^()]*\)", "", simplified)
    if "|" in outside_groups or (
        "|" in simplified and re.search(r"[\[\\]", simplified)
    ):
        return ""
    return re.match(r"(?:(?:[\w-]|\\[.-])(?![*?{]))*", pattern)[0].replace("\\", "")


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase a name, and collapse repeated spaces."""
    return F.lower(F.regexp_replace(F.trim(text), " {2,}", " "))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code."""
    return F.upper(F.trim(text))


def single_line_base64(content: Column | str) -> Column:
    """Return padded base64 without the line breaks that Spark inserts every 76 characters."""
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small configuration mapping. Return null if the key is missing."""
    if not mapping:
        return F.lit(None)
    literals = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*literals), key)


def apply_sql_lambda(sql_lambda: str, argument: Column) -> Column:
    """Apply a SQL lambda, such as ``x -> x + x``, evaluating the argument only once."""
    return F.call_function("transform", F.array(argument), F.expr(sql_lambda))[0]


def quote_identifier(name: str) -> str:
    """Quote a column, table or namespace name for SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
