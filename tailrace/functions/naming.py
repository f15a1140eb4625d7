"""Rules that derive topic and table names from a source topic name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailrace.deployment import RAW_PREFIX

DEFAULT_NAMESPACE = "silver"


def _strip_prefix(name: Column, prefix: str | None) -> Column:
    if not (prefix and prefix.strip()):
        return name
    return F.when(
        name.startswith(prefix), F.substr(name, F.lit(len(prefix) + 1))
    ).otherwise(name)


def rerouted_topic(topic: Column, pattern: str, replacement: str) -> Column:
    """Rewrite topics that fully match the pattern. ``$1`` refers to the first capture group."""
    return F.regexp_replace(topic, rf"\A(?:{pattern})\z", replacement)


def silver_topic_name(
    topic: Column, prefix: str = "silver.", strip_prefix: str = "", style: str = "full"
) -> Column:
    """Return the silver topic name for a CDC topic.

    Style ``last-segment`` keeps the text after the last dot, or the whole name if there is no
    such text. Any other style keeps the name without ``strip_prefix``.
    """
    if style.lower() == "last-segment":
        base_name = F.when(topic.endswith("."), topic).otherwise(
            F.substring_index(topic, ".", -1)
        )
    else:
        base_name = _strip_prefix(topic, strip_prefix)
    return F.concat(F.lit(prefix), base_name)


def source_table_name(topic: Column, strip_prefix: str = "") -> Column:
    """Derive a CDC topic's source table by removing ``strip_prefix`` and one leading ``raw-``."""
    return _strip_prefix(_strip_prefix(topic, strip_prefix), RAW_PREFIX)


def target_table_name(
    source_table: Column, namespace: str | None = DEFAULT_NAMESPACE
) -> Column:
    """Return the typed table name for a source table. A blank namespace defaults to ``silver``."""
    namespace = namespace if namespace and namespace.strip() else DEFAULT_NAMESPACE
    return F.concat(F.lit(f"{namespace}."), F.lower(source_table))


def archive_table_name(topic: Column) -> Column:
    """Return a topic's archive table name: the text after its first dot, sanitized for SQL."""
    after_first_dot = F.substr(topic, F.instr(topic, ".") + 1)
    return F.lower(F.regexp_replace(after_first_dot, r"\.|[^A-Za-z0-9_.]+", "_"))
