"""Strategies for routing records to destination tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailrace.deployment import QUARANTINE_NAMESPACE
from tailrace.functions.text import lookup, full_match

_SAFE_TABLE_NAME = r"[a-z_][a-z0-9_]*\.[a-z_][a-z0-9_]*"
_MAX_IDENTIFIER_LENGTH = 100
_RESERVED_NAMESPACES = (QUARANTINE_NAMESPACE, "global_temp")


class Routing(Protocol):
    def tables(self, route: Column, topic: Column) -> Column:
        """Return the array of destination tables for a record's routing field and topic."""


@dataclass(frozen=True)
class StaticRouting:
    """Route a record to every listed table whose pattern fully matches its non-null route."""

    patterns: Mapping[str, str]

    @classmethod
    def by_name(cls, tables: Iterable[str]) -> StaticRouting:
        """Accept exactly these table names as routes."""
        return cls({table: re.escape(table) for table in tables})

    def tables(self, route: Column, topic: Column) -> Column:
        matches = [
            F.when(full_match(route, regex), name)
            for name, regex in self.patterns.items()
        ]
        return F.array_compact(F.array(*matches))


@dataclass(frozen=True)
class DynamicRouting:
    """Use the lowercased route as the table name if it is a safe ``namespace.table``.

    Reserved namespaces are prefixed with 0, as in ``0quarantine``. Identifiers too long for the
    catalog are truncated, prefixed with 0 and suffixed with their hash. Valid route identifiers
    cannot start with a digit, so they never collide with these names.
    """

    def tables(self, route: Column, topic: Column) -> Column:
        name = F.lower(route)
        namespace, table = (F.substring_index(name, ".", index) for index in (1, -1))
        prefix = F.when(namespace.isin(*_RESERVED_NAMESPACES), "0").otherwise("")
        physical_name = F.concat(
            prefix,
            _shorten_identifier(namespace),
            F.lit("."),
            _shorten_identifier(table),
        )
        return F.array_compact(
            F.array(F.when(full_match(name, _SAFE_TABLE_NAME), physical_name))
        )


def _shorten_identifier(name: Column) -> Column:
    shortened = F.concat(
        F.lit("0"), F.substring(name, 1, 30), F.lit("_"), F.sha2(name, 256)
    )
    return F.when(F.length(name) > _MAX_IDENTIFIER_LENGTH, shortened).otherwise(name)


@dataclass(frozen=True)
class SingleTable:
    """Route every record to one table."""

    name: str

    def tables(self, route: Column, topic: Column) -> Column:
        return F.array(F.lit(self.name))


@dataclass(frozen=True)
class TopicRouting:
    """Route each record to the table mapped to its topic, ignoring the routing field."""

    table_of_topic: Mapping[str, str]

    def tables(self, route: Column, topic: Column) -> Column:
        return F.array_compact(F.array(lookup(topic, self.table_of_topic)))
