"""Strict, lossless JSON parsing and JSON serialization helpers.

Spark's parsers round or reject long numbers, and cannot distinguish the string ``"{}"`` from an
object. Text is therefore *tagged* before parsing: the number ``7`` becomes the string ``"7:"``, and
the string ``"a"`` (as a key or value) becomes ``":a"``. When a tagged value is read as text, its
first character identifies its JSON type, and numbers keep their original digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tailrace.functions.text import lookup, single_line_base64

# Options that make ``to_json`` and the JSON writer keep null fields.
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Options that make the JSON readers accept only standard JSON, with no size limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    ":": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def tag_json_object(text: Column | str) -> Column:
    """Return the tagged text if it is exactly one JSON object, otherwise null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is
    validated as the first element of a two-element array. The second element is a sentinel whose
    key cannot occur in tagged text.
    """
    tagged = F.regexp_replace(
        text, rf'"({_STRING_BODY_PATTERN})"?|({_NUMBER_PATTERN})(?!\s*+:)', '"$2:$1"'
    )

    def null_if_invalid(tagged: Column) -> Column:
        with_sentinel = F.concat(F.lit("["), tagged, F.lit(',{"seal":true}]'))
        round_tripped = F.to_json(
            F.from_json(
                with_sentinel, "array<struct<seal boolean>>", STRICT_JSON_OPTIONS
            )
        )
        return F.when(
            round_tripped == '[{},{"seal":true}]', F.ltrim(tagged, F.lit(" \t\r\n"))
        )

    return F.transform(F.array(tagged), null_if_invalid)[0]


def extract_members(tagged: Column | str, names: Sequence[str]) -> Column:
    """Return a struct of an object's named members, still tagged, or null for a non-object.

    Names are case-sensitive. Duplicate keys resolve to the last value, and missing keys to null.
    """

    def build_schema(prefix: str) -> StructType:
        return StructType([StructField(prefix + name, StringType()) for name in names])

    object_json = F.when(F.startswith(tagged, F.lit("{")), F.concat(tagged))
    return F.from_json(object_json, build_schema(":"), STRICT_JSON_OPTIONS).cast(
        build_schema("")
    )


def untag_value(value: Column) -> Column:
    """Remove a value's tags, returning unquoted text for strings and JSON text for other types."""
    untagged = F.regexp_replace(
        value, rf'("):({_STRING_BODY_PATTERN}")|"([^"]*):"', "$1$2$3"
    )
    return (
        F.when(value.startswith(":"), F.substr(value, F.lit(2)))
        .when(value.endswith(":"), F.rtrim(value, F.lit(":")))
        .otherwise(untagged)
    )


def mask_values(tagged: Column | str) -> Column:
    """Mask string and number values so tagged objects with the same structure compare equal."""
    masked = F.regexp_replace(
        tagged,
        rf'("{_STRING_BODY_PATTERN}"\s*+:)|(".){_STRING_BODY_PATTERN}(")',
        "$1$2$3",
    )
    return F.regexp_replace(masked, r'(?<!\\)"[-\d]"', '"0:"')


def extract_typed_paths(tagged: Column) -> Column:
    """List the distinct ``path, type`` pairs of an object's members, recursing into objects only.

    Folds over member and bracket tokens with a stack of open paths; the path is null inside
    arrays. Paths are stored as quoted keys until the final step. A duplicate key replaces the
    earlier member.
    """
    string_pattern = f'"{_STRING_BODY_PATTERN}"'

    def parse_token(token: Column) -> Column:
        name, first_char = (
            F.regexp_extract(token, rf'^({string_pattern})\s*:\s*"?(.)', group)
            for group in (1, 2)
        )
        first_char = F.when(name == "", token).otherwise(first_char)
        return F.struct(
            F.when(name != "", name).alias("name"), first_char.alias("first")
        )

    def update_state(state: Column, token: Column) -> Column:
        stack = state["stack"]
        members = state["found"]
        first_char = token["first"]
        path = F.concat(F.element_at(stack, -1), token["name"], F.lit(","))
        other_members = F.filter(
            members, lambda member: ~member["path"].startswith(path)
        )
        updated_members = F.array_append(
            other_members, F.struct(path.alias("path"), first_char.alias("first"))
        )
        stack = (
            F.when(
                first_char.isin("{", "["),
                F.array_append(stack, F.when(first_char == "{", path)),
            )
            .when(first_char.isin("}", "]"), F.slice(stack, 1, F.size(stack) - 1))
            .otherwise(stack)
        )
        members = F.when(path.isNull(), members).otherwise(updated_members)
        return F.struct(stack.alias("stack"), members.alias("found"))

    def to_typed_path(member: Column) -> Column:
        path_json = F.concat(F.lit("["), member["path"], F.lit("null]"))
        names = F.transform(F.from_json(path_json, "array<string>"), untag_value)
        json_type = F.coalesce(
            lookup(member["first"], _TYPE_BY_FIRST_CHARACTER), F.lit("number")
        )
        return F.struct(F.array_join(names, ".").alias("path"), json_type.alias("type"))

    token_pattern = F.lit(
        rf"({string_pattern}(?:\s*:\s*(?:{string_pattern}|.))?|(?!\A)[\[\]{{}}])"
    )
    state_type = (
        "struct<stack array<string>, found array<struct<path string, first string>>>"
    )
    initial_state = F.struct(F.array(F.lit("")), F.array()).cast(state_type)
    final_state = F.aggregate(
        F.transform(F.regexp_extract_all(tagged, token_pattern), parse_token),
        initial_state,
        update_state,
    )
    return F.array_distinct(F.transform(final_state["found"], to_typed_path))


def json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string. Null is serialized as ``null``."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_bytes(content: Column | str) -> Column:
    """Serialize bytes as the JSON object ``{"__bytes__":"<base64>"}``."""
    return F.concat(F.lit('{"__bytes__":"'), single_line_base64(content), F.lit('"}'))
