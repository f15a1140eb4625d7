"""Unit tests for column functions using hand-picked inputs."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailrace.functions import naming
from tailrace.functions.json_text import json_string, untag_value, tag_json_object
from tailrace.functions.text import literal_prefix, full_match, single_line_base64
from tailrace.functions.times import (
    parse_compact_date,
    from_epoch_days,
    from_epoch_millis,
    format_iso_timestamp,
    utc_date,
)
from tests.support.plain_values import b64


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(case,) for case in cases], f"given {input_type}"
        )
        results = [
            row[0] for row in input_df.select(column_fn(F.col("given"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_topic_rerouting_requires_full_match(check):
    cases = {"db.ESW.TB_X": "raw-TB_X", "db": "db", "my.db.ESW.TB_X": "my.db.ESW.TB_X"}
    check(lambda topic: naming.rerouted_topic(topic, r"db\.ESW\.(.*)", "raw-$1"), cases)
    check(
        lambda topic: full_match(topic, "a|b"), {"a": True, "ab": False, "b\n": False}
    )


@pytest.mark.parametrize(
    ("pattern", "prefix"),
    [
        (r"silver\.(a|b\..*)", "silver."),
        (r"raw-TB_?x", "raw-TB"),
        (r"a\.{0,1}b", "a"),
        (r"a\d+", "a"),
        ("a.*|b.*", ""),
        (r"a\(|b\)", ""),
        ("a[(]|b[)]", ""),
        ("(?i)abc", ""),
    ],
)
def test_regex_literal_prefix_is_conservative(pattern, prefix):
    assert literal_prefix(pattern) == prefix


def test_silver_topic_names(check):
    check(
        lambda t: naming.silver_topic_name(t, "s.", "raw-"),
        {"raw-raw-X": "s.raw-X", "a.b": "s.a.b"},
    )
    check(lambda t: naming.silver_topic_name(t, strip_prefix=" "), {" x": "silver. x"})
    last_segment_cases = {
        "a.b.c": "silver.c",
        "raw-TB_X": "silver.raw-TB_X",
        "a.b.": "silver.a.b.",
    }
    check(
        lambda t: naming.silver_topic_name(t, "silver.", "raw-", "LAST-Segment"),
        last_segment_cases,
    )


def test_table_names(check):
    check(
        lambda t: naming.source_table_name(t, "raw-"),
        {"raw-X": "X", "raw-raw-raw-X": "raw-X"},
    )
    check(lambda t: naming.target_table_name(t, " "), {"TB_X": "silver.tb_x"})
    check(lambda t: naming.target_table_name(t, "Gold"), {"TB_X": "Gold.tb_x"})
    archive_cases = {
        "silver.db.TB_X": "db_tb_x",
        "silver.a..b--c": "a__b_c",
        "No-Dot": "no_dot",
        "s.a-.-b": "a___b",
    }
    check(naming.archive_table_name, archive_cases)


def test_epoch_conversions_round_trip_beyond_year_9999(check):
    cases = {253402300800000: 253402300800000000, -(10**15): -(10**18), 2**63 - 1: None}
    check(lambda millis: F.unix_micros(from_epoch_millis(millis)), cases, "bigint")
    check(
        lambda days: F.unix_date(from_epoch_days(days)),
        {2_932_897: 2_932_897},
        "bigint",
    )


def test_format_iso_timestamp(check):
    cases = {
        1700000000000000: "2023-11-14T22:13:20+00:00",
        1700000000120000: "2023-11-14T22:13:20.120000+00:00",
        -1: "1969-12-31T23:59:59.999999+00:00",
        -62135596800000000: "0001-01-01T00:00:00+00:00",
        253402300800000000: "253402300800000000",
        None: None,
    }
    check(format_iso_timestamp, cases, "bigint")


def test_date_conversion_and_parsing(check):
    check(
        lambda micros: utc_date(F.timestamp_micros(micros)),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
        "bigint",
    )
    invalid_cases = dict.fromkeys(
        ["20230229", "00000101", "2024229", " 20240229", "２０２４０２２９", None]
    )
    check(parse_compact_date, {"20240229": date(2024, 2, 29), **invalid_cases})


def test_base64_has_no_line_breaks(check):
    check(
        single_line_base64,
        {bytes(range(200)): b64(bytes(range(200))), b"": ""},
        "binary",
    )


def test_json_parsing_requires_single_complete_object(check):
    invalid_cases = dict.fromkeys(
        ["", "{} x", "{}{}", "1,2", "1]", "{'a':1}", "NaN", "01", "{a:1}", None]
    )
    check(
        lambda text: untag_value(tag_json_object(text)),
        {' {"a": [1.50, ":"]}': '{"a": [1.50, ":"]}', "7": None, **invalid_cases},
    )
    check(json_string, {'[a"]': '"[a\\"]"', "": '""', None: "null"})
