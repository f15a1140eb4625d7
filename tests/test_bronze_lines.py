"""Test that the bronze jobs handle JSON parsing edge cases consistently. All data is synthetic."""

import json

import pytest

from tailrace.operators.customer_lines import (
    cleanse_customers,
    customer_changes,
    rejected_lines,
)
from tailrace.plans.bronze import profile_json_lines
from tailrace.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows

LONG_ID = "1" * 40
ACCEPTED_LINES = {
    '{"op":"c","op":"u","after":{"id":1,"id":2}}': ("2", None, None, None),
    f'{{"after":{{"id":3,"name":"a\\":1"}},"x":{"9" * 1_200}}}': (
        "3",
        'a":1',
        None,
        None,
    ),
    f'{{"after":{{"id":{LONG_ID}}}}}': (LONG_ID, None, None, None),
    f'{{"after":{{"id":{LONG_ID[:-1]}2}}}}': (LONG_ID[:-1] + "2", None, None, None),
    '\t{"after" : {"id":"4:"},"ts_ms":253402300800000} ': (
        "4:",
        None,
        None,
        253402300800 * 10**6,
    ),
    f'{{"after":{{"id":5,"email":""}},"x":{"[" * 1_500}{"]" * 1_500}}}': (
        "5",
        None,
        "",
        None,
    ),
    '{"a":{"b":-1e9},"a.b":2,"":{"":false},"after":{"id":6}}': ("6", None, None, None),
}
REJECTED_LINES = {
    '{"after":{"id":1},"after":null}': "no_after",
    '{"after":"{\\"id\\":1}"}': "no_after",
    '{"after":{"id":1,"id":null}}': "null_id",
    '{"payload":{}}': "wrapped",
    '{"after":{"id":01}}': "malformed",
    '{"after":{1:1}}': "malformed",
    '{"after":{"id":1}},{"seal":true}]': "malformed",
    '{"after":{"id":"\\x"}}': "malformed",
}


@pytest.fixture
def lines(spark):
    rows = [
        ("a.json", line_number, line)
        for line_number, line in enumerate([*ACCEPTED_LINES, *REJECTED_LINES])
    ]
    return spark.createDataFrame(rows, SCHEMAS["bronze_customer_lines"])


def test_every_line_is_either_cleansed_or_rejected(lines):
    assert_same_rows(cleanse_customers(lines), list(ACCEPTED_LINES.values()))
    assert_same_rows(
        customer_changes(lines).select("id"),
        [row[:1] for row in ACCEPTED_LINES.values()],
    )
    assert_same_rows(
        rejected_lines(lines).select("line_text", "reason"),
        list(REJECTED_LINES.items()),
    )


def test_profile_counts_paths_in_well_formed_lines(lines):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def iter_paths(document, prefix=""):
        for name, value in document.items():
            yield prefix + name, json_types.get(type(value), "number")
            if isinstance(value, dict):
                yield from iter_paths(value, f"{prefix}{name}.")

    well_formed_lines = [
        *ACCEPTED_LINES,
        *(line for line, reason in REJECTED_LINES.items() if reason != "malformed"),
    ]
    paths = [
        path for line in well_formed_lines for path in set(iter_paths(json.loads(line)))
    ]
    expected = [(*path, paths.count(path), "a.json", "a.json") for path in set(paths)]
    assert_same_rows(profile_json_lines(lines), expected)
