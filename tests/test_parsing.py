"""Tests for validating and parsing landing file lines. The malformed lines are synthetic."""

from itertools import product

from pyspark.sql.functions import struct

from nightmart.feeds import Feed, Field, FieldKind
from nightmart.operators.parsing import is_suspect, leftmost_fault, parse_lines
from tests.building import make_df
from tests.comparing import assert_same_rows

FEED = Feed(
    name="sample",
    file_name="sample.dsv",
    key=("id",),
    fields=(
        Field("id", FieldKind.INTEGER, required=True),
        Field("code", FieldKind.QUOTED, 2, 1, required=True),
        Field("size", FieldKind.INTEGER),
        Field("note", FieldKind.COMMENT, 2, 2),
    ),
)
VALID_INTEGERS = ["7", " -07.50 ", "+8999999999999999999.5"]
EDGE_CASE_INTEGERS = ["9223372036854775807", "0" * 30]
INVALID_INTEGERS = [
    " ",
    "-",
    "5.",
    ".5",
    "1 2",
    "1e3",
    "7\t",
    "٣",
    "9223372036854775807.5",
    "9" * 19,
]
VALID_STRINGS = ["a", "📦📦", "\r", '""']
OVERLENGTH_STRINGS = ["abc", "📦📦📦"]


def find_first_error(values: tuple[str, ...]) -> list[tuple]:
    if len(values) != len(FEED.fields):
        return [(None, "|".join(values), "field_count")]
    for field, value in zip(FEED.fields, values):
        if field.required and value == "":
            return [(field.name, value, "missing")]
        if value in INVALID_INTEGERS + OVERLENGTH_STRINGS:
            return [
                (
                    field.name,
                    value,
                    "bad_integer" if value in INVALID_INTEGERS else "too_long",
                )
            ]
    return []


def test_flags_every_invalid_line_and_reports_first_error(spark):
    integers = ["", *VALID_INTEGERS, *EDGE_CASE_INTEGERS, *INVALID_INTEGERS]
    strings = ["", *VALID_STRINGS, *OVERLENGTH_STRINGS]
    cases = [
        *product(integers, strings, integers, strings),
        ("",),
        ("1", "a", "1"),
        ("1", "a", "1", "a", ""),
    ]
    lines = make_df(spark, "line string", [("|".join(values),) for values in cases])
    results_by_line = dict(
        lines.select("line", struct(is_suspect(FEED), leftmost_fault(FEED))).collect()
    )

    for values in cases:
        is_flagged, errors = results_by_line["|".join(values)]
        assert errors == find_first_error(values)
        assert is_flagged == bool(
            errors or set(values) & set(EDGE_CASE_INTEGERS)
        ), values


def test_parsing_casts_integers_and_converts_empty_fields_to_null(spark):
    lines = make_df(
        spark, "line string", [(' -07.50 |""||',), ("9223372036854775807| |2.49|é",)]
    )
    assert_same_rows(
        parse_lines(lines, FEED), [(-8, '""', None, None), (2**63 - 1, " ", 2, "é")]
    )
