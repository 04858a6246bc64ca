"""Value-level tests for the cleaning and parsing rules. The malformed values are synthetic."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, format_string, struct

from nightmart.feeds import Field, FieldKind
from nightmart.functions.dates import is_short_date, parse_short_date
from nightmart.functions.hashing import content_fingerprint
from nightmart.functions.numbers import to_integer
from nightmart.functions.text import strip_trailing_cr
from nightmart.operators.cleaning import core_value, is_unfit_value
from tests.building import make_df

INVALID = object()


def evaluate(spark, expression, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression).collect())


def clean_values(spark, kind, texts, width=None):
    field = Field("text", kind, core_width=width)
    results = evaluate(spark, struct(is_unfit_value(field), core_value(field)), texts)
    return {
        text: INVALID if is_invalid else value
        for text, (is_invalid, value) in results.items()
    }


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            FieldKind.QUOTED,
            {
                '" 12 Elm St "': " 12 Elm St ",
                '""': "",
                '""a""': "a",
                '"a"b"': 'a"b',
                None: None,
            },
        ),
        (
            FieldKind.PADDED,
            {
                '"RETAIL    "': "RETAIL",
                '" Elm St. "': "Elm St.",
                '"a\t"': "a\t",
                '"a\xa0"': "a\xa0",
            },
        ),
        (
            FieldKind.COMMENT,
            {'". a.b "x" . "': 'a.b "x', '"done!"': "done!", '"..."': "", None: None},
        ),
        (
            FieldKind.NUMBER,
            {
                "473274,17": 473274.17,
                "-12,5": -12.5,
                ",04": 0.04,
                " +7. ": 7.0,
                None: None,
            },
        ),
        (
            FieldKind.NUMBER,
            dict.fromkeys(
                ["1.234,5", '"1,5"', "", "1e5", "NaN", "3d", "1\n", "1\t", "٣"], INVALID
            ),
        ),
        (
            FieldKind.DATE,
            {"02.01.96": date(1996, 1, 2), "31.12.69": date(2069, 12, 31), None: None},
        ),
        (
            FieldKind.DATE,
            dict.fromkeys(
                ["1996-01-02", "2.1.96", "02.01.1996", "02.01.96\n", " 02.01.96", ""],
                INVALID,
            ),
        ),
    ],
)
@pytest.mark.parametrize("ansi", [True, False])
def test_cleaning_examples(spark, kind, expected, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert clean_values(session, kind, expected, width=20) == expected


@pytest.mark.parametrize(
    ("kind", "edges"),
    [(FieldKind.QUOTED, '"'), (FieldKind.PADDED, '" '), (FieldKind.COMMENT, '" .')],
)
def test_length_check_counts_code_points_after_trimming(spark, kind, edges):
    texts = generate_strings('" .a📦', 5)
    expected = {
        text: text.strip(edges) if len(text.strip(edges)) <= 2 else INVALID
        for text in texts
    }
    assert clean_values(spark, kind, texts, width=2) == expected


def test_number_parsing_matches_reference_for_all_short_strings(spark):
    def parse_number(text):
        try:
            return float(text.replace(",", "."))
        except ValueError:
            return INVALID

    texts = generate_strings(" +-.,07", 5)
    assert clean_values(spark, FieldKind.NUMBER, texts) == {
        text: parse_number(text) for text in texts
    }


def test_short_date_parsing_accepts_exactly_the_valid_calendar_dates(spark):
    text_col = format_string(
        "%02d.%02d.%02d",
        expr("id div 10000"),
        expr("id div 100 % 100"),
        col("id") % 100,
    )
    texts_df = spark.range(1_000_000).select(text_col.alias("text"))
    actual = dict(
        texts_df.filter(is_short_date(texts_df.text))
        .select("text", parse_short_date(texts_df.text))
        .collect()
    )
    valid_dates = (
        date(1970, 1, 1) + timedelta(days=offset) for offset in range(36_525)
    )
    assert actual == {day.strftime("%d.%m.%y"): day for day in valid_dates}


def test_two_digit_year_pivot_is_configurable(spark):
    expected = {"01.01.50": date(1950, 1, 1), "31.12.49": date(2049, 12, 31)}
    assert (
        evaluate(spark, parse_short_date(col("text"), first_year=1950), expected)
        == expected
    )
    with pytest.raises(ValueError, match="2000"):
        parse_short_date(col("text"), first_year=1900)


def test_integers_round_half_away_from_zero_within_64_bits(spark):
    def parse_integer(text):
        if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
            return None
        value = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
        return value if -(2**63) <= value < 2**63 else None

    boundary_values = [
        f"{integer_part}{fraction}"
        for integer_part in (2**63 - 1, 2**63, -(2**63))
        for fraction in ("", ".4", ".5")
    ]
    edge_cases = ["0" * 80 + "2.5", "0.4" + "9" * 80, "9" * 5000, "1,5", "1e3", "7\t"]
    texts = generate_strings(" +-.45", 5) + boundary_values + edge_cases
    assert evaluate(spark, to_integer(col("text")), texts) == {
        text: parse_integer(text) for text in texts
    }


def test_strips_only_one_trailing_carriage_return(spark):
    expected = {"é\r": "é", "a\r\r": "a\r", "a\rb": "a\rb", "\r": "", "": ""}
    assert evaluate(spark, strip_trailing_cr(col("text")), expected) == expected


def test_fingerprint_ignores_row_order_but_not_duplicates(spark):
    bags = {1: "aab", 2: "aba", 3: "abb", 4: "b", 5: "ccb"}
    lines_df = make_df(
        spark,
        "bag int, line string",
        [(bag, text) for bag, texts in bags.items() for text in texts],
    )
    fingerprints = dict(
        lines_df.groupBy("bag").agg(content_fingerprint(lines_df.line)).collect()
    )
    assert fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints.values())) == 4
