"""Test extract generators. All values, including the corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nightmart.feeds import (
    CUSTOMER,
    FEEDS,
    LINEITEM,
    NATION,
    ORDERS,
    REGION,
    Feed,
    Field,
    FieldKind,
    build_core_schema,
)
from nightmart.plans.star import FACT
from nightmart.sources.extract import ORDER_CHANGES_SCHEMA

# Unevenly spaced dates that span a month boundary.
LOAD_DATES = [date(2003, 3, 28), date(2003, 3, 30), date(2003, 3, 31), date(2003, 4, 3)]

_ARCHIVE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "load_date": pa.date32(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)
# Low-cardinality keys produce frequent duplicates, key collisions and orphaned rows.
_KEYS = {
    "regionkey": list(range(4)),
    "nationkey": list(range(7)),
    "custkey": [-5, *range(24)],
    "suppkey": list(range(6)),
    "partkey": list(range(14)),
    "orderkey": [-(2**63), 2**63 - 1, *range(40)],
    "linenumber": [1, 2, 3],
}
_ROW_COUNTS = {
    "region": 6,
    "nation": 9,
    "customer": 50,
    "supplier": 10,
    "part": 20,
    "partsupp": 70,
    "orders": 70,
}
_VALID_NUMBERS = ["0", "-0", ",5", "0.50", " +12,25 ", "-7", "3,", "1024,75"]
_INVALID_NUMBERS = [
    "1.234,5",
    "1e3",
    "NaN",
    "5d",
    ",",
    "-",
    "1 2",
    "٣",
    "2\t",
    '"1"',
    " ",
]
_VALID_DATES = [
    "01.01.70",
    "31.12.69",
    "29.02.00",
    "28.02.99",
    "01.03.99",
    "15.03.99",
    "31.01.00",
    "01.03.00",
]
_INVALID_DATES = [
    "29.02.99",
    "31.04.98",
    "00.01.98",
    "1.1.98",
    "01.13.98",
    " 01.01.98",
    "01-01-98",
    "01.01.1998",
]
_VALID_CHARS = [
    '"a"',
    "a",
    '"A"',
    '""',
    '"',
    '"é"',
    '"É"',
    '"📦"',
    '"￮"',
    '" "',
    '"."',
    '"\t"',
    '"\\"',
]
_VALID_WORDS = [
    '" a "',
    '". a.b ."',
    '"a"b"',
    '"a "',
    "NULL",
    "\\N",
    '"a\rb"',
    '"a b"',
    "#a",
]


def write_edge_case_extract(folder: Path, seed: int = 1) -> Path:
    """Write a small extract consisting mostly of edge cases."""
    for name, table in _make_edge_case_tables(Random(seed)).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def write_empty_extract(folder: Path) -> Path:
    for name, table in _make_edge_case_tables(Random(0)).items():
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return folder


def _make_edge_case_tables(rng: Random) -> dict[str, pa.Table]:
    tables = {
        feed.raw_name: _to_arrow_table(
            _random_raw_rows(rng, feed), to_arrow_schema(feed.raw_schema)
        )
        for feed in FEEDS
    }

    actions = ["INSERT", "INSERT", "INSERT", "DELETE", "insert", "INSERT ", "UPDATE"]
    changes = [
        (
            change_id,
            rng.choice(actions),
            rng.random() < 0.5,
            *_random_row(rng, ORDERS, 0.05),
            rng.choice(LOAD_DATES),
        )
        for change_id in rng.sample(range(-10, 500), 60)
    ]
    tables["order_changes"] = _to_arrow_table(
        changes, to_arrow_schema(ORDER_CHANGES_SCHEMA)
    )

    lookup_lines = [
        line for feed in (REGION, NATION) for line in _random_archive_lines(rng, feed)
    ]
    other_lines = [
        line
        for feed in FEEDS
        if feed not in (REGION, NATION)
        for line in _random_archive_lines(rng, feed)
    ]
    non_feed_lines = [
        ("../notes.txt", date(2003, 3, 29), line_no, "not a feed")
        for line_no in (1, 2, 3)
    ]
    tables["staged_lookup_lines"] = _to_arrow_table(lookup_lines, _ARCHIVE_SCHEMA)
    tables["staged_lines"] = _to_arrow_table(
        rng.sample(other_lines, len(other_lines)) + non_feed_lines, _ARCHIVE_SCHEMA
    )

    typed_rows_by_feed = {
        NATION: [(key, f"nation {key % 3}") for key in range(5)],
        CUSTOMER: [(key, rng.choice([None, *range(7)])) for key in range(20)],
        ORDERS: [(key, rng.choice([None, *range(24)])) for key in range(30)],
        LINEITEM: [(rng.randrange(40), None, 1) for _ in range(80)],
    }
    for feed, rows in typed_rows_by_feed.items():
        columns = (
            ["n_nationkey", "n_name"] if feed is NATION else FACT.columns_read(feed)
        )
        tables[feed.name] = _to_arrow_table(
            rows, to_arrow_schema(build_core_schema(columns))
        )
    return tables


def _random_raw_rows(rng: Random, feed: Feed) -> list[tuple]:
    rows = [
        _random_row(rng, feed, 0.02) for _ in range(_ROW_COUNTS.get(feed.name, 220))
    ]
    rows += rng.choices(rows, k=len(rows) // 3)
    raw_rows = [(*row, rng.choice(LOAD_DATES[:1] + LOAD_DATES)) for row in rows]
    if feed is ORDERS:
        # A load date with only invalid rows must still count as a load date.
        raw_rows.append((*_random_row(rng, feed, 1.0), date(2003, 4, 1)))
    return raw_rows


def _random_row(rng: Random, feed: Feed, invalid_rate: float) -> tuple:
    return tuple(
        _random_value(rng, field, rng.random() < invalid_rate) for field in feed.fields
    )


def _random_value(rng: Random, field: Field, invalid: bool) -> int | str | None:
    if not field.required and not invalid and rng.random() < 0.1:
        return None
    if field.kind is FieldKind.INTEGER:
        return rng.choice(_KEYS.get(field.name.partition("_")[2], [-3, 0, 2, 40]))
    if field.kind is FieldKind.NUMBER:
        return rng.choice(_INVALID_NUMBERS if invalid else _VALID_NUMBERS)
    if field.kind is FieldKind.DATE:
        return rng.choice(_INVALID_DATES if invalid else _VALID_DATES)
    if invalid:
        return "📦" * (field.core_width + 1)
    if field.name == "c_phone" and rng.random() < 0.7:
        return f'"{rng.randrange(200)}"'
    return rng.choice(
        [
            *_VALID_CHARS,
            "ß" * field.core_width,
            *(_VALID_WORDS if field.core_width > 1 else []),
        ]
    )


def _random_archive_lines(rng: Random, feed: Feed) -> list[tuple]:
    def generate_lines(count: int, invalid_rate: float = 0.0) -> list[str]:
        return [
            _format_line(rng, feed, _random_row(rng, feed, invalid_rate))
            for _ in range(count)
        ]

    header = feed.delimiter.join(feed.columns)
    base_lines = generate_lines(_ROW_COUNTS.get(feed.name, 90))
    rest_of_line = base_lines[0].partition(feed.delimiter)[2]
    bad_keys = ["5.", ".5", "1,5", "1e2", " ", "9223372036854775807.5", "9" * 60]
    bad_lines = [
        "",
        "\r",
        header,
        base_lines[0] + feed.delimiter,
        rest_of_line,
        base_lines[0] + "x" * 300,
    ]
    bad_lines += [key + feed.delimiter + rest_of_line for key in bad_keys]
    lines_by_date = {
        date(2003, 3, 27): (
            [header, *base_lines[:3], *bad_lines]
            if feed in (NATION, ORDERS)
            else [header]
        ),
        date(2003, 3, 28): [header, *base_lines],
        date(2003, 3, 30): [line + "\r" for line in [header, *reversed(base_lines)]],
        date(2003, 3, 31): [
            "",
            *base_lines[:2],
            *base_lines[:2],
            *generate_lines(len(base_lines) // 2),
        ],
        date(2003, 4, 3): [
            header,
            *generate_lines(2),
            *generate_lines(1, 1.0 if feed is ORDERS else 0.0),
        ],
        date(2003, 4, 4): [None, *generate_lines(3)],
    }
    return [
        (feed.file_name, load_date, 1 + 3 * index, line)
        for load_date, lines in lines_by_date.items()
        for index, line in enumerate(lines)
        if line is not None
    ]


def _format_line(rng: Random, feed: Feed, row: tuple) -> str:
    def format_value(value: int | str | None) -> str:
        if isinstance(value, int):
            return rng.choice(["{}", "{}", " {} ", "{:+03}", "{}.49"]).format(value)
        return value or ""

    return feed.delimiter.join(map(format_value, row))


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
