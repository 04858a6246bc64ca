"""Test helpers for building rows and files, simulating crashes and inspecting query execution."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightmart.feeds import Feed, FieldKind
from nightmart.sources.locations import Location


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def nth_load_date(n: int) -> date:
    return date(2003, 3, 1) + timedelta(days=n)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in sorted order, nulls first."""
    return sorted(
        (row[0] for row in df.select(name).collect()),
        key=lambda value: (value is not None, value),
    )


def line(feed: Feed, **values: object) -> str:
    """Build a delimited landing file line. Required fields default to 1 and optional fields to empty."""
    return feed.delimiter.join(
        str(values.get(field.name, "1" if field.required else ""))
        for field in feed.fields
    )


def make_raw_row(feed: Feed, load_date: date, **values: object) -> dict:
    """Build a RAW row. Required fields default to 1."""
    defaults = {
        field.name: 1 if field.kind is FieldKind.INTEGER else "1"
        for field in feed.fields
        if field.required
    }
    return {**defaults, **values, "load_date": load_date}


def write_landing_file(
    landing: Path, feed: Feed, *lines: str, header: str = "header", line_end: str = "\n"
) -> None:
    landing.mkdir(parents=True, exist_ok=True)
    (landing / feed.file_name).write_bytes(
        "".join(text + line_end for text in (header, *lines)).encode()
    )


@contextmanager
def crash_at_commit(part_of_path: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before or after a commit to a matching path, and assert that the block raises it."""
    original_move_to = Location.move_to

    def crashing_move_to(source: Location, target: Location) -> None:
        if after or part_of_path not in target.uri:
            original_move_to(source, target)
        if part_of_path in target.uri:
            raise SimulatedCrash(target.uri)

    with patch.object(Location, "move_to", crashing_move_to), pytest.raises(
        SimulatedCrash
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the file scan, before filters. The plan must have no joins or shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def shuffle_files(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the sizes of the shuffle files written in the block."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), []
    yield sizes
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)
