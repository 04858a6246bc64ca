"""Parse landing file lines into RAW rows: split them, map fields to columns by position and validate.

Quotes are treated as data and do not escape delimiters. Empty fields become null. Integers are parsed;
all other fields are left unchanged and validated for width only.

Nearly all lines are valid, so one regex per feed screens them and only those that fail it are validated
field by field. This also keeps the generated code short enough for the JVM to compile.
"""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    length,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
    zip_with,
)

from nightmart.feeds import Feed, Field, FieldKind
from nightmart.functions.numbers import (
    SAFE_INTEGER_PATTERN,
    round_to_integer,
    to_integer,
)
from nightmart.operators.faults import fault


def split_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Split each ``line``, adding a ``fields`` array and the feed's columns as strings."""
    return lines_df.withColumn("fields", _split_fields(feed)).withColumns(
        _columns_by_position(feed)
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each ``line`` into RAW columns. Malformed lines raise no error, but their values are undefined."""
    return (
        split_lines(lines_df, feed)
        .withColumns(_parse_integer_columns(feed))
        .drop("line", "fields")
    )


def bad_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines that would fail a load, with ``column_name``, ``raw_value`` and ``reason``."""
    return lines_df.filter(is_suspect(feed)).select("*", inline(leftmost_fault(feed)))


@cache
def is_suspect(feed: Feed) -> Column:
    """Flag every malformed ``line``. A valid line is flagged only if an integer is close to overflowing."""
    delimiter = re.escape(feed.delimiter)

    def build_field_pattern(field: Field) -> str:
        value_pattern = (
            SAFE_INTEGER_PATTERN
            if field.kind is FieldKind.INTEGER
            else f"[^{delimiter}]{{1,{field.raw_width}}}+"
        )
        return value_pattern if field.required else f"(?:{value_pattern})?+"

    return ~col("line").rlike(
        r"\A" + delimiter.join(map(build_field_pattern, feed.fields)) + r"\z"
    )


@cache
def leftmost_fault(feed: Feed) -> Column:
    """Return an array containing the first violation in a ``line``, or an empty array if the line is valid."""
    fields = _split_fields(feed)
    field_specs = array(*map(_field_spec_struct, feed.fields))
    violations = F.filter(
        zip_with(fields, field_specs, _validate_field),
        lambda result: result.reason.isNotNull(),
    )
    field_count_violation = fault(
        lit(None).cast("string"), col("line"), lit("field_count")
    )
    return when(size(fields) == len(feed.fields), F.slice(violations, 1, 1)).otherwise(
        array(field_count_violation)
    )


def _field_spec_struct(field: Field) -> Column:
    """Return a field's specification as a struct. A null width indicates an integer field."""
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.required).alias("required"),
        lit(field.raw_width).cast("int").alias("width"),
    )


def _validate_field(value: Column, declared: Column) -> Column:
    reason = (
        when(value == "", when(declared.required, "missing"))
        .when(declared.width.isNull(), when(to_integer(value).isNull(), "bad_integer"))
        .when(length(value) > declared.width, "too_long")
    )
    return fault(declared.column_name, value, reason)


@cache
def _split_fields(feed: Feed) -> Column:
    return split("line", re.escape(feed.delimiter), -1)


@cache
def _columns_by_position(feed: Feed) -> dict[str, Column]:
    return {
        name: nullif(get("fields", i), lit("")) for i, name in enumerate(feed.columns)
    }


@cache
def _parse_integer_columns(feed: Feed) -> dict[str, Column]:
    return {
        field.name: round_to_integer(col(field.name))
        for field in feed.fields
        if field.kind is FieldKind.INTEGER
    }
