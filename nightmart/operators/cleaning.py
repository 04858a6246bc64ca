"""Transform RAW to CORE: trim strings, parse numbers and dates, and separate valid rows from invalid ones.

All transformations are row-level, so they need no shuffle and work for both batch and streaming.
"""

from collections.abc import Callable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, octet_length, when

from nightmart.feeds import TRIM_CHARACTERS, Feed, Field, FieldKind
from nightmart.functions.dates import is_short_date, parse_short_date
from nightmart.functions.numbers import is_number, to_double
from nightmart.functions.text import trim_chars
from nightmart.operators.faults import fault

_REJECT_REASONS = {FieldKind.NUMBER: "bad_number", FieldKind.DATE: "bad_date"}


def clean(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows of ``raw_df`` converted to CORE types. Columns outside the feed pass through."""
    return raw_df.filter(~is_unfit(feed)).withColumns(
        {field.name: core_value(field) for field in _text_fields(feed)}
    )


def unfit_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that fail CORE validation, with their original values and their violations in ``faults``."""
    return raw_df.filter(is_unfit(feed)).withColumn(
        "faults", _collect_violations(feed, _core_rejection_reason)
    )


def refused_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed rows that fail RAW validation, with their original values and their violations in ``faults``."""
    return df.filter(is_refused(feed)).withColumn(
        "faults", _collect_violations(feed, _raw_rejection_reason)
    )


@cache
def is_refused(feed: Feed) -> Column:
    """Check whether a row lacks a required value or has a string exceeding its RAW width. Never null."""
    return reduce(
        or_, (_is_missing(field) | _exceeds_raw_width(field) for field in feed.fields)
    )


@cache
def is_unfit(feed: Feed) -> Column:
    """Check whether a RAW row lacks a required value or has a value that fails CORE validation. Never null."""
    return reduce(
        or_, (_is_missing(field) | is_unfit_value(field) for field in feed.fields)
    )


@cache
def is_unfit_value(field: Field) -> Column:
    """Check whether a raw value fails CORE validation. Never null; false for null input."""
    value = col(field.name)
    if field.kind is FieldKind.INTEGER:
        return lit(False)
    if field.kind is FieldKind.NUMBER:
        is_invalid = ~is_number(value)
    elif field.kind is FieldKind.DATE:
        is_invalid = ~is_short_date(value)
    else:
        # Trimming is expensive, so skip it for strings that already fit without their enclosing quotes.
        quote_count = when(value.startswith('"') & value.endswith('"'), 2).otherwise(0)
        may_overflow = octet_length(value) > quote_count + field.core_width
        is_invalid = may_overflow & (length(core_value(field)) > field.core_width)
    return value.isNotNull() & is_invalid


@cache
def core_value(field: Field) -> Column:
    """Convert a valid raw string to its CORE value."""
    value = col(field.name)
    if field.kind is FieldKind.NUMBER:
        return to_double(value)
    if field.kind is FieldKind.DATE:
        return parse_short_date(value)
    return trim_chars(value, TRIM_CHARACTERS[field.kind])


def _is_missing(field: Field) -> Column:
    return col(field.name).isNull() if field.required else lit(False)


def _exceeds_raw_width(field: Field) -> Column:
    return (
        (length(field.name) > field.raw_width).eqNullSafe(True)
        if field.raw_width
        else lit(False)
    )


def _raw_rejection_reason(field: Field) -> Column:
    return when(_is_missing(field), "missing").when(
        _exceeds_raw_width(field), "too_long"
    )


def _core_rejection_reason(field: Field) -> Column:
    return when(_is_missing(field), "missing").when(
        is_unfit_value(field), _REJECT_REASONS.get(field.kind, "too_long")
    )


@cache
def _collect_violations(feed: Feed, why: Callable[[Field], Column]) -> Column:
    results = (
        fault(lit(field.name), col(field.name).cast("string"), why(field))
        for field in feed.fields
    )
    return F.filter(array(*results), lambda result: result.reason.isNotNull())


def _text_fields(feed: Feed) -> list[Field]:
    return [field for field in feed.fields if field.kind is not FieldKind.INTEGER]
