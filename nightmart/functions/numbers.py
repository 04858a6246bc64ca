"""Expressions for parsing numbers in source files.

Spark's casts accept more than the feed formats allow (``1e5``, ``NaN``, ``3d``, tabs), so valid
formats are defined explicitly. No expression raises, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat, lit, replace, translate, when

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++[.,]?[0-9]*|[.,][0-9]+) *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_TRAILING_MINUS_PATTERN = r"\A(?:[0-9]++[.,]?[0-9]*|[.,][0-9]+)-\z"
_GROUPED_THOUSANDS_PATTERN = r"\A[+-]?[0-9]{1,3}(?:[. ][0-9]{3})++,[0-9]+\z"

# Matches integers below 9e18 in magnitude, which fit in 64 bits regardless of rounding.
SAFE_INTEGER_PATTERN = r" *+[+-]?+[0-8]?[0-9]{1,18}+(?:\.[0-9]++)?+ *+"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is an optionally signed number with at most one decimal comma or point."""
    return text.rlike(_NUMBER_PATTERN)


def normalize_decimal_separator(text: Column) -> Column:
    """Replace every comma with a decimal point. Thousands separators are not supported."""
    return replace(text, lit(","), lit("."))


def to_double(text: Column) -> Column:
    """Cast a string validated by :func:`is_number` to a double."""
    return normalize_decimal_separator(text).try_cast("double")


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, rounding half away from zero; return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), round_to_integer(text))


def round_to_integer(text: Column) -> Column:
    """Parse an already validated string like :func:`to_integer`, skipping the format check."""
    return coalesce(
        text.try_cast("long"), text.try_cast("decimal(20,0)").try_cast("long")
    )


def normalize_number_format(text: Column) -> Column:
    """Normalize numbers with quotes, a trailing minus or thousands separators; return null if invalid."""
    trimmed = btrim(text, lit('" '))
    return (
        when(is_number(trimmed), trimmed)
        .when(
            trimmed.rlike(_TRAILING_MINUS_PATTERN),
            concat(lit("-"), translate(trimmed, "-", "")),
        )
        .when(trimmed.rlike(_GROUPED_THOUSANDS_PATTERN), translate(trimmed, ". ", ""))
    )
