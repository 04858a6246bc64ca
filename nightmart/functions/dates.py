"""Expressions for parsing ``DD.MM.YY`` dates.

Spark's ``yy`` pattern uses 2000 as its base year, so a 1997 order would be parsed as 2097.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    btrim,
    date_add,
    lit,
    make_date,
    pmod,
    regexp_replace,
    substring,
    when,
)

PIVOT_YEAR = 1970

_SHORT_DATE_PATTERN = r"""(?x) \A (?:
      (?: 0[1-9] | 1[0-9] | 2[0-8] ) \. (?: 0[1-9] | 1[0-2] )   \. [0-9][0-9]
    | (?: 29 | 30 )                  \. (?: 0[13-9] | 1[0-2] )  \. [0-9][0-9]
    | 31                             \. (?: 0[13578] | 1[02] )  \. [0-9][0-9]
    | 29                             \. 02                      \. (?: [02468][048] | [13579][26] )
) \z"""
_ISO_DATE_PATTERN = r"\A(?:19(?=[7-9])|20(?=[0-6]))([0-9]{2})-([0-9]{2})-([0-9]{2})\z"


def is_short_date(text: Column) -> Column:
    """Check whether ``text`` is a valid date in strict ``DD.MM.YY`` format. Year ``00`` means 2000."""
    return text.rlike(_SHORT_DATE_PATTERN)


def parse_short_date(text: Column, first_year: int = PIVOT_YEAR) -> Column:
    """Parse a string validated by :func:`is_short_date`, using the 100-year window starting at ``first_year``."""
    if not 1901 <= first_year <= 2000:
        raise ValueError(
            f"the 100 years from first_year must include 2000, got {first_year}"
        )
    day, month, year = (
        substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    year_start = make_date(
        pmod(year - first_year, lit(100)) + first_year, lit(1), lit(1)
    )
    return date_add(add_months(year_start, month - 1), day - 1)


def normalize_date_format(text: Column) -> Column:
    """Normalize quoted dates and ``YYYY-MM-DD`` dates from 1970 to 2069 to ``DD.MM.YY``; return null if invalid."""
    short_date = regexp_replace(btrim(text, lit('" ')), _ISO_DATE_PATTERN, "$3.$2.$1")
    return when(is_short_date(short_date), short_date)
