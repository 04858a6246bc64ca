"""Expressions for cleaning strings from source files."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, left, length, lit, translate, when


def trim_chars(text: Column, characters: str) -> Column:
    """Trim any combination of ``characters`` from both ends of ``text``."""
    return btrim(text, lit(characters))


def strip_trailing_cr(line: Column) -> Column:
    """Strip a single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
