"""Representations of validation failures in DataFrames and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

VIOLATION_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("column_name", "raw_value", "reason")]
)


@dataclass(frozen=True)
class Violation:
    """A value that failed validation. A line-level violation has no column, and its value is the whole line."""

    column_name: str | None
    raw_value: str | None
    reason: str

    def __str__(self) -> str:
        return f"{self.reason} in {self.column_name or 'line'}: {self.raw_value!r}"


def fault(column_name: Column, raw_value: Column, reason: Column) -> Column:
    """Build a struct column representing a :class:`Violation`."""
    return struct(
        column_name.alias("column_name"),
        raw_value.alias("raw_value"),
        reason.alias("reason"),
    )


def build_quarantine_schema(schema: StructType) -> StructType:
    """Return the quarantine table schema: ``schema`` plus a ``faults`` array of violations."""
    return StructType([*schema, StructField("faults", ArrayType(VIOLATION_SCHEMA))])
