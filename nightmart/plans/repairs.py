"""Recovering rows that were quarantined for a non-standard number or date format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    map_from_arrays,
    transform,
    when,
)

from nightmart.feeds import Feed, FieldKind
from nightmart.functions.dates import normalize_date_format, parse_short_date
from nightmart.functions.numbers import normalize_number_format, to_double
from nightmart.operators.cleaning import core_value
from nightmart.plans.audits import key_columns, table_name
from nightmart.sources.rewrites import delete_rows
from nightmart.warehouse import FeedTables


def replay_quarantine(tables: FeedTables) -> None:
    """Move quarantined rows to CORE if all their invalid values can be repaired, keeping their load dates.

    Every invalid value, repaired or not, is logged once in ``tables.repairs``. Each write is named after
    its source quarantine batch, so a rerun neither loses nor duplicates rows.
    """
    feed, quarantine = tables.feed, tables.unfit_rows
    is_recoverable = forall("faults", lambda fault: _repair_value(fault).isNotNull())
    for batch in quarantine.row_counts():
        batch_df = quarantine.read([batch]).withColumn("recovered", is_recoverable)
        tables.repairs.append(_build_audit_trail(batch_df, feed), batch)
        tables.core.append(
            _apply_repairs(batch_df.filter("recovered"), feed), f"repaired-{batch}"
        )
    delete_rows(quarantine, is_recoverable)


def _repair_value(fault: Column) -> Column:
    """Normalize an invalid value to the expected feed format, or return null if it cannot be repaired."""
    is_number = fault.reason == "bad_number"
    is_date = fault.reason == "bad_date"
    return when(is_number, normalize_number_format(fault.raw_value)).when(
        is_date, normalize_date_format(fault.raw_value)
    )


def _apply_repairs(df: DataFrame, feed: Feed) -> DataFrame:
    string_fields = [
        field for field in feed.fields if field.kind is not FieldKind.INTEGER
    ]
    return (
        df.withColumn(
            "repairs",
            map_from_arrays("faults.column_name", transform("faults", _repair_value)),
        )
        .withColumns(
            {
                field.name: coalesce(col("repairs")[field.name], field.name)
                for field in string_fields
            }
        )
        .withColumns({field.name: core_value(field) for field in string_fields})
    )


def _build_audit_trail(df: DataFrame, feed: Feed) -> DataFrame:
    fault = col("fault")
    return df.withColumn("fault", explode("faults")).select(
        table_name(feed),
        *key_columns(feed),
        "load_date",
        "fault.column_name",
        "fault.raw_value",
        when(fault.reason == "bad_number", to_double(_repair_value(fault))).alias(
            "number_value"
        ),
        when(fault.reason == "bad_date", parse_short_date(_repair_value(fault))).alias(
            "date_value"
        ),
        "recovered",
    )
