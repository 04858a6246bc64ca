"""Join streams of order lines and order headers, where either side may arrive first.

Rows are buffered in a Parquet table. A watermarked stream-stream join would keep several days of
lines in the state store, shuffle all lines of an order to one task, and drop late-arriving loads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from nightmart.feeds import build_core_schema
from nightmart.operators.joins import JoinSkew, skew_aware_join
from nightmart.operators.salting import detect_skewed_keys
from nightmart.sources.tables import Table
from nightmart.streaming.batches import process_available_batches

_LINE_COLUMNS = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
_ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_orderdate")

PAIRS_SCHEMA = build_core_schema(_LINE_COLUMNS + _ORDER_COLUMNS[1:]).add(
    "order_lag_days", "integer"
)


def join_lines_with_orders(
    lines_df: DataFrame, orders_df: DataFrame, target: Table, max_gap_days: int = 2
) -> None:
    """Join each line to its order's headers loaded within ``max_gap_days`` of it, and append to ``target``.

    ``lines_df`` and ``orders_df`` are streams of cleaned rows, in any order. Each match is written by the batch
    containing the later of its two rows. ``order_lag_days`` is the header's load date minus the line's.
    """
    combined_df = lines_df.select(*_LINE_COLUMNS, "load_date").unionByName(
        orders_df.select(*_ORDER_COLUMNS, "load_date"), allowMissingColumns=True
    )
    buffer = Table(target.folder / "_waiting", combined_df.schema)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name not in _get_batch_date_ranges(buffer):
            _store_with_date_range(buffer, batch_df, batch_name)
        date_ranges = _get_batch_date_ranges(buffer)
        if batch_name not in date_ranges:
            return
        current_range = date_ranges.pop(batch_name)
        new_df = buffer.read([current_range.name])
        previous_df = buffer.read(
            r.name
            for r in date_ranges.values()
            if r.days_from(current_range) <= max_gap_days
        )
        joined_df = _join_arrivals(new_df, new_df.union(previous_df)).union(
            _join_arrivals(previous_df, new_df)
        )
        target.append(
            joined_df.filter(F.abs("order_lag_days") <= max_gap_days), batch_name
        )

    process_available_batches(combined_df, target.checkpoint, write_batch)


@dataclass(frozen=True)
class _BatchDateRange:
    """The earliest and latest load dates in the buffered batch stored under ``name``."""

    name: str
    first: date
    last: date

    def days_from(self, other: _BatchDateRange) -> int:
        return max(self.first - other.last, other.first - self.last).days


def _store_with_date_range(buffer: Table, df: DataFrame, batch_name: str) -> None:
    """Buffer a batch with its load date range in its name, so that reads can prune out-of-range batches."""
    observation = Observation()
    observed_df = df.observe(
        observation, F.min("load_date").alias("first"), F.max("load_date").alias("last")
    )
    with buffer.trial_append(observed_df) as staged_batch:
        if staged_batch.rows:
            staged_batch.commit(
                "{}_{first}_{last}".format(batch_name, **observation.get)
            )


def _get_batch_date_ranges(buffer: Table) -> dict[str, _BatchDateRange]:
    parts = ((name, *name.split("_")) for name in buffer.batches())
    return {
        batch_name: _BatchDateRange(name, *map(date.fromisoformat, dates))
        for name, batch_name, *dates in parts
    }


def _join_arrivals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the order lines in ``left_df`` to the order headers in ``right_df`` on the order key."""
    lines_df = left_df.select(
        *_LINE_COLUMNS, col("load_date").alias("line_night")
    ).dropna(subset="l_orderkey")
    orders_df = right_df.select(
        *_ORDER_COLUMNS, col("load_date").alias("order_night")
    ).dropna(subset="o_orderkey")
    skew = JoinSkew(
        detect_skewed_keys(lines_df, ["l_orderkey"]),
        detect_skewed_keys(orders_df, ["o_orderkey"]),
    )
    joined_df = skew_aware_join(
        lines_df, orders_df, {"l_orderkey": "o_orderkey"}, crowds=skew
    )
    return joined_df.withColumn("order_lag_days", datediff("order_night", "line_night"))
