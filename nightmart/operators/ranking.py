"""Top-N rows, global row numbers and frequent values, without moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from nightmart.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position`` column.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so a task sends at most
    ``limit`` rows per group regardless of group size.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 0-based row ``number`` following the total order ``order_by``. Unlike a global window, this runs in parallel.

    Each sorted partition numbers its own rows. Only the totals, one row per partition, are accumulated and broadcast.
    """
    position_cols = {
        "task": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols), "sorted")
    partition_stats_df = sorted_df.groupBy("task").agg(
        count("*").alias("size"), F.min("number").alias("first")
    )
    offset = F.sum("size").over(Window.orderBy("task")) - col("size") - col("first")
    joined_df = sorted_df.join(
        broadcast(partition_stats_df.select("task", offset.alias("shift"))), "task"
    )
    return materialize(
        joined_df.select(*df.columns, (col("number") + col("shift")).alias("number")),
        "numbered",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return ``column_name``, ``key_value`` and ``row_count`` for values in at least a ``min_support`` fraction of rows.

    The first pass finds at most ``2 / min_support`` candidates per column, guaranteed to include every frequent
    value (Misra and Gries, 1982). The second counts the candidates exactly. Neither pass shuffles the full key set.
    """
    candidates = df.freqItems(list(columns), min_support / 2).first()
    candidates_df = df.select(
        *(
            when(col(name).isin(values), col(name)).alias(name)
            for name, values in zip(columns, candidates)
        )
    )
    counts_df = (
        candidates_df.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
        .withColumn("total", F.sum("row_count").over(Window.partitionBy("column_name")))
    )
    is_frequent = col("key_value").isNotNull() & (
        col("row_count") / col("total") >= min_support
    )
    return counts_df.filter(is_frequent).drop("total")
