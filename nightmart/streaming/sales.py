"""Mart tables maintained incrementally by joining a stream of cleaned order lines to static parent tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from nightmart.feeds import LINEITEM, ORDERS, Feed, build_core_schema
from nightmart.operators.merges import find_new_rows
from nightmart.plans.star import FACT, CoreFrames, buyers
from nightmart.session import run_concurrently
from nightmart.sources.scratch import materialize, materialize_if_large
from nightmart.sources.tables import Table
from nightmart.streaming.batches import process_available_batches

BUYER_COUNTS_SCHEMA = build_core_schema(["n_nationkey"]).add(
    "customer_number", LongType()
)


def append_fact_rows(
    lines_df: DataFrame, parents: CoreFrames, fact_table: Table
) -> None:
    """Append fact rows for each new order line exactly once, without reading earlier lines or the fact table."""
    parents = _materialize_parent_keys(parents)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        fact_table.append(
            FACT.rows(_build_core_for_lines(batch_df, parents)), batch_name
        )

    process_available_batches(
        lines_df.select(*FACT.columns_read(LINEITEM)),
        fact_table.checkpoint,
        write_batch,
    )


def update_buyer_counts(
    lines_df: DataFrame, parents: CoreFrames, counts_table: Table
) -> None:
    """Maintain the exact count of distinct buyers per nation key in ``counts_table``.

    Previously counted buyers are stored in a state table alongside it, so each batch adds only new buyers.
    """
    parents, buyer_key = _materialize_parent_keys(parents), ["n_nationkey", "c_custkey"]
    state_table = Table(counts_table.folder / "_buyers", build_core_schema(buyer_key))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        buyers_df = materialize(
            buyers(_build_core_for_lines(batch_df, parents)).distinct(), "buyers"
        )
        state_table.append(
            find_new_rows(buyers_df, state_table.read(), buyer_key, null_safe=True),
            batch_name,
        )
        delta_df = state_table.read([batch_name]).select(
            "n_nationkey", col("c_custkey").isNotNull().cast("long")
        )
        by_nation = counts_table.read().union(delta_df).groupBy("n_nationkey")
        counts_table.replace(
            by_nation.agg(F.sum("customer_number").alias("customer_number")), batch_name
        )

    process_available_batches(
        lines_df.select("l_orderkey"), counts_table.checkpoint, write_batch
    )


def _materialize_parent_keys(parents: CoreFrames) -> CoreFrames:
    """Materialize the parent tables' join columns once for all batches, sorted by key to enable data skipping."""

    def materialize_parent(feed: Feed) -> DataFrame:
        return materialize(
            parents[feed]
            .select(*FACT.columns_read(feed))
            .sortWithinPartitions(*feed.key),
            feed.name,
        )

    return dict(
        zip(
            parents,
            run_concurrently(parents[ORDERS].sparkSession, materialize_parent, parents),
        )
    )


def _build_core_for_lines(lines_df: DataFrame, parents: CoreFrames) -> CoreFrames:
    return FACT.around(materialize_if_large(lines_df, "lines"), parents)
