"""Streaming jobs that incrementally maintain tables from an extract's rows."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.feeds import CUSTOMER, LINEITEM, NATION, ORDERS, build_core_schema
from nightmart.jobs.replay import replay_raw_loads
from nightmart.operators.cleaning import clean
from nightmart.operators.faults import build_quarantine_schema
from nightmart.plans.mart import get_mart_table
from nightmart.plans.star import FACT
from nightmart.sources.extract import ORDER_CHANGES_SCHEMA, ExtractReader
from nightmart.sources.scratch import scratch_folder
from nightmart.sources.tables import Table
from nightmart.streaming.changes import CdcTable
from nightmart.streaming.pairing import PAIRS_SCHEMA, join_lines_with_orders
from nightmart.streaming.resent import append_unseen_rows
from nightmart.streaming.sales import (
    BUYER_COUNTS_SCHEMA,
    update_buyer_counts,
    append_fact_rows,
)
from nightmart.warehouse import Warehouse


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC stream of inserts, updates and deletes into the orders table and return the result."""
    extract = ExtractReader(spark, data_dir)
    scratch_dir = scratch_folder(spark, "changed_orders")
    orders_table = CdcTable(
        Table(scratch_dir / "orders", build_core_schema(ORDERS.columns)), ORDERS
    )
    orders_table.settled.replace(extract.core(ORDERS))
    quarantine_table = Table(
        scratch_dir / "unfit_rows", build_quarantine_schema(ORDER_CHANGES_SCHEMA)
    )
    orders_table.follow(extract.order_change_stream(), quarantine_table)
    orders_table.fold()
    return orders_table.read()


def stream_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the fact table from the line item stream without rereading processed line items."""
    extract = ExtractReader(spark, data_dir)
    fact_table = get_mart_table(Warehouse.in_scratch(spark, "stream"), FACT)
    append_fact_rows(
        _stream_clean_lineitems(extract),
        extract.cores(ORDERS, CUSTOMER, NATION),
        fact_table,
    )
    return fact_table.read()


def stream_customers_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain distinct buyer counts per nation key from the line item stream."""
    extract = ExtractReader(spark, data_dir)
    counts_table = Warehouse.in_scratch(spark, "stream").mart_table(
        "buyer_counts", BUYER_COUNTS_SCHEMA
    )
    update_buyer_counts(
        _stream_clean_lineitems(extract),
        extract.cores(ORDERS, CUSTOMER, NATION),
        counts_table,
    )
    return counts_table.read()


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and persist the cleaned line item stream, regardless of how often or how late duplicates arrive."""
    deduplicated_table = Table(
        scratch_folder(spark, "distinct_lines"),
        build_core_schema(LINEITEM.columns),
        sorted_by="l_orderkey",
    )
    append_unseen_rows(
        _stream_clean_lineitems(ExtractReader(spark, data_dir)), deduplicated_table
    )
    return deduplicated_table.read()


def stream_lines_meet_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join line items to orders loaded up to two days apart, restarting the stream-stream join for each load date."""
    extract = ExtractReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "stream")
    lineitem_tables = warehouse.feed(LINEITEM)
    order_tables = warehouse.feed(ORDERS)
    joined_table = warehouse.mart_table("lines_with_orders", PAIRS_SCHEMA)
    streams = clean(lineitem_tables.raw.stream(), LINEITEM), clean(
        order_tables.raw.stream(), ORDERS
    )
    for _ in replay_raw_loads(extract, lineitem_tables, order_tables):
        join_lines_with_orders(*streams, joined_table)
    return joined_table.read()


def _stream_clean_lineitems(extract: ExtractReader) -> DataFrame:
    return clean(extract.raw_stream(LINEITEM), LINEITEM)
