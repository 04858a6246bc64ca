"""Jobs that promote an extract's RAW tables to persisted CORE tables using checkpointed streams."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightmart.feeds import (
    CUSTOMER,
    FEEDS,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
    Feed,
)
from nightmart.jobs.replay import replay_raw_loads
from nightmart.operators.faults import build_quarantine_schema
from nightmart.plans.ingestion import promote_pending
from nightmart.session import run_concurrently
from nightmart.sources.extract import ORDER_CHANGES_SCHEMA, ExtractReader
from nightmart.sources.scratch import scratch_folder
from nightmart.sources.summaries import create_local_dataframe
from nightmart.sources.tables import PREVIEW_ROWS, Table
from nightmart.streaming.changes import filter_inserts
from nightmart.streaming.promotion import promote
from nightmart.warehouse import Warehouse

_PROMOTIONS_SCHEMA = "table_name string, load_date date, status string, core_rows bigint, pending_rows bigint"


def core_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW regions to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, REGION)


def core_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW nations to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, NATION)


def core_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW customers to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, CUSTOMER)


def core_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW suppliers to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, SUPPLIER)


def core_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW products to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, PART)


def core_partsupp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW supplier offers to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, PARTSUPP)


def core_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW orders to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, ORDERS)


def core_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and promote RAW line items to CORE, quarantining invalid rows."""
    return _promote_feed(spark, data_dir, LINEITEM)


def promote_insert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append insert actions from the order CDC stream to CORE. Updates add a row and deletes are ignored."""
    scratch_dir = scratch_folder(spark, "inserted_orders")
    core_table = Table(
        scratch_dir / "core",
        StructType([ORDER_CHANGES_SCHEMA["change_id"], *ORDERS.core_schema]),
    )
    quarantine_table = Table(
        scratch_dir / "unfit_rows", build_quarantine_schema(ORDER_CHANGES_SCHEMA)
    )
    promote(
        filter_inserts(ExtractReader(spark, data_dir).order_change_stream()),
        ORDERS,
        core_table,
        quarantine_table,
    )
    return core_table.read()


def promote_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote every feed in strict mode and report its status and CORE and pending row counts per load date."""
    extract = ExtractReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "strict")

    def promote_nightly(feed: Feed) -> list[tuple]:
        tables, results = warehouse.feed(feed), []
        for load_date in replay_raw_loads(extract, tables):
            status = "blocked" if promote_pending(tables) else "promoted"
            results.append(
                (
                    feed.raw_name,
                    load_date,
                    status,
                    tables.core.row_count(),
                    tables.pending_rows(),
                )
            )
        return results

    return create_local_dataframe(
        spark,
        chain(*run_concurrently(spark, promote_nightly, FEEDS)),
        _PROMOTIONS_SCHEMA,
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 arbitrary cleaned line items to spot-check a load. The scan stops at the limit."""
    return ExtractReader(spark, data_dir).core(LINEITEM).limit(PREVIEW_ROWS)


def _promote_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    tables = Warehouse.in_scratch(spark, "core").feed(feed)
    promote(
        ExtractReader(spark, data_dir).raw_stream(feed),
        feed,
        tables.core,
        tables.unfit_rows,
    )
    return tables.core.read()
