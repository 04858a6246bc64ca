"""Jobs that restore archived landing files and replay them in load date order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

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
from nightmart.jobs.replay import restore_landings
from nightmart.operators.unions import union_by_name
from nightmart.plans.dashboard import read_dashboard
from nightmart.plans.imports import import_raw
from nightmart.plans.ingestion import ingest_nights, rebuild_feed
from nightmart.plans.loading import load_nights
from nightmart.plans.nightly import run_night
from nightmart.session import run_concurrently
from nightmart.sources.extract import ExtractReader, load_dates
from nightmart.sources.locations import Location
from nightmart.sources.scratch import scratch_folder
from nightmart.sources.summaries import create_local_dataframe
from nightmart.warehouse import Warehouse


def ingest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each region file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, REGION)


def ingest_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each nation file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, NATION)


def ingest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each customer file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, CUSTOMER)


def ingest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each supplier file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, SUPPLIER)


def ingest_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each product file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, PART)


def ingest_partsupp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each supplier offer file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, PARTSUPP)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, ORDERS)


def ingest_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order line file atomically and exactly once, and return the CORE table."""
    return _ingest_archived_feed(spark, data_dir, LINEITEM)


def load_raw_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order line files and return the RAW table, with integers cast and other fields unchanged."""
    tables = Warehouse.in_scratch(spark, "load").feed(LINEITEM)
    load_nights(tables, restore_landings(ExtractReader(spark, data_dir), LINEITEM))
    return tables.raw.read()


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds into RAW and report each file's status: loaded, unchanged or rejected."""
    warehouse = Warehouse.in_scratch(spark, "load")
    landing_dirs = restore_landings(ExtractReader(spark, data_dir), *FEEDS)

    def load_feed(feed: Feed) -> DataFrame:
        tables = warehouse.feed(feed)
        load_nights(tables, landing_dirs)
        return tables.loads.read()

    raw_row_count = (
        F.sum("rows_added")
        .over(Window.partitionBy("file_name").orderBy("load_date"))
        .alias("raw_rows")
    )
    loads_df = union_by_name(run_concurrently(spark, load_feed, FEEDS))
    return loads_df.select(
        "file_name",
        "load_date",
        "status",
        "data_lines",
        "bad_lines",
        "rows_added",
        raw_row_count,
    )


def rebuild_blocked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders in strict mode, which an invalid row may block, then rebuild the feed and return its CORE table."""
    warehouse = Warehouse.in_scratch(spark, "rebuild")
    landing_dirs = restore_landings(ExtractReader(spark, data_dir), ORDERS)
    ingest_nights(warehouse.feed(ORDERS), landing_dirs)
    return rebuild_feed(warehouse, ORDERS, landing_dirs).core.read()


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every load date and report each run's result per mart table."""
    warehouse = Warehouse.in_scratch(spark, "nightly", in_catalog=True)
    for load_date, landing_dir in _restore_all_landings(
        ExtractReader(spark, data_dir)
    ).items():
        run_night(warehouse, landing_dir.uri, load_date)
    results_df = warehouse.nights.read().select("load_date", "status", inline("tables"))
    return results_df.select(
        "load_date", "table_name", "status", "rows_written", "row_count"
    )


def nightly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by stopping each nightly run between RAW and CORE and restarting it; return the dashboard."""
    warehouse = Warehouse.in_scratch(spark, "nightly", in_catalog=True)
    for load_date, landing_dir in _restore_all_landings(
        ExtractReader(spark, data_dir)
    ).items():
        run_night(warehouse, landing_dir.uri, load_date, stop_after_raw=True)
        warehouse = warehouse.reopened()
        run_night(warehouse, landing_dir.uri, load_date)
    return read_dashboard(warehouse)


def nightly_run_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nightly loads, quarantining invalid rows so they cannot block the mart, and return the dashboard."""
    warehouse = Warehouse.in_scratch(spark, "nightly", in_catalog=True)
    for load_date, landing_dir in _restore_all_landings(
        ExtractReader(spark, data_dir)
    ).items():
        run_night(warehouse, landing_dir.uri, load_date, set_aside=True)
    return read_dashboard(warehouse)


def imported_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the 16 RAW and CORE tables from the extract, and return their column and row counts."""
    warehouse = Warehouse.in_scratch(spark, "import", in_catalog=True)
    import_raw(warehouse, ExtractReader(spark, data_dir).raws(*FEEDS))
    sizes = [
        (
            layer,
            tables.feed.name,
            len(spark.table(table.catalog_name).columns),
            table.row_count(),
        )
        for tables in map(warehouse.feed, FEEDS)
        for layer, table in [("raw", tables.raw), ("core", tables.core)]
    ]
    return create_local_dataframe(
        spark,
        sizes,
        "layer string, table_name string, column_count int, row_count bigint",
    )


def _ingest_archived_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    tables = Warehouse.in_scratch(spark, "ingest").feed(feed)
    ingest_nights(tables, restore_landings(ExtractReader(spark, data_dir), feed))
    return tables.core.read()


def _restore_all_landings(extract: ExtractReader) -> dict[date, Location]:
    """Restore a landing directory for each archived load date, including dates with no feed files."""
    landing_dirs = restore_landings(extract, *FEEDS)
    empty_dir = scratch_folder(extract.spark, "landing").make_folder()
    return {
        day: landing_dirs.get(day, empty_dir)
        for day in load_dates(extract.archived_lines(*FEEDS))
    }
