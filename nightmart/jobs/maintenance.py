"""Maintenance scenarios. Each loads an extract into a scratch warehouse by load date and runs against that copy."""

from dataclasses import astuple
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from nightmart.feeds import CUSTOMER, FEEDS, LINEITEM, ORDERS, PARTSUPP, SUPPLIER, Feed
from nightmart.jobs.replay import replay_warehouse_loads
from nightmart.operators.unions import union_by_name
from nightmart.plans import maintenance, repairs
from nightmart.plans.mart import get_mart_table
from nightmart.plans.nightly import update_mart
from nightmart.plans.star import MART, MartTable
from nightmart.session import run_concurrently
from nightmart.sources.extract import ExtractReader, load_dates
from nightmart.sources.summaries import create_local_dataframe
from nightmart.streaming.promotion import promote
from nightmart.warehouse import Warehouse

_TABLE_ID_SCHEMA = "layer string, table_name string"
_CORRECTIONS_SCHEMA = (
    f"{_TABLE_ID_SCHEMA}, rows_deleted bigint, rows_inserted bigint, row_count bigint"
)
_COMPACTIONS_SCHEMA = f"{_TABLE_ID_SCHEMA}, files_before bigint, files_after bigint, rows_kept bigint, row_count bigint"


def refresh_mart_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of a mart refresh with no new data: only unresolved fact rows are inserted again."""
    extract = ExtractReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "idle")
    loaded_dates = list(replay_warehouse_loads(extract, warehouse))
    counts_before = {
        table: get_mart_table(warehouse, table).row_count() for table in MART
    }
    if loaded_dates:
        update_mart(warehouse.reopened(), loaded_dates[-1] + timedelta(days=1))

    def summarize_table(table: MartTable) -> DataFrame:
        df = get_mart_table(warehouse, table).read()
        return df.agg(
            lit(table.name).alias("table_name"),
            lit(counts_before[table]).cast("long").alias("rows_before"),
            (count("*") - counts_before[table]).alias("rows_added"),
            count("*").alias("rows_after"),
            count_if(table.is_unresolved()).alias("unresolved_rows"),
        )

    return union_by_name(map(summarize_table, MART))


def retract_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all loads, roll back the second one, and count the rows deleted and inserted per table."""
    extract = ExtractReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "retract")
    loaded_dates = list(replay_warehouse_loads(extract, warehouse, through_raw=True))
    corrections = maintenance.retract_night(
        warehouse, loaded_dates[1] if len(loaded_dates) > 1 else date.max
    )
    return create_local_dataframe(spark, map(astuple, corrections), _CORRECTIONS_SCHEMA)


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact CORE and the mart just before the last load, and report file and row counts before and after."""
    extract = ExtractReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "compact")
    pending_loads = replay_warehouse_loads(extract, warehouse)
    for _ in load_dates(*extract.raws(*FEEDS).values())[:-1]:
        next(pending_loads)
    compactions = maintenance.compact_warehouse(warehouse)
    warehouse.remove_superseded()
    list(pending_loads)

    tables = maintenance.get_core_and_mart_tables(warehouse)
    rows = [
        (*astuple(result), tables[result.layer, result.table_name].row_count())
        for result in compactions
    ]
    return create_local_dataframe(spark, rows, _COMPACTIONS_SCHEMA)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess rows quarantined for number or date format errors, and report the outcome for each invalid value."""
    extract = ExtractReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "repair")

    def promote_and_repair(feed: Feed) -> DataFrame:
        tables = warehouse.feed(feed)
        promote(extract.raw_stream(feed), feed, tables.core, tables.unfit_rows)
        repairs.replay_quarantine(tables)
        return tables.repairs.read()

    return union_by_name(
        run_concurrently(
            spark, promote_and_repair, (CUSTOMER, SUPPLIER, PARTSUPP, ORDERS, LINEITEM)
        )
    )
