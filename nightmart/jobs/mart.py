"""Jobs that build the mart from an extract's RAW tables, as a full build or nightly incremental refreshes."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from nightmart.feeds import CUSTOMER, NATION
from nightmart.jobs.replay import MartReplay, build_full_mart, replay_table_refreshes
from nightmart.operators.unions import union_by_name
from nightmart.plans import customers, mart, sales
from nightmart.plans.dashboard import build_dashboard, publish_dashboard, read_dashboard
from nightmart.plans.star import (
    DIM_CUSTOMER,
    DIM_LINEITEM,
    DIM_LINEITEM_BY_LINE,
    DIM_NATION,
    DIM_ORDERS,
    DIM_PART,
    DIM_SUPPLIER,
    FACT,
    MART,
    NULL_SAFE_FACT,
    MartTable,
    buyers,
)
from nightmart.sources.extract import ExtractReader, load_dates
from nightmart.sources.scratch import materialize
from nightmart.sources.summaries import create_local_dataframe
from nightmart.warehouse import Warehouse


def customers_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard of distinct buyers per nation directly from the extract's typed tables."""
    extract = ExtractReader(spark, data_dir)
    core_dfs = {feed: extract.table(feed.name) for feed in FACT.feeds}
    return build_dashboard(buyers(core_dfs), core_dfs[NATION])


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven mart tables and return the row, distinct key and unresolved row counts for each."""
    warehouse = build_full_mart(ExtractReader(spark, data_dir), MART)

    def summarize_table(table: MartTable) -> DataFrame:
        key_columns = table.columns if table is FACT else table.columns[:1]
        df = mart.get_mart_table(warehouse, table).read()
        is_unresolved = table.is_unresolved()
        key_counts_df = df.groupBy(*key_columns).agg(
            count("*").alias("rows"), count_if(is_unresolved).alias("unresolved")
        )
        return key_counts_df.agg(
            lit(table.name).alias("table_name"),
            F.sum("rows").alias("row_count"),
            count("*").alias("distinct_keys"),
            F.sum("unresolved").alias("unresolved_rows"),
        )

    return union_by_name(map(summarize_table, MART)).fillna(0)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, linking each line item to its order, product, supplier, customer and nation."""
    return _build_mart_table(spark, data_dir, FACT)


def build_dim_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nation dimension, enriched with the region name and comment."""
    return _build_mart_table(spark, data_dir, DIM_NATION)


def build_dim_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line item dimension, enriched with the supplier offer's stock, unit cost and comment."""
    return _build_mart_table(spark, data_dir, DIM_LINEITEM)


def build_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table: one row per line item, with revenue and the customer, brand and cost as of its load date."""
    core_dfs = ExtractReader(spark, data_dir).cores(*sales.SALES_FEEDS)
    return sales.build_sales_table(
        Warehouse.in_scratch(spark, "sales"), core_dfs
    ).read()


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard view once, after the initial load, and read it after the last refresh."""
    replay = MartReplay(
        ExtractReader(spark, data_dir), [FACT, DIM_NATION], in_catalog=True
    )
    for load_date in replay.play():
        if load_date == replay.nights[0]:
            publish_dashboard(replay.warehouse)
    return read_dashboard(replay.warehouse)


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the whole mart for each load date and return the rows written and total row count per table."""
    replay = MartReplay(ExtractReader(spark, data_dir), MART)
    table_sizes = [
        (load_date, size.table_name, size.rows_written, size.row_count)
        for load_date in replay.play()
        for size in mart.get_table_sizes(replay.warehouse, load_date.isoformat())
    ]
    return create_local_dataframe(
        spark,
        table_sizes,
        "load_date date, table_name string, rows_written bigint, row_count bigint",
    )


def refresh_mart_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop the final refresh before its last two tables, then rerun it in full."""
    replay = MartReplay(ExtractReader(spark, data_dir), MART)
    is_latest_load = col("load_date") == max(replay.nights, default=None)
    mart.build_mart(replay.warehouse, replay.core_where(~is_latest_load))
    sizes_before = mart.get_table_sizes(replay.warehouse)

    completed_tables = [
        table for table in MART if table not in (DIM_LINEITEM, DIM_PART)
    ]
    incremental_dfs = replay.core_where(is_latest_load)
    mart.refresh_mart(
        replay.warehouse, replay.core, completed_tables, arrived=incremental_dfs
    )
    restarted_warehouse = replay.warehouse.reopened()
    mart.refresh_mart(restarted_warehouse, replay.core, arrived=incremental_dfs)

    table_sizes = [
        (old.table_name, old.row_count, new.row_count)
        for old, new in zip(sizes_before, mart.get_table_sizes(restarted_warehouse))
    ]
    return create_local_dataframe(
        spark, table_sizes, "table_name string, rows_before bigint, rows_after bigint"
    )


def refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly merges into the fact table. Rows with a null key never match and are reinserted on every load."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), FACT)


def refresh_fact_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly null-safe merges into the fact table, so each unresolved row is inserted only once."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), NULL_SAFE_FACT)


def refresh_dim_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly merges into the nation dimension, keeping each nation and its region as first loaded."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), DIM_NATION)


def refresh_dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly merges into the order dimension, keeping each order as first loaded."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), DIM_ORDERS)


def refresh_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly merges into the customer dimension, keeping each customer as first loaded."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), DIM_CUSTOMER)


def refresh_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly merges into the supplier dimension, keeping each supplier as first loaded."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), DIM_SUPPLIER)


def refresh_dim_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly line item dimension merges on order key, which skip late-arriving lines of existing orders."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), DIM_LINEITEM)


def refresh_dim_lineitem_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly line item dimension merges on order key and line number, which insert late-arriving lines."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), DIM_LINEITEM_BY_LINE)


def refresh_dim_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly full reloads of the product dimension, keeping it in sync with CORE."""
    return replay_table_refreshes(ExtractReader(spark, data_dir), DIM_PART)


def repair_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with CORE after the nightly merges and return the deleted and inserted rows."""
    replay = MartReplay(ExtractReader(spark, data_dir), [FACT])
    replay.play_all()
    return mart.repair_mart_table(replay.warehouse, replay.core, FACT)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each nightly load to maintain one current row per customer (SCD Type 1)."""
    return customers.get_current_customers_table(
        _replay_customer_updates(spark, data_dir, customers.update_current_customers)
    ).read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every customer version and its validity period across the nightly loads (SCD Type 2)."""
    return customers.CustomerHistory(
        _replay_customer_updates(spark, data_dir, customers.update_customer_versions)
    ).read()


def _build_mart_table(
    spark: SparkSession, data_dir: str, table: MartTable
) -> DataFrame:
    return mart.get_mart_table(
        build_full_mart(ExtractReader(spark, data_dir), [table]), table
    ).read()


def _replay_customer_updates(
    spark: SparkSession,
    data_dir: str,
    update: Callable[[Warehouse, DataFrame, date], None],
) -> Warehouse:
    """Create a warehouse, call ``update`` with each load date's cleaned customers, and return the warehouse."""
    warehouse = Warehouse.in_scratch(spark, "customers")
    customers_df = materialize(
        ExtractReader(spark, data_dir).core(CUSTOMER),
        "core_customer",
        partition_by="load_date",
    )
    for load_date in load_dates(customers_df):
        update(warehouse, customers_df.filter(col("load_date") == load_date), load_date)
    return warehouse
