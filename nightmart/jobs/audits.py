"""Data quality checks. Checks on archived files require an extract; the others also accept a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.feeds import CUSTOMER, FEEDS, LINEITEM, ORDERS, PARTSUPP, SUPPLIER
from nightmart.jobs.layers import open_layers
from nightmart.operators.ranking import frequent_values
from nightmart.plans import audits
from nightmart.plans.customers import resolve_customer_entities
from nightmart.plans.star import DIM_CUSTOMER, DIM_ORDERS, DIM_SUPPLIER
from nightmart.sources.extract import ExtractReader
from nightmart.sources.scratch import scratch_folder
from nightmart.sources.tables import Table, rebalance_for_write

_HOT_KEY_THRESHOLD = 0.01


def staged_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived lines that would fail a load, and return the location and reason of each error."""
    errors_df = audits.find_line_errors(
        ExtractReader(spark, data_dir).archived_lines(*FEEDS)
    )
    quarantine = Table(scratch_folder(spark, "bad_lines"), errors_df.schema)
    quarantine.append(rebalance_for_write(errors_df))
    return quarantine.read().select(
        "file_name", "load_date", "line_no", "column_name", "reason"
    )


def resent_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the previously delivered lines in each archived file, which would be loaded as duplicates."""
    return audits.count_resent_lines(
        ExtractReader(spark, data_dir).archived_lines(*FEEDS)
    )


def core_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the RAW values that would fail promotion, with the reason and occurrence count."""
    return audits.find_invalid_values(open_layers(spark, data_dir).raws(*FEEDS))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each RAW column: null count, maximum length and approximate distinct count."""
    return audits.profile_columns(open_layers(spark, data_dir).raws(*FEEDS))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile RAW and CORE row counts and count new keys, per feed and load date."""
    layers = open_layers(spark, data_dir)
    return audits.layer_balance(layers.raws(*FEEDS), layers.cores(*FEEDS))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in CORE, which cause join fan-out in the mart."""
    return audits.find_duplicate_keys(open_layers(spark, data_dir).cores(*FEEDS))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent in CORE, which mart lookups silently resolve to null."""
    return audits.find_orphan_keys(open_layers(spark, data_dir).cores(*FEEDS))


def missing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold without a matching supplier offer, whose order lines have no supply cost in the mart."""
    layers = open_layers(spark, data_dir)
    return audits.find_missing_offers(layers.core(LINEITEM), layers.core(PARTSUPP))


def late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay in days of late-arriving parent rows for each foreign key."""
    return audits.measure_parent_delays(open_layers(spark, data_dir).cores(*FEEDS))


def missed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving order lines that the nightly refresh skips because their order already exists."""
    layers = open_layers(spark, data_dir)
    return audits.find_late_lines(
        layers.at_rest(layers.core(LINEITEM).select(*LINEITEM.key, "load_date"))
    )


def stale_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, customers and suppliers whose dimension rows are stale because merges are insert-only."""
    core_dfs = open_layers(spark, data_dir).cores(ORDERS, CUSTOMER, SUPPLIER)
    return audits.find_stale_keys(core_dfs, [DIM_ORDERS, DIM_CUSTOMER, DIM_SUPPLIER])


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order totals that differ from their lines by more than 1, indicating missing lines or misparsed amounts."""
    layers = open_layers(spark, data_dir)
    return audits.find_total_mismatches(layers.core(ORDERS), layers.core(LINEITEM))


def hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed order, product, supplier and customer keys that account for at least 1% of a feed's rows."""
    layers = open_layers(spark, data_dir)
    line_keys_df = frequent_values(
        layers.raw(LINEITEM),
        ["l_orderkey", "l_partkey", "l_suppkey"],
        _HOT_KEY_THRESHOLD,
    )
    order_keys_df = frequent_values(
        layers.raw(ORDERS), ["o_custkey"], _HOT_KEY_THRESHOLD
    )
    return line_keys_df.union(order_keys_df).withColumnRenamed(
        "row_count", "approx_rows"
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer keys that refer to the same company, which the dashboard counts as separate customers."""
    return resolve_customer_entities(open_layers(spark, data_dir).core(CUSTOMER))
