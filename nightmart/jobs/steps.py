"""Jobs that run individual pipeline steps on an extract so their output can be inspected in isolation."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from nightmart.feeds import (
    CUSTOMER,
    FEEDS,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
    Feed,
    Field,
    FieldKind,
)
from nightmart.functions.numbers import normalize_decimal_separator
from nightmart.jobs.layers import DerivedLayers
from nightmart.jobs.replay import (
    build_full_mart,
    replay_raw_loads,
    replay_table_refreshes,
    restore_landings,
)
from nightmart.operators.cleaning import core_value, is_unfit_value
from nightmart.operators.parsing import split_lines
from nightmart.operators.unions import union_by_name
from nightmart.plans import audits, dashboard, mart, star
from nightmart.plans.gains import missing_rows
from nightmart.plans.ingestion import ingest_nights, promote_pending
from nightmart.plans.loading import load_nights
from nightmart.session import run_concurrently
from nightmart.sources.extract import ExtractReader, load_dates
from nightmart.sources.landing import create_empty_lines, read_lines
from nightmart.sources.locations import Location
from nightmart.sources.tables import PREVIEW_ROWS, Table
from nightmart.streaming.batches import process_available_batches
from nightmart.streaming.changes import INSERT, filter_inserts
from nightmart.warehouse import Warehouse


def scan_pipe_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data lines of every pipe-delimited order file into fields, without validation or casting."""
    return _split_files(
        spark, restore_landings(ExtractReader(spark, data_dir), ORDERS), ORDERS
    )


def scan_comma_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data lines of every comma-delimited region file into fields, without validation or casting."""
    return _split_files(
        spark, restore_landings(ExtractReader(spark, data_dir), REGION), REGION
    )


def field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by file and number of fields, splitting on each feed's delimiter."""
    landings = restore_landings(ExtractReader(spark, data_dir), *FEEDS)

    def scan_feed(feed: Feed) -> DataFrame:
        file_name = lit(feed.file_name).alias("file_name")
        delimiter = lit(feed.delimiter).alias("delimiter")
        return _split_files(spark, landings, feed).select(
            file_name, "load_date", delimiter, "field_count"
        )

    lines_df = union_by_name(run_concurrently(spark, scan_feed, FEEDS))
    return lines_df.groupBy(*lines_df.columns).agg(count("*").alias("line_count"))


def refusals_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type, required-field and length violations by layer, column and reason."""
    extract = ExtractReader(spark, data_dir)
    load_errors_df = audits.find_line_errors(extract.archived_lines(*FEEDS)).select(
        lit("raw").alias("layer"),
        "column_name",
        "reason",
        lit(1).cast("long").alias("occurrences"),
    )
    promotion_errors_df = audits.find_invalid_values(extract.raws(*FEEDS)).withColumn(
        "layer", lit("core")
    )
    grouped_errors = load_errors_df.union(
        promotion_errors_df.select(*load_errors_df.columns)
    ).groupBy("layer", "column_name", "reason")
    return grouped_errors.agg(F.sum("occurrences").alias("refusals"))


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every product file into RAW and return the table. Loading rounds list prices to whole units."""
    tables = Warehouse.in_scratch(spark, "load").feed(PART)
    load_nights(tables, restore_landings(ExtractReader(spark, data_dir), PART))
    return tables.raw.read()


def load_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RAW supplier offers added per load date. Unchanged files are skipped and changed files load in full."""
    tables = Warehouse.in_scratch(spark, "load").feed(PARTSUPP)
    load_nights(tables, restore_landings(ExtractReader(spark, data_dir), PARTSUPP))
    return tables.raw.read().groupBy("load_date").agg(count("*").alias("rows_added"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every customer file into RAW and read the table through the catalog, as a SQL user would."""
    tables = Warehouse.in_scratch(spark, "load", in_catalog=True).feed(CUSTOMER)
    load_nights(tables, restore_landings(ExtractReader(spark, data_dir), CUSTOMER))
    return spark.table(tables.raw.catalog_name)


def ingest_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest suppliers into CORE, quarantining invalid rows so they do not block promotion."""
    tables = Warehouse.in_scratch(spark, "ingest").feed(SUPPLIER)
    ingest_nights(
        tables,
        restore_landings(ExtractReader(spark, data_dir), SUPPLIER),
        set_aside=True,
    )
    return tables.core.read()


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 arbitrary RAW orders, without cleaning."""
    return ExtractReader(spark, data_dir).raw(ORDERS).limit(PREVIEW_ROWS)


def stream_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the RAW supplier stream after each load and return every row once, with its micro-batch number."""
    warehouse = Warehouse.in_scratch(spark, "changes")
    tables = warehouse.feed(SUPPLIER)
    schema = SUPPLIER.raw_schema.add("change_action", "string").add(
        "batch_number", "long"
    )
    sink_table = Table(warehouse.root / "seen", schema)

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        metadata_columns = {
            "change_action": lit(INSERT),
            "batch_number": lit(batch_id).cast("long"),
        }
        sink_table.append(batch_df.withColumns(metadata_columns), batch_id)

    for _ in replay_raw_loads(ExtractReader(spark, data_dir), tables):
        process_available_batches(
            tables.raw.stream(), sink_table.checkpoint, append_batch
        )
    return sink_table.read()


def stream_raw_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote RAW orders to CORE with a stream that is stopped and resumed for each nightly load."""
    tables = Warehouse.in_scratch(spark, "core").feed(ORDERS)
    for _ in replay_raw_loads(ExtractReader(spark, data_dir), tables):
        promote_pending(tables, set_aside=True)
    return tables.core.read()


def filter_insert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the order CDC events to the insert actions that promotion consumes, without cleaning."""
    return filter_inserts(ExtractReader(spark, data_dir).order_changes())


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run promotion: return the cleaned customers without persisting them."""
    return ExtractReader(spark, data_dir).core(CUSTOMER)


def trim_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct quoted string before and after trimming quotes."""
    return _convert_distinct_values(spark, data_dir, FieldKind.QUOTED, core_value)


def trim_quotes_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct padded string before and after trimming quotes and padding."""
    return _convert_distinct_values(spark, data_dir, FieldKind.PADDED, core_value)


def trim_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct comment before and after trimming surrounding quotes, spaces and periods."""
    return _convert_distinct_values(spark, data_dir, FieldKind.COMMENT, core_value)


def replace_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct numeric string before and after normalizing its decimal separator to a point."""
    return _convert_distinct_values(
        spark,
        data_dir,
        FieldKind.NUMBER,
        lambda field: normalize_decimal_separator(col(field.name)),
    )


def cast_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct numeric string with its parsed value, or null if invalid."""
    return _convert_distinct_values(
        spark, data_dir, FieldKind.NUMBER, _core_value_or_null
    )


def parse_short_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its parsed date, or null if invalid."""
    return _convert_distinct_values(
        spark, data_dir, FieldKind.DATE, _core_value_or_null
    )


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fact table build: return its rows without persisting them."""
    return _derive_mart_table(spark, data_dir, star.FACT)


def dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the order dimension build: return cleaned orders without the customer key."""
    return _derive_mart_table(spark, data_dir, star.DIM_ORDERS)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the customer dimension build: return cleaned customers without the nation key."""
    return _derive_mart_table(spark, data_dir, star.DIM_CUSTOMER)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the supplier dimension build: return cleaned suppliers without the nation key."""
    return _derive_mart_table(spark, data_dir, star.DIM_SUPPLIER)


def dim_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the product dimension build: return all cleaned products."""
    return _derive_mart_table(spark, data_dir, star.DIM_PART)


def dim_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the line item dimension build: return cleaned line items joined to their supplier offers."""
    return _derive_mart_table(spark, data_dir, star.DIM_LINEITEM)


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh: return the rows the latest load would insert into a fact table built from earlier loads."""
    extract = ExtractReader(spark, data_dir)
    core_dfs = extract.cores(*star.FACT.feeds)
    latest_load_date = max(load_dates(*map(extract.raw, core_dfs)), default=None)
    previous_core_dfs = {
        feed: df.filter(col("load_date") < latest_load_date)
        for feed, df in core_dfs.items()
    }
    return missing_rows(star.FACT, star.FACT.rows(previous_core_dfs), core_dfs)


def append_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill CORE supplier offers in batch mode by appending the cleaned rows for each load date."""
    offers_df = ExtractReader(spark, data_dir).core(PARTSUPP)
    core_table = Warehouse.in_scratch(spark, "core").feed(PARTSUPP).core
    for load_date in load_dates(offers_df):
        core_table.append(
            offers_df.filter(col("load_date") == load_date), load_date.isoformat()
        )
    return core_table.read()


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the order dimension as a catalog table from all of CORE in a single batch."""
    warehouse = build_full_mart(
        ExtractReader(spark, data_dir), [star.DIM_ORDERS], in_catalog=True
    )
    return spark.table(mart.get_mart_table(warehouse, star.DIM_ORDERS).catalog_name)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly insert-only merges on product and supplier, keeping each supplier offer as first loaded."""
    first_offers = star.MartTable(
        "first_offers", PARTSUPP, tuple(PARTSUPP.columns), merge_key=PARTSUPP.key
    )
    return replay_table_refreshes(ExtractReader(spark, data_dir), first_offers)


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the supplier dimension nightly instead of merging, so later versions are included too."""
    return replay_table_refreshes(
        ExtractReader(spark, data_dir), replace(star.DIM_SUPPLIER, merge_key=())
    )


def count_distinct_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per nation key (first dashboard step)."""
    return dashboard.count_customers_by_nation(
        star.buyers(ExtractReader(spark, data_dir).cores(*star.FACT.feeds))
    )


def join_aggregate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join nation names to the buyer counts (second dashboard step)."""
    nations_df = _derive_mart_table(spark, data_dir, star.DIM_NATION)
    return dashboard.add_nation_names(
        count_distinct_by_group(spark, data_dir), nations_df
    )


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort nations by buyer count in descending order (final dashboard step)."""
    return dashboard.sort_by_customer_count(join_aggregate_lookup(spark, data_dir))


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the dashboard view over a mart built from all of CORE in a single batch."""
    warehouse = build_full_mart(
        ExtractReader(spark, data_dir), [star.FACT, star.DIM_NATION], in_catalog=True
    )
    return spark.table(dashboard.publish_dashboard(warehouse))


def _split_files(
    spark: SparkSession, landings: Mapping[date, Location], feed: Feed
) -> DataFrame:
    """Split the data lines of all of a feed's files into fields, adding ``load_date`` and ``field_count``."""
    paths_by_date = {
        load_date: landing_dir / feed.file_name
        for load_date, landing_dir in landings.items()
    }
    lines_by_date = {
        load_date: read_lines(path)
        for load_date, path in paths_by_date.items()
        if path.exists()
    }
    lines_df = union_by_name(
        df.filter(~col("is_header")).withColumn(
            "load_date", lit(load_date).cast("date")
        )
        for load_date, df in (
            lines_by_date or {None: create_empty_lines(spark)}
        ).items()
    )
    return split_lines(lines_df, feed).select(
        "load_date", size("fields").alias("field_count"), *feed.columns
    )


def _derive_mart_table(
    spark: SparkSession, data_dir: str, table: star.MartTable
) -> DataFrame:
    return DerivedLayers(ExtractReader(spark, data_dir)).mart(table)


def _core_value_or_null(field: Field) -> Column:
    return when(~is_unfit_value(field), core_value(field))


def _convert_distinct_values(
    spark: SparkSession, data_dir: str, kind: FieldKind, rule: Callable[[Field], Column]
) -> DataFrame:
    """Count occurrences of each distinct value in every RAW column of the given ``kind`` and apply ``rule`` to it."""
    extract = ExtractReader(spark, data_dir)
    columns_by_feed = {
        feed: [field.name for field in feed.fields if field.kind is kind]
        for feed in FEEDS
    }
    values_df = union_by_name(
        extract.raw(feed).unpivot([], columns, "column_name", "raw_value")
        for feed, columns in columns_by_feed.items()
        if columns
    )
    value_counts_df = values_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("occurrences")
    )
    return value_counts_df.withColumn("clean_value", rule(Field("raw_value", kind)))
