"""Data quality audits of the source feeds and of the effects of the mart's merge rules.

Rows are pre-aggregated by key before every shuffle. Windows only see one aggregated row per load date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    struct,
    when,
)

from nightmart.feeds import FEEDS, FOREIGN_KEYS, Feed, FieldKind
from nightmart.functions.sketches import estimate_distinct
from nightmart.functions.text import strip_trailing_cr
from nightmart.operators.cleaning import unfit_rows
from nightmart.operators.joins import NO_SKEW, JoinSkew, skew_aware_join, anti_join
from nightmart.operators.key_filter import prefilter_by_keys
from nightmart.operators.parsing import is_suspect, leftmost_fault
from nightmart.operators.salting import detect_skewed_keys
from nightmart.operators.unions import union_by_name
from nightmart.plans.star import CoreFrames, MartTable

# The RAW rows of each feed, as delivered.
RawFrames = Mapping[Feed, DataFrame]


def find_line_errors(archive: DataFrame) -> DataFrame:
    """Return the archived lines that would fail a load, unchanged, with their leftmost violation. Uses one scan."""

    def apply_per_feed(rule: Callable[[Feed], Column]) -> Column:
        return coalesce(
            *(when(col("file_name") == feed.file_name, rule(feed)) for feed in FEEDS)
        )

    lines = archive.filter(col("line_no") != 1).withColumn(
        "line", strip_trailing_cr(col("line_text"))
    )
    return lines.filter(apply_per_feed(is_suspect)).select(
        *archive.columns, inline(apply_per_feed(leftmost_fault))
    )


def count_resent_lines(archive: DataFrame) -> DataFrame:
    """Count each archived file's data lines that were seen on an earlier date, are new, or duplicate a new line."""
    line = when(col("line_no") != 1, strip_trailing_cr(col("line_text")))
    line_counts = archive.groupBy("file_name", line.alias("line"), "load_date").agg(
        count(line).alias("copies")
    )
    first_load_date = F.min("load_date").over(Window.partitionBy("file_name", "line"))
    flagged = line_counts.withColumn("is_new", col("load_date") == first_load_date)
    file_counts = flagged.groupBy("file_name", "load_date").agg(
        F.sum("copies").alias("data_lines"),
        F.sum(when(col("is_new"), 0).otherwise(col("copies"))).alias("seen_before"),
        count_if(col("is_new") & (col("copies") > 0)).alias("new_distinct"),
    )
    return file_counts.withColumn(
        "new_repeats", col("data_lines") - col("seen_before") - col("new_distinct")
    )


def find_invalid_values(raw: RawFrames) -> DataFrame:
    """Return each RAW value that fails CORE validation, with its reason and ``occurrences`` per load date."""
    violations = union_by_name(
        unfit_rows(df, feed).select(
            table_name(feed), "load_date", inline_outer("faults")
        )
        for feed, df in raw.items()
    )
    by_value = violations.groupBy(
        "table_name", "column_name", "load_date", "raw_value", "reason"
    )
    return by_value.agg(count("*").alias("occurrences"))


def profile_columns(raw: RawFrames) -> DataFrame:
    """Compute the null count, maximum length and approximate distinct count of each RAW column in one scan."""

    def profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        column_stats = []
        for field in feed.fields:
            value = col(field.name)
            max_length = (
                lit(None).cast("int")
                if field.kind is FieldKind.INTEGER
                else F.max(length(value))
            )
            column_stats.append(
                struct(
                    lit(field.name).alias("column_name"),
                    count("*").alias("row_count"),
                    (count("*") - count(value)).alias("null_count"),
                    max_length.alias("max_length"),
                    estimate_distinct(value).alias("approx_distinct"),
                )
            )
        return df.agg(array(*column_stats).alias("columns")).select(
            table_name(feed), inline("columns")
        )

    return union_by_name(profile_feed(feed, df) for feed, df in raw.items())


def layer_balance(raw: RawFrames, core: CoreFrames) -> DataFrame:
    """Reconcile RAW and CORE row counts per feed and load date, and count the keys new to CORE."""
    delivered = union_by_name(
        df.select(table_name(feed), "load_date") for feed, df in raw.items()
    )
    promoted = union_by_name(
        df.select(table_name(feed), *key_columns(feed), "load_date")
        for feed, df in core.items()
    )

    # Grouping sets give the totals per date and the first date per key with one CORE scan and one large shuffle.
    per_date = ["table_name", "load_date"]
    per_key = ["table_name", "key_1", "key_2"]
    groups = (
        promoted.withColumn(
            "keyed_night", when(col("key_1").isNotNull(), col("load_date"))
        )
        .groupingSets([per_date, per_key], "load_date", *per_key)
        .agg(count("*").alias("rows"), F.min("keyed_night").alias("first"))
    )
    is_total = col("load_date").isNotNull()
    core_stats = groups.select(
        "table_name",
        coalesce("load_date", "first").alias("load_date"),
        when(is_total, col("rows")).alias("core_rows"),
        (~is_total).alias("is_key"),
    )
    combined = delivered.withColumn("is_raw", lit(True)).unionByName(
        core_stats, allowMissingColumns=True
    )
    raw_count = count("is_raw")
    core_count = coalesce(F.sum("core_rows"), lit(0))
    return (
        combined.filter(col("load_date").isNotNull())
        .groupBy(*per_date)
        .agg(
            raw_count.alias("raw_rows"),
            core_count.alias("core_rows"),
            (raw_count - core_count).alias("unfit_rows"),
            count_if("is_key").alias("new_keys"),
        )
    )


def find_duplicate_keys(core: CoreFrames) -> DataFrame:
    """Return duplicate CORE keys with their row count, distinct ``versions``, and first and last load dates."""

    def get_candidate_versions(feed: Feed, df: DataFrame) -> DataFrame:
        duplicate_keys = df.groupBy(*feed.key).count().filter(col("count") > 1)
        versions = _versions(
            prefilter_by_keys(df, duplicate_keys, feed.key), feed.columns
        )
        return versions.select(
            table_name(feed), *key_columns(feed), "copies", "first", "last"
        )

    by_key = union_by_name(
        get_candidate_versions(feed, df) for feed, df in core.items()
    ).groupBy("table_name", "key_1", "key_2")
    return by_key.agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        F.min("first").alias("first_load"),
        F.max("last").alias("last_load"),
    ).filter(col("key_1").isNotNull() & (col("row_count") > 1))


def find_stale_keys(core: CoreFrames, dimensions: Iterable[MartTable]) -> DataFrame:
    """Return keys whose latest load has a version missing from their first load, and therefore from the mart."""

    def get_candidate_versions(table: MartTable) -> DataFrame:
        df, (key,) = core[table.base], table.merge_key
        resent_keys = _versions(df, [key]).filter(col("first") < col("last"))
        versions = _versions(prefilter_by_keys(df, resent_keys, [key]), table.columns)
        return versions.select(
            lit(table.name).alias("table_name"),
            col(key).alias("key_value"),
            "first",
            "last",
        )

    by_key = union_by_name(map(get_candidate_versions, dimensions)).groupBy(
        "table_name", "key_value"
    )
    load_ranges = by_key.agg(
        F.min("first").alias("stored_load"),
        F.max(struct("last", "first")).alias("newest"),
    )
    stale = load_ranges.filter(col("newest.first") > col("stored_load"))
    return stale.select(
        "table_name",
        "key_value",
        "stored_load",
        col("newest.last").alias("latest_load"),
    )


def find_orphan_keys(core: CoreFrames) -> DataFrame:
    """Return foreign key values that have no parent row in CORE."""
    orphans = _foreign_keys_with_parent_load_date(core).filter(
        col("parent_night").isNull()
    )
    return orphans.groupBy("child_column", col("key").alias("missing_key")).agg(
        F.sum("rows").alias("child_rows"), F.min("load_date").alias("first_load")
    )


def find_missing_offers(line_items: DataFrame, offers: DataFrame) -> DataFrame:
    """Return product-supplier pairs that were sold but never offered, with their line item count (``line_rows``)."""
    sold = line_items.groupBy("l_partkey", "l_suppkey").agg(
        count("*").alias("line_rows"), F.min("load_date").alias("first_load")
    )
    return anti_join(
        sold,
        offers,
        {"l_partkey": "ps_partkey", "l_suppkey": "ps_suppkey"},
        crowds=NO_SKEW,
    )


def measure_parent_delays(core: CoreFrames) -> DataFrame:
    """For each foreign key, count child rows by how many days late their parent arrived."""
    matched = _foreign_keys_with_parent_load_date(core).filter(
        col("parent_night").isNotNull()
    )
    delay_days = greatest(datediff("parent_night", "load_date"), lit(0))
    return matched.groupBy("child_column", delay_days.alias("wait_days")).agg(
        F.sum("rows").alias("child_rows")
    )


def find_late_lines(line_items: DataFrame) -> DataFrame:
    """Return line items that arrived after their order's first load, which a merge on order key never inserts."""
    line_items = line_items.select("l_orderkey", "l_linenumber", "load_date").filter(
        col("l_orderkey").isNotNull()
    )
    multi_load_orders = _versions(line_items, ["l_orderkey"]).filter(
        col("first") < col("last")
    )
    order_loads = multi_load_orders.select(
        "l_orderkey", col("first").alias("order_first_load")
    )
    candidates = prefilter_by_keys(line_items, order_loads, ["l_orderkey"])
    line_loads = candidates.groupBy("l_orderkey", "l_linenumber").agg(
        F.min("load_date").alias("line_first_load")
    )
    return (
        skew_aware_join(
            line_loads,
            order_loads,
            ["l_orderkey"],
            crowds=JoinSkew(detect_skewed_keys(line_items, ["l_orderkey"])),
        )
        .filter(col("line_first_load") > col("order_first_load"))
        .select("l_orderkey", "l_linenumber", "order_first_load", "line_first_load")
    )


def find_total_mismatches(
    orders: DataFrame, line_items: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Return order totals that differ from the sum of their distinct line items, after discount and tax."""
    line_amount = col("l_extendedprice") * (1 - col("l_discount")) * (1 + col("l_tax"))
    line_totals = (
        line_items.select(
            "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax"
        )
        .distinct()
        .groupBy("l_orderkey")
        .agg(count("*").alias("line_count"), F.sum(line_amount).alias("lines_total"))
    )
    order_totals = orders.select("o_orderkey", "o_totalprice").filter(
        col("o_totalprice").isNotNull()
    )
    skew = JoinSkew(detect_skewed_keys(order_totals, ["o_orderkey"]))
    joined = skew_aware_join(
        order_totals.distinct(),
        line_totals,
        {"o_orderkey": "l_orderkey"},
        "left",
        crowds=skew,
    )
    comparison = joined.drop("l_orderkey").fillna(0, ["line_count", "lines_total"])
    return comparison.filter(
        F.abs(col("o_totalprice") - col("lines_total")) > tolerance
    )


def _foreign_keys_with_parent_load_date(core: CoreFrames) -> DataFrame:
    """Count child ``rows`` per ``child_column``, ``key`` and load date, and add the parent's first load date.

    Each table is scanned once, covering both its parent and child roles.
    """

    def build_key_struct(parent: Feed, key: str, child_column: str | None) -> Column:
        child_label = lit(child_column).cast("string").alias("child_column")
        return struct(
            lit(parent.name).alias("parent"), col(key).alias("key"), child_label
        )

    def unpivot_keys(feed: Feed, df: DataFrame) -> DataFrame:
        key_structs = [
            build_key_struct(fk.parent, fk.column, fk.column)
            for fk in FOREIGN_KEYS
            if fk.child is feed
        ]
        if any(fk.parent is feed for fk in FOREIGN_KEYS):
            key_structs.append(build_key_struct(feed, feed.key[0], None))
        return df.select(inline(array(*key_structs)), "load_date")

    counts = (
        union_by_name(unpivot_keys(feed, df) for feed, df in core.items())
        .filter(col("key").isNotNull())
        .groupBy("parent", "key", "child_column", "load_date")
        .agg(count("*").alias("rows"))
    )
    is_parent = col("child_column").isNull()
    parent_load_date = F.min(when(is_parent, col("load_date"))).over(
        Window.partitionBy("parent", "key")
    )
    return counts.withColumn("parent_night", parent_load_date).filter(~is_parent)


def _versions(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Group by ``columns`` and return the row count (``copies``) and the ``first`` and ``last`` load dates."""
    return df.groupBy(*columns).agg(
        count("*").alias("copies"),
        F.min("load_date").alias("first"),
        F.max("load_date").alias("last"),
    )


def table_name(feed: Feed) -> Column:
    """Return the ``table_name`` literal that identifies the feed in cross-feed reports."""
    return lit(feed.raw_name).alias("table_name")


def key_columns(feed: Feed) -> list[Column]:
    """Return the feed's key as ``key_1`` and ``key_2``. For a single-column key, ``key_2`` is null."""
    second_key = col(feed.key[1]) if len(feed.key) > 1 else lit(None).cast("long")
    return [col(feed.key[0]).alias("key_1"), second_key.alias("key_2")]
