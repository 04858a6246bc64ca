"""Two views of the line items that the star schema cannot provide: deduplicated sales and the daily order backlog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from nightmart.feeds import CUSTOMER, LINEITEM, ORDERS, PART, PARTSUPP, Feed
from nightmart.operators.joins import JoinSkew, skew_aware_join
from nightmart.operators.merges import max_row_per_key
from nightmart.operators.salting import detect_skewed_keys
from nightmart.plans.star import CoreFrames
from nightmart.sources.scratch import materialize_if_large
from nightmart.sources.tables import Table
from nightmart.warehouse import Warehouse

SALES_FEEDS = (LINEITEM, ORDERS, CUSTOMER, PART, PARTSUPP)

_BACKLOG_MEASURES = (
    "open_orders",
    "waiting_lines",
    "in_transit_lines",
    "overdue_lines",
)


def build_sales_table(warehouse: Warehouse, core: CoreFrames) -> Table:
    """Overwrite the mart table ``sales`` with the result of :func:`denormalize_sales`."""
    sales = denormalize_sales(core)
    table = warehouse.mart_table("sales", sales.schema)
    table.replace(sales)
    return table


def denormalize_sales(core: CoreFrames) -> DataFrame:
    """Return the latest version of each line item, with its revenue and its parent attributes as of its load date.

    If a key has several rows on one load date, the greatest row is used. A late-arriving parent is joined
    at its earliest version, and a missing parent yields nulls.
    """
    line_items = core[LINEITEM].select(
        "load_date", *_columns_through(LINEITEM, "l_discount")
    )
    line_items = materialize_if_large(
        max_row_per_key(line_items, LINEITEM.key), "lines"
    )
    # Customer keys are only available after the orders join, so materialize again to sample them for skew.
    with_orders = _join_parent_as_of(
        line_items,
        core,
        ORDERS,
        ["l_orderkey"],
        ["o_custkey", "o_orderdate"],
        line_items,
    )
    with_orders = materialize_if_large(with_orders, "ordered")
    sales = _join_parent_as_of(
        with_orders,
        core,
        CUSTOMER,
        ["o_custkey"],
        ["c_nationkey", "c_mktsegment"],
        with_orders,
    )
    sales = _join_parent_as_of(
        sales, core, PART, ["l_partkey"], ["p_brand"], with_orders
    )
    sales = _join_parent_as_of(
        sales,
        core,
        PARTSUPP,
        ["l_partkey", "l_suppkey"],
        ["ps_supplycost"],
        with_orders,
    )
    return sales.select(
        *LINEITEM.key,
        "l_partkey",
        "l_suppkey",
        "o_orderdate",
        "o_custkey",
        "c_nationkey",
        "c_mktsegment",
        "p_brand",
        "l_quantity",
        (col("l_extendedprice") * (1 - col("l_discount"))).alias("revenue"),
        (col("l_quantity") * col("ps_supplycost")).alias("supply_cost"),
        "load_date",
    )


def daily_backlog(
    line_items: DataFrame, orders: DataFrame, end_date: date | None
) -> DataFrame:
    """Count open orders and waiting, in-transit and overdue lines for each day with a backlog, through ``end_date``.

    Each distinct line is open from its order's earliest date until its receipt date. It emits a few
    deltas rather than one row per day, and the deltas are aggregated by day before the cumulative sum,
    so the running totals process at most one row per calendar day.
    """
    line_dates = line_items.select(
        *LINEITEM.key, "l_shipdate", "l_commitdate", "l_receiptdate"
    ).distinct()
    start_dates = (
        orders.groupBy("o_orderkey").agg(F.min("o_orderdate").alias("start")).dropna()
    )
    intervals = skew_aware_join(
        materialize_if_large(line_dates, "lines"),
        start_dates,
        {"l_orderkey": "o_orderkey"},
    )
    intervals = intervals.withColumn(
        "end", least("l_receiptdate", date_add(lit(end_date), 1))
    )

    start, end = col("start"), col("end")
    ship_date = coalesce("l_shipdate", end)
    overdue_date = coalesce(date_add("l_commitdate", 1), end)
    line_deltas = _period_deltas(
        intervals,
        waiting_lines=(start, least(ship_date, end)),
        in_transit_lines=(greatest(start, ship_date), end),
        overdue_lines=(greatest(start, overdue_date), end),
    )
    order_deltas = _period_deltas(
        intervals.groupBy("l_orderkey", "start").agg(F.max(end).alias("end")),
        open_orders=(start, end),
    )

    daily_deltas = (
        line_deltas.union(order_deltas)
        .groupBy("day")
        .pivot("measure", list(_BACKLOG_MEASURES))
        .sum("change")
        .fillna(0)
    )
    day_window = Window.orderBy("day")
    running_totals = {name: F.sum(name).over(day_window) for name in _BACKLOG_MEASURES}
    totals = daily_deltas.withColumns(
        {"next": lead("day").over(day_window), **running_totals}
    )
    snapshot_date = explode(sequence("day", date_sub("next", 1))).alias("snapshot_date")
    return totals.filter(col("open_orders") > 0).select(
        snapshot_date, *_BACKLOG_MEASURES
    )


def _join_parent_as_of(
    df: DataFrame,
    core: CoreFrames,
    parent: Feed,
    join_keys: Sequence[str],
    value_cols: Sequence[str],
    sampling_df: DataFrame,
) -> DataFrame:
    """Add the parent's ``value_cols`` as of each row's load date (a point-in-time join).

    Each parent's history is collected into an array with at most one change per load date, so the join
    uses only the key. ``sampling_df`` has the same join keys as ``df`` and is sampled for skew.
    """
    parent_df = core[parent].select(
        "load_date", *_columns_through(parent, value_cols[-1])
    )
    version = struct(col("load_date").alias("since"), struct(*value_cols).alias("held"))
    histories = max_row_per_key(parent_df, [*parent.key, "load_date"]).groupBy(
        *parent.key
    )
    histories = histories.agg(array_sort(collect_list(version)).alias("history"))
    changes = F.filter(
        "history",
        lambda entry, index: ~entry.held.eqNullSafe(get("history", index - 1).held),
    )

    on = dict(zip(join_keys, parent.key))
    skew = JoinSkew(detect_skewed_keys(sampling_df, join_keys))
    joined = skew_aware_join(
        df, histories.withColumn("history", changes), on, "left", crowds=skew
    )
    versions_to_date = size(
        F.filter("history", lambda entry: entry.since <= col("load_date"))
    )
    as_of_values = get("history", greatest(versions_to_date - 1, lit(0))).held
    return joined.withColumn("held", as_of_values).select(*df.columns, "held.*")


def _columns_through(feed: Feed, last_col: str) -> list[str]:
    """Return the columns through ``last_col``. Rows compare left to right, so later ones cannot affect their max."""
    return feed.columns[: feed.columns.index(last_col) + 1]


def _period_deltas(df: DataFrame, **periods: tuple[Column, Column]) -> DataFrame:
    """Emit a ``measure`` delta of +1 on the start ``day`` and -1 on the exclusive end of each non-empty period."""
    deltas = (
        when(
            start < end,
            struct(
                day.alias("day"),
                lit(measure).alias("measure"),
                lit(delta).alias("change"),
            ),
        )
        for measure, (start, end) in periods.items()
        for day, delta in ((start, 1), (end, -1))
    )
    return df.select(inline(array(*deltas))).dropna()
