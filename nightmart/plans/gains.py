"""Compute the rows that an insert-only refresh adds to a mart table.

:func:`missing_rows` is the reference implementation and shuffles all of CORE.
:func:`compute_incremental_inserts` derives the same rows from the delta since the table's last write. It reads
the stored tables only within the delta's key ranges and shuffles only the affected rows. If there is no delta,
it does not read CORE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nightmart.feeds import CUSTOMER, LINEITEM, NATION, ORDERS, Feed
from nightmart.operators.joins import semi_join, anti_join
from nightmart.operators.key_filter import (
    KeyFilter,
    prefilter_by_keys,
    prefilter_parents,
)
from nightmart.operators.merges import (
    find_new_rows_prefiltered,
    find_new_rows,
    find_new_rows_by_all_columns,
)
from nightmart.operators.sizing import is_small
from nightmart.operators.unions import union_by_name
from nightmart.plans.star import FACT, CoreFrames, MartTable
from nightmart.sources.tables import Table

_ORDER_KEY = ["l_orderkey"]


def missing_rows(table: MartTable, existing: DataFrame, core: CoreFrames) -> DataFrame:
    """Return the rows of a full rebuild that have no match among the table's ``existing`` rows."""
    if table.name == FACT.name:
        return find_new_rows_by_all_columns(table.rows(core), existing, table.null_safe)

    # A dimension's key comes from its base feed, so existing keys are dropped before any lookup.
    return table.rows(
        {
            **core,
            table.base: anti_join(
                core[table.base], existing, table.merge_key, table.null_safe
            ),
        }
    )


def compute_full_inserts(
    table: MartTable, existing: DataFrame, core: CoreFrames
) -> DataFrame:
    """Return the rows to insert when the delta is unknown. Dimensions are compared by key only."""
    if table.name == FACT.name:
        return missing_rows(table, existing, core)
    return table.rows(
        {
            **core,
            table.base: find_new_rows_prefiltered(
                core[table.base], existing, table.merge_key, table.null_safe
            ),
        }
    )


def compute_incremental_inserts(
    delta: CoreFrames, table: MartTable, target: Table, core: CoreFrames
) -> DataFrame:
    """Return the rows to insert into ``target``, computed incrementally from ``delta``.

    ``delta`` must contain at least the rows added to ``core`` since ``target`` was last written.
    It may omit feeds that have no new rows.
    """
    if table.name == FACT.name:
        return _compute_fact_inserts(
            {feed: delta[feed] for feed in FACT.feeds if feed in delta},
            table,
            target,
            core,
        )
    if table.base not in delta:
        return target.read([])
    # Derive skewed keys and referenced parents from the whole delta, so the new rows are computed only once.
    base_delta = delta[table.base]
    new_rows = find_new_rows(
        base_delta, target.read(), table.merge_key, table.null_safe
    )
    return table.rows_to_store(
        {**table.around(base_delta, core), table.base: new_rows}, census=base_delta
    )


def _compute_fact_inserts(
    delta: CoreFrames, table: MartTable, target: Table, core: CoreFrames
) -> DataFrame:
    reinserts = target.read([]) if table.null_safe else _find_unresolved_rows(target)
    if not delta and reinserts is not None:
        return reinserts
    existing = target.read()
    if is_small(existing):
        return missing_rows(table, existing, core)

    order_keys = _find_affected_orders(delta, core)
    if reinserts is None:
        # Every currently unresolved row was written at some point, so rejoin the orders of all such stored rows.
        reinserts, order_keys = target.read([]), [
            *order_keys,
            existing.filter(FACT.is_unresolved()).select(*_ORDER_KEY),
        ]
    order_filter = KeyFilter(
        union_by_name(keys.toDF(*_ORDER_KEY) for keys in order_keys)
    )
    order_headers = order_filter.keep(_select_fact_keys(ORDERS, core), ORDERS.key)
    # Large sets of line items are joined directly, since materializing them would not change the join plan.
    apply_filter = (
        order_filter.keep if order_filter.has_few_keys else order_filter.passing
    )
    filtered_core = {
        LINEITEM: apply_filter(_select_fact_keys(LINEITEM, core), _ORDER_KEY),
        ORDERS: order_headers,
        CUSTOMER: prefilter_parents(
            _select_fact_keys(CUSTOMER, core), order_headers, {"o_custkey": "c_custkey"}
        ),
        NATION: core[NATION],
    }
    return missing_rows(
        table, order_filter.passing(existing, _ORDER_KEY), filtered_core
    ).unionByName(order_filter.failing(reinserts, _ORDER_KEY))


def _find_unresolved_rows(fact: Table) -> DataFrame | None:
    """Return the unresolved rows, which never match and are reinserted on every refresh.

    Only a batch written with the plain (non-null-safe) merge rule is guaranteed to contain them all,
    so return None unless the latest batch used that rule.
    """
    latest_batch = [
        batch.name for batch in fact.stored_batches()[-1:] if batch.tag == FACT.rule
    ]
    return (
        fact.read(latest_batch).filter(FACT.is_unresolved()) if latest_batch else None
    )


def _find_affected_orders(delta: CoreFrames, core: CoreFrames) -> list[DataFrame]:
    """Return the keys of orders whose fact rows the delta can change via a line item, order header or customer."""
    order_keys = [
        delta[feed].select(feed.key[0]) for feed in (LINEITEM, ORDERS) if feed in delta
    ]
    if customers := _find_affected_customers(delta, core):
        customer_filter = KeyFilter(union_by_name(customers).select("c_custkey"))
        order_keys.append(
            customer_filter.passing(core[ORDERS], ["o_custkey"]).select("o_orderkey")
        )
    return order_keys


def _find_affected_customers(delta: CoreFrames, core: CoreFrames) -> list[DataFrame]:
    """Return customers that are new, changed nation, belong to a new nation, or arrived without a known nation.

    A file is reloaded in full even if only one line changes, so most customers in the delta are none of these.
    They would only reproduce fully resolved fact rows that are already stored.
    """
    nation_join_keys = {"c_nationkey": "n_nationkey"}
    customers = []
    if CUSTOMER in delta:
        customers += [
            _find_new_key_combinations(CUSTOMER, delta, core),
            anti_join(
                _select_fact_keys(CUSTOMER, delta), core[NATION], nation_join_keys
            ),
        ]
    if NATION in delta:
        customers.append(
            semi_join(
                _select_fact_keys(CUSTOMER, core),
                _find_new_key_combinations(NATION, delta, core),
                nation_join_keys,
            )
        )
    return customers


def _find_new_key_combinations(
    feed: Feed, delta: CoreFrames, core: CoreFrames
) -> DataFrame:
    """Return the feed's key combinations that occur only in the delta."""
    delta_keys = _select_fact_keys(feed, delta)
    core_keys = prefilter_by_keys(
        _select_fact_keys(feed, core), delta_keys, delta_keys.columns
    )
    signed = core_keys.withColumn("earlier", lit(1)).union(
        delta_keys.withColumn("earlier", lit(-1))
    )
    counts = signed.groupBy(*delta_keys.columns).agg(F.sum("earlier").alias("earlier"))
    return counts.filter(col("earlier") == 0).drop("earlier")


def _select_fact_keys(feed: Feed, frames: CoreFrames) -> DataFrame:
    return frames[feed].select(*FACT.columns_read(feed))
