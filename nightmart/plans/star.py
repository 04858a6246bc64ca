"""The mart's star schema, declared as projections of CORE tables and their lookups.

No table filters or deduplicates rows: a duplicate key in CORE fans out the rows that join to
it, and an unmatched lookup yields nulls.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from nightmart.feeds import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
    Feed,
    build_core_schema,
)
from nightmart.operators.joins import lookup_join, wide_lookup_join
from nightmart.operators.key_filter import prefilter_parents
from nightmart.operators.salting import NO_KEYS, detect_skewed_keys

# Clean, typed rows for each feed.
CoreFrames = Mapping[Feed, DataFrame]


@dataclass(frozen=True)
class MartTable:
    """A mart table definition, with one row per ``base`` row and combination of matching parent rows.

    ``lookups`` is a join chain: each parent feed is paired with the foreign key columns of the preceding
    feed. A refresh inserts the rows whose ``merge_key`` is not stored yet, treating nulls as equal
    only if ``null_safe``. A table without a merge key is fully reloaded. ``is_wide`` marks a table that
    passes many columns through a single lookup.
    """

    name: str
    base: Feed
    columns: tuple[str, ...]
    lookups: tuple[tuple[Feed, tuple[str, ...]], ...] = ()
    merge_key: tuple[str, ...] = ()
    null_safe: bool = False
    resolved_by: str | None = None
    is_wide: bool = False

    @property
    def schema(self) -> StructType:
        return build_core_schema(self.columns)

    @property
    def feeds(self) -> tuple[Feed, ...]:
        return (self.base, *(parent for parent, _ in self.lookups))

    @property
    def rule(self) -> str:
        """The name of this table's merge rule, used to tag the batches it writes."""
        return "null_safe" if self.null_safe else "plain"

    def columns_read(self, feed: Feed) -> list[str]:
        """Return the columns of ``feed`` that the table selects or joins on."""
        required = {
            *self.columns,
            *(
                name
                for parent, join_keys in self.lookups
                for name in join_keys + parent.key
            ),
        }
        return [name for name in feed.columns if name in required]

    def is_unresolved(self) -> Column:
        """Return a predicate matching stored rows whose ``resolved_by`` lookup column is null."""
        return col(self.resolved_by).isNull() if self.resolved_by else lit(False)

    def rows(
        self,
        core: CoreFrames,
        *,
        distinct: bool = False,
        census: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the full table from ``core``; with ``distinct``, as if the parents were deduplicated.

        ``census`` has approximately the same keys as the base feed but is cheaper to sample for skew.
        """
        base_df = core[self.base].select(*self.columns_read(self.base))
        skewed_keys = None
        if census is not None and self.lookups:
            _, join_keys = self.lookups[0]
            skewed_keys = detect_skewed_keys(census, join_keys)
        return lookup_join(
            base_df, *self.parents(core), distinct=distinct, crowded=skewed_keys
        ).select(*self.columns)

    def rows_to_store(
        self, core: CoreFrames, census: DataFrame | None = None
    ) -> DataFrame:
        """Return the same result as :meth:`rows`, with a plan optimized for reading every column."""
        if not self.is_wide:
            return self.rows(core, census=census)
        base_df = core[self.base].select(*self.columns_read(self.base))
        [(parent_df, on)] = self.parents(core)
        return wide_lookup_join(
            base_df, parent_df, on, base_df if census is None else census
        ).select(*self.columns)

    def parents(self, core: CoreFrames) -> list[tuple[DataFrame, dict[str, str]]]:
        """Return the DataFrame and join key mapping of each lookup, as expected by :func:`lookup_join`."""
        return [
            (
                core[parent].select(*self.columns_read(parent)),
                dict(zip(join_keys, parent.key)),
            )
            for parent, join_keys in self.lookups
        ]

    def around(self, df: DataFrame, core: CoreFrames) -> CoreFrames:
        """Prune CORE to ``df``, a small subset of the base feed, and the parent rows it can join to."""
        pruned_core = {self.base: df}
        for parent, (parent_df, on) in zip(self.feeds[1:], self.parents(core)):
            df = pruned_core[parent] = prefilter_parents(parent_df, df, on)
        return pruned_core


def _columns_except(feed: Feed, *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in feed.columns if name not in excluded)


_FACT_COLUMNS = ("l_orderkey", "l_partkey", "l_suppkey", "c_custkey", "n_nationkey")

FACT = MartTable(
    name="fact",
    base=LINEITEM,
    columns=_FACT_COLUMNS,
    lookups=(
        (ORDERS, ("l_orderkey",)),
        (CUSTOMER, ("o_custkey",)),
        (NATION, ("c_nationkey",)),
    ),
    merge_key=_FACT_COLUMNS,
    resolved_by="n_nationkey",
)
DIM_NATION = MartTable(
    name="dim_nation",
    base=NATION,
    columns=(
        "n_nationkey",
        "n_name",
        "n_comment",
        "n_regionkey",
        "r_name",
        "r_comment",
    ),
    lookups=((REGION, ("n_regionkey",)),),
    merge_key=NATION.key,
    resolved_by="r_name",
)
DIM_LINEITEM = MartTable(
    name="dim_lineitem",
    base=LINEITEM,
    columns=(
        *LINEITEM.key,
        *_columns_except(PARTSUPP, *PARTSUPP.key),
        *_columns_except(LINEITEM, *LINEITEM.key, "l_partkey", "l_suppkey"),
    ),
    lookups=((PARTSUPP, ("l_partkey", "l_suppkey")),),
    merge_key=("l_orderkey",),
    resolved_by="ps_supplycost",
    is_wide=True,
)
DIM_ORDERS = MartTable(
    "dim_orders", ORDERS, _columns_except(ORDERS, "o_custkey"), merge_key=ORDERS.key
)
DIM_CUSTOMER = MartTable(
    "dim_customer",
    CUSTOMER,
    _columns_except(CUSTOMER, "c_nationkey"),
    merge_key=CUSTOMER.key,
)
DIM_SUPPLIER = MartTable(
    "dim_supplier",
    SUPPLIER,
    _columns_except(SUPPLIER, "s_nationkey"),
    merge_key=SUPPLIER.key,
)
DIM_PART = MartTable("dim_part", PART, _columns_except(PART))

MART = (
    FACT,
    DIM_NATION,
    DIM_ORDERS,
    DIM_CUSTOMER,
    DIM_SUPPLIER,
    DIM_LINEITEM,
    DIM_PART,
)

# The same tables, with merges that insert an unresolved fact row only once and accept late-arriving line items.
NULL_SAFE_FACT = replace(FACT, null_safe=True)
DIM_LINEITEM_BY_LINE = replace(DIM_LINEITEM, merge_key=LINEITEM.key)
IDEMPOTENT_MART = (
    NULL_SAFE_FACT,
    DIM_NATION,
    DIM_ORDERS,
    DIM_CUSTOMER,
    DIM_SUPPLIER,
    DIM_LINEITEM_BY_LINE,
    DIM_PART,
)


# The next two functions return projections of the fact table with the same distinct combinations but
# fewer duplicates. Queries over distinct values return the same results with less data to shuffle.


def purchases(core: CoreFrames) -> DataFrame:
    """Return ``l_orderkey``, ``c_custkey`` and ``n_nationkey``, deduplicating by order key before the joins."""
    joined = lookup_join(
        _distinct_order_keys(core), *FACT.parents(core), distinct=True, crowded=NO_KEYS
    )
    return joined.select("l_orderkey", "c_custkey", "n_nationkey")


def buyers(core: CoreFrames) -> DataFrame:
    """Return ``c_custkey`` and ``n_nationkey``, deduplicating by order key and then by customer key."""
    orders_lookup, *remaining_lookups = FACT.parents(core)
    buyer_keys = (
        lookup_join(_distinct_order_keys(core), orders_lookup, crowded=NO_KEYS)
        .select("o_custkey")
        .distinct()
    )
    return lookup_join(buyer_keys, *remaining_lookups, crowded=NO_KEYS).select(
        "c_custkey", "n_nationkey"
    )


def _distinct_order_keys(core: CoreFrames) -> DataFrame:
    return core[LINEITEM].select("l_orderkey").distinct()
