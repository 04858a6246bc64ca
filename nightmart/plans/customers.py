"""Customer data the insert-only mart lacks: current state, SCD Type 2 history and entity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, trim, when
from pyspark.sql.types import DateType

from nightmart.feeds import CUSTOMER, build_core_schema
from nightmart.functions.text import lower_ascii
from nightmart.operators.components import connected_components
from nightmart.operators.joins import skew_aware_join
from nightmart.operators.merges import upsert, merge_scd2
from nightmart.plans.star import DIM_CUSTOMER
from nightmart.sources.tables import Table, rebalance_for_write
from nightmart.warehouse import Warehouse

_HISTORY_SCHEMA = (
    build_core_schema(CUSTOMER.columns)
    .add("valid_from", DateType())
    .add("valid_to", DateType())
)


def get_current_customers_table(warehouse: Warehouse) -> Table:
    """Return the dimension table that has exactly one row per customer."""
    return warehouse.mart_table("dim_customer_current", DIM_CUSTOMER.schema)


class CustomerHistory:
    """SCD Type 2 history: every version of each customer, with its validity period.

    Each load rewrites only ``recent``, which holds the current versions and those closed on the latest load
    date, as they can still be corrected. On the next load date, the closed versions are appended to ``closed``
    and never rewritten.
    """

    def __init__(self, warehouse: Warehouse):
        self.recent = warehouse.mart_table("dim_customer_history", _HISTORY_SCHEMA)
        self.closed = warehouse.mart_table(
            "dim_customer_history_closed", _HISTORY_SCHEMA
        )

    def read(self) -> DataFrame:
        # If a load is interrupted between its two writes, both tables hold the same closed versions.
        finalized_batches = set(self.closed.batches()) - set(self.recent.batches())
        return self.closed.read(finalized_batches).union(self.recent.read())

    def apply(self, rows: DataFrame, night: date) -> None:
        """Merge one load date's cleaned ``rows``, closing changed versions and inserting new ones."""
        new_batch = _next_batch_name(self.recent, night)
        for batch in self.recent.batches():
            if _parse_batch_date(batch) < night:
                self.closed.append(
                    rebalance_for_write(
                        self.recent.read().filter(col("valid_to").isNotNull())
                    ),
                    batch,
                )
            elif batch in self.closed.batches():
                raise ValueError(
                    f"a night after {night} was begun, so {night} can no longer be corrected"
                )
        self.recent.replace(
            merge_scd2(self.recent.read(), rows, CUSTOMER.key, night), new_batch
        )


def update_current_customers(
    warehouse: Warehouse, rows: DataFrame, night: date
) -> None:
    """Upsert one load date's cleaned ``rows`` into the current customer dimension."""
    table = get_current_customers_table(warehouse)
    table.replace(
        upsert(table.read(), rows, CUSTOMER.key), _next_batch_name(table, night)
    )


def update_customer_versions(
    warehouse: Warehouse, rows: DataFrame, night: date
) -> None:
    """Merge one load date's cleaned ``rows`` into the :class:`CustomerHistory`."""
    CustomerHistory(warehouse).apply(rows, night)


def resolve_customer_entities(customers: DataFrame) -> DataFrame:
    """Return each customer key with the minimum key (``group_key``) and ``group_size`` of its entity.

    Keys are linked if any of their rows share a phone, or both a name and an address, ignoring leading and
    trailing spaces and ASCII case. Each connected component of the resulting graph is one entity.
    """
    phone, name, address = map(
        _normalize_for_matching, ("c_phone", "c_name", "c_address")
    )
    match_keys = array(
        when(phone != "", array(phone)),
        when((name != "") & (address != ""), array(name, address)),
    )
    candidates = customers.select(
        "c_custkey", explode(match_keys).alias("mark")
    ).filter(col("mark").isNotNull())

    # Link customers that share a match key to the lowest customer key, to connect them without generating all pairs.
    key_ranges = candidates.groupBy("mark").agg(
        F.min("c_custkey").alias("first"), F.max("c_custkey").alias("last")
    )
    shared_keys = key_ranges.filter(col("first") < col("last"))
    non_roots = connected_components(
        skew_aware_join(candidates, shared_keys, ["mark"]).select("c_custkey", "first")
    )

    sizes = non_roots.groupBy("least").agg((count("*") + 1).alias("size"))
    members = skew_aware_join(non_roots, sizes, ["least"]).unionByName(
        sizes.withColumn("node", col("least"))
    )
    customer_keys = customers.select("c_custkey").distinct()
    return customer_keys.join(members, col("c_custkey") == col("node"), "left").select(
        "c_custkey",
        coalesce("least", "c_custkey").alias("group_key"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _normalize_for_matching(column: str) -> Column:
    return lower_ascii(trim(column))


def _next_batch_name(table: Table, night: date) -> str:
    """Return a batch name prefixed with the load date. The latest date can be rerun; earlier dates are rejected."""
    for batch in table.batches():
        if night < _parse_batch_date(batch):
            raise ValueError(
                f"{table.folder.name} already holds {batch}, which is after {night}"
            )
    return f"{night}_{table.versions.next().name}"


def _parse_batch_date(batch: str) -> date:
    return date.fromisoformat(batch.partition("_")[0])
