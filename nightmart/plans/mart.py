"""Building, refreshing and repairing the stored mart.

The tables are independent, so they are written concurrently and each commits separately.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nightmart.feeds import Feed
from nightmart.operators.merges import diff_rows
from nightmart.plans.gains import compute_incremental_inserts, compute_full_inserts
from nightmart.plans.star import MART, CoreFrames, MartTable
from nightmart.session import run_concurrently
from nightmart.sources.scratch import temporary_scratch
from nightmart.sources.tables import Table
from nightmart.warehouse import Warehouse

log = logging.getLogger(__name__)

FINISHED = "Finished filling data mart layer."


@dataclass(frozen=True)
class TableSize:
    """The number of rows one write added to a mart table, and the table's total row count."""

    table_name: str
    rows_written: int
    row_count: int

    def __str__(self) -> str:
        return f"{self.table_name}: {self.rows_written:,} rows written, {self.row_count:,} in all"


def get_mart_table(warehouse: Warehouse, table: MartTable) -> Table:
    """Return the stored table in ``warehouse`` for a mart table definition."""
    return warehouse.mart_table(table.name, table.schema)


def build_mart(
    warehouse: Warehouse,
    core: CoreFrames,
    tables: Sequence[MartTable] = MART,
    batch: str | None = None,
    raw: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Build ``tables`` from all of ``core``, overwriting any existing data.

    If ``core`` is cleaned on the fly rather than stored, its ``raw`` rows are cheaper to sample for skew.
    """

    def build_table(table: MartTable) -> None:
        sampling_df = raw[table.base] if raw else None
        get_mart_table(warehouse, table).replace(
            table.rows_to_store(core, sampling_df), batch, table.rule
        )

    run_concurrently(warehouse.spark, build_table, tables)


def refresh_mart(
    warehouse: Warehouse,
    core: CoreFrames,
    tables: Sequence[MartTable] = MART,
    batch: str | None = None,
    arrived: CoreFrames | None = None,
) -> str:
    """Run an insert-only merge of ``core`` into ``tables``. Tables without a merge key are fully reloaded.

    ``arrived`` must contain at least the rows added to CORE since the tables were last built, or refreshed
    with the same merge keys, and may omit feeds with no new rows. It does not affect the result, but makes the
    cost scale with the increment instead of CORE. A table that already contains ``batch`` is left unchanged.
    """

    def refresh_table(table: MartTable) -> None:
        target = get_mart_table(warehouse, table)
        if not table.merge_key:
            target.replace(table.rows(core), batch, table.rule)
        elif batch in target.batches():
            target.register()
        elif arrived is None:
            with temporary_scratch(warehouse.spark):
                target.append(
                    compute_full_inserts(table, target.read(), core), batch, table.rule
                )
        else:
            with temporary_scratch(warehouse.spark):
                target.append(
                    compute_incremental_inserts(arrived, table, target, core),
                    batch,
                    table.rule,
                )

    run_concurrently(warehouse.spark, refresh_table, tables)
    log.info(FINISHED)
    return FINISHED


def get_table_sizes(warehouse: Warehouse, batch: str | None = None) -> list[TableSize]:
    """Return each mart table's total row count and the number of rows written by ``batch``."""
    counts = {
        table.name: get_mart_table(warehouse, table).row_counts() for table in MART
    }
    return [
        TableSize(name, by_batch.get(batch, 0), sum(by_batch.values()))
        for name, by_batch in counts.items()
    ]


def repair_mart_table(
    warehouse: Warehouse, core: CoreFrames, table: MartTable
) -> DataFrame:
    """Rebuild a table that has drifted from CORE, and return the deleted and inserted rows.

    Deleting from Parquet requires a rewrite, so both deletes and inserts are applied by writing the
    correct rows as the table's next version. Readers see the old version until the write commits.
    """
    target = get_mart_table(warehouse, table)
    drifted_df = target.read()
    target.replace(table.rows(core), tag=table.rule)
    return diff_rows(drifted_df, target.read())
