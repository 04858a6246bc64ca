"""Warehouse maintenance: retracting a nightly load and compacting small files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain, pairwise, takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightmart.feeds import FEEDS, Feed
from nightmart.operators.merges import diff_rows
from nightmart.plans.ingestion import promote_pending
from nightmart.plans.mart import build_mart, refresh_mart, get_mart_table
from nightmart.plans.nightly import (
    BUILT,
    REFRESHED,
    NightlyRunResult,
    record_nightly_run,
)
from nightmart.plans.star import MART, CoreFrames, MartTable
from nightmart.session import run_concurrently
from nightmart.sources.rewrites import (
    MERGED,
    compact,
    delete_rows,
    count_files,
    roll_back,
)
from nightmart.sources.tables import Table
from nightmart.warehouse import Warehouse

WITHDRAWN = "withdrawn"
FILE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class CorrectionResult:
    """Deleted, inserted and final row counts for a corrected table, including duplicates."""

    layer: str
    table_name: str
    rows_deleted: int
    rows_inserted: int
    row_count: int

    def __str__(self) -> str:
        return f"{self.layer} {self.table_name}: {self.rows_deleted:,} rows deleted, {self.rows_inserted:,} inserted"


@dataclass(frozen=True)
class CompactionResult:
    """A table's data file counts before and after compaction."""

    layer: str
    table_name: str
    files_before: int
    files_after: int
    rows_kept: int

    def __str__(self) -> str:
        return f"{self.layer} {self.table_name}: {self.files_before:,} files became {self.files_after:,}"


def retract_night(
    warehouse: Warehouse, load_date: date, mart: Sequence[MartTable] = MART
) -> list[CorrectionResult]:
    """Rewrite every table as if the ``load_date`` load had been empty, but its refresh and all later ones had run.

    Pending rows are promoted first, and invalid ones are quarantined. In RAW and CORE only the batches that
    contain the load date are rewritten. Its files stay marked as ingested, so they are not reloaded. The mart is
    rolled back to the previous load date and its refreshes are replayed. If interrupted, run it again.
    """
    journal = warehouse.nights.read().filter(col("status").isin(BUILT, REFRESHED))
    run_dates = sorted({row.load_date for row in journal.select("load_date").collect()})
    record_nightly_run(
        warehouse, NightlyRunResult(load_date, WITHDRAWN, [], []), position=None
    )

    feed_results = run_concurrently(
        warehouse.spark,
        lambda feed: _retract_feed_load(warehouse, feed, load_date),
        FEEDS,
    )
    mart_results = run_concurrently(
        warehouse.spark,
        lambda table: _replay_mart_batches(warehouse, table, load_date, run_dates),
        mart,
    )
    return [*chain(*feed_results), *mart_results]


def compact_warehouse(
    warehouse: Warehouse, file_bytes: int = FILE_BYTES
) -> list[CompactionResult]:
    """Compact the CORE and mart tables that consist mostly of small files, without changing their rows."""
    tables = get_core_and_mart_tables(warehouse)

    def compact_table(key: tuple[str, str]) -> CompactionResult:
        files_before = count_files(tables[key])
        compact(tables[key], file_bytes)
        return CompactionResult(
            *key, files_before, count_files(tables[key]), tables[key].row_count()
        )

    return run_concurrently(warehouse.spark, compact_table, tables)


def get_core_and_mart_tables(warehouse: Warehouse) -> dict[tuple[str, str], Table]:
    """Return the CORE and mart tables, keyed by layer and name."""
    core = {("core", feed.raw_name): warehouse.feed(feed).core for feed in FEEDS}
    return core | {
        ("mart", table.name): get_mart_table(warehouse, table) for table in MART
    }


def _retract_feed_load(
    warehouse: Warehouse, feed: Feed, load_date: date
) -> list[CorrectionResult]:
    tables = warehouse.feed(feed)
    promote_pending(tables, set_aside=True)
    layers = {"raw": tables.raw, "core": tables.core}
    before = {layer: table.row_count() for layer, table in layers.items()}
    # Delete from RAW first, so that no row appears to be pending after an interruption.
    for table in (*layers.values(), tables.unfit_rows, tables.refused_rows):
        delete_rows(table, col("load_date") == load_date)
    after = {layer: table.row_count() for layer, table in layers.items()}
    return [
        CorrectionResult(
            layer, feed.raw_name, before[layer] - after[layer], 0, after[layer]
        )
        for layer in layers
    ]


def _replay_mart_batches(
    warehouse: Warehouse, table: MartTable, load_date: date, run_dates: list[date]
) -> CorrectionResult:
    """Roll back the table's batches from ``load_date`` onward and replay them from the current CORE data."""
    target = get_mart_table(warehouse, table)
    earlier_batch_names = {
        run_date.isoformat() for run_date in run_dates if run_date < load_date
    }
    retained = list(
        takewhile(
            lambda batch: batch.name in earlier_batch_names, target.stored_batches()
        )
    )
    if retained and retained[-1].tag == MERGED:
        retained = []
    replay_dates = [
        run_date
        for run_date in run_dates
        if not retained or run_date.isoformat() > retained[-1].name
    ]
    if not run_dates and target.folder.exists():
        replay_dates = [date.max]

    def filter_core(condition: Column) -> CoreFrames:
        return {
            feed: warehouse.feed(feed).core.read().filter(condition)
            for feed in table.feeds
        }

    rolled_back_df = roll_back(target, len(retained))
    load_date_col = col("load_date")
    for previous_date, run_date in pairwise(
        [None, *(replay_dates if table.merge_key else replay_dates[-1:])]
    ):
        if target.batches():
            # The first merge reads all of CORE, which may since have gained rows for the retained dates.
            increment = previous_date and filter_core(
                (load_date_col > previous_date) & (load_date_col <= run_date)
            )
            refresh_mart(
                warehouse,
                filter_core(load_date_col <= run_date),
                [table],
                run_date.isoformat(),
                increment,
            )
        else:
            build_mart(
                warehouse,
                filter_core(load_date_col <= run_date),
                [table],
                run_date.isoformat(),
            )

    diff_df = diff_rows(rolled_back_df, target.read(target.batches()[len(retained) :]))
    deleted, inserted = diff_df.agg(
        F.sum("rows_deleted"), F.sum("rows_inserted")
    ).first()
    return CorrectionResult(
        "mart", table.name, deleted or 0, inserted or 0, target.row_count()
    )
