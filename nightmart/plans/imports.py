"""Idempotent import of typed extracts from other systems, with row-level validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, count, struct, to_json

from nightmart.feeds import Feed
from nightmart.functions.hashing import content_fingerprint
from nightmart.operators.cleaning import is_refused, refused_rows
from nightmart.plans.ingestion import promote_pending
from nightmart.session import run_concurrently
from nightmart.sources.tables import rebalance_for_write
from nightmart.warehouse import FeedTables, Warehouse

IMPORTED = "imported"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ImportResult:
    """Status and row counts of an import. A row with both missing and overlong values counts as missing."""

    status: str
    extract_rows: int
    missing_rows: int = 0
    too_long_rows: int = 0
    unfit_rows: int = 0
    core_rows: int = 0

    def __str__(self) -> str:
        return (
            f"{self.extract_rows:,} rows {self.status}: {self.core_rows:,} entered CORE, "
            f"{self.unfit_rows:,} were set aside and {self.missing_rows + self.too_long_rows:,} refused"
        )


def import_raw(
    warehouse: Warehouse, extracts: Mapping[Feed, DataFrame]
) -> dict[Feed, ImportResult]:
    """Import one extract per feed concurrently."""
    results = run_concurrently(
        warehouse.spark,
        lambda feed: import_extract(warehouse.feed(feed), extracts[feed]),
        extracts,
    )
    return dict(zip(extracts, results))


def import_extract(tables: FeedTables, df: DataFrame) -> ImportResult:
    """Append ``df``, which has the feed's RAW columns, to RAW and CORE, unless the same rows were already imported.

    Rows with a missing required value or a string exceeding its RAW width are rejected. Rows that are valid for
    RAW but not CORE are left out of CORE, as are any invalid rows already pending. Both kinds are quarantined with
    their reasons. The RAW batch is named after a content fingerprint that ignores row order and load dates.
    """
    feed = tables.feed
    promote_pending(tables, set_aside=True)
    row_count, fingerprint = df.agg(
        count("*"), content_fingerprint(to_json(struct(*feed.columns)))
    ).first()
    batch = f"import-{fingerprint}"
    if batch in tables.raw.batches():
        return ImportResult(SKIPPED, row_count)

    core_before = tables.core.row_count()
    invalid_before = tables.unfit_rows.row_count()
    with tables.raw.trial_append(df.filter(~is_refused(feed))) as staged_batch:
        if rejected_count := row_count - staged_batch.rows:
            tables.refused_rows.append(
                rebalance_for_write(refused_rows(df, feed)), batch
            )
        staged_batch.commit(batch)
    promote_pending(tables, set_aside=True)

    incomplete = tables.refused_rows.read([batch]).filter(
        array_contains("faults.reason", "missing")
    )
    missing_count = incomplete.count() if rejected_count else 0
    invalid_count = tables.unfit_rows.row_count() - invalid_before
    promoted_count = tables.core.row_count() - core_before
    return ImportResult(
        IMPORTED,
        row_count,
        missing_count,
        rejected_count - missing_count,
        invalid_count,
        promoted_count,
    )
