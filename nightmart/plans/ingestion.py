"""Ingest one feed from a landing folder through RAW into CORE."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from nightmart.feeds import Feed
from nightmart.operators.faults import Violation
from nightmart.plans.loading import LoadResult, load_file, load_nights
from nightmart.sources.locations import Location
from nightmart.streaming.promotion import FeedBlockedError, promote, promote_strictly
from nightmart.warehouse import FeedTables, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionFailure:
    """A validation failure that prevented a file's rows from loading into a layer."""

    file_name: str
    load_date: date
    layer: str
    fault: Violation

    def __str__(self) -> str:
        return f"{self.file_name} of {self.load_date} cannot enter {self.layer}: {self.fault}"


def ingest(
    tables: FeedTables, landing_dir: Location, load_date: date, set_aside: bool = False
) -> list[IngestionFailure]:
    """Load the feed's file, if it exists, promote all pending rows, and return any failures."""
    failures = [
        load_to_raw(tables, landing_dir, load_date),
        promote_pending(tables, set_aside),
    ]
    return [failure for failure in failures if failure]


def ingest_nights(
    tables: FeedTables, landing_dirs: Mapping[date, Location], set_aside: bool = False
) -> list[IngestionFailure]:
    """Backfill several load dates, producing the same tables as ingesting them sequentially."""
    rejections: list[IngestionFailure | None] = []
    promotion_failure = promote_pending(tables, set_aside)

    def handle_load(load: LoadResult) -> None:
        nonlocal promotion_failure
        rejections.append(_report_rejection(load))
        promotion_failure = promotion_failure or promote_pending(tables, set_aside)

    load_nights(tables, landing_dirs, handle_load)
    return [failure for failure in (*rejections, promotion_failure) if failure]


def load_to_raw(
    tables: FeedTables, landing_dir: Location, load_date: date
) -> IngestionFailure | None:
    """Load the feed's file from ``landing_dir``, if it exists, and report a failure if it is rejected."""
    source_file = landing_dir / tables.feed.file_name
    return (
        _report_rejection(load_file(tables, source_file, load_date))
        if source_file.exists()
        else None
    )


def promote_pending(
    tables: FeedTables, set_aside: bool = False
) -> IngestionFailure | None:
    """Promote the feed's pending rows to CORE.

    With ``set_aside``, invalid rows are quarantined. Otherwise, one invalid row blocks all pending rows.
    """
    if tables.pending_rows() <= 0:
        return None
    if set_aside:
        promote(tables.raw.stream(), tables.feed, tables.core, tables.unfit_rows)
        return None
    try:
        promote_strictly(
            tables.raw.stream(), tables.feed, tables.core, tables.unfit_rows
        )
    except FeedBlockedError as error:
        return _log_failure(
            IngestionFailure(
                tables.feed.file_name, error.load_date, "CORE", error.fault
            )
        )
    return None


def rebuild_feed(
    warehouse: Warehouse, feed: Feed, landing_dirs: Mapping[date, Location]
) -> FeedTables:
    """Recover a blocked feed by resetting its tables and reloading its files, quarantining invalid rows."""
    tables = warehouse.reset_feed(feed)
    load_nights(tables, landing_dirs, _report_rejection)
    promote_pending(tables, set_aside=True)
    return tables


def _report_rejection(load: LoadResult) -> IngestionFailure | None:
    return (
        _log_failure(
            IngestionFailure(load.file_name, load.load_date, "RAW", load.fault)
        )
        if load.fault
        else None
    )


def _log_failure(failure: IngestionFailure) -> IngestionFailure:
    log.warning("%s", failure)
    return failure
