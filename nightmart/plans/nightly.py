"""The warehouse's entry point: the nightly pipeline from the landing folder to the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from nightmart.feeds import FEEDS, Feed
from nightmart.plans.dashboard import publish_dashboard
from nightmart.plans.ingestion import IngestionFailure, ingest, load_to_raw
from nightmart.plans.mart import (
    TableSize,
    build_mart,
    refresh_mart,
    get_mart_table,
    get_table_sizes,
)
from nightmart.plans.star import FACT, MART, CoreFrames, MartTable
from nightmart.session import run_concurrently
from nightmart.sources.locations import Location
from nightmart.warehouse import Warehouse

BUILT = "built"
REFRESHED = "refreshed"
FAILED = "failed"
STOPPED = "stopped"

# The number of batches of each CORE table known to be in the mart, and the ``setup`` used to process them.
Checkpoint = dict[str, dict]


@dataclass(frozen=True)
class NightlyRunResult:
    """The outcome of a nightly run."""

    load_date: date
    status: str
    failures: list[IngestionFailure]
    tables: list[TableSize]


def run_night(
    warehouse: Warehouse,
    landing_path: str,
    load_date: date,
    *,
    set_aside: bool = False,
    stop_after_raw: bool = False,
    mart: Sequence[MartTable] = MART,
) -> NightlyRunResult:
    """Ingest all eight feeds from ``landing_path``, then build or refresh the mart unless a feed failed.

    A feed fails if its file has a malformed line or if it has rows that cannot be promoted to CORE; with
    ``set_aside`` such rows are quarantined instead. Valid feeds load either way. The run is idempotent
    and can be retried after any interruption: no file, row or mart refresh is processed twice.

    ``mart`` defines the seven tables and their merge rules; ``star.IDEMPOTENT_MART`` is the alternative.
    """
    folder = Location(warehouse.spark, str(landing_path))
    if not folder.is_folder():
        raise FileNotFoundError(f"no landing folder at {landing_path}")

    def ingest_feed(feed: Feed) -> list[IngestionFailure | None]:
        tables = warehouse.feed(feed)
        if stop_after_raw:
            return [load_to_raw(tables, folder, load_date)]
        return ingest(tables, folder, load_date, set_aside)

    failures = [
        failure
        for feed_failures in run_concurrently(warehouse.spark, ingest_feed, FEEDS)
        for failure in feed_failures
        if failure
    ]
    if stop_after_raw:
        return NightlyRunResult(load_date, STOPPED, failures, [])
    if not failures:
        return update_mart(warehouse, load_date, mart)
    result = NightlyRunResult(load_date, FAILED, failures, get_table_sizes(warehouse))
    return record_nightly_run(warehouse, result, _last_checkpoint(warehouse))


def update_mart(
    warehouse: Warehouse, load_date: date, mart: Sequence[MartTable] = MART
) -> NightlyRunResult:
    """Build the mart from CORE, or refresh it if an earlier night's run built it, then publish the dashboard."""
    batch = load_date.isoformat()
    previous = _last_checkpoint(warehouse)
    current = _current_checkpoint(warehouse, mart)
    batches = {table.name: get_mart_table(warehouse, table).batches() for table in mart}
    if all(batches.values()) and batches[FACT.name] != [batch]:
        status = REFRESHED
        refresh_mart(
            warehouse,
            warehouse.core(),
            mart,
            batch,
            _read_core_increment(warehouse, previous, current),
        )
    else:
        status = BUILT
        build_mart(warehouse, warehouse.core(), mart, batch)
    publish_dashboard(warehouse)

    # A table written by an earlier attempt may have missed rows, so a rerun does not advance the checkpoint.
    is_rerun = any(batch in names for names in batches.values())
    result = NightlyRunResult(load_date, status, [], get_table_sizes(warehouse, batch))
    return record_nightly_run(warehouse, result, previous if is_rerun else current)


def record_nightly_run(
    warehouse: Warehouse, result: NightlyRunResult, position: Checkpoint | None
) -> NightlyRunResult:
    """Append ``result`` to the journal. If ``position`` is None, the next refresh merges all of CORE."""
    warehouse.nights.record({**asdict(result), "position": position})
    return result


def _last_checkpoint(warehouse: Warehouse) -> Checkpoint | None:
    return (warehouse.nights.latest() or {}).get("position")


def _current_checkpoint(warehouse: Warehouse, mart: Sequence[MartTable]) -> Checkpoint:
    feed_tables = [warehouse.feed(feed) for feed in FEEDS]
    return {
        "batch_counts": {
            tables.feed.name: len(tables.core.batches()) for tables in feed_tables
        },
        "setup": {
            "versions": {tables.feed.name: tables.version for tables in feed_tables},
            "merges": {table.name: [*table.merge_key, table.rule] for table in mart},
        },
    }


def _read_core_increment(
    warehouse: Warehouse, previous: Checkpoint | None, current: Checkpoint
) -> CoreFrames | None:
    """Return the CORE rows written between two checkpoints, omitting feeds with no new rows.

    None means all of CORE must be merged, which is required once after a feed reset or a merge rule change.
    """
    if previous is None or previous["setup"] != current["setup"]:
        return None
    increment = {}
    for feed in FEEDS:
        core = warehouse.feed(feed).core
        if core.row_count(
            new_batches := core.batches()[previous["batch_counts"][feed.name] :]
        ):
            increment[feed] = core.read(new_batches)
    return increment
