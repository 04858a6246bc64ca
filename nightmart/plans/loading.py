"""Load each of a feed's landing files into RAW atomically, deduplicating files by content.

A single pass, without a shuffle, validates, fingerprints and stages a file's lines. The batch name
includes the fingerprint, so one commit both publishes the rows and records that they were loaded.
Loads are idempotent: a rerun adds no rows and returns the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from nightmart.functions.hashing import content_fingerprint
from nightmart.operators.faults import VIOLATION_SCHEMA, Violation
from nightmart.operators.parsing import bad_lines, is_suspect, parse_lines
from nightmart.session import run_concurrently
from nightmart.sources.landing import read_lines
from nightmart.sources.locations import Location
from nightmart.sources.tables import StagedBatch, rebalance_for_write
from nightmart.warehouse import FeedTables

log = logging.getLogger(__name__)

LOADED = "loaded"
UNCHANGED = "unchanged"
REJECTED = "rejected"


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one file. For a rejected file, ``fault`` is a sample violation."""

    file_name: str
    load_date: date
    file_bytes: int
    fingerprint: str
    header_hash: int | None
    data_lines: int
    status: str = LOADED
    bad_lines: int = 0
    fault: Violation | None = None

    @property
    def batch(self) -> str:
        return f"{self.load_date}_{self.fingerprint}"

    @property
    def rows_added(self) -> int:
        return self.data_lines if self.status == LOADED else 0


@dataclass(frozen=True)
class _StagedLoad:
    """A file that has been read but not yet deduplicated against the committed batches.

    ``draft`` is None if the file matches the previous load.
    """

    load: LoadResult
    draft: StagedBatch | None


def load_file(tables: FeedTables, delivery: Location, load_date: date) -> LoadResult:
    """Atomically append a file to RAW, unless it has a malformed line or the same lines were already loaded."""
    with _stage_file(tables, delivery, load_date) as staged_load:
        return _finalize_load(tables, staged_load)


def load_nights(
    tables: FeedTables,
    landing_dirs: Mapping[date, Location],
    on_load: Callable[[LoadResult], object] | None = None,
) -> None:
    """Load the feed's file from each date's landing folder, with the same result as loading them sequentially.

    Files are read concurrently; only the commits and ``on_load`` callbacks run in date order.
    """
    source_files = {
        load_date: landing_dirs[load_date] / tables.feed.file_name
        for load_date in sorted(landing_dirs)
    }
    with ExitStack() as stack:

        def stage(load_date: date) -> _StagedLoad:
            return stack.enter_context(
                _stage_file(tables, source_files[load_date], load_date)
            )

        load_dates = [
            load_date
            for load_date, source_file in source_files.items()
            if source_file.exists()
        ]
        for staged_load in run_concurrently(tables.raw.spark, stage, load_dates):
            load = _finalize_load(tables, staged_load)
            if on_load:
                on_load(load)


@contextmanager
def _stage_file(
    tables: FeedTables, delivery: Location, load_date: date
) -> Iterator[_StagedLoad]:
    """Read and validate a file, staging its rows uncommitted for the duration of the context."""
    feed, file_bytes = tables.feed, delivery.size()
    lines = read_lines(delivery).withColumn("load_date", lit(load_date))
    if previous_load := _match_previous_load(tables, lines, file_bytes):
        yield _StagedLoad(
            replace(previous_load, load_date=load_date, status=LOADED), None
        )
        return

    is_data = ~col("is_header")
    observation = Observation()
    observed = lines.observe(
        observation,
        count_if(is_data & is_suspect(feed)).alias("suspects"),
        *_fingerprint_aggregates(),
    )
    with tables.raw.trial_append(
        parse_lines(observed.filter(is_data), feed)
    ) as staged_batch:
        metrics = observation.get
        load = LoadResult(
            feed.file_name,
            load_date,
            file_bytes,
            metrics["fingerprint"],
            metrics["header_hash"],
            staged_batch.rows,
        )
        yield _StagedLoad(
            (
                _quarantine_bad_lines(tables, lines.filter(is_data), load)
                if metrics["suspects"]
                else load
            ),
            staged_batch,
        )


def _quarantine_bad_lines(
    tables: FeedTables, data_lines: DataFrame, load: LoadResult
) -> LoadResult:
    """Validate a file with suspect lines. If any are malformed, quarantine them and reject the file."""
    batch = f"{load.batch}_{load.header_hash}"
    tables.bad_lines.append(
        rebalance_for_write(bad_lines(data_lines, tables.feed)), batch
    )
    if bad_line_count := tables.bad_lines.row_count([batch]):
        example = tables.bad_lines.read([batch]).select(*VIOLATION_SCHEMA.names).first()
        return replace(
            load, status=REJECTED, bad_lines=bad_line_count, fault=Violation(*example)
        )
    return load


def _match_previous_load(
    tables: FeedTables, lines: DataFrame, file_bytes: int
) -> LoadResult | None:
    """Return the feed's previous load if it was not rejected and had the same lines.

    This is common because a file stays in the landing folder until it is replaced. File sizes are compared
    first; hashing the lines then confirms the match at a fraction of the cost of parsing and writing them.
    """
    previous = tables.loads.latest()
    if (
        previous is None
        or previous["status"] == REJECTED
        or previous["file_bytes"] != file_bytes
    ):
        return None
    if any(
        previous[name] != value
        for name, value in lines.agg(*_fingerprint_aggregates())
        .first()
        .asDict()
        .items()
    ):
        return None
    del previous["rows_added"]
    return LoadResult(**previous)


@cache
def _fingerprint_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions for a file's content fingerprint and header hash."""
    header_hash = F.max(when(col("is_header"), xxhash64("line")))
    return content_fingerprint(col("line")).alias("fingerprint"), header_hash.alias(
        "header_hash"
    )


def _finalize_load(tables: FeedTables, staged_load: _StagedLoad) -> LoadResult:
    """Commit a valid file unless its content is already in RAW, and record the result."""
    load = staged_load.load
    if load.status != REJECTED:
        matching_batches = [
            batch for batch in tables.raw.batches() if batch.endswith(load.fingerprint)
        ]
        if not matching_batches:
            staged_load.draft.commit(load.batch)
        elif load.batch not in matching_batches:
            load = replace(load, status=UNCHANGED)
    log.info(
        "%s of %s is %s: %d data lines",
        load.file_name,
        load.load_date,
        load.status,
        load.data_lines,
    )
    tables.loads.record({**asdict(load), "rows_added": load.rows_added})
    return load
