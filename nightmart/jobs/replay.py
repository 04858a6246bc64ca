"""Replay an extract's nightly loads in order through the production code path."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from nightmart.feeds import FEEDS, Feed
from nightmart.plans.ingestion import promote_pending
from nightmart.plans.mart import build_mart, refresh_mart, get_mart_table
from nightmart.plans.nightly import update_mart
from nightmart.plans.star import CoreFrames, MartTable
from nightmart.session import run_concurrently
from nightmart.sources.extract import ExtractReader, load_dates
from nightmart.sources.landing import restore_landing
from nightmart.sources.locations import Location
from nightmart.sources.scratch import materialize, scratch_folder
from nightmart.sources.tables import StagedBatch, Table
from nightmart.warehouse import FeedTables, Warehouse


def restore_landings(extract: ExtractReader, *feeds: Feed) -> dict[date, Location]:
    """Restore the archived files of ``feeds`` to one landing directory per load date."""
    return restore_landing(
        extract.archived_lines(*feeds), feeds, scratch_folder(extract.spark, "landing")
    )


def replay_raw_loads(extract: ExtractReader, *targets: FeedTables) -> Iterator[date]:
    """Append the extract's RAW rows to ``targets`` one load date at a time, yielding each date once committed."""
    source_dfs = {tables.raw: extract.raw(tables.feed) for tables in targets}
    return _append_nightly(extract, source_dfs, load_dates(*source_dfs.values()))


def replay_warehouse_loads(
    extract: ExtractReader, warehouse: Warehouse, through_raw: bool = False
) -> Iterator[date]:
    """For each load date, append its rows to CORE, update the mart from the persisted tables and yield the date."""
    feed_tables = [warehouse.feed(feed) for feed in FEEDS]
    if through_raw:
        batch_dates = replay_raw_loads(extract, *feed_tables)
    else:
        source_dfs = {tables.core: extract.core(tables.feed) for tables in feed_tables}
        batch_dates = _append_nightly(
            extract, source_dfs, load_dates(*map(extract.raw, FEEDS))
        )
    for load_date in batch_dates:
        run_concurrently(
            extract.spark,
            lambda tables: promote_pending(tables, set_aside=True),
            feed_tables,
        )
        update_mart(warehouse.reopened(), load_date)
        yield load_date


def _append_nightly(
    extract: ExtractReader,
    source_dfs: Mapping[Table, DataFrame],
    batch_dates: list[date],
) -> Iterator[date]:
    """Stage all batches concurrently, invisible to readers, then commit and yield one load date at a time."""
    batch_keys = [
        (load_date, table) for load_date in batch_dates for table in source_dfs
    ]
    with ExitStack() as stack:

        def stage_batch(batch_key: tuple[date, Table]) -> StagedBatch:
            load_date, table = batch_key
            return stack.enter_context(
                table.trial_append(
                    source_dfs[table].filter(col("load_date") == load_date)
                )
            )

        staged_batches = dict(
            zip(batch_keys, run_concurrently(extract.spark, stage_batch, batch_keys))
        )
        for load_date in batch_dates:
            for table in source_dfs:
                staged_batches[load_date, table].commit(load_date.isoformat())
            yield load_date


class MartReplay:
    """Replays an extract's nightly loads into the given mart ``tables`` in a new warehouse."""

    def __init__(
        self,
        extract: ExtractReader,
        tables: Sequence[MartTable],
        in_catalog: bool = False,
    ):
        feeds = _get_source_feeds(tables)

        # Clean each feed once and materialize only the columns the tables read, partitioned by load date.
        def materialize_core(feed: Feed) -> DataFrame:
            required_columns = {
                name for table in tables for name in table.columns_read(feed)
            }
            df = extract.core(feed).select(
                *(name for name in feed.columns if name in required_columns),
                "load_date",
            )
            sorted_df = df.sortWithinPartitions("load_date", df.columns[0])
            return materialize(sorted_df, f"core_{feed.name}", partition_by="load_date")

        self.tables = tables
        self.warehouse = Warehouse.in_scratch(extract.spark, "mart", in_catalog)
        self._deliveries = dict(
            zip(
                feeds,
                run_concurrently(extract.spark, load_dates, map(extract.raw, feeds)),
            )
        )
        self.nights = sorted(
            {
                load_date
                for feed_dates in self._deliveries.values()
                for load_date in feed_dates
            }
        )
        self.core: CoreFrames = dict(
            zip(feeds, run_concurrently(extract.spark, materialize_core, feeds))
        )

    def core_where(self, condition: Column) -> CoreFrames:
        return {feed: df.filter(condition) for feed, df in self.core.items()}

    def play(self) -> Iterator[date]:
        """Build the mart on the first load date and refresh it on later ones, yielding each date once processed."""
        for load_date in self.nights:
            core_dfs = self.core_where(col("load_date") <= load_date)
            batch_id = load_date.isoformat()
            if load_date == self.nights[0]:
                build_mart(self.warehouse, core_dfs, self.tables, batch_id)
            else:
                batch_dfs = self.core_where(col("load_date") == load_date)
                incremental_dfs = {
                    feed: df
                    for feed, df in batch_dfs.items()
                    if load_date in self._deliveries[feed]
                }
                refresh_mart(
                    self.warehouse, core_dfs, self.tables, batch_id, incremental_dfs
                )
            yield load_date

    def play_all(self) -> None:
        for _ in self.play():
            pass


def replay_table_refreshes(extract: ExtractReader, table: MartTable) -> DataFrame:
    """Replay all nightly loads for one mart table and return its final contents."""
    replay = MartReplay(extract, [table])
    replay.play_all()
    return get_mart_table(replay.warehouse, table).read()


def build_full_mart(
    extract: ExtractReader, tables: Sequence[MartTable], in_catalog: bool = False
) -> Warehouse:
    """Return a new warehouse with ``tables`` built from all of the extract's load dates in a single batch."""
    feeds = _get_source_feeds(tables)
    warehouse = Warehouse.in_scratch(extract.spark, "mart", in_catalog)
    build_mart(warehouse, extract.cores(*feeds), tables, raw=extract.raws(*feeds))
    return warehouse


def _get_source_feeds(tables: Sequence[MartTable]) -> list[Feed]:
    return [feed for feed in FEEDS if any(feed in table.feeds for table in tables)]
