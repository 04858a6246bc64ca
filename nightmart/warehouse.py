"""Warehouse storage layout. All state is stored under a single root directory::

<root>/feeds/<feed>/v1/raw, core          the feed's RAW and CORE layers
                       bad_lines          lines from rejected files
                       refused_rows       imported rows rejected before RAW
                       unfit_rows         quarantined RAW rows
                       repairs            repair results for their invalid values
                       loads              load status of each file
<root>/mart/<table>                       fact, dimension and derived tables
<root>/nights                             nightly run history
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from nightmart.feeds import FEEDS, Feed
from nightmart.operators.faults import VIOLATION_SCHEMA, build_quarantine_schema
from nightmart.sources.journal import Journal
from nightmart.sources.locations import Location, VersionedFolder
from nightmart.sources.scratch import scratch_folder
from nightmart.sources.tables import Table

LAYERS = ("raw", "core", "mart")

_BAD_LINES_SCHEMA = StructType(
    [
        StructField("load_date", DateType()),
        StructField("line", StringType()),
        *VIOLATION_SCHEMA,
    ]
)
_REPAIRS_SCHEMA = (
    StructType()
    .add("table_name", StringType())
    .add("key_1", LongType())
    .add("key_2", LongType())
    .add("load_date", DateType())
    .add("column_name", StringType())
    .add("raw_value", StringType())
    .add("number_value", DoubleType())
    .add("date_value", DateType())
    .add("recovered", BooleanType())
)
_LOADS_SCHEMA = f"""
    file_name string, load_date date, status string, data_lines bigint, bad_lines bigint, rows_added bigint,
    fault {VIOLATION_SCHEMA.simpleString()}, file_bytes bigint, fingerprint string, header_hash bigint
"""
_NIGHTLY_RUNS_SCHEMA = f"""
    load_date date, status string,
    failures array<struct<file_name: string, load_date: date, layer: string, fault: {VIOLATION_SCHEMA.simpleString()}>>,
    tables array<struct<table_name: string, rows_written: bigint, row_count: bigint>>
"""


@dataclass(frozen=True)
class FeedTables:
    """All tables for one feed. They share a version directory, so they can be reset atomically."""

    feed: Feed
    version: str
    raw: Table
    core: Table
    bad_lines: Table
    refused_rows: Table
    unfit_rows: Table
    repairs: Table
    loads: Journal

    def pending_rows(self) -> int:
        """Return the number of RAW rows not yet promoted to CORE or quarantined."""
        return (
            self.raw.row_count() - self.core.row_count() - self.unfit_rows.row_count()
        )


class Warehouse:
    """The warehouse stored at ``root``.

    With ``catalog="sales"``, its tables are also registered in the Spark catalog, in the databases
    ``sales_raw``, ``sales_core`` and ``sales_mart``.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None):
        if catalog is not None and not re.fullmatch(r"[A-Za-z]\w*", catalog, re.ASCII):
            raise ValueError(
                f"a catalog name consists of letters, digits and underscores, got {catalog!r}"
            )
        self.spark = spark
        self.root = Location(spark, str(root)).absolute()
        self.catalog = catalog
        self.nights = Journal(self.root / "nights", _NIGHTLY_RUNS_SCHEMA)
        self._feeds: dict[Feed, FeedTables] = {}
        if catalog is not None:
            for layer in LAYERS:
                # Dropping a database deletes its directory, so keep that directory separate from the table data.
                database_dir = self.root / "catalog" / layer
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {catalog}_{layer} LOCATION {database_dir.sql_literal}"
                )

    @staticmethod
    def in_scratch(
        spark: SparkSession, purpose: str, in_catalog: bool = False
    ) -> ScratchWarehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return ScratchWarehouse(spark, purpose, in_catalog)

    def exists(self) -> bool:
        """Return whether any feed has been created in this warehouse."""
        return (self.root / "feeds").is_folder()

    def reopened(self) -> Warehouse:
        """Reopen the warehouse from storage with no cached state, as a new process would."""
        return Warehouse(self.spark, self.root.uri, self.catalog)

    def catalog_name(self, layer: str, name: str) -> str | None:
        """Return the qualified name of a table in ``layer``, or None if no catalog is configured."""
        return f"{self.catalog}_{layer}.{name}" if self.catalog else None

    def feed(self, feed: Feed) -> FeedTables:
        """Return the feed's tables, creating missing ones with their declared schemas."""
        folder = self._versions(feed).current()
        if feed not in self._feeds or self._feeds[feed].version != folder.name:
            self._feeds[feed] = self._open_feed(feed, folder)
        return self._feeds[feed]

    def reset_feed(self, feed: Feed) -> FeedTables:
        """Reset the feed to a new version with empty tables, no load history and no processed rows."""
        self._versions(feed).next().make_folder()
        return self.feed(feed)

    def core(self) -> dict[Feed, DataFrame]:
        """Return the current snapshot of each feed's CORE table."""
        return {feed: self.feed(feed).core.read() for feed in FEEDS}

    def mart_table(self, name: str, schema: StructType) -> Table:
        return Table(
            self.root / "mart" / name,
            schema,
            self.catalog_name("mart", name),
            schema.names[0],
        )

    def superseded(self) -> list[str]:
        """List superseded table and batch directories. They are safe to delete once no running query reads them."""
        feed_dirs = (self.root / "feeds").children()
        table_dirs = [
            path
            for feed_dir in feed_dirs
            for path in VersionedFolder(feed_dir).current().children()
        ]
        folders = feed_dirs + table_dirs + (self.root / "mart").children()
        return [
            stale_dir.uri
            for folder in folders
            for stale_dir in VersionedFolder(folder).superseded()
        ]

    def _versions(self, feed: Feed) -> VersionedFolder:
        return VersionedFolder(self.root / "feeds" / feed.name)

    def _open_feed(self, feed: Feed, folder: Location) -> FeedTables:
        def create_table(
            name: str, schema: StructType, layer: str, suffix: str = ""
        ) -> Table:
            sort_key = feed.key[0] if layer == "core" else None
            return Table(
                folder / name,
                schema,
                self.catalog_name(layer, feed.name + suffix),
                sort_key,
            ).create()

        return FeedTables(
            feed=feed,
            version=folder.name,
            raw=create_table("raw", feed.raw_schema, "raw"),
            core=create_table("core", feed.core_schema, "core"),
            bad_lines=create_table("bad_lines", _BAD_LINES_SCHEMA, "raw", "_bad_lines"),
            refused_rows=Table(
                folder / "refused_rows", build_quarantine_schema(feed.raw_schema)
            ),
            unfit_rows=create_table(
                "unfit_rows",
                build_quarantine_schema(feed.raw_schema),
                "raw",
                "_unfit_rows",
            ),
            repairs=Table(folder / "repairs", _REPAIRS_SCHEMA),
            loads=Journal(folder / "loads", _LOADS_SCHEMA),
        )


class ScratchWarehouse(Warehouse):
    """A warehouse that creates its own scratch directory. The directory is not shared, so cleanup is safe."""

    def __init__(self, spark: SparkSession, purpose: str, in_catalog: bool):
        root = scratch_folder(spark, purpose)
        super().__init__(spark, root.uri, root.name if in_catalog else None)

    def remove_superseded(self) -> None:
        for uri in self.superseded():
            Location(self.spark, uri).remove()
