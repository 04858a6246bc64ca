"""Parquet tables with atomic writes.

Spark's ``append`` is not idempotent, and its ``overwrite`` deletes the old rows before the new ones
are written. Rows are therefore written to a hidden staging folder, which is then renamed into place::

    <table>/v2/batch=000017.2024-05-01.rows=81250/part-*.parquet

An append adds a batch folder; a replacement adds a version folder. Like Structured Streaming
checkpoints, this requires a single writer at a time and a file system with atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from nightmart.sources.locations import Location, VersionedFolder

PREVIEW_ROWS = 100

# The file stream source's maxFileAge defaults to one week, which would skip files that arrive later than that.
_MAX_FILE_AGE = "36500d"

_BATCH_FOLDER_PATTERN = re.compile(
    r"batch=(?P<number>\d+)\.(?P<name>.+)\.rows=(?P<rows>\d+)(?:\.(?P<tag>\w+))?"
)

# Prevents threads appending to the same table from allocating the same batch number.
_BATCH_NUMBER_LOCK = Lock()

# Subfolder for the rows that remain in a batch after a delete. These rows are not new, so streams skip them.
REMAINDER = "remainder"


class Table:
    """A table with a declared schema, empty until written. Set ``catalog_name`` to make it queryable from SQL.

    Set ``sorted_by`` to sort each file by that column, which enables data skipping for range scans.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        catalog_name: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.catalog_name = catalog_name
        self.sorted_by = sorted_by
        self.versions = VersionedFolder(folder)

    @property
    def checkpoint(self) -> Location:
        """Checkpoint location for the stream that writes this table, keeping its data and progress together."""
        return self.folder / "_checkpoint"

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        self.versions.current().make_folder()
        self.register()
        return self

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [batch.name for batch in self.stored_batches()]

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each non-empty batch, as recorded at write time."""
        return {batch.name: batch.rows for batch in self.stored_batches() if batch.rows}

    def row_count(self, batch_names: Iterable[str] | None = None) -> int:
        """Return the row count of the table, or of the given batches, without running a Spark job."""
        return sum(batch.rows for batch in self.stored_batches(batch_names))

    def read(self, batch_names: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot that excludes later writes. With ``batch_names``, only those batches' files are listed."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(
                batch.folder.uri
                for batch in self.stored_batches(batch_names)
                if batch.rows
            )
        )

    def preview(self, rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to ``rows`` arbitrary rows, stopping the scan once the limit is reached."""
        return self.read().limit(rows)

    def stream(self) -> DataFrame:
        """Read appended rows as a stream. Progress is tracked in the consumer's checkpoint."""
        stream_df = stream_parquet(
            self.versions.current(), self.schema, recursiveFileLookup=True
        )
        return stream_df.filter(
            ~col("_metadata.file_path").rlike(f"/{REMAINDER}/[^/]*$")
        )

    def append(
        self, rows: DataFrame, batch_name: str | None = None, tag: str | None = None
    ) -> None:
        """Append ``rows``. The write is idempotent when ``batch_name`` is given."""
        if batch_name in self.batches():
            self.register()
            return
        with self.trial_append(rows) as staged_batch:
            staged_batch.commit(batch_name, tag)

    @contextmanager
    def trial_append(self, rows: DataFrame) -> Iterator[StagedBatch]:
        """Write ``rows`` to a staging folder. They are discarded unless the staged batch is committed.

        This allows rows to be written and validated in a single pass.
        """
        with self.folder.draft() as folder:
            yield StagedBatch(self, folder, self._write(rows, folder))

    def replace(
        self, rows: DataFrame, batch_name: str | None = None, tag: str | None = None
    ) -> None:
        """Overwrite the table with ``rows``, unless the named batch is already committed.

        ``rows`` may be derived from this table. The old version stays on disk for existing readers.
        """
        if batch_name not in self.batches():
            with self.trial_append(
                rows
            ) as staged_batch, self.folder.draft() as version:
                staged_batch.move_into(version, batch_name, tag)
                version.move_to(self.versions.next())
        self.register()

    def register(self) -> None:
        """Point the catalog entry, and therefore all dependent views, at the current version."""
        if self.catalog_name is None:
            return
        current_version = self.versions.current()
        if self.spark.catalog.tableExists(self.catalog_name):
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} SET LOCATION {current_version.sql_literal}"
            )
        else:
            self.spark.catalog.createTable(
                self.catalog_name,
                current_version.uri,
                "parquet",
                self.schema,
                recursiveFileLookup="true",
            )

    def stored_batches(self, batch_names: Iterable[str] | None = None) -> list[Batch]:
        """Return the active batches. If two share a name, use the smaller one, which is the result of a delete."""
        all_batches = sorted(
            map(Batch.at, self.versions.current().children()),
            key=lambda b: (b.number, -b.rows),
        )
        active_batches = {batch.name: batch for batch in all_batches}.values()
        requested_names = None if batch_names is None else set(batch_names)
        return [
            batch
            for batch in active_batches
            if requested_names is None or batch.name in requested_names
        ]

    def _write(self, rows: DataFrame, folder: Location) -> int:
        output_df = rows.select(*self.schema.names)
        if output_df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self.folder.uri} holds {self.schema.simpleString()}, not {output_df.schema.simpleString()}"
            )
        if self.sorted_by:
            output_df = output_df.sortWithinPartitions(self.sorted_by)
        observation = Observation()
        writer = output_df.observe(observation, count("*").alias("rows")).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder.uri)
        return observation.get["rows"]


@dataclass(frozen=True)
class StagedBatch:
    """A batch that is written but not yet committed to its table. ``rows`` is its row count."""

    table: Table
    folder: Location
    rows: int

    def commit(self, batch_name: str | None = None, tag: str | None = None) -> None:
        """Commit the staged rows as the table's latest batch."""
        if batch_name in self.table.batches():
            raise FileExistsError(
                f"another run has written batch {batch_name} of {self.table.folder.uri}"
            )
        self.move_into(self.table.versions.current(), batch_name, tag)
        self.table.register()

    def move_into(
        self, version: Location, batch_name: str | None, tag: str | None = None
    ) -> None:
        with _BATCH_NUMBER_LOCK:
            batch_number = (
                max(
                    (Batch.at(folder).number for folder in version.children()),
                    default=0,
                )
                + 1
            )
            self.folder.move_to(
                Batch(
                    version,
                    batch_number,
                    batch_name or uuid.uuid4().hex,
                    self.rows,
                    tag,
                ).folder
            )


@dataclass(frozen=True)
class Batch:
    """Metadata for one write, encoded in its folder name. ``tag`` is a one-word label for how rows were selected."""

    version: Location
    number: int
    name: str
    rows: int
    tag: str | None

    @classmethod
    def at(cls, folder: Location) -> Batch:
        if match := _BATCH_FOLDER_PATTERN.fullmatch(folder.name):
            return cls(
                folder.parent,
                int(match["number"]),
                match["name"],
                int(match["rows"]),
                match["tag"],
            )
        raise ValueError(
            f"{folder.uri} was not written through this library and cannot be part of its table"
        )

    @property
    def folder(self) -> Location:
        tag_suffix = f".{self.tag}" if self.tag else ""
        return (
            self.version
            / f"batch={self.number:06d}.{self.name}.rows={self.rows}{tag_suffix}"
        )


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance the output of a selective filter to avoid small files without reducing scan parallelism."""
    return rows.hint("rebalance")


def stream_parquet(
    location: Location, schema: StructType, **options: object
) -> DataFrame:
    """Read a Parquet folder, or a single Parquet file, as a stream."""
    # The file stream source treats a plain path as a folder, so pass a single file as a glob pattern.
    parent, slash, name = location.uri.rpartition("/")
    path = location.uri if location.is_folder() else f"{parent}{slash}{{{name}}}"
    reader = location.spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, **options
    )
    return reader.parquet(path)
