"""Row deletion, rollback and file compaction for stored tables.

Rewritten batches keep their names, so writes remain idempotent. No files are physically deleted:
``VersionedFolder.superseded`` lists those that are no longer in use.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, spark_partition_id

from nightmart.session import run_concurrently
from nightmart.sources.tables import REMAINDER, Batch, Table

# Tag for a batch whose rows were compacted into a later batch.
MERGED = "merged"

# Target row limit per file. One task sorts a whole file in memory, where rows can take 10x their stored size or more.
FILE_ROWS = 2_000_000


def delete_rows(table: Table, condition: Column) -> None:
    """Delete rows matching ``condition``, rewriting each affected batch atomically. Rerun to resume if interrupted."""

    def rewrite_batch(batch: Batch) -> None:
        remaining_df = table.read([batch.name]).filter(~condition.eqNullSafe(True))
        with table.trial_append(
            remaining_df
        ) as staged_batch, table.folder.draft() as folder:
            staged_batch.folder.move_to(folder / REMAINDER)
            folder.move_to(replace(batch, rows=staged_batch.rows).folder)

    batch_number = regexp_extract("_metadata.file_path", r".*/batch=(\d+)\.", 1).cast(
        "int"
    )
    affected = {
        row[0]
        for row in table.read()
        .filter(condition)
        .select(batch_number)
        .distinct()
        .collect()
    }
    run_concurrently(
        table.spark,
        rewrite_batch,
        [b for b in table.stored_batches() if b.number in affected],
    )

    active_folders = {batch.folder for batch in table.stored_batches()}
    for folder in table.versions.current().children():
        if folder not in active_folders:
            table.versions.retire(folder)
    table.register()


def roll_back(table: Table, num_to_keep: int) -> DataFrame:
    """Retire all but the first ``num_to_keep`` batches, newest first, and return the removed rows."""
    retired_uris = [
        table.versions.retire(batch.folder).uri
        for batch in reversed(table.stored_batches()[num_to_keep:])
    ]
    table.register()
    return (
        table.spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(*retired_uris)
    )


def compact(table: Table, file_bytes: int, file_rows: int = FILE_ROWS) -> None:
    """Compact the table into files of about ``file_bytes``, if that at least halves the file count.

    Files are also limited to about ``file_rows`` rows and are range-partitioned by the first column.
    Readers see the old version until the new one is fully written.
    """
    batches = table.stored_batches()
    stored_bytes = sum(batch.folder.size() for batch in batches if batch.rows)
    num_files = math.ceil(max(stored_bytes / file_bytes, table.row_count() / file_rows))
    if not 0 < 2 * num_files <= count_files(table):
        return
    # Use the source partition ID to split skewed keys across output partitions.
    df = table.read().withColumn("origin", spark_partition_id())
    df = df.repartitionByRange(num_files, table.schema.names[0], "origin")
    with table.trial_append(df) as staged_batch, table.folder.draft() as version:
        for batch in batches[:-1]:
            replace(batch, version=version, rows=0, tag=MERGED).folder.make_folder()
        staged_batch.move_into(version, batches[-1].name)
        version.move_to(table.versions.next())
    table.register()


def count_files(table: Table) -> int:
    """Return the number of files read by a full table scan."""
    return len(table.read().inputFiles())
