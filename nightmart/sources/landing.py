"""Delimited text files in a landing folder.

A delivery is either a single file or, if too large to write as one, a folder of the same name
containing part files ordered by name. In both cases, only the delivery's first line is the header.
A byte order mark (BOM) at the start of a file or part file is ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
)

from nightmart.feeds import Feed
from nightmart.functions.text import strip_trailing_cr
from nightmart.sources.locations import Location

_BYTE_ORDER_MARK = "\ufeff"
_BOM_SECTIONS = 64
_SECTION_COLUMNS = ["load_date", "file_name", "section"]


def read_lines(delivery: Location) -> DataFrame:
    """Read all lines of a delivery, including blank lines, into ``line`` and ``is_header`` columns.

    Spark's CSV reader drops blank lines and the header, and both are needed to validate the file.
    The text reader preserves them and still splits large files across tasks.
    """
    spark = delivery.spark
    first_file, remaining_paths = _split_first_nonempty_file([delivery])
    if first_file is None:
        return create_empty_lines(spark)

    def read(parts: list[Location]) -> DataFrame:
        text_df = spark.read.text(
            [part.uri for part in parts], lineSep="\n", recursiveFileLookup=True
        )
        return text_df.select(strip_trailing_cr(col("value")).alias("line"))

    # When a single file is scanned, its first line is the first row of the first partition.
    lines_df = read([first_file]).withColumn(
        "is_header", monotonically_increasing_id() == 0
    )
    return (
        lines_df.union(read(remaining_paths).withColumn("is_header", lit(False)))
        if remaining_paths
        else lines_df
    )


def create_empty_lines(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of :func:`read_lines`."""
    return spark.range(0).select(lit("").alias("line"), lit(False).alias("is_header"))


def restore_landing(
    archive_df: DataFrame, feeds: Iterable[Feed], folder: Location
) -> dict[date, Location]:
    """Restore one landing folder per load date from archived lines, and return the folders in date order.

    ``archive_df`` has one row per line: ``file_name``, ``load_date``, ``line_no`` and ``line_text``.
    Each task writes the lines it reads, which avoids a single-task bottleneck. The header is written to
    a separate part file that sorts first; the order of the remaining lines does not affect loading.
    """
    lines_df = archive_df.filter(
        col("file_name").isin([feed.file_name for feed in feeds])
    )
    lines_df = _protect_leading_bom(
        lines_df.withColumn("section", (col("line_no") != 1).cast("int"))
    )
    lines_df = lines_df.sortWithinPartitions(*_SECTION_COLUMNS, "line_no").select(
        *_SECTION_COLUMNS, "line_text"
    )
    folders_by_date = {}
    with folder.draft() as staging:
        lines_df.write.partitionBy(*_SECTION_COLUMNS).option(
            "maxRecordsPerFile", 0
        ).text(staging.uri, lineSep="\n")
        for date_partition in staging.children():
            load_date = date.fromisoformat(
                date_partition.name.removeprefix("load_date=")
            )
            folders_by_date[load_date] = folder / load_date.isoformat()
            for delivery in date_partition.children():
                if not (delivery / "section=0").exists():
                    (delivery / "section=0" / "blank-header.txt").write_text("\n")
                delivery.move_to(
                    folders_by_date[load_date]
                    / delivery.name.removeprefix("file_name=")
                )
    return folders_by_date


def _protect_leading_bom(lines_df: DataFrame) -> DataFrame:
    """Prevent a line's leading U+FEFF from being stripped as the BOM of a part file.

    These lines are moved to separate sections. Each is written as one file, with an extra BOM for the reader to strip.
    """
    has_bom = col("line_text").startswith(_BYTE_ORDER_MARK)
    section = col("section") * (2 + pmod(F.hash("line_no"), lit(_BOM_SECTIONS)))
    is_first = (
        row_number().over(Window.partitionBy(*_SECTION_COLUMNS).orderBy("line_no")) == 1
    )
    escaped_text = concat(when(is_first, _BYTE_ORDER_MARK).otherwise(""), "line_text")
    bom_lines_df = (
        lines_df.filter(has_bom)
        .withColumn("section", section)
        .withColumn("line_text", escaped_text)
    )
    return lines_df.filter(~has_bom).union(bom_lines_df)


def _split_first_nonempty_file(
    paths: list[Location],
) -> tuple[Location | None, list[Location]]:
    """Return the first non-empty file under ``paths`` and the paths that follow it."""
    while paths:
        first, *paths = paths
        if first.is_folder():
            paths = first.children() + paths
        elif first.size() > 0:
            return first, paths
    return None, []
