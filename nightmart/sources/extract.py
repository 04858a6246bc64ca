"""Reading an extract: a folder of Parquet tables, each at ``<folder>/<table>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from nightmart.feeds import NATION, ORDERS, REGION, Feed
from nightmart.operators.cleaning import clean
from nightmart.operators.unions import union_by_name
from nightmart.sources.locations import Location
from nightmart.sources.tables import stream_parquet

ORDER_CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("change_action", StringType()),
        StructField("is_update", BooleanType()),
        *ORDERS.raw_schema,
    ]
)

_ARCHIVE_SCHEMA = "file_name string, load_date date, line_no bigint, line_text string"
_LOOKUP_FEEDS = (REGION, NATION)

# Process a backlog in 1 TiB micro-batches to bound the work repeated after a restart.
_BYTES_PER_BATCH = 2**40


class ExtractReader:
    """Reads the exported RAW tables, the order change log and the archive of landing files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet((self.folder / f"{name}.parquet").uri)

    def raw(self, feed: Feed) -> DataFrame:
        return self.table(feed.raw_name, feed.raw_schema)

    def raws(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in feeds}

    def core(self, feed: Feed) -> DataFrame:
        """Read and clean the feed's RAW rows, dropping invalid ones."""
        return clean(self.raw(feed), feed)

    def cores(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {feed: self.core(feed) for feed in feeds}

    def archived_lines(self, *feeds: Feed) -> DataFrame:
        """Read the archive tables that contain the landing files of ``feeds``, one row per line."""
        names = {
            "staged_lookup_lines" if feed in _LOOKUP_FEEDS else "staged_lines"
            for feed in feeds
        }
        return union_by_name(
            self.table(name, _ARCHIVE_SCHEMA) for name in sorted(names)
        )

    def raw_stream(self, feed: Feed) -> DataFrame:
        return self._stream(feed.raw_name, feed.raw_schema)

    def order_changes(self) -> DataFrame:
        return self.table("order_changes", ORDER_CHANGES_SCHEMA)

    def order_change_stream(self) -> DataFrame:
        return self._stream("order_changes", ORDER_CHANGES_SCHEMA)

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        return stream_parquet(
            self.folder / f"{name}.parquet", schema, maxBytesPerTrigger=_BYTES_PER_BATCH
        )


def load_dates(*tables: DataFrame) -> list[date]:
    """Return the distinct load dates across ``tables`` in ascending order."""
    dates_df = union_by_name(table.select("load_date") for table in tables).distinct()
    return sorted(row.load_date for row in dates_df.collect())
