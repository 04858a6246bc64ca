"""Change data capture (CDC) streams: RAW rows with a ``change_action``, ordered by ``change_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nightmart.feeds import Feed
from nightmart.operators.cleaning import clean, unfit_rows
from nightmart.operators.key_filter import prefilter_by_keys
from nightmart.operators.merges import max_row_per_key, exclude_keys
from nightmart.sources.tables import Table, rebalance_for_write
from nightmart.streaming.batches import process_available_batches

INSERT = "INSERT"
DELETE = "DELETE"

_CDC_FIELDS = [
    StructField("change_id", LongType()),
    StructField("change_action", StringType()),
]
_COMPACTED_PREFIX = "folded-"


def filter_inserts(changes_df: DataFrame) -> DataFrame:
    """Return the inserted rows, including the post-image of each update."""
    return changes_df.filter(col("change_action") == INSERT)


class CdcTable:
    """A merge-on-read table of a feed's cleaned rows, maintained from a CDC stream.

    For each key, the valid change with the highest ID applies, regardless of its batch: a delete removes
    all rows for the key and an insert replaces them. Applied changes are logged, so a late-arriving
    change cannot override a newer one.

    Parquet files are immutable, so the base table ``settled`` is rewritten only once pending changes exceed
    the fraction ``fold_share`` of its row count. Until then, :meth:`read` merges them at read time.
    """

    def __init__(self, settled: Table, feed: Feed, fold_share: float = 0.05):
        self.settled = settled
        self.feed = feed
        self.fold_share = fold_share
        self._log = Table(
            settled.folder / "_changes", StructType([*_CDC_FIELDS, *settled.schema])
        )

    def follow(self, changes_df: DataFrame, quarantine: Table) -> None:
        """Apply new changes from the stream. Invalid inserts go to ``quarantine``; unknown actions are ignored."""

        def write_batch(batch_df: DataFrame, batch_name: str) -> None:
            quarantine.append(
                rebalance_for_write(unfit_rows(filter_inserts(batch_df), self.feed)),
                batch_name,
            )
            self._log.append(self._deciding(batch_df), batch_name)
            if (
                self._log.row_count(self._unfolded())
                > self.fold_share * self.settled.row_count()
            ):
                self.fold()

        process_available_batches(changes_df, self.settled.checkpoint, write_batch)

    def read(self) -> DataFrame:
        """Return the base table merged with all pending changes."""
        pending_batches = self._unfolded()
        if not pending_batches:
            return self.settled.read()
        changes_df = self._log.read(pending_batches)
        upserts_df = filter_inserts(max_row_per_key(changes_df, self.feed.key)).select(
            *self.settled.schema.names
        )
        return exclude_keys(self.settled.read(), changes_df, self.feed.key).union(
            upserts_df
        )

    def fold(self) -> None:
        """Compact all pending changes into the base table ``settled``."""
        self.settled.replace(
            self.read(), f"{_COMPACTED_PREFIX}{len(self._log.batches())}"
        )

    def _unfolded(self) -> list[str]:
        offsets = [
            int(name.removeprefix(_COMPACTED_PREFIX))
            for name in self.settled.batches()
            if name.startswith(_COMPACTED_PREFIX)
        ]
        return self._log.batches()[max(offsets, default=0) :]

    def _deciding(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest valid change for each key, unless a newer one is already logged."""
        key_cols = self.feed.key
        deletes_df = changes_df.filter(col("change_action") == DELETE).select(
            "change_id", "change_action", *key_cols
        )
        inserts_df = clean(filter_inserts(changes_df), self.feed).select(
            *self._log.schema.names
        )
        valid_df = inserts_df.unionByName(deletes_df, allowMissingColumns=True)
        logged_df = prefilter_by_keys(
            self._log.read().select("change_id", *key_cols), changes_df, key_cols
        )
        latest_df = max_row_per_key(
            valid_df.unionByName(logged_df, allowMissingColumns=True), key_cols
        )
        return latest_df.filter(col("change_action").isNotNull())
