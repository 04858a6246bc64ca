"""Deduplicate redelivered rows against a table, regardless of how late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import LongType, StructType

from nightmart.operators.joins import NO_SKEW, semi_join, anti_join
from nightmart.operators.key_filter import prefilter_by_keys
from nightmart.sources.scratch import materialize
from nightmart.sources.tables import Table
from nightmart.streaming.batches import process_available_batches


def append_unseen_rows(stream_df: DataFrame, table: Table) -> None:
    """Append the distinct rows of ``stream_df`` that are not already in ``table``, using null-safe equality.

    ``dropDuplicates`` would keep every row in the state store indefinitely and shuffle all duplicates of a
    row to one task. Instead, the state is a narrow index of each stored row's first column and hash, sorted
    so that a batch reads only the relevant ranges of that column. Full rows are compared only on a hash
    match. Duplicates within a batch are combined map-side before the shuffle.
    """
    columns = table.schema.names
    keys = [columns[0], "row_hash"]
    row_hash = xxhash64(*columns).alias("row_hash")
    index_schema = StructType([table.schema[0]]).add("row_hash", LongType())
    index = Table(table.folder / "_hashes", index_schema, sorted_by=columns[0])

    def find_candidate_duplicates(df: DataFrame) -> DataFrame:
        for unindexed_batch in table.row_counts().keys() - index.batches():
            index.append(
                table.read([unindexed_batch]).select(columns[0], row_hash),
                unindexed_batch,
            )
        probe_df = df.select(columns[0], row_hash)
        hits = materialize(
            semi_join(
                prefilter_by_keys(index.read(), probe_df, keys), probe_df, ["row_hash"]
            ),
            "hits",
        )
        return (
            table.read([])
            if hits.isEmpty()
            else prefilter_by_keys(table.read().select("*", row_hash), hits, keys)
        )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_df = batch_df.distinct()
        if table.row_count():
            new_df = materialize(new_df, "offered")
            new_df = anti_join(
                new_df,
                find_candidate_duplicates(new_df),
                columns,
                null_safe=True,
                crowds=NO_SKEW,
            )
        table.append(new_df, batch_name)

    process_available_batches(stream_df.select(*columns), table.checkpoint, write_batch)
