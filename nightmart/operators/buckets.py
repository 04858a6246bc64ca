"""Process rows in hash buckets, for shuffles that would otherwise be far larger than their source tables.

Spark shuffles data in row format, which takes several times the bytes of the same values in compressed columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BucketFunction = Callable[[pa.Table], pa.Table]
CogroupFunction = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.RecordBatch]]
KeyedDataFrame = tuple[DataFrame, list[Column | str]]

BUCKET_ROWS_CONF = "spark.nightmart.bucketRows"

_DEFAULT_BUCKET_ROWS = 1_000_000
_BUCKETS_PER_TASK = 16
_WIDE_BLOCKS_PER_BUCKET = 4


def get_bucket_rows(df: DataFrame) -> int:
    """Return the target number of rows for a Python worker to hold in memory at once."""
    return int(df.sparkSession.conf.get(BUCKET_ROWS_CONF, str(_DEFAULT_BUCKET_ROWS)))


def apply_by_bucket(
    df: DataFrame,
    key: list[Column | str],
    row_count: int,
    func: BucketFunction,
    schema: str,
) -> DataFrame:
    """Bucket ``df`` by ``key`` and apply ``func`` to each bucket. ``row_count`` is how many rows ``df`` represents."""
    num_buckets = _bucket_count(df, row_count)
    return _repartition_and_apply(
        _with_bucket(df, key, num_buckets), num_buckets, func, schema
    )


def apply_by_compressed_bucket(
    df: DataFrame,
    key: list[Column | str],
    row_count: int,
    func: BucketFunction,
    schema: str,
    combine: BucketFunction = lambda block: block,
) -> DataFrame:
    """Like :func:`apply_by_bucket`, but shuffle the rows in compressed columnar format.

    ``combine`` may pre-aggregate each block before the shuffle. It must preserve the ``bucket`` column.
    """
    num_buckets = _bucket_count(df, row_count)

    def deserialize_and_apply(payloads: pa.Table) -> pa.Table:
        return func(
            pa.concat_tables(
                map(_deserialize_bucket, payloads["parcel"])
            ).combine_chunks()
        )

    return _repartition_and_apply(
        _compress_by_bucket(df, key, num_buckets, get_bucket_rows(df), combine),
        num_buckets,
        deserialize_and_apply,
        schema,
    )


def cogroup_by_bucket(
    buffered: KeyedDataFrame,
    streamed: KeyedDataFrame,
    row_count: int,
    func: CogroupFunction,
    schema: StructType,
) -> DataFrame:
    """Cogroup two wide tables, totalling ``row_count`` rows, by key bucket using a compressed columnar shuffle.

    ``func`` receives all ``buffered`` rows of a bucket at once, and its ``streamed`` rows one block at a time.
    """
    buffered_df, _ = buffered
    num_buckets = max(
        _bucket_count(buffered_df, row_count),
        buffered_df.sparkSession.sparkContext.defaultParallelism,
    )
    block_rows = math.ceil(get_bucket_rows(buffered_df) / _WIDE_BLOCKS_PER_BUCKET)
    buffered_schema = to_arrow_schema(buffered_df.schema)

    def deserialize_and_apply(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tagged_payloads = (
            pair
            for batch in batches
            for pair in zip(batch["is_streamed"].to_pylist(), batch["parcel"])
        )
        buffered_table = buffered_schema.empty_table()
        for is_streamed, side in groupby(tagged_payloads, itemgetter(0)):
            side_batches = (
                batch
                for _, payload in side
                for batch in _deserialize_bucket(payload).to_batches()
            )
            if is_streamed:
                yield from func(buffered_table, _iter_blocks(side_batches, block_rows))
            else:
                buffered_table = pa.Table.from_batches(side_batches)

    buffered_payloads_df = _compress_by_bucket(
        *buffered, num_buckets, block_rows
    ).withColumn("is_streamed", lit(False))
    streamed_payloads_df = _compress_by_bucket(
        *streamed, num_buckets, block_rows
    ).withColumn("is_streamed", lit(True))
    combined_df = buffered_payloads_df.union(streamed_payloads_df).repartitionById(
        num_buckets, "bucket"
    )
    return combined_df.sortWithinPartitions("is_streamed").mapInArrow(
        deserialize_and_apply, schema
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _bucket_count(df: DataFrame, row_count: int) -> int:
    return max(1, math.ceil(row_count / get_bucket_rows(df)))


def _with_bucket(df: DataFrame, key: list[Column | str], num_buckets: int) -> DataFrame:
    return df.withColumn("bucket", pmod(xxhash64(*key), lit(num_buckets)).cast("int"))


def _compress_by_bucket(
    df: DataFrame,
    key: list[Column | str],
    num_buckets: int,
    block_rows: int,
    combine: BucketFunction = lambda block: block,
) -> DataFrame:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_buckets(combine(block))
            for block in _iter_blocks(batches, block_rows)
        )

    return _with_bucket(df, key, num_buckets).mapInArrow(
        serialize, "bucket int, parcel binary"
    )


def _repartition_and_apply(
    df: DataFrame, num_buckets: int, func: BucketFunction, schema: str
) -> DataFrame:
    # Fix the partition count, since adaptive execution would size partitions by their compressed input.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_buckets, 3 * num_cores), num_buckets // _BUCKETS_PER_TASK
    )
    return (
        df.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: func(bucket), schema)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= block_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _serialize_buckets(block: pa.Table) -> pa.RecordBatch:
    block = block.combine_chunks().sort_by("bucket")
    bucket_ids = block["bucket"].to_numpy()
    table = block.drop_columns("bucket")
    starts, payloads = find_run_starts(bucket_ids), []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, stop in pairwise([*starts, len(table)]):
        sink = pa.BufferOutputStream()
        encoded_table = _dictionary_encode_strings(table[start:stop])
        with pa.ipc.new_stream(sink, encoded_table.schema, options=options) as writer:
            writer.write_table(encoded_table)
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch({"bucket": bucket_ids[starts], "parcel": payloads})


def _dictionary_encode_strings(table: pa.Table) -> pa.Table:
    """Dictionary-encode string columns, since the offsets of repeated strings compress poorly."""
    columns = [
        values.dictionary_encode() if pa.types.is_string(values.type) else values
        for values in table.columns
    ]
    return pa.table(columns, table.column_names)


def _deserialize_bucket(parcel: pa.BinaryScalar) -> pa.Table:
    table = pa.ipc.open_stream(
        parcel.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    types = (
        dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))
