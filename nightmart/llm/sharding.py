"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows that share a hash prefix. A bucket is split on the next bit only if it exceeds the
byte limit, so as the corpus grows, rows in shards that still fit keep their shard assignment.

The hash is the key hash followed by a hash of the full row. Rows with the same key therefore stay
co-located while they fit in one shard, and a skewed key is split like any other bucket.

A bucket id is a 1 bit followed by its prefix bits: 1 is the root, and n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from nightmart.operators.joins import skew_aware_join, semi_join
from nightmart.operators.salting import hashable_columns
from nightmart.operators.unions import union_by_name
from nightmart.sources.locations import Location
from nightmart.sources.scratch import materialize

_KEY_BITS, _ROW_BITS = 32, 30
_HASH_BITS = _KEY_BITS + _ROW_BITS
_BITS_PER_PASS = 12


def build_directory(
    df: DataFrame, key_cols: Sequence[str], row_size: Column, max_shard_bytes: int
) -> DataFrame:
    """Return each non-empty ``shard`` with its ``depth``, ``prefix`` bits, ``rows``, ``bytes`` and ``oversized``.

    ``row_size`` is in bytes, with null treated as 0. Null keys are handled like any other key. Every shard fits
    in ``max_shard_bytes`` unless a single row exceeds it, alone or together with its exact duplicates;
    such a shard is flagged ``oversized``. An empty input has no shards.

    Each pass aggregates sizes for twelve more levels, and the next pass reads only buckets that still need splitting.
    """
    pending = df.select(
        _hash_address(df, key_cols).alias("address"),
        coalesce(row_size.cast("long"), lit(0)).alias("bytes"),
    )
    shards = []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS, _HASH_BITS)
        pending = materialize(pending, "sizes")
        buckets = materialize(_bucket_sizes(pending, min_depth, max_depth), "buckets")
        must_split = (col("bytes") > max_shard_bytes) & (col("lowest") < col("highest"))
        children = buckets.filter(must_split).select(
            explode(expr("array(2 * shard, 2 * shard + 1)")).alias("shard")
        )
        unsplit = buckets.filter(~must_split)
        shards += [
            unsplit.filter(col("shard") == 1),
            semi_join(unsplit, children, ["shard"]),
        ]

        frontier = buckets.filter(must_split & (col("depth") == max_depth))
        if frontier.isEmpty():
            break
        pending = pending.withColumn(
            "shard", _bucket_at_depth(col("address"), lit(max_depth))
        )
        pending = semi_join(pending, frontier, ["shard"]).drop("shard")

    prefix = substring(F.bin("shard"), 2, _HASH_BITS).alias("prefix")
    oversized = (col("bytes") > max_shard_bytes).alias("oversized")
    return materialize(
        union_by_name(shards).select(
            "shard", "depth", prefix, "rows", "bytes", oversized
        ),
        "directory",
    )


def assign_shards(
    df: DataFrame,
    key_cols: Sequence[str],
    directory: DataFrame,
    max_broadcast_shards: int = 2_000_000,
) -> DataFrame:
    """Add or replace the ``shard`` column of ``df``, which must be the data that ``directory`` was built from.

    Each row is looked up at every depth in use. Above ``max_broadcast_shards`` shards, a shuffle join is used.
    """
    shards_by_depth = dict(directory.groupBy("depth").count().collect())
    # Longer than any column name in ``df``, to avoid a name collision.
    address_col = "address" + "_" * max(map(len, df.columns))
    prefixes = explode(
        array(
            *(
                _bucket_at_depth(col(address_col), lit(depth))
                for depth in shards_by_depth or [0]
            )
        )
    )
    df = df.withColumn(address_col, _hash_address(df, key_cols)).drop("shard")
    shards = directory.select("shard")
    if sum(shards_by_depth.values()) <= max_broadcast_shards:
        candidates = df.withColumn("shard", prefixes).drop(address_col)
        return candidates.join(
            broadcast(shards), candidates["shard"] == shards["shard"], "left_semi"
        )
    shard_lookup = semi_join(
        df.select(address_col).distinct().withColumn("shard", prefixes),
        shards,
        ["shard"],
    )
    return skew_aware_join(df, shard_lookup, [address_col]).drop(address_col)


def write_shards(
    df: DataFrame,
    folder: str,
    key_cols: Sequence[str],
    row_size: Column,
    max_shard_bytes: int,
) -> None:
    """Write one Parquet file per shard to ``shards/shard=<id>`` under a new ``folder``, then write ``directory``.

    All rows are written, including duplicates. The size limit applies to ``row_size``, not to the compressed files.
    """
    root = Location(df.sparkSession, folder)
    directory = build_directory(df, key_cols, row_size, max_shard_bytes)
    sharded = assign_shards(df, key_cols, directory).repartition("shard")
    # A partitioned write of an empty DataFrame would leave no file to infer the schema from.
    partition_col = None if directory.isEmpty() else "shard"
    sharded.write.parquet(
        (root / "shards").uri, partitionBy=partition_col, compression="zstd"
    )
    directory.write.parquet((root / "directory").uri)


def read_shards(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows with their ``shard`` column, and the shard directory."""
    root = Location(spark, folder)
    df = spark.read.parquet((root / "shards").uri).withColumn(
        "shard", col("shard").cast("long")
    )
    return df, spark.read.parquet((root / "directory").uri)


def _bucket_sizes(row_sizes: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute totals for every non-empty bucket, rolling up from ``max_depth`` to ``min_depth``."""
    aggs = [
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    row_stats = row_sizes.withColumns(
        {"rows": lit(1), "lowest": col("address"), "highest": col("address")}
    )
    deepest = row_stats.groupBy(_bucket_at_depth(col("address"), lit(max_depth))).agg(
        *aggs
    )
    levels = deepest.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return levels.groupBy(
        _bucket_at_depth(col("lowest"), col("depth")).alias("shard"), "depth"
    ).agg(*aggs)


def _hash_address(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return each row's bucket id at the maximum possible depth."""
    key_hash = shiftrightunsigned(xxhash64(*key_cols), 64 - _KEY_BITS)
    row_hash = shiftrightunsigned(xxhash64(*hashable_columns(df)), 64 - _ROW_BITS)
    return shiftleft(key_hash, _ROW_BITS) + row_hash + 2**_HASH_BITS


def _bucket_at_depth(address: Column, depth: Column) -> Column:
    return call_function("shiftright", address, _HASH_BITS - depth)
