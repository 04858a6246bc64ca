"""Detect skewed keys and salt them to distribute their rows across all tasks of a join.

Adaptive execution alone is not enough. It detects skew by compressed size, and duplicate rows compress
to almost nothing, so it would leave billions of them in a single task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from nightmart.operators.sizing import is_small

SKEWED_KEY_ROWS = "spark.nightmart.crowdedKeyRows"
NO_KEYS: frozenset[int] = frozenset()

_DEFAULT_SKEWED_KEY_ROWS = 1_000_000
_SAMPLE_ROWS_PER_SKEWED_KEY = 100
_MIN_KEYS_TRACKED = 1000


def detect_skewed_keys(df: DataFrame, key: Sequence[str]) -> frozenset[int]:
    """Sample ``df`` and return the hashes of keys estimated to have too many rows for one task.

    Only the most frequent keys are returned, but the cap is at least the number of shuffle partitions. Any key
    beyond the cap therefore has fewer rows than the average partition and needs no salting.
    """
    if is_small(df):
        return NO_KEYS
    skew_threshold = int(
        df.sparkSession.conf.get(SKEWED_KEY_ROWS, str(_DEFAULT_SKEWED_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_SKEWED_KEY / skew_threshold)
    sample_df = df.select(*key).sample(fraction=fraction, seed=0)
    skewed_keys_df = (
        sample_df.groupBy(key_hash(df, key).alias("hash"))
        .count()
        .filter(col("count") >= skew_threshold * fraction)
    )
    return frozenset(
        row.hash
        for row in skewed_keys_df.orderBy(desc("count")).take(
            max(_num_shuffle_partitions(df), _MIN_KEYS_TRACKED)
        )
    )


def with_salt(
    df: DataFrame,
    salt_col: str,
    key: Sequence[str],
    spread: frozenset[int],
    repeated: frozenset[int],
) -> DataFrame:
    """Add ``salt_col``: rows of ``spread`` keys get one salt, ``repeated`` keys are replicated per salt, others get 0.

    For ``spread`` keys, the salt is derived from the row hash plus the partition ID. The hash separates rows in
    the same partition, and the partition ID separates duplicates. Unlike a random salt, both are deterministic
    when a failed task is retried.
    """
    num_salts = _num_shuffle_partitions(df)
    hashed_key = key_hash(df, key)
    row_salt = pmod(
        F.hash(*hashable_columns(df)).cast("long") + spark_partition_id(),
        lit(num_salts),
    ).cast("int")
    salted_df = df.withColumn(
        salt_col,
        when(hashed_key.isin(*spread), row_salt).otherwise(0) if spread else lit(0),
    )
    if not repeated:
        return salted_df
    all_salts = when(hashed_key.isin(*repeated), sequence(lit(0), lit(num_salts - 1)))
    return salted_df.withColumn(salt_col, explode(all_salts.otherwise(array(salt_col))))


def key_hash(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the ``key`` columns, casting integers to long so the result is independent of their width."""
    values = (
        col(name).cast("long") if is_integer(df, name) else col(name) for name in key
    )
    return xxhash64(*values)


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing maps or variants, which Spark cannot hash."""
    return [
        df[i]
        for i, (_, dtype) in enumerate(df.dtypes)
        if not re.search("map<|variant", dtype)
    ]


def is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
