"""Strategies for merging source rows into a target table: insert-only, upsert and SCD Type 2.

Only target rows that may match the source are shuffled; the rest are skipped or passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from nightmart.operators.joins import NO_SKEW, skew_aware_join, anti_join
from nightmart.operators.key_filter import prefilter_by_keys, split_by_key_filter
from nightmart.operators.sizing import is_broadcast, is_small
from nightmart.sources.scratch import materialize

_COPIES_PER_RUN = 100_000


def find_new_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the source rows whose key is not in the target, keeping duplicates, for an insert-only merge.

    Unless ``null_safe`` is set, a key containing a null never matches, so its rows are always new.

    For a large source only the keys are compared. Full rows are shuffled only if their key may be in the target.
    """
    existing_keys_df = prefilter_by_keys(target_df.select(*key), source_df, key)
    if is_small(source_df) or set(source_df.columns) == set(key):
        return anti_join(source_df, existing_keys_df, key, null_safe)
    source_keys_df = source_df.select(*key).distinct()
    existing_keys_df = skew_aware_join(
        existing_keys_df.distinct(),
        source_keys_df,
        key,
        "left_semi",
        null_safe=null_safe,
        crowds=NO_SKEW,
    )
    existing_keys_df = materialize(existing_keys_df, "known_keys")
    if is_broadcast(existing_keys_df):
        return anti_join(source_df, existing_keys_df, key, null_safe)
    candidates_df, new_df = split_by_key_filter(source_df, existing_keys_df, key)
    return new_df.union(anti_join(candidates_df, existing_keys_df, key, null_safe))


def find_new_rows_prefiltered(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Like :func:`find_new_rows`, for when most source rows already exist. Only possibly new rows are shuffled."""
    if is_small(source_df):
        return anti_join(source_df, target_df, key, null_safe)
    new_keys_df = materialize(
        anti_join(
            source_df.select(*key).distinct(), target_df, key, null_safe, crowds=NO_SKEW
        ),
        "new_keys",
    )
    return skew_aware_join(
        prefilter_by_keys(source_df, new_keys_df, key),
        new_keys_df,
        key,
        "left_semi",
        null_safe=True,
    )


def find_new_rows_by_all_columns(
    source_df: DataFrame, target_df: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return the rows that an insert-only merge on all columns would add.

    Identical rows are interchangeable here, so large tables need no join: duplicates are counted before a single
    shuffle of both sides, and rows missing from the target are then replicated by their counts.
    """
    if is_broadcast(target_df):
        return anti_join(source_df, target_df, source_df.columns, null_safe)
    matchable_df = (target_df if null_safe else target_df.dropna()).withColumn(
        "is_stored", lit(True)
    )
    combined_df = source_df.withColumn("is_stored", lit(False)).unionByName(
        matchable_df
    )
    counts_df = combined_df.groupBy(*source_df.columns).agg(
        count("*").alias("copies"), bool_or("is_stored").alias("is_stored")
    )
    return _replicate_rows(counts_df.filter(~col("is_stored"))).select(
        *source_df.columns
    )


def exclude_keys(
    target_df: DataFrame, changed_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key does not occur in ``changed_df``."""
    candidates_df, unaffected_df = split_by_key_filter(target_df, changed_df, key)
    return unaffected_df.union(anti_join(candidates_df, changed_df, key))


def max_row_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the greatest row. Columns are compared left to right, with nulls lowest."""
    return df.groupBy(*key).agg(F.max(struct(*df.columns)).alias("row")).select("row.*")


def upsert(target_df: DataFrame, source_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the greatest source row for each key into ``target_df``, which must have one row per key."""
    candidates_df, unaffected_df = split_by_key_filter(target_df, source_df, key)
    combined_df = candidates_df.select(lit(False).alias("is_new"), "*").union(
        source_df.select(lit(True), *target_df.columns)
    )
    return unaffected_df.union(max_row_per_key(combined_df, key).drop("is_new"))


def merge_scd2(
    history_df: DataFrame, source_df: DataFrame, key: Sequence[str], batch_date: date
) -> DataFrame:
    """Merge a complete batch as SCD Type 2, returning the current versions and those the batch closes.

    The last two columns of ``history_df`` are ``valid_from`` and ``valid_to``; the latter is exclusive and null
    for current versions. Earlier changes for ``batch_date`` are rolled back first, so the merge is idempotent.
    """
    effective_date = lit(batch_date)
    is_current = col("valid_to").isNull()
    prior_history_df = history_df.filter(col("valid_from") < effective_date).withColumn(
        "valid_to", nullif("valid_to", effective_date)
    )
    candidates_df, unaffected_df = split_by_key_filter(
        prior_history_df.filter(is_current), source_df, key
    )

    # Pair each key's current version with its greatest source row in a single shuffle.
    values = struct(*history_df.columns[:-2])
    combined_df = candidates_df.select(
        *key, values.alias("old"), "valid_from"
    ).unionByName(source_df.select(*key, values.alias("new")), allowMissingColumns=True)
    paired_df = combined_df.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in ("old", "valid_from", "new"))
    )
    is_changed = col("new").isNotNull() & ~col("new").eqNullSafe(col("old"))
    versions = array(
        _version_struct(
            col("old"), col("valid_from"), when(is_changed, effective_date)
        ),
        _version_struct(
            when(is_changed, col("new")), effective_date, lit(None).cast("date")
        ),
    )
    updated_df = paired_df.select(inline(versions)).filter(col("values").isNotNull())
    return unaffected_df.union(updated_df.select("values.*", "valid_from", "valid_to"))


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count changed, with ``rows_deleted`` and ``rows_inserted``."""
    signed_df = before_df.withColumn("gain", lit(-1)).unionByName(
        after_df.withColumn("gain", lit(1))
    )
    changed_df = (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter(col("gain") != 0)
    )
    return changed_df.select(
        *before_df.columns,
        greatest(-col("gain"), lit(0)).alias("rows_deleted"),
        greatest("gain", lit(0)).alias("rows_inserted"),
    )


def _version_struct(values: Column, valid_from: Column, valid_to: Column) -> Column:
    return struct(
        values.alias("values"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Large counts are split into chunks and distributed across all cores."""
    copies = col("copies")
    full_chunks_df = (
        counts_df.filter(copies >= _COPIES_PER_RUN)
        .withColumn("run", explode(sequence(lit(1), floor(copies / _COPIES_PER_RUN))))
        .repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism,
            *counts_df.columns,
            "run",
        )
        .withColumn("copies", lit(_COPIES_PER_RUN))
        .drop("run")
    )
    chunks_df = counts_df.withColumn("copies", copies % _COPIES_PER_RUN).union(
        full_chunks_df
    )
    return chunks_df.withColumn(
        "copy", explode(array_repeat(lit(True), copies.cast("int")))
    )
