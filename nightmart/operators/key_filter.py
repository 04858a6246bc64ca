"""Range and Bloom filters that keep historical rows out of the shuffle when only one batch's keys are needed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from nightmart.operators.salting import is_integer
from nightmart.operators.sizing import estimate_size_bytes, is_small
from nightmart.sources.scratch import materialize
from nightmart.sources.tables import rebalance_for_write

KEY_FILTER_BYTES = "spark.nightmart.keyFilterBytes"

# Enough for about 25 million keys.
_DEFAULT_KEY_FILTER_BYTES = 64 * 2**20
_BROADCAST_BYTES_PER_WORD = 40
# Above this fill ratio, the false positive rate exceeds roughly one in six.
_MAX_FILL_RATIO = 0.4
_MAX_RANGES = 32
_SMALL_KEY_COUNT = 100_000
# Below this parent-to-child ratio, building a filter shuffles more data than applying it saves.
_PARENTS_PER_CHILD = 4


class KeyFilter:
    """An approximate membership filter for the keys in ``keys_df``, applied without a shuffle.

    A few range predicates cover the leading key column. They are pushed down to scans, which skip files and
    row groups outside them. The remaining rows are checked against a Bloom filter, stored as a table of 64-bit
    words. That table is broadcast only if it fits ``KEY_FILTER_BYTES`` and is not saturated; otherwise only
    the ranges apply, and the caller's join does the remaining filtering.

    There are no false negatives. False positives are possible, but are the same wherever the filter is applied.
    """

    def __init__(self, keys_df: DataFrame, words: int | None = None):
        max_bytes = int(
            keys_df.sparkSession.conf.get(
                KEY_FILTER_BYTES, str(_DEFAULT_KEY_FILTER_BYTES)
            )
        )
        self._size = words or max(1, max_bytes // _BROADCAST_BYTES_PER_WORD)
        self._types = [field.dataType for field in keys_df.schema]
        self._is_ranged = is_integer(keys_df, keys_df.columns[0])

        # Each key contributes to one Bloom filter word and one range. The many words are shuffled without the key.
        leading_key, (word, bits) = self._lead(keys_df.columns), self._place(
            keys_df.columns
        )
        entries = array(
            _entry_struct(word=word, bits=bits),
            _entry_struct(stretch=_quantize(leading_key), lead=leading_key),
        )
        groups = keys_df.select(inline(entries)).groupBy("word", "stretch")
        summary_df = groups.agg(
            bit_or("bits").alias("bits"),
            F.min("lead").alias("low"),
            F.max("lead").alias("high"),
        )
        summary_df = materialize(summary_df, "key_filter")

        key_ranges = (
            summary_df.filter(col("word").isNull()).select("low", "high").collect()
        )
        self._has_null = any(low is None for low, _ in key_ranges)
        self._ranges = _coalesce_ranges(
            sorted(key_range for key_range in key_ranges if key_range.low is not None)
        )

        bloom_df = (
            summary_df.filter(col("word").isNotNull())
            .select("word", "bits")
            .toDF("filter_word", "filter_bits")
        )
        used_words, set_bits = (
            bloom_df.agg(count("*"), F.sum(bit_count("filter_bits"))).first()
            if key_ranges
            else (0, 0)
        )
        use_bloom_filter = (
            0 < used_words * _BROADCAST_BYTES_PER_WORD <= max_bytes
            and set_bits <= _MAX_FILL_RATIO * 64 * self._size
        )
        self._words = broadcast(bloom_df) if use_bloom_filter else None
        self.has_few_keys = set_bits <= 2 * _SMALL_KEY_COUNT

    def passing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose ``key`` may be in the key set."""
        in_range_df = df.filter(self._in_range(key))
        return (
            in_range_df
            if self._words is None
            else in_range_df.join(self._words, self._is_set(key), "left_semi")
        )

    def failing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the complement of :meth:`passing`: rows whose ``key`` is definitely not in the key set."""
        if self._words is None:
            return df.filter(~self._in_range(key).eqNullSafe(True))
        return df.join(
            self._words, self._is_set(key) & self._in_range(key), "left_anti"
        )

    def keep(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the passing rows, materialized if Bloom-filtered so they are computed once and planned by actual size.

        Compacting the result into fewer files is only worth a shuffle when there are few keys.
        """
        candidates_df = self.passing(df, key)
        if self._words is None:
            return candidates_df
        return materialize(
            rebalance_for_write(candidates_df) if self.has_few_keys else candidates_df,
            "sifted",
        )

    def _in_range(self, key: Sequence[str]) -> Column:
        leading_key = self._lead(key)
        predicates = (leading_key.between(low, high) for low, high in self._ranges)
        return reduce(
            or_, predicates, leading_key.isNull() if self._has_null else lit(False)
        )

    def _is_set(self, key: Sequence[str]) -> Column:
        word, bits = self._place(key)
        return (word == col("filter_word")) & (
            bits.bitwiseAND(col("filter_bits")) == bits
        )

    def _lead(self, key: Sequence[str]) -> Column:
        return (col(key[0]) if self._is_ranged else lit(None)).cast("long")

    def _place(self, key: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and the mask of its two bits in that word."""
        hashed_key = xxhash64(
            *(
                col(name).cast(dtype)
                for name, dtype in zip(key, self._types, strict=True)
            )
        )

        def bit_mask(offset: int) -> Column:
            position = shiftrightunsigned(hashed_key, offset).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("long"), position)

        return pmod(hashed_key, lit(self._size)), bit_mask(40).bitwiseOR(bit_mask(48))


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by key into rows that may match ``keys_df`` and rows that definitely do not."""
    if is_small(df):
        return df, df.limit(0)
    key_filter = KeyFilter(keys_df.select(*key))
    return key_filter.passing(df, key), key_filter.failing(df, key)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows of ``df`` whose key occurs in ``keys_df``, plus all rows of any false positive keys."""
    return split_by_key_filter(df, keys_df, key)[0]


def prefilter_parents(
    parent_df: DataFrame, child_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Keep all parent rows that ``child_df`` references, and drop most others if ``child_df`` is relatively small.

    ``on`` maps the child's foreign key columns to the parent's key columns.
    """
    foreign_keys_df = child_df.select(*on)
    key = list(on.values())
    if is_small(parent_df) or _PARENTS_PER_CHILD * estimate_size_bytes(
        foreign_keys_df
    ) > estimate_size_bytes(parent_df.select(*key)):
        return parent_df
    return KeyFilter(foreign_keys_df).keep(parent_df, key)


def _entry_struct(**values: Column) -> Column:
    names = ("word", "bits", "stretch", "lead")
    return struct(
        *(values.get(name, lit(None)).cast("long").alias(name) for name in names)
    )


def _quantize(number: Column) -> Column:
    """Keep the nine most significant bits of a long, leaving fewer than 30,000 distinct values."""
    shift = greatest(floor(log2(F.abs(number.cast("double")))) - 8, lit(0)).cast("int")
    return call_function("shiftleft", call_function("shiftright", number, shift), shift)


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges across all but the widest gaps between them."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted(
        i
        for i in indices_by_gap[: _MAX_RANGES - 1]
        if ranges[i][0] > ranges[i - 1][1] + 1
    )
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip([0, *splits], [*splits, len(ranges)])
        if ranges
    ]
