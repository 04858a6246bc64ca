"""Aggregates that estimate distinct counts in bounded memory, with a standard error of 0.8%."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

_LOG2_SIZE = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of at most 16 KiB that can be stored and merged with other sketches."""
    # Hash the value first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_SIZE)


def estimate_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(value))


def estimate_distinct_deterministic(value: Column) -> Column:
    """Estimate the distinct count independently of row order, duplicates and partitioning."""
    return theta_sketch_estimate(theta_sketch_agg(value, _LOG2_SIZE))
