"""Union DataFrames that have the same columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
