"""Approximate aggregations for when exact queries are too slow. Tasks shuffle small sketches instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    year,
)

from nightmart.functions.sketches import (
    distinct_sketch,
    estimate_distinct_deterministic,
)
from nightmart.plans.reports import buyer_months

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customers_per_nation(fact: DataFrame) -> DataFrame:
    """Estimate distinct buyers per nation key. Duplicate fact rows do not change the estimate."""
    return fact.groupBy("n_nationkey").agg(
        estimate_distinct_deterministic(col("c_custkey")).alias("approx_customers")
    )


def monthly_buyer_sketches(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of ``buyers`` per nation key and month."""
    by_nation_month = buyer_months(fact, dim_orders).groupBy(
        "n_nationkey", "order_month"
    )
    return by_nation_month.agg(distinct_sketch(col("c_custkey")).alias("buyers"))


def estimate_rolling_buyers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct buyers over a rolling window of ``months`` calendar months ending in each sketch's month."""
    window = Window.partitionBy("n_nationkey").orderBy(
        year("order_month") * 12 + month("order_month")
    )
    rolling_sketch = hll_union_agg("buyers").over(window.rangeBetween(1 - months, 0))
    return sketches.select(
        "n_nationkey",
        "order_month",
        hll_sketch_estimate(rolling_sketch).alias("approx_buyers"),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of order totals per year, with a relative rank error of at most ``1 / accuracy``."""
    by_year = orders.filter(col("o_totalprice").isNotNull()).groupBy(
        year("o_orderdate").alias("order_year")
    )
    percentiles = percentile_approx(
        "o_totalprice", list(_PERCENTILES.values()), accuracy
    )
    return by_year.agg(
        count("*").alias("order_rows"),
        *(percentiles[i].alias(name) for i, name in enumerate(_PERCENTILES)),
    )
