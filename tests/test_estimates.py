"""Tests that compare previews and approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, length, lit

from nightmart.feeds import ORDERS
from nightmart.jobs import audits, mart, promotion, reports, steps
from nightmart.plans import estimates
from nightmart.sources.extract import ExtractReader
from tests.comparing import run_sql


@pytest.fixture(params=["medium_extract", "odd_extract", "empty_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated_rows, exact_rows):
    """Assert that rows match, allowing an error of max(2, 5%) in the last column unless its exact value is zero."""
    actual, expected = (
        {tuple(row[:-1]): row[-1] for row in rows}
        for rows in (estimated_rows, exact_rows)
    )
    assert actual.keys() == expected.keys() and len(estimated_rows) == len(exact_rows)
    for key, exact_value in expected.items():
        assert abs(actual[key] - exact_value) <= (
            max(2, 0.05 * exact_value) if exact_value else 0
        ), key


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (reports.approx_customers_per_nation, "count_distinct_by_group"),
        (reports.approx_rolling_buyers, "exact_rolling_buyers"),
        (audits.profile_raw_columns, "exact_column_profiles"),
    ],
)
def test_approx_distinct_counts_are_within_tolerance(spark, extract, job, exact):
    assert_close(job(spark, extract).collect(), run_sql(exact, extract)[1])


def test_buyer_estimates_stay_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    fact_df = spark.range(600_000).select(
        col("id").alias("l_orderkey"),
        (col("id") % 400_001).alias("c_custkey"),
        lit(7).alias("n_nationkey"),
    )
    baseline_rows = estimates.customers_per_nation(fact_df).collect()
    assert_close(baseline_rows, [(7, 400_001)])
    assert (
        estimates.customers_per_nation(fact_df.union(fact_df).repartition(5)).collect()
        == baseline_rows
    )

    month = add_months(lit("2000-01-01"), expr("id div 200000 * 11").cast("int"))
    orders_df = spark.range(600_000).select(
        col("id").alias("o_orderkey"), month.alias("o_orderdate")
    )
    sketches_df = estimates.monthly_buyer_sketches(fact_df, orders_df)
    assert sketches_df.agg(F.max(length("buyers"))).first()[0] < 17_000
    rolling_df = estimates.estimate_rolling_buyers(sketches_df).select(
        col("order_month").cast("string"), "approx_buyers"
    )
    assert_close(
        rolling_df.collect(),
        [("2000-01-01", 200_000), ("2000-12-01", 400_000), ("2001-11-01", 400_000)],
    )


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, extract):
    totals_by_year = defaultdict(list)
    for _, _, _, total, order_date, *_ in run_sql("core_orders", extract)[1]:
        if total is not None:
            totals_by_year[order_date and order_date.year].append(total)

    rows = reports.approx_order_value_quantiles(spark, extract).collect()
    assert {row.order_year: row.order_rows for row in rows} == {
        year: len(values) for year, values in totals_by_year.items()
    }
    for year, count, *quantiles in rows:
        values = sorted(totals_by_year[year])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_previews_are_subsets_of_source_tables(spark, extract):
    for preview_df, source_rows in [
        (promotion.preview_rows(spark, extract), run_sql("core_lineitem", extract)[1]),
        (
            steps.preview_limit(spark, extract),
            ExtractReader(spark, extract).raw(ORDERS).collect(),
        ),
    ]:
        preview_counts = Counter(map(tuple, preview_df.collect()))
        assert preview_counts.total() == min(100, len(source_rows))
        assert preview_counts <= Counter(map(tuple, source_rows))


@pytest.mark.parametrize(
    "job", [mart.customers_per_nation, steps.sort_desc, steps.create_view]
)
def test_dashboards_sort_by_customer_count_descending(spark, small_extract, job):
    counts = [row.customer_number for row in job(spark, small_extract).collect()]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)
