"""Tests for the physical plans that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from nightmart.feeds import FEEDS
from nightmart.jobs import mart, reports
from nightmart.operators.key_filter import (
    KEY_FILTER_BYTES,
    KeyFilter,
    prefilter_parents,
)
from nightmart.operators.parsing import parse_lines
from nightmart.sources.extract import ExtractReader
from nightmart.sources.scratch import materialize
from nightmart.sources.tables import Table, rebalance_for_write
from tests.building import column, get_final_plan, count_scanned_rows, shuffle_files

# The JVM never JIT-compiles methods this large, so they stay interpreted and run several times slower.
HUGE_METHOD_BYTES = 8000


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 100)
    key_filter = KeyFilter(keys_df, words=256)
    passing_ids = set(column(key_filter.passing(df, ["id"]), "id"))
    assert set(column(keys_df, "id")) < passing_ids
    assert len(passing_ids) < 4_000
    assert (
        set(column(key_filter.failing(df, ["id"]), "id"))
        == set(range(-50_000, 50_000)) - passing_ids
    )
    assert (
        set(column(key_filter.passing(df.select(col("id").cast("int")), ["id"]), "id"))
        == passing_ids
    )


def test_key_filter_does_not_shuffle_input(spark_at_scale):
    plan = get_final_plan(
        KeyFilter(spark_at_scale.range(10)).passing(spark_at_scale.range(100), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_large_key_filter_builds_with_small_shuffle_and_materializes_without_shuffle(
    spark,
):
    keys_df = spark.range(0, 300_000, 2, 1)
    with shuffle_files(spark) as build_shuffle_sizes:
        key_filter = KeyFilter(keys_df)
    with shuffle_files(spark) as filter_shuffle_sizes:
        filtered_df = key_filter.keep(spark.range(300_000), ["id"])
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 151_000
    assert sum(build_shuffle_sizes) < 16 * 150_000 and not filter_shuffle_sizes


@pytest.mark.parametrize(
    ("words", "budget"), [(4, 2**20), (1000, 400)], ids=["saturated", "too large"]
)
def test_saturated_or_oversized_key_filter_is_not_broadcast(spark, words, budget):
    session = spark.newSession()
    session.conf.set(KEY_FILTER_BYTES, budget)
    df = session.range(-500, 2500)
    key_filter = KeyFilter(session.range(0, 2000, 2), words)
    passing_df = key_filter.keep(df, ["id"])
    failing_df = key_filter.failing(df, ["id"])
    assert (
        "Broadcast" not in get_final_plan(passing_df) + get_final_plan(failing_df)
        and not passing_df.inputFiles()
    )
    assert set(range(0, 2000, 2)) <= set(column(passing_df, "id")) <= set(range(2000))
    assert column(passing_df.union(failing_df), "id") == list(range(-500, 2500))


def test_key_ranges_prune_most_of_sorted_table(spark, folder):
    unsorted_df = spark.range(0, 10**6, 1, 2).select(
        pmod(col("id") * 7919, lit(10**6)).alias("id")
    )
    table = Table(folder, unsorted_df.schema, sorted_by="id")
    table.append(unsorted_df)
    keys_df = spark.range(5).union(spark.range(999_000, 10**6))
    passing_df = KeyFilter(keys_df, words=1).passing(table.read(), ["id"])
    assert (
        column(passing_df, "id") == column(keys_df, "id")
        and count_scanned_rows(passing_df) <= 10**5
    )


def test_rebalance_for_write_preserves_scan_parallelism(spark):
    scan_df = (
        spark.range(0, 2000, 1, 200)
        .filter("id % 10 = 0")
        .select(spark_partition_id().alias("task"))
    )
    materialized_df = materialize(rebalance_for_write(scan_df), "few")
    assert (
        column(materialized_df, "task") == list(range(200))
        and len(materialized_df.inputFiles()) == 1
    )


def test_parents_are_prefiltered_only_when_child_table_is_small(spark_at_scale):
    def materialize_range(count):
        return materialize(spark_at_scale.range(count), "numbers")

    parents_df = materialize_range(100_000)
    assert column(
        prefilter_parents(parents_df, materialize_range(50), {"id": "id"}), "id"
    ) == list(range(50))
    assert (
        prefilter_parents(parents_df, materialize_range(400_000), {"id": "id"})
        is parents_df
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_parsing_and_cleaning_codegen_stays_below_jit_limit(
    spark, small_extract, capsys, feed
):
    extract = ExtractReader(spark, small_extract)
    parse_lines(
        extract.archived_lines(feed).withColumnRenamed("line_text", "line"), feed
    ).explain("codegen")
    extract.core(feed).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert len(method_sizes) == 2 and max(method_sizes) < HUGE_METHOD_BYTES


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaning_uses_no_shuffle_or_python_udf(spark, small_extract, feed):
    assert not re.search(
        "Exchange|Python",
        get_final_plan(ExtractReader(spark, small_extract).core(feed)),
    )


def test_customers_per_nation_reads_only_key_columns(spark, small_extract):
    plan = get_final_plan(mart.customers_per_nation(spark, small_extract))
    assert "ReadSchema: struct<l_orderkey:bigint>" in plan
    assert "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint>" in plan


@pytest.mark.parametrize("job", [reports.top_customers, reports.top_brands])
def test_rankings_apply_limit_before_shuffle_and_avoid_unchecked_broadcasts(
    spark_at_scale, small_extract, job
):
    plan = get_final_plan(job(spark_at_scale, small_extract))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Broadcast|Cartesian|Python", plan)
