"""Joins distribute skewed keys across tasks and return the same results as native Spark joins."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when, xxhash64

from nightmart.operators.buckets import BUCKET_ROWS_CONF
from nightmart.operators.joins import (
    NO_SKEW,
    JoinSkew,
    skew_aware_join,
    lookup_join,
    anti_join,
    wide_lookup_join,
)
from nightmart.operators.salting import (
    SKEWED_KEY_ROWS,
    NO_KEYS,
    detect_skewed_keys,
    with_salt,
)
from nightmart.operators.sizing import SMALL_TABLE_BYTES
from nightmart.operators.wide_joins import wide_left_join
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.sessions import make_large_scale_session

ROWS = 90_000


@pytest.fixture(scope="module")
def skew_aware(spark):
    """A session with Spark's default skew handling, scaled down to kilobytes."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        SMALL_TABLE_BYTES: 0,
        SKEWED_KEY_ROWS: 5_000,
    }.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(session, copies: bool):
    """Build a DataFrame where every third row has key 0. With ``copies``, those rows are exact duplicates."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(0, ROWS, 1, 12).select(
        key.alias("key"), xxhash64(key if copies else "id").alias("value")
    )


def assert_balanced_partitions(df, expected_count):
    partition_stats = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    sizes = [count for _, count, _ in partition_stats.collect()]
    assert sum(sizes) == expected_count
    assert max(sizes) < ROWS / 10


@pytest.mark.parametrize(
    ("join", "total"),
    [
        pytest.param(
            lambda skewed, uniform: lookup_join(skewed, (uniform, {"key": "id"})),
            ROWS,
            id="hot child",
        ),
        pytest.param(
            lambda skewed, uniform: lookup_join(uniform, (skewed, {"id": "key"})),
            ROWS + ROWS // 3 - 1,
            id="hot parent",
        ),
        pytest.param(
            lambda skewed, uniform: anti_join(
                skewed, uniform.filter("id = 1"), {"key": "id"}
            ),
            ROWS - 1,
            id="anti join",
        ),
        pytest.param(
            lambda skewed, _: skew_aware_join(
                skewed, skewed.groupBy("key").count(), ["key"]
            ),
            ROWS,
            id="own totals",
        ),
    ],
)
@pytest.mark.parametrize("copies", [False, True])
def test_skewed_key_is_distributed_across_tasks(skew_aware, join, total, copies):
    assert_balanced_partitions(
        join(make_skewed_df(skew_aware, copies), skew_aware.range(ROWS)), total
    )


def test_salting_distributes_skewed_key_with_contiguous_rows(skew_aware):
    key = when(col("id") < ROWS / 3, 0).otherwise(col("id"))
    df = skew_aware.range(0, ROWS, 1, 3).select(
        key.alias("key"), col("id").alias("value")
    )
    salted = with_salt(
        df, "salt", ["key"], spread=detect_skewed_keys(df, ["key"]), repeated=NO_KEYS
    )
    assert (
        salted.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < ROWS / 60
    )


def test_detects_all_keys_larger_than_average_partition(skew_aware):
    session = skew_aware.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": 2_000,
        SMALL_TABLE_BYTES: 0,
        SKEWED_KEY_ROWS: 10,
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 15_000, 1, 1).select((col("id") % 1_500).alias("key"))
    assert len(detect_skewed_keys(df, ["key"])) == 1_500


def test_undetected_skew_is_split_when_joining_an_aggregate(skew_aware):
    skewed = make_skewed_df(skew_aware, copies=False)
    assert_balanced_partitions(
        skew_aware_join(skewed, skewed.groupBy("key").count(), ["key"], crowds=NO_SKEW),
        ROWS,
    )


def random_rows(spark, seed, schema, crowded):
    """Generate key pairs with nulls and duplicates. Keys in ``crowded`` are frequent enough to be salted."""
    rng = Random(seed)
    keys = [None, *range(25), *crowded * 8]
    return make_df(
        spark, schema, [(rng.choice(keys), rng.choice(keys)) for _ in range(60)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_native_join(spark_at_scale, how, null_safe):
    left = random_rows(spark_at_scale, 1, "a int, x int", crowded=[None, 1, 2, 99])
    right = random_rows(spark_at_scale, 2, "b long, y long", crowded=[2, 3, 98])
    skew = JoinSkew(
        detect_skewed_keys(left, ["a"]),
        detect_skewed_keys(right, ["b"]) if how == "inner" else frozenset(),
    )
    assert len(skew.left) >= 3
    expected = left.join(
        right, left.a.eqNullSafe(right.b) if null_safe else left.a == right.b, how
    )
    assert_same_rows(
        skew_aware_join(left, right, {"a": "b"}, how, null_safe=null_safe, crowds=skew),
        expected.collect(),
    )


@pytest.mark.parametrize("distinct", [False, True])
def test_chained_lookups_match_sequential_left_joins(either_spark, distinct):
    df = random_rows(either_spark, 3, "id long, to_b long", crowded=[1, 2])
    lookup_b = random_rows(either_spark, 4, "b long, to_c long", crowded=[2, None])
    lookup_c = random_rows(either_spark, 5, "c long, value long", crowded=[2, 4])
    joined = lookup_join(
        df, (lookup_b, {"to_b": "b"}), (lookup_c, {"to_c": "c"}), distinct=distinct
    )

    if distinct:
        lookup_b = lookup_b.distinct()
        lookup_c = lookup_c.distinct()
    expected = df.join(lookup_b, expr("to_b = b"), "left").join(
        lookup_c, expr("to_c = c"), "left"
    )
    assert_same_rows(joined, expected.collect())


def test_rejects_joins_that_are_unsafe_to_salt(spark):
    df = spark.range(3)
    with pytest.raises(TypeError, match="id:string"):
        skew_aware_join(df, df.select(col("id").cast("string")), ["id"])
    with pytest.raises(ValueError, match="right side"):
        skew_aware_join(df, df, ["id"], "left", crowds=JoinSkew(right=frozenset([1])))


@pytest.mark.parametrize(("children", "parents"), [(400, 60), (400, 0), (0, 60)])
def test_wide_join_matches_native_join_for_duplicate_null_and_skewed_keys(
    spark, children, parents
):
    session = make_large_scale_session(spark)
    rng = Random(3)
    session.conf.set(BUCKET_ROWS_CONF, 30)
    session.conf.set(SKEWED_KEY_ROWS, 25)

    def make_random_df(schema, count, *values):
        choices = (
            [None, 0, 0, 0, -1, 2**62, 2**62 + 1, -(2**63)],
            [None, 0, 1, 2, 3],
            *values,
        )
        return make_df(
            session, schema, [tuple(map(rng.choice, choices)) for _ in range(count)]
        )

    left = make_random_df(
        "a long, b int, note string, day date",
        children,
        [None, "", "📦"],
        [None, date(1970, 1, 1)],
    )
    right = make_random_df(
        "c long, d long, cost double, stock long",
        parents,
        [None, 0.1],
        [None, 2**63 - 1],
    )
    joined = wide_left_join(
        left,
        right,
        {"a": "c", "b": "d"},
        children + parents,
        detect_skewed_keys(left, ["a", "b"]),
    )
    expected = left.join(right, [left.a == right.c, left.b == right.d], "left")
    assert joined.dtypes == expected.dtypes
    assert_same_rows(joined, expected.collect())


def test_wide_join_returns_each_pair_once_when_fanout_exceeds_batch_size(spark):
    left = spark.range(0, 300, 1, 1).select(
        lit(7).alias("key"), col("id").alias("child")
    )
    right = spark.range(170).select(
        lit(7).alias("parent_key"), col("id").alias("parent")
    )
    joined = wide_left_join(left, right, {"key": "parent_key"}, 470)
    assert_same_rows(
        joined, [(7, child, 7, parent) for child in range(300) for parent in range(170)]
    )


@pytest.mark.parametrize("copies", [False, True])
def test_wide_lookup_balances_skew_on_either_side(skew_aware, copies):
    skewed = make_skewed_df(skew_aware, copies)
    uniform = skew_aware.range(ROWS)
    skew_aware.conf.set(BUCKET_ROWS_CONF, 3_000)
    assert_balanced_partitions(
        wide_lookup_join(skewed, uniform, {"key": "id"}, skewed), ROWS
    )
    assert_balanced_partitions(
        wide_lookup_join(uniform, skewed, {"id": "key"}, uniform), ROWS + ROWS // 3 - 1
    )
