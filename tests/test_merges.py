"""Tests for merging incoming rows into stored tables, using both the small-table and large-table plans."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    pmod,
    sha2,
    spark_partition_id,
)

from nightmart import Warehouse
from nightmart.feeds import CUSTOMER, LINEITEM, NATION, ORDERS, PARTSUPP
from nightmart.operators.merges import (
    diff_rows,
    find_new_rows_prefiltered,
    find_new_rows,
    find_new_rows_by_all_columns,
)
from nightmart.operators.salting import SKEWED_KEY_ROWS
from nightmart.operators.sizing import estimate_size_bytes
from nightmart.plans import customers
from nightmart.plans.gains import compute_incremental_inserts, missing_rows
from nightmart.plans.mart import (
    build_mart,
    refresh_mart,
    repair_mart_table,
    get_mart_table,
)
from nightmart.plans.star import (
    DIM_LINEITEM,
    DIM_LINEITEM_BY_LINE,
    DIM_ORDERS,
    FACT,
    NULL_SAFE_FACT,
)
from nightmart.sources.extract import ExtractReader
from nightmart.sources.scratch import materialize
from tests.building import (
    column,
    crash_at_commit,
    make_df,
    nth_load_date,
    shuffle_files,
)
from tests.comparing import assert_same_rows
from tests.sessions import make_large_scale_session


def make_wide_rows(spark, feed):
    """Materialize 4,000 CORE rows with keys starting at 0 and comments totaling 4 MB."""
    comment = concat(*(sha2(concat_ws(" ", "id", lit(part)), 512) for part in range(8)))
    values = {**dict.fromkeys(feed.key, col("id")), feed.columns[-1]: comment}
    columns = (
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in feed.core_schema
    )
    return materialize(spark.range(4000).select(*columns), "bulky")


@pytest.mark.parametrize(("null_safe", "nulls"), [(False, [(1, None)]), (True, [])])
def test_insert_only_merge_preserves_duplicates_of_new_keys(
    either_spark, null_safe, nulls
):
    target_df = make_df(
        either_spark, "a long, b long", [(1, 1), (1, 1), (1, None), (9, 9)]
    )
    source_df = make_df(
        either_spark, "a long, b long", [(1, 1), (1, 2), (1, 2), (1, None)]
    )
    expected = [(1, 2), (1, 2), *nulls]
    assert_same_rows(
        find_new_rows(source_df, target_df, ["a", "b"], null_safe), expected
    )
    assert_same_rows(
        find_new_rows_prefiltered(source_df, target_df, ["a", "b"], null_safe), expected
    )
    assert_same_rows(
        find_new_rows_by_all_columns(source_df, target_df, null_safe), expected
    )


def test_heavily_duplicated_new_rows_are_preserved_and_split_across_tasks(
    spark_at_scale,
):
    counts_by_key = {1: 1_234_567, 2: 200_000, 3: 99_999}
    source_df = spark_at_scale.range(0)
    for key, count in counts_by_key.items():
        source_df = source_df.union(spark_at_scale.range(count).select(lit(key)))
    inserts = find_new_rows_by_all_columns(source_df, spark_at_scale.range(1))
    assert dict(inserts.groupBy("id").count().collect()) == counts_by_key
    if spark_at_scale.sparkContext.defaultParallelism > 1:
        assert (
            max(
                count
                for _, count in inserts.groupBy(spark_partition_id()).count().collect()
            )
            < counts_by_key[1]
        )


@pytest.mark.parametrize(
    ("feed", "arrival", "gained"),
    [
        (
            LINEITEM,
            {"l_orderkey": 1, "l_partkey": 8, "l_suppkey": 0},
            [(1, 8, 0, 10, 100)],
        ),
        (LINEITEM, {"l_orderkey": 1, "l_partkey": 0, "l_suppkey": 0}, []),
        (ORDERS, {"o_orderkey": 1, "o_custkey": 20}, [(1, 0, 0, 20, 200)]),
        (CUSTOMER, {"c_custkey": 10, "c_nationkey": 200}, [(1, 0, 0, 10, 200)]),
        (CUSTOMER, {"c_custkey": 20}, [(2, 0, 0, 20, None)]),
        (NATION, {"n_nationkey": 100}, []),
        (NATION, {"n_nationkey": 300}, [(3, 0, 0, 30, 300)]),
    ],
)
def test_incremental_refresh_computes_inserts_for_each_source_feed(
    spark_at_scale, feed, arrival, gained
):
    initial_rows = {
        LINEITEM: [
            {"l_orderkey": key, "l_partkey": 0, "l_suppkey": 0} for key in (1, 2, 3)
        ],
        ORDERS: [{"o_orderkey": key, "o_custkey": 10 * key} for key in (1, 2, 3)],
        CUSTOMER: [
            {"c_custkey": 10 * key, "c_nationkey": 100 * key} for key in (1, 2, 3)
        ],
        NATION: [{"n_nationkey": 100}, {"n_nationkey": 200}],
    }
    before = {
        source: make_df(spark_at_scale, source.core_schema, rows)
        for source, rows in initial_rows.items()
    }
    incoming = {
        source: make_df(
            spark_at_scale, source.core_schema, [arrival] if source is feed else []
        )
        for source in initial_rows
    }
    core = {source: before[source].union(incoming[source]) for source in initial_rows}
    fact = get_mart_table(Warehouse.in_scratch(spark_at_scale, "test"), FACT)
    fact.replace(FACT.rows(before))
    assert_same_rows(
        compute_incremental_inserts(incoming, NULL_SAFE_FACT, fact, core), gained
    )


def random_nightly_rows(rng: Random, feed, fraction: float) -> list[dict]:
    """Generate rows from narrow key ranges to produce duplicate, reassigned, late-arriving and missing keys."""
    cardinalities = {
        "orderkey": 600,
        "linenumber": 3,
        "partkey": 60,
        "suppkey": 10,
        "custkey": 120,
        "nationkey": 8,
    }
    counts = {LINEITEM: 1500, ORDERS: 700, CUSTOMER: 400, PARTSUPP: 700, NATION: 4}
    ranges = {
        name: cardinalities[suffix]
        for name in feed.columns
        if (suffix := name.partition("_")[2]) in cardinalities
    }
    row_count = max(1, round(fraction * counts[feed]))
    return [
        {name: rng.randrange(limit) for name, limit in ranges.items()}
        for _ in range(row_count)
    ]


@pytest.mark.parametrize(
    "table",
    [FACT, NULL_SAFE_FACT, DIM_LINEITEM],
    ids=["fact", "null-safe fact", "lines"],
)
def test_small_incremental_loads_match_full_core_merge(spark, spark_at_scale, table):
    rng = Random(5)
    warehouse = Warehouse.in_scratch(spark_at_scale, "test")
    core_tables = {feed: warehouse.feed(feed).core for feed in table.feeds}
    target = get_mart_table(warehouse, table)

    def append_batch(batch, fraction):
        for feed, core in core_tables.items():
            core.append(
                make_df(
                    spark_at_scale,
                    feed.core_schema,
                    random_nightly_rows(rng, feed, fraction),
                ).coalesce(1),
                batch,
            )
        return {feed: core.read() for feed, core in core_tables.items()}

    build_mart(warehouse, append_batch("first", 1.0), [table])
    scratch_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    for batch in ("c", "b", "a"):
        core = append_batch(batch, 0.03)
        expected = missing_rows(table, target.read(), core).collect()
        refresh_mart(
            warehouse,
            core,
            [table],
            batch,
            {feed: core_tables[feed].read([batch]) for feed in core_tables},
        )
        assert expected
        assert_same_rows(target.read([batch]), expected)
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == scratch_before


@pytest.mark.parametrize("table", [NULL_SAFE_FACT, DIM_LINEITEM_BY_LINE])
def test_refresh_is_idempotent(spark, warehouse, odd_extract, table):
    core = ExtractReader(spark, odd_extract).cores(*table.feeds)
    build_mart(warehouse, core, [table], "built")
    refresh_mart(warehouse, core, [table])
    assert list(get_mart_table(warehouse, table).row_counts()) == ["built"]


def test_repair_is_atomic_and_idempotent(spark, warehouse, odd_extract):
    core = ExtractReader(spark, odd_extract).cores(*FACT.feeds)
    build_mart(warehouse, core, [FACT])
    refresh_mart(warehouse, core, [FACT])
    drifted = get_mart_table(warehouse, FACT).read().collect()

    with crash_at_commit("/fact/v2"):
        repair_mart_table(warehouse, core, FACT)
    assert_same_rows(get_mart_table(warehouse, FACT).read(), drifted)

    assert repair_mart_table(warehouse, core, FACT).count() > 0
    assert_same_rows(get_mart_table(warehouse, FACT).read(), FACT.rows(core).collect())
    assert repair_mart_table(warehouse, core, FACT).count() == 0


def make_customers_df(spark, *rows):
    return make_df(
        spark,
        CUSTOMER.core_schema,
        [{"c_custkey": key, "c_name": name} for key, name in rows],
    )


def test_upsert_keeps_latest_load_and_breaks_ties_by_greatest_row(either_spark):
    warehouse = Warehouse.in_scratch(either_spark, "test")

    def upsert(load_number, *rows):
        customers.update_current_customers(
            warehouse,
            make_customers_df(either_spark, *rows),
            nth_load_date(load_number),
        )

    def get_current_names():
        return dict(
            customers.get_current_customers_table(warehouse)
            .read()
            .select("c_custkey", "c_name")
            .collect()
        )

    upsert(1, (1, "￮"), (1, "📦"), (1, None), (2, "z"))
    with crash_at_commit("dim_customer_current"):
        upsert(2, (2, None), (3, "new"))
    assert get_current_names() == {1: "📦", 2: "z"}
    for _ in range(2):
        upsert(2, (2, None), (3, "new"))
        assert get_current_names() == {1: "📦", 2: None, 3: "new"}
    with pytest.raises(ValueError, match="after"):
        upsert(1, (1, "too late"))


def test_scd2_opens_versions_only_on_change_and_allows_load_correction(either_spark):
    warehouse = Warehouse.in_scratch(either_spark, "test")
    for load_number, rows in [
        (1, [(1, "a"), (2, None)]),
        (2, [(1, "b"), (2, None)]),
        (3, [(1, "a"), (2, "mistake")]),
        (3, [(1, "a"), (2, None)]),
    ]:
        customers.update_customer_versions(
            warehouse,
            make_customers_df(either_spark, *rows),
            nth_load_date(load_number),
        )
    assert_same_rows(
        customers.CustomerHistory(warehouse)
        .read()
        .select("c_custkey", "c_name", "valid_from", "valid_to"),
        [
            (1, "a", nth_load_date(1), nth_load_date(2)),
            (1, "b", nth_load_date(2), nth_load_date(3)),
            (1, "a", nth_load_date(3), None),
            (2, None, nth_load_date(1), None),
        ],
    )


def test_closed_versions_are_written_once_despite_mid_load_crash(spark, warehouse):
    history = customers.CustomerHistory(warehouse)
    for load_number in (1, 2):
        history.apply(
            make_customers_df(spark, (1, f"name {load_number}")),
            nth_load_date(load_number),
        )
    with crash_at_commit("/dim_customer_history/"):
        history.apply(make_customers_df(spark, (1, "name 3")), nth_load_date(3))
    assert column(history.read(), "c_name") == ["name 1", "name 2"]

    initial_files = set(history.closed.read().inputFiles())
    for load_number in (3, 4):
        history.apply(
            make_customers_df(spark, (1, f"name {load_number}")),
            nth_load_date(load_number),
        )
    assert column(history.read(), "valid_to") == [
        None,
        nth_load_date(2),
        nth_load_date(3),
        nth_load_date(4),
    ]
    assert column(history.recent.read(), "c_name") == ["name 3", "name 4"]
    assert initial_files and initial_files < set(history.closed.read().inputFiles())


def test_merge_by_line_item_key_shuffles_keys_but_not_full_rows(spark_at_scale):
    line_items = make_wide_rows(spark_at_scale, LINEITEM)
    with shuffle_files(spark_at_scale) as shuffle_sizes:
        inserts = find_new_rows(
            line_items, line_items.filter("l_orderkey % 100 = 0"), LINEITEM.key
        )
        assert_same_rows(inserts, line_items.filter("l_orderkey % 100 != 0").collect())
    assert sum(shuffle_sizes) < 2**20


def test_new_line_items_join_partsupp_without_materialization(spark_at_scale, tmp_path):
    warehouse = Warehouse(spark_at_scale, tmp_path)
    line_items = make_wide_rows(spark_at_scale, LINEITEM)
    core = {
        LINEITEM: line_items,
        PARTSUPP: make_df(spark_at_scale, PARTSUPP.core_schema, []),
    }
    build_mart(
        warehouse,
        core | {LINEITEM: line_items.filter("l_orderkey < 10")},
        [DIM_LINEITEM],
    )
    inserts = compute_incremental_inserts(
        {LINEITEM: line_items},
        DIM_LINEITEM,
        get_mart_table(warehouse, DIM_LINEITEM),
        core,
    )
    assert column(inserts, "l_orderkey") == list(range(10, 4000))
    assert set(line_items.inputFiles()) <= set(inserts.inputFiles())


def test_refresh_appends_new_orders_without_shuffling_them(spark_at_scale, tmp_path):
    warehouse = Warehouse(spark_at_scale, tmp_path)
    orders = make_wide_rows(spark_at_scale, ORDERS)
    build_mart(warehouse, {ORDERS: orders.filter("o_orderkey < 10")}, [DIM_ORDERS])
    with shuffle_files(spark_at_scale) as shuffle_sizes:
        refresh_mart(
            warehouse,
            {ORDERS: orders},
            [DIM_ORDERS],
            arrived={ORDERS: orders.filter("o_orderkey >= 5")},
        )
    assert column(get_mart_table(warehouse, DIM_ORDERS).read(), "o_orderkey") == list(
        range(4000)
    )
    assert sum(shuffle_sizes) < 2**20


def test_full_core_merge_does_not_shuffle_existing_rows(spark_at_scale, tmp_path):
    warehouse = Warehouse(spark_at_scale, tmp_path)
    orders = make_wide_rows(spark_at_scale, ORDERS)
    build_mart(
        warehouse, {ORDERS: orders.filter("o_orderkey % 100 != 0")}, [DIM_ORDERS]
    )
    with shuffle_files(spark_at_scale) as shuffle_sizes:
        refresh_mart(warehouse, {ORDERS: orders}, [DIM_ORDERS], "all")
    inserts = get_mart_table(warehouse, DIM_ORDERS).read(["all"])
    assert_same_rows(
        inserts,
        orders.filter("o_orderkey % 100 = 0").select(*DIM_ORDERS.columns).collect(),
    )
    assert sum(shuffle_sizes) < 2**20


@pytest.mark.parametrize("is_refresh", [False, True])
def test_partsupp_join_shuffle_size_is_close_to_stored_line_item_size(
    spark, tmp_path, is_refresh
):
    session = make_large_scale_session(spark)
    session.conf.unset(SKEWED_KEY_ROWS)

    def make_varied_df(feed, count, **keys):
        def make_value_expr(field):
            number = pmod(F.hash("id", lit(field.name)), lit(50))
            return (
                date_from_unix_date(number)
                if field.dataType.typeName() == "date"
                else number
            )

        columns = (
            keys.get(field.name, make_value_expr(field))
            .cast(field.dataType)
            .alias(field.name)
            for field in feed.core_schema
        )
        return materialize(session.range(0, count, 1, 1).select(*columns), "varied")

    line_items = make_varied_df(
        LINEITEM, 100_000, l_partkey=col("id") % 1000, l_suppkey=lit(1)
    )
    partsupp = make_varied_df(PARTSUPP, 900, ps_partkey=col("id"), ps_suppkey=lit(1))
    warehouse = Warehouse(session, tmp_path)
    core = {LINEITEM: line_items, PARTSUPP: partsupp}
    with shuffle_files(session) as shuffle_sizes:
        if is_refresh:
            refresh_mart(warehouse, core, [DIM_LINEITEM], arrived=core)
        else:
            build_mart(warehouse, core, [DIM_LINEITEM])
    assert sum(shuffle_sizes) < 2.5 * estimate_size_bytes(line_items)
    assert diff_rows(
        DIM_LINEITEM.rows(core), get_mart_table(warehouse, DIM_LINEITEM).read()
    ).isEmpty()
