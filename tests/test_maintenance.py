"""Tests for load retraction, file compaction and quarantine replay. The malformed values are synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from nightmart import Warehouse, run_night
from nightmart.cli import main
from nightmart.feeds import FEEDS, LINEITEM, ORDERS, SUPPLIER
from nightmart.jobs import maintenance as jobs
from nightmart.plans.ingestion import promote_pending
from nightmart.plans.maintenance import (
    FILE_BYTES,
    compact_warehouse,
    get_core_and_mart_tables,
    retract_night,
)
from nightmart.plans.repairs import replay_quarantine
from nightmart.plans.star import MART
from nightmart.session import run_concurrently
from nightmart.sources.extract import ExtractReader
from nightmart.sources.rewrites import compact, count_files
from nightmart.sources.tables import Table
from tests.building import (
    column,
    crash_at_commit,
    write_landing_file,
    make_df,
    line,
    nth_load_date,
    make_raw_row,
)
from tests.comparing import assert_same_rows, run_sql
from tests.extracts import LOAD_DATES
from tests.test_nightly import FIRST_DELIVERY, SECOND_DELIVERY, write_landing_files

THIRD_DELIVERY = {ORDERS: [(16, 2)], LINEITEM: [(15, 2, 100), (16, 3, 100)]}


def run_nights(warehouse, folder, deliveries):
    for load_number, delivery in deliveries.items():
        (folder / str(load_number)).mkdir(parents=True, exist_ok=True)
        write_landing_files(folder / str(load_number), delivery)
        run_night(
            warehouse.reopened(), folder / str(load_number), nth_load_date(load_number)
        )


def snapshot_tables(warehouse):
    tables = get_core_and_mart_tables(warehouse) | {
        ("raw", feed.name): warehouse.feed(feed).raw for feed in FEEDS
    }
    return dict(
        run_concurrently(
            warehouse.spark,
            lambda name: (name, Counter(tables[name].read().collect())),
            tables,
        )
    )


def test_retraction_fully_removes_load_despite_crashes_and_redelivery(
    spark, warehouse, tmp_path
):
    baseline = Warehouse(spark, tmp_path / "without")
    run_nights(baseline, tmp_path / "a", {1: FIRST_DELIVERY, 2: {}, 3: THIRD_DELIVERY})
    run_nights(
        warehouse,
        tmp_path / "b",
        {1: FIRST_DELIVERY, 2: SECOND_DELIVERY, 3: THIRD_DELIVERY},
    )
    for path in ("/orders/v1/core/v1/", "/fact/_retired/"):
        with crash_at_commit(path, after=True):
            retract_night(warehouse, nth_load_date(2))
    assert (
        main(["retract", str(nth_load_date(2)), "--warehouse", warehouse.root.uri]) == 0
    )
    assert snapshot_tables(warehouse) == snapshot_tables(baseline)
    assert not any(
        result.rows_deleted or result.rows_inserted
        for result in retract_night(warehouse, nth_load_date(2))
    )

    run_nights(baseline, tmp_path / "a", {4: {SUPPLIER: [(2, "later")]}})
    run_nights(
        warehouse, tmp_path / "b", {4: SECOND_DELIVERY | {SUPPLIER: [(2, "later")]}}
    )
    assert snapshot_tables(warehouse) == snapshot_tables(baseline)


def test_remainder_of_partially_retracted_batch_is_not_promoted_twice(
    spark, warehouse, tmp_path
):
    tables = warehouse.feed(ORDERS)
    rows = [
        make_raw_row(ORDERS, nth_load_date(1)),
        make_raw_row(
            ORDERS, nth_load_date(2), o_orderkey=2, o_totalprice="blocks the feed"
        ),
    ]
    tables.raw.append(make_df(spark, ORDERS.raw_schema, rows))
    assert promote_pending(tables)
    retract_night(warehouse, nth_load_date(2))

    write_landing_file(tmp_path / "landing", ORDERS, line(ORDERS, o_orderkey=3))
    assert not run_night(warehouse, tmp_path / "landing", nth_load_date(3)).failures
    assert (
        column(tables.raw.read(), "o_orderkey")
        == column(tables.core.read(), "o_orderkey")
        == [1, 3]
    )
    assert tables.unfit_rows.row_count() == 0


def test_retraction_job_counts_match_diff_against_extract_without_the_load(
    spark, odd_extract, tmp_path
):
    for feed, raw_df in ExtractReader(spark, odd_extract).raws(*FEEDS).items():
        # Invalidate the load's rows instead of dropping them, so its load date is still present.
        comment = when(col("load_date") == LOAD_DATES[1], "x" * 300).otherwise(
            col(feed.columns[-1])
        )
        raw_df.withColumn(feed.columns[-1], comment).write.parquet(
            str(tmp_path / f"{feed.raw_name}.parquet")
        )
    queries = {("core", feed.raw_name): f"core_{feed.name}" for feed in FEEDS}
    queries |= {("mart", table.name): f"refresh_{table.name}" for table in MART}

    actual = {
        row[:2]: row[2:] for row in jobs.retract_night(spark, odd_extract).collect()
    }
    for name, query in queries.items():
        before, after = (
            Counter(run_sql(query, extract)[1]) for extract in (odd_extract, tmp_path)
        )
        assert actual.pop(name) == (
            (before - after).total(),
            (after - before).total(),
            after.total(),
        )
    for feed, raw_df in ExtractReader(spark, odd_extract).raws(*FEEDS).items():
        is_retracted_counts = Counter(
            load_date == LOAD_DATES[1] for load_date in column(raw_df, "load_date")
        )
        assert actual.pop(("raw", feed.raw_name)) == (
            is_retracted_counts[True],
            0,
            is_retracted_counts[False],
        )
    assert not actual


def test_retried_compaction_does_not_affect_later_loads_or_retractions(
    spark_at_scale, spark, tmp_path
):
    baseline = Warehouse(spark, tmp_path / "plain")
    warehouse = Warehouse(spark, tmp_path / "compacted")
    run_nights(
        baseline,
        tmp_path / "a",
        {1: FIRST_DELIVERY, 2: SECOND_DELIVERY, 3: THIRD_DELIVERY},
    )
    run_nights(warehouse, tmp_path / "b", {1: FIRST_DELIVERY, 2: SECOND_DELIVERY})
    before = snapshot_tables(warehouse)
    with crash_at_commit("/fact/v2"):
        compact_warehouse(warehouse)
    assert snapshot_tables(warehouse) == before
    assert {result.files_after for result in compact_warehouse(warehouse)} == {1}

    run_nights(
        Warehouse(spark_at_scale, warehouse.root.uri),
        tmp_path / "b",
        {2: SECOND_DELIVERY, 3: THIRD_DELIVERY},
    )
    assert snapshot_tables(warehouse) == snapshot_tables(baseline)
    assert retract_night(warehouse, nth_load_date(2)) == retract_night(
        baseline, nth_load_date(2)
    )
    assert snapshot_tables(warehouse) == snapshot_tables(baseline)


def test_compaction_limits_file_size_with_single_key(spark, folder):
    df = spark.range(0, 200_000, 1, 40).select(
        lit(0).alias("key"), xxhash64("id").alias("value")
    )
    table = Table(folder, df.schema)
    table.append(df)
    compact(table, file_bytes=500_000)
    assert count_files(table) == 4 and table.read().count() == 200_000
    assert all(
        file.size() < 600_000 for file in table.stored_batches()[0].folder.children()
    )


def test_compaction_sorts_highly_compressible_rows_in_multiple_tasks(spark, folder):
    df = spark.range(0, 4_200_000, 1, 30).select((col("id") % 100).alias("key"))
    table = Table(folder, df.schema, sorted_by="key")
    table.append(df)
    compact(table, FILE_BYTES)
    rows_per_file = column(table.read().groupBy("_metadata.file_path").count(), "count")
    assert (
        len(rows_per_file) == 3
        and max(rows_per_file) <= 2_000_000
        and sum(rows_per_file) == 4_200_000
    )


def test_compaction_job_row_counts_match_uncompacted_replay(spark, odd_extract):
    rows = jobs.compact_warehouse(spark, odd_extract).collect()
    assert len(rows) == 15 and all(
        row.files_before >= row.files_after == 1 for row in rows
    )
    row_counts = sorted(run_sql("refresh_mart", odd_extract)[1])
    expected = [
        (old[1], old[3], new[3])
        for old, new in zip(row_counts[-14:-7], row_counts[-7:])
    ]
    assert (
        sorted(
            (row.table_name, row.rows_kept, row.row_count)
            for row in rows
            if row.layer == "mart"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("drill", "tables"), [(jobs.retract_night, 23), (jobs.compact_warehouse, 15)]
)
def test_maintenance_jobs_report_zero_counts_for_empty_extract(
    spark, empty_extract, drill, tables
):
    assert [set(row[2:]) for row in drill(spark, empty_extract).collect()] == [
        {0}
    ] * tables


def test_quarantine_replay_promotes_rows_with_only_format_errors_exactly_once(
    spark, warehouse
):
    repairable = {
        ('" 1.234,50"', "1999-02-28"): (1234.5, date(1999, 2, 28)),
        ("12,5-", '"01.01.70"'): (-12.5, date(1970, 1, 1)),
        ("-1 000.000,0", "2069-12-31"): (-1e6, date(2069, 12, 31)),
    }
    unrepairable = [
        ("1.23,5", None),
        ("-5-", None),
        ("1 000", None),
        ("5-", "1999-02-29"),
        (None, "1969-12-31"),
    ]
    rows = [
        make_raw_row(ORDERS, nth_load_date(1), o_totalprice=total, o_orderdate=day)
        for total, day in [*repairable, *unrepairable]
    ]
    rows += [
        rows[0],
        make_raw_row(ORDERS, nth_load_date(1), o_totalprice="7-", o_orderstatus="OK"),
    ]
    tables = warehouse.feed(ORDERS)
    tables.raw.append(make_df(spark, ORDERS.raw_schema, rows))
    promote_pending(tables, set_aside=True)

    for table_path in ("/repairs/", "/core/", "/unfit_rows/v1/"):
        with crash_at_commit(table_path, after=True):
            replay_quarantine(tables)
    assert main(["replay-quarantine", "--warehouse", warehouse.root.uri]) == 0
    repaired = list(repairable.values())
    assert_same_rows(
        tables.core.read().select("o_totalprice", "o_orderdate"),
        [*repaired, repaired[0]],
    )
    assert_same_rows(
        tables.unfit_rows.read().select("o_totalprice", "o_orderdate"),
        [*unrepairable, ("7-", None)],
    )
    assert (
        column(tables.repairs.read(), "recovered") == [False] * 8 + [True] * 8
        and tables.pending_rows() == 0
    )
