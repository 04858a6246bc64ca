"""End-to-end tests of three nightly loads for a tiny wholesaler, from landing files to dashboard."""

from pathlib import Path

import pytest

from nightmart import Warehouse, read_dashboard, run_night
from nightmart.cli import main
from nightmart.feeds import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
)
from nightmart.jobs import ingestion
from nightmart.plans.mart import get_mart_table
from nightmart.plans.star import IDEMPOTENT_MART, DIM_PART, DIM_SUPPLIER
from tests.building import (
    column,
    crash_at_commit,
    write_landing_file,
    line,
    nth_load_date,
)

COLUMNS = {
    REGION: ("r_regionkey", "r_name"),
    NATION: ("n_nationkey", "n_name", "n_regionkey"),
    CUSTOMER: ("c_custkey", "c_nationkey"),
    SUPPLIER: ("s_suppkey", "s_name"),
    PART: ("p_partkey", "p_name"),
    PARTSUPP: ("ps_partkey", "ps_suppkey"),
    ORDERS: ("o_orderkey", "o_custkey"),
    LINEITEM: ("l_orderkey", "l_linenumber", "l_partkey"),
}
# Customer 4 references an unknown nation, order 14 references an unknown customer, and order 15 arrives late.
FIRST_DELIVERY = {
    REGION: [(0, "NORTH")],
    NATION: [(0, "AVALON", 0), (1, "LYONESSE", 9)],
    CUSTOMER: [(1, 0), (2, 0), (3, 1), (4, 7), (5, 1)],
    SUPPLIER: [(1, "old")],
    PART: [(100, "bolt")],
    PARTSUPP: [(100, 1)],
    ORDERS: [(10, 1), (11, 2), (12, 3), (13, 4), (14, 99)],
    LINEITEM: [(10, 2, 100), *((order, 1, 100) for order in range(10, 16))],
}
SECOND_DELIVERY = {
    SUPPLIER: [(1, "new")],
    PART: [(100, "screw")],
    ORDERS: [(15, 5), (16, 1)],
    LINEITEM: [(10, 3, 101), (16, 1, 100), (16, 2, 100)],
}

COUNTS_AFTER_BUILD = {
    "fact": 7,
    "dim_lineitem": 7,
    "dim_orders": 5,
    "dim_customer": 5,
    "dim_supplier": 1,
    "dim_part": 1,
}
COUNTS_AFTER_BUILD["dim_nation"] = 2
COUNTS_AFTER_EMPTY_REFRESH = COUNTS_AFTER_BUILD | {"fact": 10}
COUNTS_AFTER_SECOND_DELIVERY = COUNTS_AFTER_BUILD | {
    "fact": 16,
    "dim_lineitem": 9,
    "dim_orders": 7,
    "dim_part": 2,
}


def write_landing_files(landing: Path, delivery: dict) -> None:
    for feed, rows in delivery.items():
        write_landing_file(
            landing,
            feed,
            *(line(feed, **dict(zip(COLUMNS[feed], row))) for row in rows),
        )


def get_row_counts(report) -> dict[str, int]:
    return {table.table_name: table.row_count for table in report.tables}


@pytest.fixture
def landing(tmp_path):
    write_landing_files(tmp_path / "landing", FIRST_DELIVERY)
    return tmp_path / "landing"


def test_three_nightly_runs_end_to_end(either_spark, landing):
    warehouse = Warehouse.in_scratch(either_spark, "test", in_catalog=True)
    first_report = run_night(warehouse, landing, nth_load_date(1))
    assert (first_report.status, get_row_counts(first_report)) == (
        "built",
        COUNTS_AFTER_BUILD,
    )
    assert read_dashboard(warehouse).collect() == [
        (2, "AVALON"),
        (1, None),
        (1, "LYONESSE"),
    ]

    second_report = run_night(warehouse, landing, nth_load_date(2))
    assert (second_report.status, get_row_counts(second_report)) == (
        "refreshed",
        COUNTS_AFTER_EMPTY_REFRESH,
    )

    write_landing_files(landing, SECOND_DELIVERY)
    assert (
        get_row_counts(run_night(warehouse, landing, nth_load_date(3)))
        == COUNTS_AFTER_SECOND_DELIVERY
    )
    assert column(get_mart_table(warehouse, DIM_SUPPLIER).read(), "s_name") == ["old"]
    assert column(get_mart_table(warehouse, DIM_PART).read(), "p_name") == [
        "bolt",
        "screw",
    ]
    view = either_spark.sql(f"SELECT * FROM {warehouse.catalog}_mart.dashboard")
    assert view.collect() == [(2, "AVALON"), (2, "LYONESSE"), (1, None)]


def test_failed_feed_leaves_mart_unchanged_while_valid_feeds_load(warehouse, landing):
    # A synthetic truncated line.
    write_landing_file(landing, CUSTOMER, "1|cut sh")
    report = run_night(warehouse, landing, nth_load_date(1))
    assert (report.status, set(get_row_counts(report).values())) == ("failed", {0})
    assert warehouse.feed(LINEITEM).core.read().count() == 7
    assert read_dashboard(warehouse).count() == 0
    (failure,) = warehouse.nights.read().first().failures
    assert (failure.file_name, failure.fault.reason) == (
        "h_customer.dsv",
        "field_count",
    )


def test_rerun_recovers_from_crash_during_mart_write(warehouse, landing):
    for load_number, status, expected in [
        (1, "built", COUNTS_AFTER_BUILD),
        (2, "refreshed", COUNTS_AFTER_EMPTY_REFRESH),
    ]:
        with crash_at_commit("/dim_orders/"):
            run_night(warehouse, landing, nth_load_date(load_number))
        report = run_night(warehouse.reopened(), landing, nth_load_date(load_number))
        assert (report.status, get_row_counts(report)) == (status, expected)


def test_late_arriving_files_reach_mart_on_next_load_date(spark_at_scale, landing):
    warehouse = Warehouse.in_scratch(spark_at_scale, "test")
    run_night(warehouse, landing, nth_load_date(1))
    write_landing_files(landing, SECOND_DELIVERY)
    assert (
        get_row_counts(run_night(warehouse, landing, nth_load_date(1)))
        == COUNTS_AFTER_BUILD
    )
    assert get_row_counts(
        run_night(warehouse, landing, nth_load_date(2))
    ) == COUNTS_AFTER_SECOND_DELIVERY | {"fact": 13}


def test_switching_to_idempotent_merges_stops_duplicates_and_recovers_late_line_items(
    warehouse, landing
):
    run_night(warehouse, landing, nth_load_date(1))
    write_landing_files(landing, SECOND_DELIVERY)
    before = get_row_counts(run_night(warehouse, landing, nth_load_date(2)))
    assert before == COUNTS_AFTER_SECOND_DELIVERY | {"fact": 13}
    assert get_row_counts(
        run_night(warehouse, landing, nth_load_date(3), mart=IDEMPOTENT_MART)
    ) == before | {"dim_lineitem": 10}


def test_default_run_after_retried_idempotent_run_duplicates_unresolved_rows(
    either_spark, landing
):
    warehouse = Warehouse.in_scratch(either_spark, "test")
    run_night(warehouse, landing, nth_load_date(1))
    with crash_at_commit("/dim_orders/"):
        run_night(warehouse, landing, nth_load_date(2), mart=IDEMPOTENT_MART)
    assert (
        get_row_counts(
            run_night(warehouse, landing, nth_load_date(2), mart=IDEMPOTENT_MART)
        )
        == COUNTS_AFTER_BUILD
    )
    assert (
        get_row_counts(run_night(warehouse, landing, nth_load_date(3)))
        == COUNTS_AFTER_EMPTY_REFRESH
    )


def test_run_with_no_new_data_publishes_view_without_scanning_line_items_or_orders(
    warehouse, landing, tmp_path
):
    run_night(warehouse, landing, nth_load_date(1))
    # Corrupt the stored files so that any attempt to read them fails.
    corrupted_files = [
        path
        for feed in ("lineitem", "orders")
        for path in tmp_path.glob(f"*/feeds/{feed}/**/*.parquet")
    ]
    for path in corrupted_files:
        path.write_bytes(b"not parquet")
    assert (
        corrupted_files
        and get_row_counts(run_night(warehouse, landing, nth_load_date(2)))
        == COUNTS_AFTER_EMPTY_REFRESH
    )
    assert warehouse.spark.sql("SELECT * FROM dashboard").first() == (2, "AVALON")


def test_full_replay_reads_result_from_published_view(spark, odd_extract):
    plan = (
        ingestion.nightly_run_set_aside(spark, odd_extract)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert "_mart.dashboard" in plan


def test_missing_landing_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_night(warehouse, tmp_path / "nowhere", nth_load_date(1))


def test_cli_recovers_blocked_feed(spark, tmp_path, capsys):
    landing = tmp_path / "landings" / str(nth_load_date(1))
    write_landing_files(landing, FIRST_DELIVERY)
    write_landing_file(
        landing,
        SUPPLIER,
        line(SUPPLIER, s_acctbal="1.234,5"),
        line(SUPPLIER, s_name="sound"),
    )

    def run_cli(command, *args):
        exit_code = main(
            [command, "--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
        )
        return exit_code, capsys.readouterr().out

    exit_code, report = run_cli(
        "night", "--landing", landing, "--date", nth_load_date(1)
    )
    assert exit_code == 1 and "s_acctbal: '1.234,5'" in report
    assert run_cli("rebuild-feed", "supplier", "--landings", landing.parent)[0] == 0
    assert "1.234,5" in run_cli("preview", "supplier", "--table", "unfit_rows")[1]

    assert run_cli("build-mart")[0] == 0
    assert "sound" in run_cli("preview", "dim_supplier")[1]
    assert run_cli("refresh-mart") == (0, "Finished filling data mart layer.\n")
    assert "rows_deleted" in run_cli("repair", "fact")[1]
    assert run_cli("dashboard")[1].splitlines()[0] == "2\tAVALON"
    assert [
        path.partition("/warehouse/")[2] for path in run_cli("superseded")[1].split()
    ] == [
        "feeds/supplier/v1",
        "mart/dim_part/v1",
        "mart/fact/v1",
    ]


def test_cli_runs_job(spark, small_extract, tmp_path):
    assert (
        main(
            [
                "job",
                "customers_per_nation",
                str(small_extract),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "customer_number",
        "n_name",
    ]
