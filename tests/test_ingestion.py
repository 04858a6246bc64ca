"""Tests for ingesting landing files into RAW and CORE. The corrupted lines are synthetic."""

import gzip
from unittest.mock import patch

import pytest

from nightmart.feeds import CUSTOMER, ORDERS, PART, REGION, SUPPLIER
from nightmart.jobs import audits
from nightmart.operators.faults import Violation
from nightmart.plans.ingestion import (
    ingest,
    ingest_nights,
    promote_pending,
    rebuild_feed,
)
from nightmart.plans.loading import load_file
from nightmart.sources.landing import read_lines, restore_landing
from nightmart.sources.locations import Location
from nightmart.sources.tables import Table
from tests.building import (
    column,
    crash_at_commit,
    write_landing_file,
    make_df,
    line,
    nth_load_date,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def load(warehouse, folder, tmp_path):
    def write_and_load(feed, *lines, on=1, **file_options):
        write_landing_file(tmp_path, feed, *lines, **file_options)
        return load_file(
            warehouse.feed(feed), folder / feed.file_name, nth_load_date(on)
        )

    return write_and_load


def order(key, total="1,5"):
    return line(ORDERS, o_orderkey=key, o_totalprice=total)


def test_loads_fields_into_raw_without_cleaning(warehouse, load):
    load(
        REGION,
        '1," EAST  ",". note"',
        ',"",',
        "2.5,NULL,\\N",
        header="any|thing",
        line_end="\r\n",
    )
    expected = [(1, '" EAST  "', '". note"'), (None, '""', None), (3, "NULL", "\\N")]
    assert_same_rows(
        warehouse.feed(REGION).raw.read(),
        [(*row, nth_load_date(1)) for row in expected],
    )


@pytest.mark.parametrize(
    ("feed", "text", "fault"),
    [
        (REGION, "", Violation(None, "", "field_count")),
        (REGION, "1,a", Violation(None, "1,a", "field_count")),
        (REGION, '1,a,"b, c"', Violation(None, '1,a,"b, c"', "field_count")),
        (REGION, "x," + "a" * 51 + ",", Violation("r_regionkey", "x", "bad_integer")),
        (REGION, "1," + "é" * 51 + ",", Violation("r_name", "é" * 51, "too_long")),
        (CUSTOMER, line(CUSTOMER, c_custkey=""), Violation("c_custkey", "", "missing")),
        (
            PART,
            line(PART, p_retailprice="900,5"),
            Violation("p_retailprice", "900,5", "bad_integer"),
        ),
    ],
)
def test_one_bad_line_rejects_the_file_and_is_quarantined(
    warehouse, load, feed, text, fault
):
    result = load(feed, line(feed), text, line(feed))
    assert (result.status, result.data_lines, result.bad_lines, result.fault) == (
        "rejected",
        3,
        1,
        fault,
    )
    assert warehouse.feed(feed).raw.read().count() == 0
    assert column(warehouse.feed(feed).bad_lines.read(), "line") == [text]


def test_skips_unchanged_files_and_loads_changed_files_in_full(warehouse, load):
    results = [
        load(ORDERS, order(1), order(2), on=1),
        load(ORDERS, order(2), order(1), on=2, line_end="\r\n"),
        load(ORDERS, order(1), order(2), order(2), on=3),
        load(ORDERS, order(1), order(2), on=4),
        load(ORDERS, order(1), order(2), on=5, header="renamed"),
        load(ORDERS, on=6),
        load(ORDERS, on=7),
    ]
    assert [(result.status, result.rows_added) for result in results] == [
        ("loaded", 2),
        ("unchanged", 0),
        ("loaded", 3),
        ("unchanged", 0),
        ("loaded", 2),
        ("loaded", 0),
        ("unchanged", 0),
    ]
    assert column(warehouse.feed(ORDERS).raw.read(), "o_orderkey") == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]


def test_detects_already_loaded_file_without_rewriting_it(load):
    load(ORDERS, order(1), order(2), on=1)
    with patch.object(
        Table, "trial_append", side_effect=AssertionError("written again")
    ):
        assert load(ORDERS, order(1), order(2), on=1).status == "loaded"
        assert load(ORDERS, order(1), order(2), on=2).status == "unchanged"
    assert load(ORDERS, order(1), order(3), on=3).status == "loaded"


def test_revalidates_file_when_header_and_data_line_are_swapped(warehouse, load):
    assert load(ORDERS, order(1), header="header", on=1).status == "loaded"
    assert load(ORDERS, "header", header=order(1), on=2).status == "rejected"
    assert column(warehouse.feed(ORDERS).raw.read(), "o_orderkey") == [1]


def test_loads_keys_at_int64_limits(warehouse, load):
    limits = [-(2**63), 2**63 - 1]
    assert load(ORDERS, *map(order, limits)).status == "loaded"
    assert column(warehouse.feed(ORDERS).raw.read(), "o_orderkey") == limits


@pytest.mark.parametrize("after", [False, True])
def test_loads_exactly_once_after_crash_at_commit(warehouse, load, after):
    with crash_at_commit("/raw/", after):
        load(ORDERS, order(1))
    assert load(ORDERS, order(1)) == load(ORDERS, order(1))
    assert column(warehouse.feed(ORDERS).raw.read(), "o_orderkey") == [1]
    assert column(warehouse.feed(ORDERS).loads.read(), "status") == ["loaded"]


def test_only_first_line_is_header_when_file_spans_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    texts = [f"line {line_no}" for line_no in range(1000)]
    write_landing_file(tmp_path, ORDERS, *texts)
    lines_df = read_lines(Location(session, str(tmp_path / ORDERS.file_name)))
    assert lines_df.rdd.getNumPartitions() > 10
    assert_same_rows(lines_df, [("header", True), *((text, False) for text in texts)])


def test_reads_directory_of_part_files(folder, tmp_path):
    part_files = {
        "a": b"",
        "b.gz": gzip.compress(b"header\none\n"),
        "c": b"two\n\n",
        "d": b"three",
        "_SUCCESS": b"x",
    }
    for name, content in part_files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("header", True),
        ("one", False),
        ("two", False),
        ("", False),
        ("three", False),
    ]
    assert_same_rows(read_lines(folder), expected)


def test_zero_byte_file_loads_no_rows(warehouse, folder, tmp_path):
    (tmp_path / ORDERS.file_name).touch()
    assert ingest(warehouse.feed(ORDERS), folder, nth_load_date(1)) == []
    assert warehouse.feed(ORDERS).core.read().count() == 0


def test_text_that_fits_raw_can_still_be_too_long_for_core(warehouse, load):
    name = '"' + "x" * 26 + '"'
    assert load(SUPPLIER, line(SUPPLIER, s_name=name)).status == "loaded"
    failure = promote_pending(warehouse.feed(SUPPLIER))
    assert (
        str(failure)
        == f"h_supplier.dsv of {nth_load_date(1)} cannot enter CORE: too_long in s_name: {name!r}"
    )


def test_invalid_row_blocks_all_pending_rows_until_quarantined(warehouse, load):
    tables = warehouse.feed(ORDERS)
    load(ORDERS, order(1), on=1)
    assert promote_pending(tables) is None
    for day, lines in [(2, [order(2), order(3, "1.234,5")]), (3, [order(4)])]:
        load(ORDERS, *lines, on=day)
        assert promote_pending(tables).fault == Violation(
            "o_totalprice", "1.234,5", "bad_number"
        )
        assert column(tables.core.read(), "o_orderkey") == [1]

    assert promote_pending(tables, set_aside=True) is None
    assert column(tables.core.read(), "o_orderkey") == [1, 2, 4]
    assert_same_rows(
        tables.unfit_rows.read().select("o_orderkey", "o_totalprice"), [(3, "1.234,5")]
    )


def test_blocking_batch_is_not_rewritten_on_retry(warehouse, load):
    load(ORDERS, order(1, "x"))
    failure = promote_pending(warehouse.feed(ORDERS))
    with patch.object(
        Table, "trial_append", side_effect=AssertionError("written again")
    ):
        assert promote_pending(warehouse.feed(ORDERS)) == failure


def test_backfill_reports_each_failure_and_is_idempotent(warehouse, folder, tmp_path):
    lines_by_day = {
        1: [order(1)],
        2: [order(1)],
        3: ["cut sh"],
        4: [order(2)],
        5: [order(3, "x")],
        6: [order(4)],
    }
    for day, lines in lines_by_day.items():
        write_landing_file(tmp_path / str(day), ORDERS, *lines)
    tables = warehouse.feed(ORDERS)
    landing_dirs = {nth_load_date(day): folder / str(day) for day in range(7, 0, -1)}

    for _ in range(2):
        failures = ingest_nights(tables, landing_dirs)
        assert [(failure.load_date, failure.layer) for failure in failures] == [
            (nth_load_date(3), "RAW"),
            (nth_load_date(5), "CORE"),
        ]
        assert column(tables.raw.read(), "load_date") == [
            nth_load_date(1),
            nth_load_date(4),
            nth_load_date(5),
            nth_load_date(6),
        ]
        assert column(tables.core.read(), "o_orderkey") == [1, 2]
        assert tables.pending_rows() == 2


@pytest.mark.parametrize(
    ("table", "after"), [("/unfit_rows/", False), ("/core/", False), ("/core/", True)]
)
def test_promotion_crash_does_not_lose_or_duplicate_rows(warehouse, load, table, after):
    load(ORDERS, order(1), order(1), order(2, "x"), on=1)
    with crash_at_commit(table, after):
        promote_pending(warehouse.feed(ORDERS), set_aside=True)
    load(ORDERS, order(3), on=2)

    tables = warehouse.reopened().feed(ORDERS)
    promote_pending(tables, set_aside=True)
    assert column(tables.core.read(), "o_orderkey") == [1, 1, 3]
    assert column(tables.unfit_rows.read(), "o_orderkey") == [2]


@pytest.mark.parametrize("table", ["/core/", "/unfit_rows/"])
@pytest.mark.parametrize("after", [False, True])
def test_strict_retry_after_promotion_crash_accounts_for_all_rows(
    warehouse, load, table, after
):
    load(ORDERS, order(1), order(2, total="many"))
    tables = warehouse.feed(ORDERS)
    with crash_at_commit(table, after):
        promote_pending(tables, set_aside=True)
    failure = promote_pending(tables)
    row_counts = (
        tables.core.row_count(),
        tables.unfit_rows.row_count(),
        tables.pending_rows(),
    )
    assert row_counts == ((0, 0, 2) if failure else (1, 1, 0))
    promote_pending(tables, set_aside=True)
    assert (
        column(tables.core.read(), "o_orderkey"),
        column(tables.unfit_rows.read(), "o_orderkey"),
    ) == ([1], [2])


def test_reconciliation_reports_empty_core_for_blocked_feed(warehouse, load):
    load(ORDERS, order(1), order(2), order(3, total="many"))
    assert promote_pending(warehouse.feed(ORDERS))
    reconciliation_df = audits.reconcile_layers(warehouse.spark, warehouse.root.uri)
    assert reconciliation_df.collect() == [("raw_orders", nth_load_date(1), 3, 0, 3, 0)]


def test_restore_preserves_leading_byte_order_marks_in_all_part_files(spark, folder):
    texts = ["\ufeffheader", *("\ufeff" * (key % 3) + order(key) for key in range(200))]
    rows = [
        (ORDERS.file_name, nth_load_date(1), line_no, text)
        for line_no, text in enumerate(texts, 1)
    ]
    archive_df = make_df(
        spark, "file_name string, load_date date, line_no long, line_text string", rows
    ).repartition(7)
    restored_df = read_lines(
        restore_landing(archive_df, [ORDERS], folder)[nth_load_date(1)]
        / ORDERS.file_name
    )
    assert_same_rows(restored_df, [(text, text == texts[0]) for text in texts])


def test_rebuild_resets_feed_data_load_history_and_checkpoint(
    warehouse, folder, tmp_path
):
    lines_by_day = {1: [order(1)], 2: [order(2), order(3, "x")], 3: [order(4)]}
    for day, lines in lines_by_day.items():
        write_landing_file(tmp_path / str(day), ORDERS, *lines)
        ingest(warehouse.feed(ORDERS), folder / str(day), nth_load_date(day))

    rebuild_feed(
        warehouse.reopened(),
        ORDERS,
        {nth_load_date(day): folder / str(day) for day in (2, 1)},
    )
    tables = warehouse.feed(ORDERS)
    assert column(tables.raw.read(), "o_orderkey") == [1, 2, 3]
    assert column(tables.core.read(), "o_orderkey") == [1, 2]
    assert column(tables.loads.read(), "status") == ["loaded", "loaded"]
