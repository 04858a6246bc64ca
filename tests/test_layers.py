"""A warehouse imported from an extract returns the same results as the extract itself."""

from collections import Counter

import pytest

from nightmart import Warehouse
from nightmart.cli import main
from nightmart.feeds import FEEDS
from nightmart.jobs.index import all_jobs
from tests.building import column
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def root(spark, odd_extract, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("imported"))
    for _ in range(2):
        assert main(["import-raw", str(odd_extract), "--warehouse", root]) == 0
    assert main(["build-mart", "--warehouse", root]) == 0
    return root


@pytest.mark.parametrize(
    "name",
    [
        "buyers_by_region",
        "monthly_buyers",
        "top_brands",
        "revenue_per_nation",
        "monthly_shipping_report",
        "missed_order_lines",
    ],
)
def test_reports_and_audits_read_stored_tables(spark, odd_extract, root, name):
    result = all_jobs()[name](spark, root)
    assert all(root in file for file in result.inputFiles())
    assert_matches_sql(result, name, odd_extract)


def test_layer_reconciliation_matches_extract_minus_rejected_rows(
    spark, odd_extract, root
):
    rejected = Counter(
        (feed.raw_name, load_date)
        for feed in FEEDS
        for load_date in column(
            Warehouse(spark, root).feed(feed).refused_rows.read(), "load_date"
        )
    )
    expected = [
        (
            table,
            load_date,
            raw - rejected[table, load_date],
            core,
            invalid - rejected[table, load_date],
            keys,
        )
        for table, load_date, raw, core, invalid, keys in run_sql(
            "reconcile_layers", odd_extract
        )[1]
    ]
    result = all_jobs()["reconcile_layers"](spark, root)
    assert rejected and all(root in file for file in result.inputFiles())
    assert_same_rows(result, expected)


def test_status_accounts_for_every_row(odd_extract, root, capsys):
    row_counts = {
        (layer, table): count
        for layer, table, _, count in run_sql("imported_tables", odd_extract)[1]
    }
    raw = row_counts["raw", "orders"]
    core = row_counts["core", "orders"]
    assert main(["status", "--warehouse", root]) == 0
    report = capsys.readouterr().out
    assert (
        f"orders: {raw} in RAW, {core} in CORE, {raw - core} set aside, 0 pending"
        in report
    )
    assert f"dim_orders: {core} in the mart" in report


def test_status_raises_for_missing_warehouse_without_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["status", "--warehouse", str(tmp_path / "nowhere")])
    assert list(tmp_path.iterdir()) == []
