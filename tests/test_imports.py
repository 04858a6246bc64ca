"""Tests for importing typed extracts from an external system. The invalid rows are synthetic."""

import pytest

from nightmart.feeds import PARTSUPP
from nightmart.plans.imports import ImportResult, import_extract
from nightmart.plans.ingestion import promote_pending
from tests.building import column, crash_at_commit, make_df, nth_load_date, make_raw_row

OFFERS = [
    {"ps_partkey": 1},
    {"ps_partkey": 1},
    {"ps_partkey": 2, "ps_supplycost": "dear"},
    {"ps_partkey": 3, "ps_supplycost": "1" * 11},
    {"ps_partkey": 4, "ps_supplycost": None, "ps_comment": "x" * 202},
    {"ps_partkey": None},
]


def make_offers_df(spark, day, rows):
    return make_df(
        spark,
        PARTSUPP.raw_schema,
        [make_raw_row(PARTSUPP, nth_load_date(day), **row) for row in rows],
    )


def test_import_validates_each_row_and_skips_duplicate_extracts(spark, warehouse):
    tables = warehouse.feed(PARTSUPP)
    assert import_extract(tables, make_offers_df(spark, 1, OFFERS)) == ImportResult(
        "imported", 6, 2, 1, 1, 2
    )
    assert import_extract(
        tables, make_offers_df(spark, 2, OFFERS[::-1])
    ) == ImportResult("skipped", 6)
    assert import_extract(tables, make_offers_df(spark, 3, OFFERS[:1])) == ImportResult(
        "imported", 1, core_rows=1
    )

    assert column(tables.raw.read(), "ps_partkey") == [1, 1, 1, 2]
    assert column(tables.core.read(), "ps_partkey") == [1, 1, 1]
    reasons = dict(
        tables.refused_rows.read().select("ps_partkey", "faults.reason").collect()
    )
    assert reasons == {3: ["too_long"], 4: ["missing", "too_long"], None: ["missing"]}


@pytest.mark.parametrize("table", ["/refused_rows/", "/raw/"])
def test_retry_completes_import_after_crash(spark, warehouse, table):
    tables = warehouse.feed(PARTSUPP)
    with crash_at_commit(table, after=True):
        import_extract(tables, make_offers_df(spark, 1, OFFERS))
    import_extract(tables, make_offers_df(spark, 1, OFFERS))
    assert [
        target.row_count()
        for target in (tables.refused_rows, tables.unfit_rows, tables.core)
    ] == [3, 1, 2]


def test_promotion_rejects_null_key_written_directly_to_raw(spark, warehouse):
    tables = warehouse.feed(PARTSUPP)
    tables.raw.append(make_offers_df(spark, 1, [{"ps_suppkey": None}]))
    violation = promote_pending(tables).fault
    assert (violation.column_name, violation.reason, tables.core.row_count()) == (
        "ps_suppkey",
        "missing",
        0,
    )
