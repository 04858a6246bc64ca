"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, udf
from pyspark.sql.types import StructType

from nightmart.feeds import CUSTOMER, LINEITEM, NATION, ORDERS, build_core_schema
from nightmart.operators.faults import build_quarantine_schema
from nightmart.plans.star import FACT
from nightmart.sources.extract import ORDER_CHANGES_SCHEMA, ExtractReader
from nightmart.sources.locations import Location
from nightmart.sources.scratch import materialize
from nightmart.sources.tables import Table, stream_parquet
from nightmart.streaming.batches import process_available_batches
from nightmart.streaming.changes import CdcTable
from nightmart.streaming.pairing import PAIRS_SCHEMA, join_lines_with_orders
from nightmart.streaming.resent import append_unseen_rows
from nightmart.streaming.sales import (
    BUYER_COUNTS_SCHEMA,
    update_buyer_counts,
    append_fact_rows,
)
from tests.building import crash_at_commit, get_final_plan, make_df
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def extract(spark_at_scale, odd_extract):
    return ExtractReader(spark_at_scale, odd_extract)


@pytest.fixture
def folder(spark_at_scale, tmp_path):
    return Location(spark_at_scale, str(tmp_path))


def run_with_injected_failures(folder, source_dfs, run_query, commits_to="/result/v"):
    """Stream ``source_dfs`` in three arbitrary batches, injecting a crash before one commit and after another."""
    input_tables = [
        Table(folder / f"inbox{index}", df.schema).create()
        for index, df in enumerate(source_dfs)
    ]
    streams = [input_table.stream() for input_table in input_tables]
    for batch_index in range(3):
        for input_table, df in zip(input_tables, source_dfs):
            input_table.append(
                df.filter(pmod(F.hash(*df.columns), lit(3)) == batch_index)
            )
        if batch_index > 0:
            with crash_at_commit(commits_to, after=batch_index == 2):
                run_query(*streams)
        run_query(*streams)


def test_line_items_are_appended_to_fact_table_exactly_once(extract, folder):
    fact_table = Table(folder / "result", FACT.schema)
    parent_dfs = extract.cores(ORDERS, CUSTOMER, NATION)
    run_with_injected_failures(
        folder,
        [extract.core(LINEITEM)],
        lambda lines_df: append_fact_rows(lines_df, parent_dfs, fact_table),
    )
    assert_matches_sql(fact_table.read(), "build_fact", extract.folder.uri)


def test_buyer_is_counted_once_across_batches(extract, folder):
    counts_table = Table(folder / "result", BUYER_COUNTS_SCHEMA)
    parent_dfs = extract.cores(ORDERS, CUSTOMER, NATION)
    run_with_injected_failures(
        folder,
        [extract.core(LINEITEM)],
        lambda lines_df: update_buyer_counts(lines_df, parent_dfs, counts_table),
    )
    assert_matches_sql(
        counts_table.read(), "stream_customers_per_nation", extract.folder.uri
    )


def test_line_items_are_deduplicated_across_batches(extract, folder):
    deduped_table = Table(folder / "result", build_core_schema(LINEITEM.columns))
    run_with_injected_failures(
        folder,
        [extract.core(LINEITEM)],
        lambda lines_df: append_unseen_rows(lines_df, deduped_table),
    )
    assert_matches_sql(
        deduped_table.read(), "stream_drop_resent_lines", extract.folder.uri
    )


def test_deduplication_drops_only_rows_equal_to_stored_rows(spark_at_scale, folder):
    first_batch = [("a", None, 0.0), (None, "a", 0.0)]
    second_batch = [
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("a", None, None),
    ]
    schema = StructType.fromDDL("x string, y string, z double")
    input_table = Table(folder / "inbox", schema)
    deduped_table = Table(folder / "result", schema)
    for rows in (first_batch, second_batch):
        input_table.append(make_df(spark_at_scale, schema, rows))
        append_unseen_rows(input_table.stream(), deduped_table)
    assert_same_rows(deduped_table.read(), first_batch + second_batch[2:])


def test_deduplication_reads_stored_rows_only_on_hash_match(
    spark_at_scale, folder, tmp_path
):
    schema = StructType.fromDDL("key long, text string")
    input_table = Table(folder / "inbox", schema)
    deduped_table = Table(folder / "result", schema)

    def ingest_batch(*rows):
        input_table.append(make_df(spark_at_scale, schema, list(rows)))
        append_unseen_rows(input_table.stream(), deduped_table)

    ingest_batch((1, "a"), (2, "b"))
    ingest_batch((1, "a"))
    # Deliberately corrupt the stored files so that any attempt to read them fails.
    for path in tmp_path.glob("result/v1/*/*.parquet"):
        path.write_bytes(b"not parquet")
    ingest_batch((1, "other"), (3, "c"))
    assert list(deduped_table.row_counts().values()) == [2, 2]


def test_parent_tables_are_computed_once_across_batches(extract, folder):
    evaluation_count = extract.spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_evaluation():
        evaluation_count.add(1)
        return True

    parent_dfs = extract.cores(ORDERS, CUSTOMER, NATION)
    orders_df = materialize(parent_dfs[ORDERS], "orders")
    extract.core(LINEITEM).repartition(3).write.parquet((folder / "inbox").uri)
    lines_df = stream_parquet(
        folder / "inbox", LINEITEM.core_schema, maxFilesPerTrigger=1
    )
    fact_table = Table(folder / "result", FACT.schema)
    append_fact_rows(
        lines_df,
        parent_dfs | {ORDERS: orders_df.filter(count_evaluation())},
        fact_table,
    )
    assert (
        len(fact_table.batches()) == 3 and evaluation_count.value == orders_df.count()
    )


def test_micro_batches_use_adaptive_execution_for_skew_handling(spark_at_scale, folder):
    input_table = Table(folder / "inbox", StructType.fromDDL("id long"))
    plans = []
    input_table.append(spark_at_scale.range(3))
    process_available_batches(
        input_table.stream(),
        folder / "checkpoint",
        lambda batch_df, _: plans.append(get_final_plan(batch_df.distinct())),
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_line_items_join_orders_regardless_of_arrival_order(extract, folder):
    joined_table = Table(folder / "result", PAIRS_SCHEMA)
    source_dfs = [extract.core(LINEITEM), extract.core(ORDERS)]
    run_with_injected_failures(
        folder,
        source_dfs,
        lambda lines_df, orders_df: join_lines_with_orders(
            lines_df, orders_df, joined_table
        ),
    )
    assert_matches_sql(
        joined_table.read(), "stream_lines_meet_orders", extract.folder.uri
    )


@pytest.mark.parametrize(
    ("fold_share", "commits_to"), [(0, "/result/v"), (100, "/result/_changes/v")]
)
def test_late_cdc_event_does_not_overwrite_newer_change(
    extract, folder, fold_share, commits_to
):
    orders_table = CdcTable(
        Table(folder / "result", build_core_schema(ORDERS.columns)), ORDERS, fold_share
    )
    orders_table.settled.replace(extract.core(ORDERS), "initial")
    quarantine_table = Table(
        folder / "unfit", build_quarantine_schema(ORDER_CHANGES_SCHEMA)
    )
    run_with_injected_failures(
        folder,
        [extract.order_changes()],
        lambda changes_df: orders_table.follow(changes_df, quarantine_table),
        commits_to,
    )
    assert_matches_sql(orders_table.read(), "apply_order_changes", extract.folder.uri)

    assert (orders_table.settled.batches() == ["initial"]) == (fold_share > 0)
    orders_table.fold()
    assert_matches_sql(
        orders_table.settled.read(), "apply_order_changes", extract.folder.uri
    )

    quarantined_df = quarantine_table.read().drop("faults")
    assert quarantined_df.count() > 0
    assert quarantined_df.exceptAll(
        extract.order_changes().filter("change_action = 'INSERT'")
    ).isEmpty()
