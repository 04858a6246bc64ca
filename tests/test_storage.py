"""Tests for tables, journals and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import LongType, StructType

from nightmart import Warehouse
from nightmart.session import run_concurrently
from nightmart.sources.journal import Journal
from nightmart.sources.scratch import materialize, scratch_folder
from nightmart.sources.tables import Table
from tests.building import column

SCHEMA = StructType().add("id", LongType())


@pytest.fixture
def table(folder):
    return Table(folder / "table", SCHEMA)


def test_table_is_empty_before_first_write(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().count() == 0
    assert table.row_counts() == {}


def test_append_is_idempotent_only_for_named_batches(spark, table):
    for _ in range(2):
        table.append(spark.range(2), "007")
        table.append(spark.range(5, 6))
    assert column(table.read(), "id") == [0, 1, 5, 5]
    assert column(table.read(["007"]), "id") == [0, 1]
    assert table.row_counts()["007"] == 2


def test_batches_are_listed_in_write_order(spark, table):
    for row_count, batch_name in enumerate(["b", "a.rows=9", "10"]):
        table.append(spark.range(row_count), batch_name)
    assert table.batches() == ["b", "a.rows=9", "10"]
    assert (table.row_count(), table.row_count(["b", "10"])) == (3, 2)


def test_concurrent_appends_are_all_committed(spark, table):
    run_concurrently(
        spark, lambda row_count: table.append(spark.range(row_count)), range(8)
    )
    assert [batch.number for batch in table.stored_batches()] == list(
        range(1, 9)
    ) and table.row_count() == 28


def test_read_rejects_externally_written_files(spark, table):
    spark.range(1).write.parquet(table.versions.current().uri)
    with pytest.raises(ValueError, match="not written through"):
        table.read()


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert column(table.read(), "id") == [10, 11, 12]
    assert column(snapshot_df, "id") == [0, 1, 2]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") == 99, raise_error("boom")).otherwise(col("id"))
    )
    with pytest.raises(Exception, match="boom"):
        write(table, failing_df.toDF("id"))
    assert column(table.read(), "id") == [0, 1]


def test_uncommitted_rows_are_invisible_and_discarded(spark, table):
    with table.trial_append(spark.range(3)):
        assert table.read().count() == 0
    assert list(Path(table.folder.uri).iterdir()) == []


def test_only_one_concurrent_run_commits_same_batch(spark, table):
    with table.trial_append(spark.range(3)) as staged_batch:
        table.append(spark.range(2), "tonight")
        with pytest.raises(FileExistsError, match="another run"):
            staged_batch.commit("tonight")
    assert column(table.read(), "id") == [0, 1]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(TypeError, match="id:string"):
        table.append(spark.range(1).select(col("id").cast("string")))


def test_preview_is_limited_to_100_rows(spark, table):
    table.append(spark.range(250))
    assert table.preview().count() == 100


def test_catalog_reflects_every_write_and_superseded_versions_are_retained(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "bob's data 100%", catalog="follows")
    table = warehouse.mart_table("numbers", SCHEMA)
    for write, expected in [
        (table.append, [0, 1]),
        (table.append, [0, 0, 1, 1]),
        (table.replace, [0, 1]),
    ]:
        write(spark.range(2))
        assert column(spark.table("follows_mart.numbers"), "id") == expected
    assert warehouse.superseded() == [(table.folder / "v1").uri]


def test_catalog_name_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="catalog name"):
        Warehouse(spark, tmp_path, catalog="a; b")


def test_journal_deduplicates_only_consecutive_entries(folder):
    journal = Journal(folder / "journal", "note string")
    assert journal.latest() is None
    for note in ["é", "é", "b", "é"]:
        journal.record({"note": note})
    assert column(journal.read(), "note") == ["b", "é", "é"]
    assert journal.latest() == {"note": "é"}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "test")
