import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lpad,
    octet_length,
    xxhash64,
)

from nightmart.llm import sharding
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def reference_shard_sizes(rows, max_bytes, prefix=""):
    """Compute the expected size in bytes of each shard, keyed by hash prefix, from (hash bits, size) rows."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({bits for bits, _ in rows}) == 1:
        return {prefix: total_bytes} if rows else {}
    left, right = (
        [row for row in rows if row[0].startswith(prefix + bit)] for bit in "01"
    )
    return reference_shard_sizes(left, max_bytes, prefix + "0") | reference_shard_sizes(
        right, max_bytes, prefix + "1"
    )


def build_shard_directory(docs_df, max_bytes):
    return sharding.build_directory(
        docs_df, ["doc_id"], octet_length("text"), max_bytes
    )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "x" * int(rng.paretovariate(1) * 100) for _ in range(400)
    ]
    return make_documents_df(
        spark,
        [*texts, "x", "no id"],
        [*range(len(texts)), 4, None],
        shard=["old"] * (len(texts) + 2),
    )


def test_splits_only_oversized_buckets(uneven):
    hashed_df = uneven.select(
        lpad(F.bin(xxhash64("doc_id")), 64, "0"), coalesce(octet_length("text"), lit(0))
    )
    directory_df = build_shard_directory(uneven, 1000)
    shards = directory_df.collect()
    assert {shard.prefix: shard.bytes for shard in shards} == reference_shard_sizes(
        hashed_df.collect(), 1000
    )
    assert all(
        shard.oversized == (shard.bytes > 1000)
        and (shard.rows == 1 or not shard.oversized)
        for shard in shards
    )
    assert max(shard.depth for shard in shards) > 12

    for broadcast_threshold in (0, 10**6):
        sharded_df = sharding.assign_shards(
            uneven, ["doc_id"], directory_df, broadcast_threshold
        )
        assert Counter(row.shard for row in sharded_df.collect()) == {
            shard.shard: shard.rows for shard in shards
        }


@pytest.mark.parametrize("crowded", ["big", None])
def test_splits_only_skewed_key_across_shards(spark, tmp_path, crowded):
    sources = [crowded if n % 3 == 0 else f"small{n % 40}" for n in range(600)]
    docs_df = make_documents_df(spark, ["ten bytes."] * 600, source=sources).withColumn(
        "tags", create_map("text", "doc_id")
    )
    sharding.write_shards(docs_df, str(tmp_path), ["source"], octet_length("text"), 300)
    stored_df, directory_df = sharding.read_shards(spark, str(tmp_path))

    rows = stored_df.select("doc_id", "source", "shard").collect()
    assert sorted(row.doc_id for row in rows) == list(range(600))
    assert (
        max(Counter(row.shard for row in rows).values()) <= 30
        and directory_df.filter("oversized").isEmpty()
    )
    shards_per_source = Counter(
        source for source, _ in {(row.source, row.shard) for row in rows}
    )
    assert shards_per_source.pop(crowded) >= 7 and set(shards_per_source.values()) == {
        1
    }


def test_adding_rows_preserves_shards_within_size_limit(spark):
    directory_dfs = (
        build_shard_directory(make_documents_df(spark, ["x"] * count), 50)
        for count in (700, 800)
    )
    old_prefixes, new_prefixes = (
        {row.prefix for row in directory_df.collect()} for directory_df in directory_dfs
    )
    assert old_prefixes & new_prefixes and new_prefixes - old_prefixes
    assert all(prefix.startswith(tuple(old_prefixes)) for prefix in new_prefixes)


def test_rows_round_trip_with_one_file_per_shard(spark, uneven, tmp_path):
    sharding.write_shards(
        uneven, str(tmp_path), ["doc_id"], octet_length("text"), 50_000
    )
    stored_df, directory_df = sharding.read_shards(spark, str(tmp_path))
    assert Counter(stored_df.drop("shard").collect()) == Counter(
        uneven.drop("shard").collect()
    )
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard={row.shard}" for row in directory_df.collect()
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharding.write_shards(
        make_documents_df(spark, []),
        str(tmp_path),
        ["doc_id"],
        octet_length("text"),
        10,
    )
    assert all(df.isEmpty() for df in sharding.read_shards(spark, str(tmp_path)))
