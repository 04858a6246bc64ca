import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from nightmart.llm import hamming, simhash
from nightmart.llm.hamming import (
    choose_segments,
    split_into_segments,
    find_hamming_edges,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(codes, max_bits=4):
    edges = (
        (a, b)
        for a, b in combinations(codes, 2)
        if (codes[a] ^ codes[b]).bit_count() <= max_bits
    )
    return reference_components(codes, edges)


def collect_links(spark, codes, max_bits, **options):
    node_by_code = {code - (code >> 63 << 64): node for node, code in codes.items()}
    edges_df = find_hamming_edges(
        spark.createDataFrame(pa.table({"code": list(node_by_code)})),
        max_bits,
        **options,
    )
    return [(node_by_code[a], node_by_code[b]) for a, b in edges_df.collect()]


def flip_random_bits(rng, code, num_bits, positions=range(64)):
    return code ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


@pytest.mark.parametrize(
    ("segments", "max_bits"), [(2, 4), (3, 4), (5, 4), (2, 0), (4, 7)]
)
def test_components_match_brute_force_for_each_segmentation(spark, segments, max_bits):
    rng = random.Random(segments)
    centres = [rng.getrandbits(64) for _ in range(300)]
    codes = dict(
        enumerate(
            {
                *centres,
                *(
                    flip_random_bits(rng, code, max_bits + n % 2)
                    for n, code in enumerate(centres)
                ),
            }
        )
    )
    edges = collect_links(
        spark, codes, max_bits, segments=split_into_segments(segments, max_bits)
    )
    assert reference_components(codes, edges) == brute_force_components(codes, max_bits)


def test_bucket_split_across_cells_and_batches_preserves_connectivity(
    spark_in_small_batches,
):
    rng = random.Random(1)
    codes = dict(
        enumerate({flip_random_bits(rng, 2**63, 5, range(22, 64)) for _ in range(250)})
    )
    expected = brute_force_components(codes)
    assert 20 < len(set(expected.values())) < 200
    assert (
        reference_components(
            codes, collect_links(spark_in_small_batches, codes, 4, cell_codes=40)
        )
        == expected
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    codes = dict(enumerate(1 << a | 1 << b for a, b in combinations(range(64), 2)))
    edges = collect_links(spark, codes, 4)
    assert set(reference_components(codes, edges).values()) == {0} and len(
        edges
    ) < 10 * len(codes)


def test_preserves_connectivity_across_adjacent_skewed_buckets_and_outliers(spark):
    rng = random.Random(2)
    centres = [
        flip_random_bits(rng, 0, rng.randint(0, 1), range(3)) for _ in range(900)
    ]
    codes = dict(
        enumerate(
            {
                flip_random_bits(rng, centre, rng.randint(2, 8), range(22, 64))
                for centre in centres
            }
        )
    )
    expected = brute_force_components(codes)
    assert 100 < len(set(expected.values())) < 500
    assert (
        reference_components(codes, collect_links(spark, codes, 4, cell_codes=25))
        == expected
    )


def test_codes_in_dense_cluster_do_not_probe_every_cell(spark, monkeypatch):
    row_counts = []
    original_verified = hamming._verified

    def verified_spy(df, max_bits):
        row_counts.append(df.count())
        return original_verified(df, max_bits)

    monkeypatch.setattr(hamming, "_verified", verified_spy)
    codes = {node: node << 50 for node in range(2**13)}
    edges = collect_links(
        spark, codes, 4, segments=split_into_segments(5, 4), cell_codes=64
    )
    assert set(reference_components(codes, edges).values()) == {0}
    # Three of the five tables hold all codes in one bucket of 128 cells.
    assert sum(row_counts) < 20 * len(codes)


def test_segment_width_grows_with_code_count():
    assert [
        (segment.width, segment.radius) for segment in choose_segments(10**6, 4)
    ] == [(22, 1), (21, 1), (21, 0)]
    assert [
        (segment.width, segment.radius) for segment in choose_segments(10**10, 4)
    ] == [(32, 2), (32, 1)]


def test_grouping_handles_edge_case_texts_and_duplicate_rows(either_spark):
    codes = dict(enumerate(map(plain_fingerprint, EDGE_CASE_TEXTS)))
    components = brute_force_components(codes)
    extra_docs = [
        (4, "x", 4),
        (None, "X", 4),
        (None, "no id", None),
        (99, "x", 4),
        (99, "the same id", 99),
    ]
    ids, texts, _ = zip(*extra_docs)
    rows = simhash.find_near_duplicate_groups(
        make_documents_df(either_spark, [*EDGE_CASE_TEXTS, *texts], [*codes, *ids])
    ).collect()
    expected = [(doc_id, code, components[doc_id]) for doc_id, code in codes.items()]
    expected += [
        (doc_id, plain_fingerprint(text), component_id)
        for doc_id, text, component_id in extra_docs
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(expected)


def test_deduplication_keeps_distinct_texts_with_null_or_duplicate_ids(spark):
    docs_df = make_documents_df(
        spark,
        ["one", "ONE", "two", "two", "three", "four", "five"],
        [None, 8, None, None, None, 5, 5],
    )
    deduplicated_rows = (
        simhash.drop_near_duplicates(docs_df).select("text", "doc_id").collect()
    )
    assert sorted(deduplicated_rows) == [
        ("ONE", 8),
        ("five", 5),
        ("four", 5),
        ("three", None),
        ("two", None),
    ]


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    text_a, text_b = (
        generate_text(random.Random(seed), "ka lo mi nu pe ra si to", 3000)
        for seed in (1, 2)
    )
    docs_df = make_documents_df(
        spark,
        [text_a + " and more", text_a.upper(), text_a, text_b, text_b],
        [7, 3, 9, 5, 5],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert sorted(deduplicated_df.collect()) == sorted(
        docs_df.filter("doc_id IN (3, 5)").distinct().collect()
    )
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("crowded_id", [7, None])
def test_deduplicates_identical_rows_with_skewed_id(either_spark, crowded_id):
    other_texts = [f"text number {n} of several" for n in range(20)]
    docs_df = make_documents_df(
        either_spark,
        ["one row many times"] * 30 + other_texts * 2,
        [crowded_id] * 30 + [*range(100, 140)],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        *range(100, 120),
        crowded_id,
    ]
