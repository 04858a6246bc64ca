import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from nightmart.llm import packing
from nightmart.llm.packing_plan import plan_sequences, solve_configurations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


def expected_pieces(tokenizer_file, doc_ids, texts, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    for doc_id, text in zip(doc_ids, texts):
        tokens = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        ends = range(len(tokens), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, tokens[start:end].tobytes()


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert (
            offsets == [piece.offset for piece in pieces] and total_length <= capacity
        )
    return sequences


def histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_sequences(histogram(counts, 40))
    assigned_counts = Counter()
    for lengths, num_sequences in plan.items():
        assert sum(lengths) <= 40 and num_sequences > 0
        assigned_counts.update(
            {length: num_sequences * lengths.count(length) for length in lengths}
        )
    assert assigned_counts == counts


@pytest.mark.parametrize(
    ("counts", "optimum"),
    [
        (
            {51: 6000, 27: 6000, 26: 6000, 23: 12000},
            9000,
        ),  # Best-fit decreasing needs 11,000 sequences.
        (
            {60: 3000, 33: 3000},
            3000,
        ),  # Greedily choosing the fullest configuration needs 4,000 sequences.
        ({51: 1000, 34: 1000, 15: 1000}, 1000),
        ({1: 10**9}, 10**7),
    ],
)
def test_linear_program_reaches_optimum_where_greedy_packing_does_not(counts, optimum):
    demand = histogram(counts, 100)
    assert sum(solve_configurations(demand).values()) == pytest.approx(
        optimum, rel=0.002
    )
    assert plan_sequences(demand).total() == pytest.approx(optimum, rel=0.002)


def test_edge_case_texts_are_chunked_packed_and_assembled(spark, tokenizer_file):
    texts = [*EDGE_CASE_TEXTS, "x", "no id", " x" * 63, " x" * 64]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 4, None, 50, 51]
    packed_df = packing.pack(
        packing.tokenize_and_chunk(
            make_documents_df(spark, texts, doc_ids), tokenizer_file, 64, 0
        ),
        64,
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(tokenizer_file, doc_ids, texts, 64)
    )
    expected = {
        seq_id: b"".join(row.ids for row in pieces)
        for seq_id, pieces in validate_sequences(rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == expected


def test_pack_indexes_frequent_lengths_across_multiple_groups(spark):
    length_col = when(col("id") % 3 == 0, 2).otherwise(4).alias("length")
    pieces_df = spark.range(3000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length_col
    )
    pieces_df = pieces_df.withColumns({"group": lit("kept"), "offset": lit("replaced")})
    rows = packing.pack(pieces_df, 10).collect()
    assert len(validate_sequences(rows, 10)) == 1000
    assert {row.group for row in rows} == {"kept"} and len(rows) == 3000


def test_rejects_oversized_pieces_and_non_byte_level_tokenizers(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack(
            with_conflicting_columns(make_documents_df(spark, ["x"])).withColumn(
                "length", lit(11)
            ),
            10,
        )
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_chunk(
            make_documents_df(spark, ["x"]), tokenizer_dir / "word_bpe_49k.json", 10, 0
        )
