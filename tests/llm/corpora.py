"""Builders for small test DataFrames. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! ???",
    "It's  two  spaces,\n\n and a no-break  space 　 \x85 \x1c too  ",
    "ÄÖÜ İstanbul ǅ straße 中文没有空格 😀👍🏽 é",
    "nul\x00byte <|endoftext|> ﻿",
    "a" * 20_001,
    "ab" * 3_000 + " " * 3_000 + "z",
    " ".join(f"word{n % 977}" for n in range(80_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address bytes code component_id draw held_out ids label length node number piece predicted row score "
    "spans text_hash vector words"
).split()


def make_documents_df(spark, texts, ids=None, **columns):
    """Build a multi-partition DataFrame with one row per text and extra columns to test name collisions."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(arrays)).coalesce(3))


def make_embeddings_df(spark, vectors, ids=None, component=pa.float64()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(component))}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(rng: random.Random, syllables: str, num_words: int) -> str:
    """Generate text in a synthetic language from the given syllables."""
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_parquet_rows(folder, table_name):
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()
