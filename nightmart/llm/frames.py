"""Spark DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from nightmart.llm.arrays import bounded_slices

_BLOCK_BYTES = 8 * 2**20


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, avoiding name collisions with an operator's columns."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to size-bounded blocks of whole texts, returning one value per text.

    Nulls are passed as empty strings.
    """

    @arrow_udf(result_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in _iter_block_slices(texts)]
        )

    return process_blocks(text_or_empty(text))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to row blocks bounded by the byte size of ``size_col``. It may return any number of rows."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[rows])
            for batch in batches
            for rows in _iter_block_slices(batch[size_col])
        )

    return df.mapInArrow(process_blocks, schema)


def _iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Yield size-bounded row slices without splitting any value.

    Unused Arrow memory is released after each block, since an idle worker would otherwise retain it.
    """
    for rows in bounded_slices(
        pc.binary_length(values).fill_null(0).to_numpy(), _BLOCK_BYTES
    ):
        yield rows
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
