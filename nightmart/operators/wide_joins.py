"""A left join for wide rows, which take three times their stored size in Spark's row-based shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from nightmart.operators.buckets import cogroup_by_bucket, find_run_starts
from nightmart.operators.salting import NO_KEYS, is_integer, key_hash, with_salt

_SALT = "join_salt"
_ROWS_PER_BATCH = 20_000


def wide_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    estimated_rows: int,
    skewed_keys: frozenset[int] = NO_KEYS,
) -> DataFrame:
    """Left equi-join on integer keys, shuffling both sides in a compressed columnar format.

    ``estimated_rows`` is the approximate row count of both sides, and ``skewed_keys`` are the skewed keys of
    ``left``. ``right`` must not be skewed. Spark cannot prune columns through this join, so it is best suited
    to results that are written with all their columns.
    """
    if not all(
        is_integer(left, left_key) and is_integer(right, right_key)
        for left_key, right_key in on.items()
    ):
        raise TypeError(f"a wide join needs integer keys, got {dict(on)}")
    schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in (*left.schema, *right.schema)
        ]
    )
    left_keys = list(on)
    right_keys = list(on.values())
    column_names = schema.names
    left = with_salt(left, _SALT, left_keys, spread=skewed_keys, repeated=NO_KEYS)
    right = with_salt(
        right.dropna(subset=right_keys),
        _SALT,
        right_keys,
        spread=NO_KEYS,
        repeated=skewed_keys,
    )

    def join_bucket(
        build: pa.Table, probe_blocks: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        build = build.sort_by(
            [(name, "ascending") for name in (*right_keys, _SALT)]
        ).combine_chunks()
        runs = _run_length_encode(_normalize_salted_keys(build, right_keys))
        build = build.drop_columns(_SALT)
        for block in probe_blocks:
            probe = block.drop_columns(_SALT).combine_chunks()
            for probe_idx, build_idx in _matches(
                _normalize_salted_keys(block, left_keys), runs
            ):
                yield from pa.table(
                    probe.take(probe_idx).columns + build.take(build_idx).columns,
                    column_names,
                ).to_batches()

    build_side = (right, [key_hash(right, right_keys), _SALT])
    probe_side = (left, [key_hash(left, left_keys), _SALT])
    return cogroup_by_bucket(
        build_side, probe_side, estimated_rows, join_bucket, schema
    )


def _normalize_salted_keys(table: pa.Table, key_columns: Sequence[str]) -> pa.Table:
    """Return the join key and salt columns with names and types that match on both sides."""
    return pa.table(
        {
            f"key_{i}": table[name].cast(pa.int64())
            for i, name in enumerate([*key_columns, _SALT])
        }
    )


def _run_length_encode(keys: pa.Table) -> pa.Table:
    """Collapse sorted ``keys`` to one row per key, with its start index (``first``) and run length (``copies``)."""
    starts = find_run_starts(*(values.to_numpy() for values in keys.columns))
    lengths = np.diff(starts, append=len(keys))
    return (
        keys.take(starts)
        .append_column("first", pa.array(starts))
        .append_column("copies", pa.array(lengths))
    )


def _matches(keys: pa.Table, runs: pa.Table) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield matching probe and build row indices, with a null build index for unmatched rows.

    Batch size is bounded regardless of join fan-out.
    """
    indexed = keys.append_column("child", pa.array(np.arange(len(keys))))
    joined = indexed.join(
        runs, keys.column_names, join_type="left outer", use_threads=False
    )
    probe_idx, starts, lengths = (
        joined[name].fill_null(0).to_numpy() for name in ("child", "first", "copies")
    )
    offsets = np.append(0, np.maximum(lengths, 1).cumsum())
    for batch_start in range(0, offsets[-1], _ROWS_PER_BATCH):
        output_idx = np.arange(
            batch_start, min(batch_start + _ROWS_PER_BATCH, offsets[-1])
        )
        row_idx = offsets.searchsorted(output_idx, "right") - 1
        yield probe_idx[row_idx], pa.array(
            starts[row_idx] + output_idx - offsets[row_idx], mask=lengths[row_idx] == 0
        )
