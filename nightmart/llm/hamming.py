"""Link 64-bit codes by Hamming distance using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into segments, each used as the key of a hash table. If two codes are close in Hamming distance,
at least one of their segments is within a proportionally smaller radius. Each code therefore probes the small
Hamming ball around each of its segments, and the resulting candidates are verified using the full distance.

Near-duplicates skew a few buckets, which are salted into cells. The first pass probes at most two cells per
lookup, which already connects most of a near-duplicate cluster. The second pass runs the remaining comparisons,
skipping those within a bucket's largest connected component, since those codes are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from nightmart.llm.arrays import bounded_slices, concat_ranges
from nightmart.operators.components import connected_components
from nightmart.operators.joins import skew_aware_join, semi_join
from nightmart.sources.scratch import materialize

_PAIRS_PER_BATCH = 2**20
# Shuffling one lookup costs about as much as verifying this many distances.
_LOOKUP_COST = 50


@dataclass(frozen=True)
class Segment:
    """A ``width``-bit slice of a code starting at bit ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int

    def bucket(self) -> Column:
        """Return a code's bucket key for this segment. The hash tables of all segments share one key space."""
        return shiftrightunsigned("code", self.shift).bitwiseAND(
            2**self.width - 1
        ) + (self.shift << 32)

    def ball(self) -> np.ndarray:
        """Return every bitmask with at most ``radius`` bits set."""
        flipped = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return np.array([sum(1 << bit for bit in bits) for bits in flipped], np.int64)

    def cost(self, num_codes: int) -> float:
        num_lookups = sum(
            math.comb(self.width, count) for count in range(self.radius + 1)
        )
        return num_lookups * (_LOOKUP_COST + num_codes / 2**self.width)


def split_into_segments(count: int, max_bits: int) -> list[Segment]:
    """Split a code ``count`` ways (at least two) so codes within ``max_bits`` are within some segment's radius."""
    shifts = [math.ceil(64 * i / count) for i in range(count + 1)]
    radii = [(max_bits - i) // count for i in range(count)]
    return [
        Segment(low, high - low, radius)
        for low, high, radius in zip(shifts, shifts[1:], radii)
        if radius >= 0
    ]


def choose_segments(num_codes: int, max_bits: int) -> list[Segment]:
    """Return the segmentation with the lowest estimated cost.

    Larger inputs favour fewer, wider segments: larger Hamming balls, but fewer false positives per bucket.
    """
    candidates = (
        split_into_segments(count, max_bits)
        for count in range(2, max(2, max_bits // 2 + 1) + 1)
    )
    return min(
        candidates,
        key=lambda segments: sum(segment.cost(num_codes) for segment in segments),
    )


def find_hamming_edges(
    codes: DataFrame,
    max_bits: int,
    segments: list[Segment] | None = None,
    cell_codes: int = 2048,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting exactly the codes transitively linked by distances up to ``max_bits``.

    ``codes`` must have a unique long ``code`` column and is scanned several times. Buckets with more than
    ``cell_codes`` codes are salted into cells of about that size. Each task returns a spanning forest of the
    matching pairs it finds, rather than the pairs themselves.
    """
    codes = codes.select("code")
    segments = segments or choose_segments(codes.count(), max_bits)
    sizes = (
        _build_index_entries(codes, segments)
        .groupBy("bucket")
        .agg(ceil(F.count("*") / cell_codes).alias("cells"))
    )
    hot_buckets = materialize(sizes.filter("cells > 1"), "buckets")
    edges = _verified(
        _initial_probes(_build_lookups(codes, segments, hot_buckets)), max_bits
    )
    if hot_buckets.isEmpty():
        return edges

    components = connected_components(edges).toDF("code", "group")
    grouped = codes.join(components, "code", "left").withColumn(
        "group", coalesce("group", "code")
    )
    grouped = materialize(grouped, "groups")
    largest = _largest_groups(
        semi_join(_build_index_entries(grouped, segments), hot_buckets, ["bucket"]),
        cell_codes,
    )
    lookups = skew_aware_join(
        _build_lookups(grouped, segments, hot_buckets),
        materialize(largest, "crowds"),
        ["bucket"],
    )
    return _verified(_remaining_probes(lookups), max_bits).union(components)


def _build_index_entries(codes: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return one row per code and ``segment``, with the code's ``bucket`` key for that segment."""
    return codes.select(
        "*",
        posexplode(array(*(seg.bucket() for seg in segments))).alias(
            "segment", "bucket"
        ),
    )


def _build_lookups(
    codes: DataFrame, segments: list[Segment], crowded: DataFrame
) -> DataFrame:
    """Return one row per code and probed ``bucket``.

    ``cells`` is the bucket's cell count, and ``at_home`` is true for the code's own bucket.
    """

    def add_cell_counts(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, crowded, ["bucket"], "left").withColumn(
            "cells", coalesce("cells", lit(1))
        )

    entries = add_cell_counts(_build_index_entries(codes, segments)).withColumnsRenamed(
        {"bucket": "home", "cells": "home_cells"}
    )
    masks = explode(
        get(array(*(lit(segment.ball()) for segment in segments)), "segment")
    )
    lookups = add_cell_counts(
        entries.withColumn("mask", masks).withColumn(
            "bucket", col("home").bitwiseXOR(col("mask"))
        )
    )
    # For each pair of neighbouring buckets, only the smaller probes the larger, so a hot bucket can't overload a cell.
    lookups = lookups.filter(
        "cells > home_cells OR cells = home_cells AND bucket >= home"
    )
    return lookups.select(
        *codes.columns, "bucket", "cells", (col("mask") == 0).alias("at_home")
    )


def _initial_probes(lookups: DataFrame) -> DataFrame:
    """Probe each lookup's assigned cell and its parent in a binary tree, so a component can span all cells."""
    own_cell = _assign_cell(col("cells"))
    return _explode_probes(
        lookups, own_cell, array_distinct(array(own_cell, shiftright(own_cell, 1)))
    )


def _largest_groups(entries: DataFrame, cell_codes: int) -> DataFrame:
    """Return each bucket's largest component (``crowd``) and the cell count for its other codes (``stray_cells``)."""
    group_sizes = entries.groupBy("bucket", "group").count()
    return group_sizes.groupBy("bucket").agg(
        max_by("group", struct("count", "group")).alias("crowd"),
        ceil((F.sum("count") - F.max("count")) / cell_codes).alias("stray_cells"),
    )


def _remaining_probes(lookups: DataFrame) -> DataFrame:
    """Build the second-pass probes.

    Outliers are codes outside a bucket's largest component. Their cells are numbered before that component's
    cells, which only outliers need to probe. In its own bucket a code skips the earlier cells, since the codes
    in those cells already probe its cell.
    """
    is_outlier = col("group") != col("crowd")
    is_own_bucket = col("at_home")
    outlier_cells = col("stray_cells")
    main_cells = col("cells")
    own_cell = when(is_outlier, _assign_cell(outlier_cells)).otherwise(
        outlier_cells + _assign_cell(main_cells)
    )
    first = when(is_own_bucket, own_cell).otherwise(0)
    last = (
        when(is_outlier, outlier_cells + main_cells - 1)
        .when(is_own_bucket, own_cell)
        .otherwise(outlier_cells - 1)
    )
    return _explode_probes(
        lookups, own_cell, when(first <= last, sequence(first, last))
    )


def _assign_cell(cells: Column) -> Column:
    return pmod(xxhash64("code", "bucket"), greatest(cells, lit(1)))


def _explode_probes(
    lookups: DataFrame, own_cell: Column, probed_cells: Column
) -> DataFrame:
    """Explode each lookup into one row per probed cell. A code is stored only in ``own_cell`` of its own bucket."""
    return lookups.withColumn("part", explode(probed_cells)).select(
        xxhash64("bucket", "part").alias("cell"),
        (col("at_home") & (col("part") == own_cell)).alias("is_stored"),
        "code",
    )


def _verified(visits: DataFrame, max_bits: int) -> DataFrame:
    # A total sort order keeps the output deterministic, so a retried task returns the same forest.
    partitioned = visits.repartition("cell").sortWithinPartitions(
        "cell", desc("is_stored"), "code"
    )
    return partitioned.mapInArrow(
        partial(_verify_candidates, max_bits=max_bits), "a long, b long"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the preceding stored codes in its cell.

    Only the last cell's stored codes are carried over to the next batch.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        cell = rows["cell"].to_numpy()
        code = rows["code"].to_numpy().view(np.uint64)
        nodes, row_to_node = np.unique(rows["code"].to_numpy(), return_inverse=True)
        stored_rows = np.flatnonzero(rows["is_stored"].to_numpy(zero_copy_only=False))
        new_rows = np.arange(len(rows) - len(batch), len(rows))
        starts = np.searchsorted(cell[stored_rows], cell[new_rows])
        counts = np.searchsorted(stored_rows, new_rows) - starts

        roots = np.arange(len(nodes))
        for chunk in bounded_slices(counts, _PAIRS_PER_BATCH):
            a = np.repeat(new_rows[chunk], counts[chunk])
            b = stored_rows[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count(code[a] ^ code[b]) <= max_bits
            roots = _union_sets(
                roots, row_to_node[a[is_match]], row_to_node[b[is_match]]
            )
        has_parent = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
        carryover = [rows.take(stored_rows[cell[stored_rows] == cell[-1]])]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on each ``a``, ``b`` pair and return every node's root, the smallest member of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
