"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from nightmart.llm.frames import apply_in_blocks
from nightmart.llm.hamming import find_hamming_edges
from nightmart.operators.components import connected_components
from nightmart.operators.joins import JoinSkew, skew_aware_join
from nightmart.operators.salting import detect_skewed_keys
from nightmart.sources.scratch import materialize

SHINGLE_WORDS, MAX_BITS = 4, 4

_SEED = 42
_KEY_TYPE = "struct<lacks_id: boolean, doc_id: long, hash: long>"
_SHINGLES_PER_BATCH = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the minimum id in the connected component.

    Documents are linked when their fingerprints are within Hamming distance ``max_bits``. Returns one row per
    row of ``docs``, and none for an empty input. Null texts and texts without words have fingerprint zero and are
    linked as usual. Ids do not affect linking: sharing an id does not link different texts, and rows with a null
    id are linked too. A component with only null ids has a null ``component_id``.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    groups = materialize(_group_fingerprints(fingerprints, max_bits), "groups")
    components = skew_aware_join(
        groups.drop("key"), _min_key_per_group(groups), ["group"]
    )
    components = components.select("code", col("key.doc_id").alias("component_id"))
    labeled = skew_aware_join(
        fingerprints.select("key.doc_id", "code"), components, ["code"]
    )
    return labeled.select("doc_id", col("code").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the lowest id, with all its columns.

    Null ids sort last, and ties are broken by text hash. An empty input returns no rows.

    Texts are joined only to keys with rows to drop, so they are not shuffled if Spark can broadcast those keys.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    canonical = _min_key_per_group(_group_fingerprints(fingerprints, max_bits))
    key_counts = (
        fingerprints.groupBy("key")
        .count()
        .join(canonical, "key", "left")
        .withColumn("is_first", col("group").isNotNull())
    )
    duplicate_keys = materialize(
        key_counts.filter("count > 1 OR NOT is_first").select("key", "is_first"),
        "duplicates",
    )
    repeated_canonical = materialize(
        duplicate_keys.filter("is_first").select("key"), "repeats"
    )

    keyed = docs.select(_row_key(id_col, text_col), struct("*").alias("row"))
    skew = JoinSkew(detect_skewed_keys(fingerprints, ["key"]))
    unique_rows = skew_aware_join(
        keyed, duplicate_keys.select("key"), ["key"], "left_anti", crowds=skew
    )
    repeated_rows = skew_aware_join(
        keyed, repeated_canonical, ["key"], "left_semi", crowds=skew
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["key"])).select("row.*")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _simhash(text.as_py(), shingle_words)
                for text in texts.cast(pa.large_binary())
            ),
            pa.int64(),
        )

    return apply_in_blocks(simhash, "long", text)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint_col = fingerprint(text_col, shingle_words).alias("code")
    return materialize(
        docs.select(_row_key(id_col, text_col), fingerprint_col), "fingerprints"
    )


def _group_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return each distinct fingerprint (``code``) with its minimum row ``key`` and connected component (``group``)."""
    unique_fingerprints = materialize(
        fingerprints.groupBy("code").agg(F.min("key").alias("key")), "codes"
    )
    components = connected_components(
        find_hamming_edges(unique_fingerprints, max_bits)
    ).toDF("code", "group")
    return unique_fingerprints.join(components, "code", "left").withColumn(
        "group", coalesce("group", "code")
    )


def _min_key_per_group(groups: DataFrame) -> DataFrame:
    return groups.groupBy("group").agg(F.min("key").alias("key"))


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id, nulls last, and uses the text hash to distinguish null or duplicate ids."""
    doc_id = col(id_col).cast("long")
    text_hash = xxhash64(text_col)
    return struct(doc_id.isNull(), doc_id, text_hash).cast(_KEY_TYPE).alias("key")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
