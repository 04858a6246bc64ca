"""Pack tokenized documents into as few training sequences as possible, chunking only those that are too long.

Only the histogram of chunk lengths is collected to the driver. The packing plan built from it assigns a
slot to the n-th chunk of each length. Spark then numbers the chunks and joins them to their slots.
"""

from __future__ import annotations

import json
from collections import Counter
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from nightmart.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    to_string_array,
)
from nightmart.llm.frames import select_id_and_text, map_blocks
from nightmart.llm.packing_plan import Configuration, plan_sequences
from nightmart.llm.token_ids import (
    concat_word_ids,
    pack_ids,
    pretokenize,
    mark_word_starts,
)
from nightmart.sources.scratch import materialize

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 256
_GROUPS_PER_TASK = 4


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int,
    eos_token_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only a document's first chunk can be short. A null or empty text yields one chunk containing ``eos_token_id``.
    Every row is processed, including duplicates and null ids. Special tokens in a text are encoded as plain text.
    ``tokenizer_file`` must define a byte-level BPE tokenizer for the ``tokenizers`` library.
    """
    encode_words = _WordEncoder(_load_byte_level_tokenizer_json(tokenizer_file))

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pretokenize(batch["text"])
        tokenized = concat_word_ids(words, encode_words(words.values.dictionary))
        offsets = tokenized.offsets.to_numpy()
        ids = np.insert(tokenized.values.to_numpy(), offsets[1:], eos_token_id)

        num_full_chunks = np.diff(offsets) // capacity
        first_length = np.diff(offsets) % capacity + 1
        row_idx = np.repeat(np.arange(len(batch)), num_full_chunks + 1)
        chunk_idx = concat_ranges(np.zeros(len(batch), int), num_full_chunks + 1)
        length = np.where(chunk_idx == 0, first_length[row_idx], capacity)
        start = first_length[row_idx] + chunk_idx * capacity - length
        metadata_cols = [
            batch["doc_id"].take(row_idx),
            chunk_idx.astype(np.int32),
            start,
            length,
        ]
        names = ["doc_id", "piece", "start", "length", "ids"]
        return pa.record_batch(
            [*metadata_cols, pack_ids(ids, sizes_to_offsets(length))], names
        )

    return map_blocks(
        select_id_and_text(docs, id_col, text_col), chunk_batch, _CHUNKS_SCHEMA
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both 0-based with no gaps.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through
    unless they share a name with an output column. Duplicate rows get separate positions. Chunks of the same
    length are numbered in groups much smaller than a partition, which spreads a skewed length over many tasks.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        demand[length] = count

    # Safe to broadcast: the slot count depends only on the capacity (tens of thousands for 2,048 tokens).
    slots = broadcast(
        chunks.sparkSession.createDataFrame(_build_slots(plan_sequences(demand)))
    )
    join_condition = (col("length") == col("slot_length")) & col("number").between(
        col("first"), col("last")
    )
    num_groups = _GROUPS_PER_TASK * int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    packed = _number_chunks_by_length(
        chunks, demand // (demand.sum() // num_groups + 1) + 1
    ).join(slots, join_condition)
    return packed.select(
        "row.*",
        expr("first_sequence + (number - first) div per_sequence").alias("sequence_id"),
        expr("first_offset + (number - first) % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _number_chunks_by_length(
    chunks: DataFrame, groups_by_length: np.ndarray
) -> DataFrame:
    """Return each chunk as a ``row`` struct, with its ``length`` and a 0-based ``number`` within that length."""
    salt = pmod(
        xxhash64("doc_id", "piece"),
        get(lit(groups_by_length), col("length").cast("int")),
    )
    salted = chunks.select(struct("*").alias("row"), "length", salt.alias("group"))
    prior_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", prior_count.alias("earlier"))
    )
    # Only identical rows tie in this ordering, so the numbering is deterministic across task retries.
    group_window = Window.partitionBy("length", "group").orderBy(
        "row.doc_id", "row.piece", xxhash64("row")
    )
    number = col("earlier") + row_number().over(group_window) - 1
    return salted.join(group_offsets, ["length", "group"]).select(
        "row", "length", number.alias("number")
    )


def _build_slots(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table from chunk number ranges to sequence positions, one row per configuration and length."""
    rows, assigned, sequence_id = [], Counter(), 0
    for lengths, copies in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(lengths).items():
            rows.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * copies - 1,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += count * copies
            offset += count * length
        sequence_id += copies
    names = [
        "slot_length",
        "first",
        "last",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def _load_byte_level_tokenizer_json(tokenizer_file: str | Path) -> str:
    """Read the tokenizer JSON and validate that it encodes each word independently of its context."""
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class _WordEncoder:
    """Tokenizes words in batches, then splits the ids back into words using each token's byte length."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __reduce__(self) -> tuple:
        """Rebuild the tokenizer in each task, because pickling loses its ``encode_special_tokens`` setting."""
        return type(self), (self._definition,)

    def __call__(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_bytes(words)
        is_batch_start = ~mark_word_starts(data, offsets)[offsets[:-1]]
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = to_string_array(
            data, offsets[np.append(is_batch_start, True)]
        ).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([batch], add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )
