"""Byte-level BPE encoding and decoding by replaying merges over the distinct words of a corpus.

Spark computes corpus-wide word counts, and the most frequent words are encoded once. The resulting
size-bounded lookup table is sent to every task. Each task then encodes the remaining distinct words in
each block of its documents. Only distinct words are shuffled, never full texts or word occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length

from nightmart.llm.arrays import sizes_to_offsets, flatten_bytes
from nightmart.llm.frames import select_id_and_text, map_blocks
from nightmart.llm.merge_replay import Vocabulary, replay_merges
from nightmart.llm.splitting import split_pattern
from nightmart.llm.token_ids import (
    ID_TYPE,
    to_binary_array,
    concat_word_ids,
    pack_ids,
    pretokenize,
)
from nightmart.sources.scratch import materialize


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    shared_word_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` packed as little-endian unsigned 32-bit integers.

    Returns one row per input row, including duplicates and rows with null ids. Null or empty text produces
    no tokens. Special tokens are treated as ordinary text. ``shared_word_bytes`` limits the total text size
    of the common words sent to every task; it does not affect the result.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    pattern = split_pattern()
    common_table = _encode_common_words(texts, pattern, vocabulary, shared_word_bytes)
    common_words = common_table["word"].combine_chunks().cast(pa.large_string())
    common_ids = common_table["ids"].combine_chunks().cast(pa.large_list(pa.int32()))

    def encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        words = pretokenize(block["text"])
        distinct_words = words.values.dictionary
        indices = pc.index_in(distinct_words, common_words).fill_null(-1).to_numpy()
        is_rare = indices < 0
        lookup = pa.concat_arrays(
            [
                common_ids,
                _encode_words(distinct_words.filter(is_rare), pattern, vocabulary),
            ]
        )
        ids = concat_word_ids(
            words,
            lookup.take(
                np.where(is_rare, len(common_ids) + np.cumsum(is_rare) - 1, indices)
            ),
        )
        packed = pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
        return pa.record_batch({"doc_id": block["doc_id"], "ids": packed})

    return map_blocks(texts, encode_block, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    The bytes may not be valid UTF-8 if the token sequence was truncated. ``decoded`` is null if ``ids``
    is null, has a byte length that is not a multiple of the id size, or contains an unknown id.
    """

    def decode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        return block.append_column("decoded", _decode_ids(block["ids"], vocabulary))

    return map_blocks(
        encoded.select("doc_id", "ids"),
        decode_block,
        "doc_id long, ids binary, decoded binary",
        "ids",
    )


def _encode_common_words(
    texts: DataFrame, pattern: re.Pattern[str], vocab: Vocabulary, max_bytes: int
) -> pa.Table:
    """Return ``word`` and ``ids`` for the most frequent words whose combined size fits within ``max_bytes``."""
    counts = map_blocks(texts, _count_words, "word string, count long")
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    # Bin the counts on a log scale: four bins per doubling gives at most 256 bins.
    repeated = counts.filter(col("count") > 1).select(
        "word", floor(4 * log2("count")).alias("frequency")
    )
    repeated = materialize(repeated, "words")
    bins = sorted(
        repeated.groupBy("frequency").agg(F.sum(octet_length("word"))).collect(),
        reverse=True,
    )
    cumulative_bytes = np.cumsum([size for _, size in bins])
    selected_bins = [
        frequency
        for (frequency, _), total in zip(bins, cumulative_bytes)
        if total <= max_bytes
    ]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [batch["word"] for batch in batches], pa.string()
        ).combine_chunks()
        ids = _encode_words(words, pattern, vocab)
        yield pa.record_batch({"word": words, "ids": ids.cast(pa.list_(pa.int32()))})

    common_words = repeated.filter(col("frequency").isin(selected_bins)).select("word")
    return (
        common_words.mapInArrow(encode_partition, "word string, ids array<int>")
        .toArrow()
        .combine_chunks()
    )


def _count_words(block: pa.RecordBatch) -> pa.RecordBatch:
    words = pretokenize(block["text"]).values
    return pa.record_batch(
        {
            "word": words.dictionary.cast(pa.string()),
            "count": np.bincount(words.indices.to_numpy()),
        }
    )


def _encode_words(
    words: pa.Array, pattern: re.Pattern[str], vocab: Vocabulary
) -> pa.LargeListArray:
    matches = list(map(pattern.findall, words.to_pylist()))
    pieces = pa.array(
        chain.from_iterable(matches), pa.large_string()
    ).dictionary_encode()
    split_words = pa.LargeListArray.from_arrays(
        sizes_to_offsets(list(map(len, matches))), pieces
    )
    return concat_word_ids(split_words, replay_merges(pieces.dictionary, vocab))


def _decode_ids(packed: pa.Array, vocab: Vocabulary) -> pa.BinaryArray:
    is_valid = pc.binary_length(packed).fill_null(1).to_numpy() % ID_TYPE.itemsize == 0
    data, offsets = flatten_bytes(pc.if_else(is_valid, packed, b""))
    ids = data.view(ID_TYPE)
    offsets = offsets // ID_TYPE.itemsize
    tokens = vocab.tokens.take(pa.array(ids, mask=ids >= len(vocab.tokens)))
    is_valid[
        np.searchsorted(
            offsets, pc.indices_nonzero(tokens.is_null()).to_numpy(), "right"
        )
        - 1
    ] = False
    decoded, token_offsets = flatten_bytes(tokens)
    return pc.if_else(is_valid, to_binary_array(decoded, token_offsets[offsets]), None)
