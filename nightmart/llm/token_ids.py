"""Batch tokenization helpers. Token ids are computed once per distinct word and stored as little-endian uint32."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from nightmart.llm.arrays import SPACE, split_into_words, flatten_bytes

ID_TYPE = np.dtype("<u4")

# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the spaces that start a word in flattened texts. The standard byte-level pattern always splits there."""
    is_word_start = (data == SPACE) & ~_WHITESPACE_LEAD_BYTE_MASK[np.roll(data, -1)]
    is_word_start[offsets[offsets > 0] - 1] = False
    return is_word_start


def pretokenize(texts: pa.Array) -> pa.LargeListArray:
    """Split texts into dictionary-encoded words that keep their leading space and can be tokenized independently."""
    data, offsets = flatten_bytes(texts)
    return split_into_words(data, offsets, mark_word_starts(data, offsets))


def concat_word_ids(
    texts: pa.LargeListArray, word_ids: pa.LargeListArray
) -> pa.LargeListArray:
    """Look up the token ids of each dictionary-encoded word and concatenate them per text."""
    occurrences = word_ids.take(texts.values.indices)
    return pa.LargeListArray.from_arrays(
        occurrences.offsets.take(texts.offsets), occurrences.values
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    return to_binary_array(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
