"""Helpers for the Arrow and NumPy side of a task: slices of bounded size, and words without Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, end to end."""
    edges = sizes_to_offsets(sizes)
    return np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger item gets a slice of its own."""
    edges, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(edges, edges[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the boundaries between them."""
    values = values.cast(pa.large_binary())
    edges = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]],
        edges - edges[0],
    )


def to_string_array(data: np.ndarray, edges: np.ndarray) -> pa.LargeStringArray:
    """The inverse of ``flat_bytes``, for UTF-8."""
    return pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )


def split_into_words(
    data: np.ndarray, edges: np.ndarray, opens_word: np.ndarray
) -> pa.LargeListArray:
    """Cut flat texts before the marked bytes. The lists' values are dictionary-encoded: each word is held once."""
    cuts = np.append(opens_word, True)
    cuts[edges] = True
    cuts = np.flatnonzero(cuts)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(cuts, edges), to_string_array(data, cuts).dictionary_encode()
    )


def flatten_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flat_bytes``, in lower case and with one space before, between and after the runs of letters."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]+", " "
    )
    space = pa.scalar(" ", texts.type)
    nothing = pa.scalar("", texts.type)
    data, edges = flatten_bytes(
        pc.binary_join_element_wise(space, texts, space, nothing)
    )
    data = _LETTER_OR_SPACE[data]
    surplus = (data == SPACE) & (np.roll(data, 1) == SPACE)
    surplus[edges[:-1]] = False
    return data[~surplus], edges - np.searchsorted(np.flatnonzero(surplus), edges)
