"""Vectorized BPE merges, applied to a batch of words in rank order using an inverted index of token pairs."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightmart.llm.arrays import flatten_bytes

# Sentinel for a missing token, and for the rank of a pair that never merges.
_NONE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary mapping ids to token bytes and token pairs to merged tokens. A token's id is its rank."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a rank file in which each line holds a Base64-encoded token followed by its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from ``ranks``, which must contain all 256 single-byte tokens."""
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = zip(*merges, (_NONE << 32 | _NONE, _NONE))
        return cls(
            tokens=pa.array(
                [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=np.array(pairs, np.int64),
            pair_ranks=np.array(pair_ranks, np.int32),
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NONE
        )


class _PairIndex:
    """An inverted index from merge rank to the positions where token pairs of that rank were seen."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, pair_ranks: np.ndarray) -> None:
        positions = positions[pair_ranks[positions] != _NONE]
        positions = positions[np.argsort(pair_ranks[positions])]
        ranks = pair_ranks[positions]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, some of which may be stale after other merges."""
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


def replay_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.LargeListArray:
    """Return the token ids of each non-empty word, merging the lowest-ranked pair first and the leftmost on ties.

    Words that are already a single token skip merging. The rest are stored as linked lists of byte positions.
    Each merge visits only the positions indexed under its rank and reindexes only the adjacent pairs.
    """
    data, offsets = flatten_bytes(words)
    sentinel = len(data)
    word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    positions = np.arange(sentinel + 1, dtype=np.int32)
    prev_pos = positions - 1
    next_pos = np.minimum(positions + 1, sentinel)
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = sentinel

    whole_word_ids = (
        pc.index_in(words.cast(pa.large_binary()), vocabulary.tokens)
        .fill_null(_NONE)
        .to_numpy()
    )
    is_token = whole_word_ids != _NONE
    token_ids = np.append(
        np.where(is_token[word_idx], _NONE, vocabulary.byte_ids[data]), np.int32(_NONE)
    )
    token_ids[offsets[:-1][is_token]] = whole_word_ids[is_token]
    pair_ranks = vocabulary.rank_of(token_ids, token_ids[next_pos])

    index = _PairIndex()
    index.add(positions, pair_ranks)
    while index:
        rank, candidates = index.pop()
        candidates = np.sort(candidates[pair_ranks[candidates] == rank])
        merge_pos = _drop_overlapping_pairs(candidates, next_pos)
        right = next_pos[next_pos[merge_pos]]
        is_adjacent = np.roll(right, 1) == merge_pos
        left = np.where(is_adjacent, np.roll(merge_pos, 1), prev_pos[merge_pos])
        left_rank = vocabulary.rank_of(
            np.where(is_adjacent, rank, token_ids[left]), rank
        )
        right_rank = vocabulary.rank_of(rank, token_ids[right])

        # If a merge creates a lower-ranked pair, that pair takes priority, so defer the word's remaining merges.
        if (preempts := np.minimum(left_rank, right_rank) < rank).any():
            prior_preemptions = np.cumsum(preempts) - preempts
            ready = (
                prior_preemptions
                == prior_preemptions[
                    np.searchsorted(word_idx[merge_pos], word_idx[merge_pos])
                ]
            )
            merge_pos = merge_pos[ready]
            right = right[ready]
            left = left[ready]
            is_adjacent = is_adjacent[ready]
            left_rank = left_rank[ready]
            right_rank = right_rank[ready]
            index.add(candidates, pair_ranks)

        token_ids[next_pos[merge_pos]] = pair_ranks[next_pos[merge_pos]] = _NONE
        token_ids[merge_pos], next_pos[merge_pos], prev_pos[right] = (
            rank,
            right,
            merge_pos,
        )
        pair_ranks[merge_pos] = right_rank
        pair_ranks[left] = left_rank
        index.add(np.concatenate([merge_pos, left[~is_adjacent]]), pair_ranks)

    token_positions = np.flatnonzero(token_ids != _NONE)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_positions, offsets), token_ids[token_positions]
    )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs (e.g. a repeated letter)."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(next_pos[np.roll(positions, 1)] == positions, 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]
