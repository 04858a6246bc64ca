"""A suffix automaton (Blumer et al., 1985) laid out for vectorized matching of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nightmart.llm.arrays import concat_ranges

_DEAD_STATE, _FIRST_STATE = 0, 1


class TextChunks:
    """Flattened, non-empty texts, chunked so that a long text takes as few vectorized steps as a short one.

    Chunk n belongs to ``text[n]`` and starts at offset ``edges[n]``. ``columns[n]`` holds the n-th byte of
    every chunk that is long enough, in ``longest_first`` order.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, chunk_bytes: int = 1000):
        counts = -(-np.diff(offsets) // chunk_bytes)
        self.data = data
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.edges = np.append(
            offsets[self.text]
            + chunk_bytes * concat_ranges(np.zeros_like(counts), counts),
            len(data),
        )
        lengths = np.diff(self.edges)
        self.longest_first = np.argsort(-lengths, kind="stable")
        starts = self.edges[self.longest_first]
        active_counts = np.searchsorted(
            -lengths[self.longest_first], -np.arange(lengths.max())
        )
        self.columns = [
            data[step:].take(starts[:count]) for step, count in enumerate(active_counts)
        ]


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a text, which must not contain zero bytes.

    Sparse transition rows are overlapped in one table (row displacement), and a state's id is its row offset.
    Slot ``state + byte`` holds ``next_state << 8 | byte`` if that transition exists.
    """

    table: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        transitions = _build_transitions(text)
        # Row offsets only increase, so one integer bitmask can track the occupied slots from the current state on.
        states, occupied, state = [], 0, _FIRST_STATE
        for row in transitions:
            row_mask = sum(1 << byte for byte in row)
            while occupied & row_mask:
                occupied, state = occupied >> 1, state + 1
            states.append(state)
            occupied, state = (occupied | row_mask) >> 1, state + 1
        entries = (
            (state, byte, states[dst])
            for state, row in zip(states, transitions)
            for byte, dst in row.items()
        )
        source, byte, target = np.fromiter(entries, (np.int64, 3)).T
        if state >= 2**23:
            raise ValueError(
                f"a text of {len(text)} bytes is too long for one automaton"
            )
        table = np.zeros(state + 256, np.int32)
        table[source + byte] = target << 8 | byte
        return cls(table)

    def count_phrases(self, chunks: TextChunks) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each full text.

        A byte not in the automaton counts as its own phrase. The result is independent of chunk boundaries.
        """
        byte_values = np.arange(256)
        first_row = self.table[_FIRST_STATE + byte_values]
        restart_states = np.where(
            first_row & 255 == byte_values, first_row >> 8, _DEAD_STATE
        )
        phrase_counts = np.zeros(len(chunks.text), np.int32)
        states = np.full(len(phrase_counts), _DEAD_STATE, self.table.dtype)
        for column in chunks.columns:
            entries = self.table.take(states[: len(column)] + column)
            is_mismatch = entries.astype(np.uint8) != column
            states[: len(column)] = np.where(
                is_mismatch, restart_states.take(column), entries >> 8
            )
            phrase_counts[: len(column)] += is_mismatch
        text_order = np.argsort(chunks.longest_first)
        overcounts = self._surplus_at_seams(
            chunks, states[text_order].tolist(), restart_states.tolist()
        )
        return np.bincount(chunks.text, phrase_counts[text_order] - overcounts)

    def _surplus_at_seams(
        self, chunks: TextChunks, end_states: list[int], restart_states: list[int]
    ) -> np.ndarray:
        """Return the number of phrases each chunk overcounted by restarting at its boundary.

        Each chunk is rescanned from the previous chunk's end state until the resumed and restarted scans
        converge. In prose, that takes a phrase or two.
        """
        table = memoryview(self.table)
        data = memoryview(chunks.data)
        offsets = chunks.edges.tolist()
        overcounts = [0] * len(end_states)
        for prev_idx in np.flatnonzero(np.diff(chunks.text) == 0).tolist():
            chunk_idx = prev_idx + 1
            resumed = end_states[prev_idx]
            restarted = _DEAD_STATE
            for byte in data[offsets[chunk_idx] : offsets[chunk_idx + 1]]:
                if resumed == restarted:
                    break
                resumed = table[resumed + byte]
                restarted = table[restarted + byte]
                resumed_mismatch = resumed & 255 != byte
                restarted_mismatch = restarted & 255 != byte
                overcounts[chunk_idx] += restarted_mismatch - resumed_mismatch
                resumed = restart_states[byte] if resumed_mismatch else resumed >> 8
                restarted = (
                    restart_states[byte] if restarted_mismatch else restarted >> 8
                )
            else:
                end_states[chunk_idx] = resumed
        return np.array(overcounts)


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build transitions with the online algorithm, creating fewer than two states and three transitions per byte."""
    transitions: list[dict[int, int]] = [{}]
    link, max_len, last = [-1], [0], 0

    def add_state(row: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(row)
        link.append(suffix_link)
        max_len.append(length)
        return len(link) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, max_len[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = link[state]
        if state < 0:
            continue
        link[last] = target = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            link[target] = link[last] = clone = add_state(
                dict(transitions[target]), link[target], max_len[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = link[state]
    return transitions
