"""Cheap, noisy labeling functions for toxicity: lexicons and regex patterns applied to blocks of texts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightmart.llm.arrays import SPACE, split_into_words, flatten_letters

# Common English terms by category. A trailing * matches any suffix.
LEXICONS = {
    "insults": (
        "clown cretin* degenerate dimwit* disgusting dumb dumbass fool halfwit* idiot* imbecil* jerk loser losers "
        "lowlife* moron* pathetic scum scumbag* stupid* trash ugly vermin vile worthless"
    ).split(),
    "profanity": (
        "arsehole* asshole* bastard* bitch* bullshit crap dickhead* fuck* motherfuck* shit shitty wanker*"
    ).split(),
    "violence": "behead* exterminate* lynch* murder slaughter strangle torture".split(),
    "courtesy": "apologi* appreciate* grateful kindly please sorry thank thanks welcome".split(),
}

# Phrase and typing-style patterns, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|stupid|dumb)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to|'m gonna) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you|i hate you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{3,}[^A-Za-z0-9]+){4}",
    "exclaiming": r"[!?]{3}",
}

# Prior log-odds of toxicity added by one vote: a default, with overrides per lexicon or pattern.
_DEFAULT_PRIOR_WEIGHT = 1.5
_PRIOR_WEIGHTS = {
    "violence": 0.3,
    "courtesy": -0.3,
    "shouting": 0.2,
    "exclaiming": 0.2,
    "threat": 5,
    "dismissal": 5,
}


@dataclass(frozen=True)
class Evidence:
    """Per-text match results for a block. ``terms`` holds the text and term indices of each distinct match."""

    votes: np.ndarray
    hits: np.ndarray
    words: np.ndarray
    terms: tuple[np.ndarray, np.ndarray]


class Voters:
    """Labeling functions: one per pattern and four per lexicon (any hit, multiple hits, two density thresholds)."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self.terms = sorted({term for terms in lexicons.values() for term in terms})
        rules = ("any", "several", "scattered", "dense")
        self.names = [f"{name}:{rule}" for rule in rules for name in lexicons] + list(
            patterns
        )
        self.beliefs = np.array(
            [
                _PRIOR_WEIGHTS.get(name.partition(":")[0], _DEFAULT_PRIOR_WEIGHT)
                for name in self.names
            ]
        )
        self._is_member = np.array(
            [np.isin(self.terms, terms) for terms in lexicons.values()]
        ).T

    def examine(self, texts: pa.Array) -> Evidence:
        text_idx, word_idx, vocab = extract_words(texts)
        in_lexicon = np.zeros((len(vocab), len(self.lexicons)), bool)
        matches = list(self._matches(vocab))
        for term_idx in matches:
            in_lexicon[term_idx >= 0] |= self._is_member[term_idx[term_idx >= 0]]

        word_counts = np.bincount(text_idx, minlength=len(texts))
        is_hit = in_lexicon.any(axis=1)[word_idx]
        text_idx, word_idx = text_idx[is_hit], word_idx[is_hit]
        hits = np.zeros((len(texts), len(self.lexicons)))
        np.add.at(hits, text_idx, in_lexicon[word_idx])
        pairs = np.unique(
            np.hstack([[text_idx, term_idx[word_idx]] for term_idx in matches]), axis=1
        )

        density = hits / np.maximum(word_counts, 1)[:, None]
        pattern_votes = [
            pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False)
            for p in self.patterns.values()
        ]
        votes = np.column_stack(
            [
                hits >= 1,
                hits >= 2,
                density >= 1 / 250,
                density >= 1 / 100,
                *pattern_votes,
            ]
        )
        return Evidence(votes, hits, word_counts, tuple(pairs[:, pairs[1] >= 0]))

    def _matches(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield each word's matching term index, or -1: first for exact matches, then for each stem length."""
        yield pc.index_in(words, pa.array(self.terms, words.type)).fill_null(
            -1
        ).to_numpy()
        for length in sorted(
            {len(term) - 1 for term in self.terms if term.endswith("*")}
        ):
            stems = pa.array(
                [term[:-1] if term[length:] == "*" else None for term in self.terms],
                words.type,
            )
            yield pc.index_in(
                pc.utf8_slice_codeunits(words, 0, length), stems
            ).fill_null(-1).to_numpy()


def extract_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and vocabulary index of each word (run of letters), plus the lowercase vocabulary."""
    data, offsets = flatten_letters(texts)
    words = split_into_words(data, offsets, data == SPACE)
    text_idx = words.value_parent_indices().to_numpy()
    word_idx = words.values.indices.to_numpy()
    vocab = pc.ascii_ltrim(words.values.dictionary, " ")
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[word_idx]
    return text_idx[is_word], word_idx[is_word], vocab
