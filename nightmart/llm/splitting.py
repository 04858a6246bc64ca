"""Pre-tokenization: split text into the segments within which BPE merges are applied."""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_SURROGATES = range(0xD800, 0xE000)


@cache
def split_pattern() -> re.Pattern[str]:
    """Compile the standard byte-level BPE pre-tokenizer regex, using the character classes from ``tokenizers``.

    Python's Unicode tables may be a different version, and would split recently added scripts differently.
    """
    all_chars = "".join(
        map(
            chr,
            chain(
                range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
            ),
        )
    )
    letter, number, space = (
        _expand_character_class(char_class, all_chars)
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _expand_character_class(char_class: str, all_chars: str) -> str:
    """Expand a regex character class into explicit code point ranges."""
    code_points = np.fromiter(
        map(ord, Replace(Regex(f"[^{char_class}]+"), "").normalize_str(all_chars)), int
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
