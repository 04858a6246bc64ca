"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a sample of labelled text, stored as a suffix automaton. A document is split into the longest
phrases that occur in that sample. Longer samples produce longer matches by chance, so each phrase is weighted
by the bits needed to encode its position. The language with the lowest weighted phrase count is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from nightmart.llm.arrays import flatten_letters
from nightmart.llm.frames import apply_in_blocks, text_or_empty
from nightmart.llm.suffix_automaton import TextChunks, SuffixAutomaton
from nightmart.operators.ranking import top_per_group

UNDETERMINED = "und"

_LETTER = r"\pL"
_PASSAGE = r"(?s).{1,500}"


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and training sample size of each language, in alphabetical order."""

    languages: list[str]
    automata: list[SuffixAutomaton]
    sample_bytes: list[int]

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the predicted ``lang`` of the whole text and a confidence ``score`` from 0 to 1.

        The score is the prediction's softmax probability times the fraction of the text that continues a known
        phrase, so it is low for ambiguous text and unknown scripts. Ties resolve to the first language. Returns
        ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_in_blocks(self._identify, "lang string, score double", text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        predicted = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.languages:
            data, offsets = flatten_letters(texts)
            chunks = TextChunks(data, offsets)
            phrase_counts = np.stack(
                [automaton.count_phrases(chunks) for automaton in self.automata], axis=1
            )
            bits_per_phrase = np.log2(256 * np.array(self.sample_bytes))
            costs = phrase_counts * bits_per_phrase / bits_per_phrase.mean()
            predicted = costs.argmin(axis=1)
            softmax_denominator = np.exp(costs.min(axis=1, keepdims=True) - costs).sum(
                axis=1
            )
            score = (
                1 - phrase_counts[np.arange(len(texts)), predicted] / np.diff(offsets)
            ) / softmax_denominator
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letter, predicted, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(score * has_letter)], ["lang", "score"]
        )


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1000,
    passages_per_language: int = 500,
    max_languages: int = 250,
) -> LanguageModel:
    """Build each language's automaton from at most ``passages_per_language`` passages of up to 500 characters.

    Passages are sampled from about ``texts_per_language`` distinct texts. Both sampling steps hash the text, so
    the model does not depend on ids, row order or duplicates. Rows with no letters or with a null or ``und``
    language are ignored. Each language uses about 3 MB; exceeding ``max_languages`` raises ``ValueError``.
    """
    text = text_or_empty(text_col)
    lang = col(lang_col).cast("string")
    texts = labelled.filter((lang != UNDETERMINED) & text.rlike(_LETTER))
    sample_key = shiftrightunsigned(xxhash64(text), 1) / 2.0**63
    texts = texts.select(
        lang.alias("lang"), text.alias("text"), sample_key.alias("lot")
    )

    fractions = texts.groupBy("lang").agg(
        (texts_per_language / approx_count_distinct("lot")).alias("share")
    )
    fractions = fractions.limit(max_languages + 1).toArrow()
    if len(fractions) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")
    sample = texts.join(
        broadcast(labelled.sparkSession.createDataFrame(fractions)), "lang"
    ).filter("lot < share")

    passages = sample.select(
        "lang", explode(regexp_extract_all("text", lit(_PASSAGE), 0)).alias("text")
    )
    passages = passages.filter(col("text").rlike(_LETTER)).distinct()
    passages = top_per_group(
        passages, "lang", [xxhash64("text")], passages_per_language
    )
    models = passages.groupBy("lang").applyInArrow(
        _build_automaton, "lang string, sample_bytes long, table array<int>"
    )
    models = models.toArrow().sort_by("lang")
    automata = [SuffixAutomaton(table.values.to_numpy()) for table in models["table"]]
    return LanguageModel(
        models["lang"].to_pylist(), automata, models["sample_bytes"].to_pylist()
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.15,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose language score exceeds ``min_score``, which excludes ``und``. All columns are preserved."""
    return docs.filter(model.identify(text_col)["score"] > min_score)


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample, _ = flatten_letters(passages.sort_by("position")["text"].combine_chunks())
    table = SuffixAutomaton.of(sample.tobytes()).table
    columns = [
        passages["lang"][:1],
        pa.array([len(sample)]),
        pa.array([table], pa.list_(pa.int32())),
    ]
    return pa.table(columns, ["lang", "sample_bytes", "table"])
