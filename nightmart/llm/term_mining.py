"""Language-agnostic mining of words and stems associated with toxic text."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    log,
    octet_length,
    try_divide,
    when,
)

from nightmart.llm.frames import map_blocks
from nightmart.llm.voters import extract_words

_STEM_LENGTHS = range(3, 9)
# Minimum factor by which a term must increase the odds of toxicity.
_MIN_ODDS_RATIO = 15
# Longer texts are down-weighted so that a single text cannot make its entire vocabulary look toxic.
_FULL_WEIGHT_BYTES = 4000


def mine_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms in ``text`` associated with the ``toxic`` score (0 to 1), most significant first.

    Stems end in ``*`` and must remain significant without their top contributing word. Significance is
    a log-likelihood ratio whose threshold grows with the number of examples, since more terms are tested.
    """
    capped_bytes = least(octet_length("text"), lit(_FULL_WEIGHT_BYTES))
    count, base_rate = examples.agg(
        F.count("*"),
        try_divide(F.sum(capped_bytes * col("toxic")), F.sum(capped_bytes)),
    ).first()
    if base_rate is None or not 0 < base_rate < 1:
        return []

    totals = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    word_counts = map_blocks(
        examples.select("text", "toxic"),
        _count_words,
        "word string, toxic double, clean double",
    )
    stems = (
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    term_counts = (
        word_counts.groupBy("word")
        .agg(*totals)
        .withColumn("term", explode(array("word", *stems)))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(*totals, F.max("toxic").alias("top_word"))
    )

    toxic = col("toxic") - when(col("term").endswith("*"), col("top_word")).otherwise(0)
    clean = col("clean")
    total = toxic + clean
    llr = F.round(
        _log_likelihood_term(toxic, total * base_rate)
        + _log_likelihood_term(clean, total * (1 - base_rate)),
        6,
    )
    is_significant = (toxic * (1 - base_rate) > _MIN_ODDS_RATIO * clean * base_rate) & (
        llr > math.log(count) + 3
    )
    top_terms = (
        term_counts.filter(is_significant)
        .orderBy(llr.desc(), length("term").desc(), "term")
        .take(max_terms)
    )
    return _drop_nested_stems([row.term for row in top_terms])


def _count_words(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the weighted toxic and clean document frequencies of each word in a block."""
    text_idx, word_idx, vocab = extract_words(block["text"])
    pairs = np.sort(text_idx * len(vocab) + word_idx)
    text_idx, word_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(vocab))
    weight = _FULL_WEIGHT_BYTES / np.maximum(
        pc.binary_length(block["text"]).to_numpy(), _FULL_WEIGHT_BYTES
    )
    toxic_weight = weight * block["toxic"].to_numpy()
    counts = [
        np.bincount(word_idx, w[text_idx], len(vocab)).astype(float)
        for w in (toxic_weight, weight - toxic_weight)
    ]
    return pa.record_batch(
        [vocab.cast(pa.string()), *counts], ["word", "toxic", "clean"]
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))


def _drop_nested_stems(terms: list[str]) -> list[str]:
    """Deduplicate stems where one is a prefix of another, keeping the first occurrence."""
    deduped, stems = [], []
    for term in terms:
        if term.endswith("*"):
            if any(
                term.startswith(stem) or stem.startswith(term[:-1]) for stem in stems
            ):
                continue
            stems.append(term[:-1])
        deduped.append(term)
    return deduped
