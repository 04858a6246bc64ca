"""Weakly supervised toxicity scoring, based on data programming (Ratner et al., 2016).

1. If manual labels are available, two lexicons are mined from them to supplement the predefined ones.
2. The voters (lexicon and pattern labeling functions) run on every document, and Spark counts distinct vote vectors.
3. A generative label model estimates the voters' accuracies and correlations from those counts.
4. Its posteriors provide soft labels for a sample of the corpus. A linear classifier is trained on these
   labels, which lets it generalize to terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from nightmart.llm.frames import apply_in_blocks, select_id_and_text
from nightmart.llm.label_model import LabelModel, sigmoid
from nightmart.llm.term_mining import mine_terms
from nightmart.llm.voters import LEXICONS, PATTERNS, Voters
from nightmart.operators.joins import semi_join
from nightmart.sources.scratch import materialize

THRESHOLD = 0.7

# Prior log-odds of toxicity for a text on which no voter fires.
_INITIAL_BIAS = -3.0
_PENALTY, _ITERATIONS = 0.5, 300
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier (``weights`` over ``features``) and the ``label_model`` fitted to its ``voters``."""

    voters: Voters
    label_model: LabelModel
    features: Voters
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null gets the same low score as empty text."""

        def score_block(texts: pa.Array) -> pa.Array:
            rows, columns, values = _build_feature_matrix(self.features, texts)
            return pa.array(sigmoid(np.bincount(rows, values * self.weights[columns])))

        return apply_in_blocks(score_block, "double", text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_rows: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit the label model on all ``docs`` and the classifier on a bounded sample of them.

    The sample has up to roughly ``sample_rows`` labelled documents and as many unlabelled ones, with
    near-duplicates removed. Each of the two term mining passes keeps at most ``max_terms`` terms.

    ``labels`` must contain ``id_col`` and ``label_col``. Null labels and labels with no matching document are
    ignored, and conflicting labels resolve to toxic. Without labels, only the predefined voters provide
    supervision. If there are no documents either, the classifier just sums those voters' prior weights.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    if labels is None:
        labels = docs.limit(0).select(id_col, lit(0).alias(label_col))
    gold_labels = labels.select(
        col(id_col).cast("long").alias("doc_id"),
        col(label_col).cast("double").alias("label"),
    )
    gold_labels = (
        gold_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    gold_labels = materialize(semi_join(gold_labels, texts, ["doc_id"]), "labels")
    sample = _sample_training_docs(texts, gold_labels, sample_rows)

    mined_terms = mine_terms(
        sample.filter(col("label").isNotNull()).withColumn("toxic", col("label")),
        max_terms,
    )
    voters = Voters({**lexicons, **_as_lexicons(mined_terms)}, patterns)
    label_model = _fit_label_model(texts, gold_labels, voters)

    posterior = apply_in_blocks(
        lambda block: pa.array(label_model.posterior(voters.examine(block).votes)),
        "double",
        "text",
    )
    examples = materialize(
        sample.select("draw", "text", coalesce("label", posterior).alias("toxic")),
        "examples",
    )
    features = Voters(
        {**lexicons, **_as_lexicons(mined_terms + mine_terms(examples, max_terms))},
        patterns,
    )
    return ToxicityModel(
        voters, label_model, features, _fit_classifier(examples, features)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. Null and empty texts are kept."""
    return docs.filter(model.score(text_col) < threshold)


def _sample_training_docs(
    texts: DataFrame, gold_labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample training documents, returning ``draw`` (a deterministic sort key), ``text`` and a nullable ``label``.

    Texts are deduplicated by MinHash, preferring labelled ones. Otherwise every rare word in a heavily
    duplicated text would appear to predict its class. They are also deduplicated by id, since ids are
    the sampling unit.
    """
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sampled_labels = broadcast(
        gold_labels.filter(hash_fraction * gold_labels.count() < sample_rows)
    )
    sampled = texts.filter(col("doc_id").isNotNull()).join(
        sampled_labels, "doc_id", "left"
    )
    sampled = sampled.filter(
        col("label").isNotNull() | (hash_fraction * texts.count() < sample_rows)
    )

    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
    shingles = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
    )
    hashed = sampled.withColumn("words", split("text", r"\s+")).withColumn(
        "shingles", shingles
    )
    hashed = hashed.select(
        xxhash64("doc_id", "text").alias("draw"),
        "doc_id",
        "text",
        "label",
        array_min("shingles").alias("least"),
        array_max("shingles").alias("greatest"),
    )
    for dedup_key in ("least", "greatest", "doc_id"):
        window = Window.partitionBy(dedup_key).orderBy(col("label").isNull(), "draw")
        hashed = hashed.withColumn("place", row_number().over(window)).filter(
            "place = 1"
        )
    return materialize(hashed.select("draw", "text", "label"), "sample")


def _as_lexicons(terms: Sequence[str]) -> dict[str, list[str]]:
    return {
        "learned_words": [term for term in terms if not term.endswith("*")],
        "learned_stems": [term for term in terms if term.endswith("*")],
    }


def _fit_label_model(
    texts: DataFrame, gold_labels: DataFrame, voters: Voters
) -> LabelModel:
    """Fit on counts of distinct vote vectors, so collected data is bounded by the voter count, not corpus size."""

    def pack_votes(block: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(voters.examine(block).votes, axis=1)), pa.binary()
        )

    doc_votes = texts.select(
        "doc_id", apply_in_blocks(pack_votes, "binary", "text").alias("ballot")
    )
    counts = (
        doc_votes.join(gold_labels, "doc_id", "left")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    packed = np.frombuffer(b"".join(counts["ballot"].to_pylist()), np.uint8).reshape(
        -1, (len(voters.names) + 7) // 8
    )
    votes = np.unpackbits(packed, axis=1, count=len(voters.names)).astype(bool)
    initial_probs = sigmoid(_INITIAL_BIAS + votes @ voters.beliefs)
    return LabelModel.fit(
        votes, counts["count"].to_numpy(), counts["label"].to_numpy(), initial_probs
    )


def _build_feature_matrix(
    features: Voters, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix (rows, columns, values) of intercept, vote, lexicon density and term features."""
    evidence = features.examine(texts)
    density = np.tanh(100 * evidence.hits / np.maximum(evidence.words, 1)[:, None])
    dense = np.column_stack([np.ones(len(texts)), evidence.votes, density])
    (rows, columns), (term_rows, terms) = np.nonzero(dense), evidence.terms
    values = np.concatenate([dense[rows, columns], np.ones(len(terms))])
    return (
        np.concatenate([rows, term_rows]),
        np.concatenate([columns, dense.shape[1] + terms]),
        values,
    )


def _fit_classifier(examples: DataFrame, features: Voters) -> np.ndarray:
    """Fit a logistic regression on the soft labels using Rprop, with an L2 penalty towards the prior weights."""

    def build_sparse_rows(block: pa.Array) -> pa.Array:
        rows, columns, values = _build_feature_matrix(features, block)
        order = np.argsort(rows, kind="stable")
        entries = pa.StructArray.from_arrays(
            [columns[order], values[order]], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[order], np.arange(len(block) + 1)), entries
        )

    entries = apply_in_blocks(
        build_sparse_rows, "array<struct<column: long, value: double>>", "text"
    )
    table = (
        examples.select("draw", "toxic", entries.alias("entries"))
        .toArrow()
        .sort_by("draw")
    )
    entries, soft_labels = table["entries"].combine_chunks(), table["toxic"].to_numpy()
    rows, (columns, values) = entries.value_parent_indices().to_numpy(), map(
        np.asarray, entries.flatten().flatten()
    )

    priors = np.concatenate(
        [
            [_INITIAL_BIAS],
            features.beliefs,
            np.zeros(len(features.lexicons) + len(features.terms)),
        ]
    )
    weights = priors.copy()
    steps = np.full(len(priors), 0.1)
    last_direction = np.zeros(len(priors))
    for _ in range(_ITERATIONS):
        errors = sigmoid(np.bincount(rows, values * weights[columns])) - soft_labels
        direction = np.sign(
            np.bincount(columns, values * errors[rows], len(weights))
            + _PENALTY * (weights - priors)
        )
        steps = np.minimum(
            steps * np.where(direction * last_direction < 0, 0.5, 1.2), 1
        )
        weights = weights - steps * direction
        last_direction = direction
    return weights
