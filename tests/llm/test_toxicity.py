"""Tests for toxicity scoring. The abusive phrases and invented slurs are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from nightmart.llm.label_model import LabelModel
from nightmart.llm.toxicity import THRESHOLD, drop_toxic, train_toxicity
from nightmart.llm.voters import Voters
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

SYLLABLES = "ka lo mi nu pe ra si to"


def generate_text_with_terms(rng, *terms):
    return " ".join(
        [generate_text(rng, SYLLABLES, 60), *terms, generate_text(rng, SYLLABLES, 20)]
    )


def score_texts(spark, model, texts):
    return np.array(
        [
            row[0]
            for row in make_documents_df(spark, texts)
            .select(model.score("text"))
            .collect()
        ]
    )


def test_voters_count_words_and_stems_ignoring_case_and_punctuation():
    voters = Voters({"words": ["bad", "übel"], "stems": ["worse*"]}, {"bang": "!!"})
    result = voters.examine(
        pa.array(["“BAD”, badge…ÜBEL!!", "", "wors worse worsened " + "x " * 297])
    )
    assert result.hits.tolist() == [
        [2, 0],
        [0, 0],
        [0, 2],
    ] and result.words.tolist() == [3, 0, 300]
    assert np.array(voters.names)[result.votes[2]].tolist() == [
        "stems:any",
        "stems:several",
        "stems:scattered",
    ]
    assert result.votes[:, -1].tolist() == [True, False, False]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.75, 0.8, 0.5], [0.02, 0.05, 0.03, 0.04, 0.3]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [
            votes,
            *(votes[:, 4] ^ (rng.random(len(true_labels)) < 0.01) for _ in range(3)),
        ]
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), vote_patterns.mean(axis=1)
    )

    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > 0.96
        > np.mean((votes.mean(axis=1) > 0.5) == true_labels)
    )


def test_weak_supervision_learns_term_missing_from_voter_lexicons(spark):
    rng = random.Random(0)
    texts = [
        generate_text_with_terms(rng, "you idiot", "moron", "zorblat")
        for _ in range(60)
    ] + [generate_text_with_terms(rng) for _ in range(500)]
    model = train_toxicity(make_documents_df(spark, texts))
    assert "zorblat" in set(model.features.terms) - set(model.voters.terms)
    insult_score, slur_score, clean_score = score_texts(
        spark,
        model,
        [
            texts[0],
            generate_text_with_terms(rng, "zorblat", "zorblat"),
            generate_text_with_terms(rng),
        ],
    )
    assert (
        insult_score > THRESHOLD
        and slur_score > 20 * clean_score
        and clean_score < 0.05
    )


def test_supervised_training_learns_new_stem_without_overfitting_to_near_duplicates(
    either_spark,
):
    rng = random.Random(1)
    duplicated_text = generate_text_with_terms(rng, "grumxka", "harmless")
    toxic_texts = [
        generate_text_with_terms(rng, "grumx" + generate_text(rng, SYLLABLES, 1))
        for _ in range(80)
    ]
    toxic_texts += [f"{duplicated_text} {n}" for n in range(99)]
    texts = (
        toxic_texts
        + [generate_text_with_terms(rng) for _ in range(500)]
        + EDGE_CASE_TEXTS
    )
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts) - 200)]
    labels += [(0, 1), (1, 0), (300, None), (None, 1), (9999, 1)]
    docs_df = make_documents_df(
        either_spark, [*texts, "x", "x"], [*range(len(texts)), None, None]
    )
    model = train_toxicity(
        docs_df, either_spark.createDataFrame(labels, "doc_id long, toxic int")
    )

    holdout_texts = [
        generate_text_with_terms(rng, "Grumxzzz!"),
        generate_text_with_terms(rng, "harmless"),
    ]
    assert (score_texts(either_spark, model, holdout_texts) >= THRESHOLD).tolist() == [
        True,
        False,
    ]
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[len(toxic_texts) :]


def test_texts_sharing_an_id_count_as_one_training_example(spark):
    rng = random.Random(2)
    texts = [generate_text_with_terms(rng, "zorblat") for _ in range(100)] + [
        generate_text_with_terms(rng) for _ in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n == 0)) for n in range(201)], "doc_id long, toxic int"
    )
    model = train_toxicity(
        make_documents_df(spark, texts, [0] * 100 + [*range(1, 201)]), labels_df
    )
    assert "zorblat" not in model.features.terms


def test_empty_training_set_falls_back_to_priors(spark):
    model = train_toxicity(make_documents_df(spark, []))
    scores = score_texts(
        spark, model, ["shut up, you stupid idiot", "thank you", "", None]
    )
    assert scores[0] > THRESHOLD and (scores[1:] < 0.1).all() and scores[2] == scores[3]
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()
