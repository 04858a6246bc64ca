import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from nightmart.llm.arrays import flatten_bytes
from nightmart.llm.language import filter_by_language_score, train_language_model
from nightmart.llm.suffix_automaton import TextChunks, SuffixAutomaton
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

# Synthetic languages. The first two share an alphabet.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to",
    "bb": "ak ol im un ep ar is ot",
    "cc": "да ре ми фа со ля",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    langs = ["aa"] * 200 + ["bb"] * 5 + ["cc"] * 5
    texts = [generate_text(rng, SYLLABLES[lang], 100) for lang in langs]
    edge_cases = {
        "tiny": "ka",
        "silent": "1 2 3",
        "missing": None,
        "und": texts[0],
        None: texts[-1],
    }
    return train_language_model(
        make_documents_df(
            spark, texts + list(edge_cases.values()), lang=langs + list(edge_cases)
        )
    )


def predict_languages(spark, model, texts):
    return [
        tuple(row[0])
        for row in make_documents_df(spark, texts)
        .select(model.identify("text"))
        .collect()
    ]


def reference_phrases(sample, text):
    phrase_count = 0
    while text:
        match_length = max(
            length
            for length in range(min(len(text), len(sample)) + 1)
            if text[:length] in sample
        )
        phrase_count, text = phrase_count + 1, text[max(match_length, 1) :]
    return phrase_count


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 45),
)
def test_phrase_counts_match_greedy_parse_for_any_chunk_size(
    sample, texts, chunk_bytes
):
    counts = SuffixAutomaton.of(sample.encode()).count_phrases(
        TextChunks(*flatten_bytes(pa.array(texts)), chunk_bytes)
    )
    assert counts.tolist() == [reference_phrases(sample, text) for text in texts]


def test_phrase_counts_are_exact_for_periodic_text_with_misaligned_chunks():
    chunks = TextChunks(*flatten_bytes(pa.array(["a" * 70_000, "a" * 70_001])))
    assert SuffixAutomaton.of(b"a" * 7).count_phrases(chunks).tolist() == [
        10_000,
        10_001,
    ]


def test_predictions_are_not_biased_by_training_sample_size(spark, model):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 20
    assert model.languages == ["aa", "bb", "cc", "tiny"]
    texts = [generate_text(rng, SYLLABLES[lang], 30).upper() for lang in langs]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == langs


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = (
        generate_text(rng, SYLLABLES["aa"], 20_000)
        + " "
        + generate_text(rng, SYLLABLES["bb"], 200_000)
    )
    assert predict_languages(spark, model, [text])[0][0] == "bb"


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    docs_df = make_documents_df(
        spark,
        ["kalo minu pera", "kalo minu pera", "中文没有空格也没有字母", "42", None],
        [1, 1, 2, 3, None],
    )
    assert (
        filter_by_language_score(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    model = train_language_model(empty_df)
    assert (
        predict_languages(spark, model, ["text"]) == [("und", 0.0)]
        and filter_by_language_score(empty_df, model).isEmpty()
    )


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_documents_df(spark, ["a", "b", "c"], lang=["a", "b", "c"]),
            max_languages=2,
        )
