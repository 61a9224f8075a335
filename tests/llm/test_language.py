"""Tests for language identification: Viterbi decoding, scripts, spans and held-out accuracy."""

import zlib
from base64 import b64encode
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from fleetmend.llm import queries
from fleetmend.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from fleetmend.llm.viterbi import decode_spans
from tests.llm import corpus
from tests.support import make_dataframe

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"en": 3000, "de": 1000, "ru": 500}
    rows = [
        (lang, corpus.generate_text(Random(1), size, lang))
        for lang, size in sizes.items()
    ]
    rows += [(None, "x"), ("fr", None), ("es", "1")]
    return LanguageModel.fit(make_dataframe(spark, LABELLED_SCHEMA, rows))


def predict_languages(spark, model, texts):
    result = identify_languages(
        corpus.make_documents(spark, enumerate(texts)), model
    ).collect()
    corpus.assert_extra_columns_kept(result)
    return [
        (row.lang_pred, row.score, list(map(tuple, row.spans)))
        for row in sorted(result)
    ]


@pytest.mark.parametrize("penalty", [0, 1.5, 6, 1000])
@pytest.mark.parametrize("steps", [1, 2, 40, 512, 513, 1300])
def test_span_score_matches_reference_viterbi(steps, penalty):
    scores = np.random.default_rng(steps).normal(size=(3, steps)) * 2
    best_scores = np.zeros(3)
    for step_scores in scores.T:
        best_scores = step_scores + np.maximum(best_scores, best_scores.max() - penalty)
    spans = decode_spans(scores, penalty)
    assert [0, *(end for _, end, _ in spans)] == [
        *(start for start, _, _ in spans),
        steps,
    ]
    total = sum(scores[label, start:end].sum() for start, end, label in spans)
    assert total - penalty * (len(spans) - 1) == pytest.approx(best_scores.max())


def test_splits_mixed_text_into_spans_but_ignores_single_loanword(spark, model):
    english, german, russian = (
        corpus.generate_text(Random(2), size, lang)
        for lang, size in [("en", 60), ("de", 20), ("ru", 1)]
    )
    mixed_pred, loanword_pred = predict_languages(
        spark,
        model,
        [f"\U0001f600 {english}. {german}: {russian}", f"{english} einver {english}"],
    )
    german_start = len(english) + 4
    russian_start = german_start + len(german) + 2
    assert mixed_pred[0] == "en" and 0.6 < mixed_pred[1] < 0.8
    assert mixed_pred[2] == [
        (2, german_start - 2, "en"),
        (german_start, russian_start - 2, "de"),
        (russian_start, russian_start + len(russian), "ru"),
    ]
    assert [lang for _, _, lang in loanword_pred[2]] == ["en"]


def test_edge_case_texts_have_defined_predictions(spark, model):
    long_text = corpus.generate_text(Random(3), 60_000, "de")
    texts = [None, "", "12 + 3 ́", "漢字", "жщ", long_text, long_text]
    assert predict_languages(spark, model, texts) == [
        *3 * [("und", 0, [])],
        ("en", 0, []),
        ("ru", 1, [(0, 2, "ru")]),
        *2 * [("de", 1, [(0, len(long_text), "de")])],
    ]
    docs_df = corpus.make_documents(spark, enumerate(texts))
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row[0] for row in filtered_df.collect()
    ) == [4, 5, 6]


def test_rejects_noise_in_known_script_but_keeps_text_quoting_it(spark, model):
    # The noise is synthetic.
    rng = Random(4)
    gibberish = " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(40))
    encoded = b64encode(rng.randbytes(300)).decode()
    text_with_noise = f"{corpus.generate_text(rng, 100)} {encoded[:40]} {corpus.generate_text(rng, 20)}"
    texts = [
        gibberish,
        encoded,
        text_with_noise,
        *(corpus.generate_text(rng, size, "de") for size in (2, 5, 50)),
    ]
    for lang, score, _ in predict_languages(spark, model, texts[:2]):
        assert lang in model.languages and score < 0.05
    result = filter_by_language_score(
        corpus.make_documents(spark, enumerate(texts)), model
    ).collect()
    assert sorted(row.doc_id for row in result) == [2, 3, 4, 5]


@pytest.mark.parametrize(
    "flood", [[], ["again and " * 50_000], 2000 * ["One line, often copied."]]
)
def test_prose_scores_high_with_scarce_or_repetitive_training_data(spark, flood):
    train_text = (
        "The ferry leaves the harbour in the morning and is back before it gets dark."
    )
    unseen_text = (
        "Most of the passengers work on the island, and some of them bring their dogs. "
        * 20
    )
    model = LanguageModel.fit(
        make_dataframe(
            spark, LABELLED_SCHEMA, [("en", text) for text in (train_text, *flood)]
        )
    )
    assert all(
        score > 0.9
        for _, score, _ in predict_languages(spark, model, [train_text, unseen_text])
    )


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = LanguageModel.fit(make_dataframe(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0, [])]
    assert identify_languages(corpus.make_documents(spark, []), model).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        LanguageModel.fit(
            make_dataframe(spark, LABELLED_SCHEMA, [("a", "a"), ("b", "b")]),
            max_languages=1,
        )


def test_held_out_accuracy_meets_threshold(spark, sample_folder):
    labels = dict(
        queries.read_table(spark, sample_folder, "documents")[
            "doc_id", "lang"
        ].collect()
    )
    result = queries.language_id(spark, sample_folder).collect()
    assert len(result) == len(labels) and all(0 <= row.score <= 1 for row in result)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.97
    )
