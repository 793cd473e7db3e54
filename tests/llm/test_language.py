"""Tests for language identification on synthetic languages with overlapping alphabets."""

import random

import numpy as np
import pytest

from paywarden.llm import language
from paywarden.llm.language import (
    FtrlParams,
    fit_temperature,
    train_language_identifier,
)
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns

ALPHABETS = {"aa": "aeinorst", "bb": "aeinlkuü", "cc": "aeoблдж語"}
LABELLED_SCHEMA = "text string, lang string"


def make_labelled_texts(num_texts: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    langs = rng.choices(list(ALPHABETS), [10, 3, 1], k=num_texts)
    return [
        (random_text(rng, rng.randint(5, 60), ALPHABETS[lang]), lang) for lang in langs
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_labelled_texts(500, seed=1)
    rows += rows[:1] * 200 + [(None, "dd"), ("123 !", "dd"), ("unlabelled", None)]
    docs = with_conflicting_columns(
        make_df(spark, rows, LABELLED_SCHEMA),
        "label",
        "draw",
        "place",
        "shard",
        "count",
    )
    return train_language_identifier(docs, max_per_language=100, shard_size=80)


def test_predictions_on_unseen_texts_are_accurate_and_calibrated(spark, identifier):
    unseen_df = make_df(spark, make_labelled_texts(300, seed=2), LABELLED_SCHEMA)
    actual = collect_rows(identifier.predict(unseen_df), "lang", "lang_pred", "score")
    accuracy = np.mean([lang == predicted for lang, predicted, _ in actual])
    assert (
        accuracy >= 0.98
        and abs(np.mean([score for *_, score in actual]) - accuracy) < 0.06
    )
    assert identifier.languages == tuple(ALPHABETS)


def test_l1_penalty_produces_sparse_weights(identifier):
    seen_feature_weights = identifier.weights[identifier.idf > 0]
    assert 0 < np.count_nonzero(seen_feature_weights) < 0.8 * seen_feature_weights.size


def test_handles_edge_case_texts_and_reads_past_start_of_long_text(spark, identifier):
    rng = random.Random(3)
    long_text = (
        random_text(rng, 500, ALPHABETS["aa"])
        + " "
        + random_text(rng, 100_000, ALPHABETS["cc"])
    )
    docs = documents(spark, [None, "", " \n", "12 ½ ?! 🌿", "Ж", long_text])
    predictions = identifier.predict(
        with_conflicting_columns(docs.union(docs), "score", "lang_pred", "lang")
    )
    actual = collect_rows(predictions, "doc_id", "lang_pred", "score")
    assert actual[::2] == actual[1::2]
    assert [lang for _, lang, _ in actual[::2]] == ["und"] * 4 + ["cc", "cc"]
    assert all(
        score == 0 if lang == "und" else 1 / 3 < score <= 1 for _, lang, score in actual
    )


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, ["text", None])
    for rows, expected in (([("word", "aa")], ("aa", 1.0)), ([], ("und", 0.0))):
        model = train_language_identifier(make_df(spark, rows, LABELLED_SCHEMA))
        assert collect_rows(model.predict(docs), "lang_pred", "score") == [
            expected,
            ("und", 0.0),
        ]
        assert model.predict(docs.limit(0)).isEmpty()


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = make_df(spark, [("one", "zz"), ("two", "aa")], LABELLED_SCHEMA)
    model = train_language_identifier(docs, ftrl=FtrlParams(l1=100), epochs=1)
    assert collect_rows(model.predict(docs), "lang_pred", "score") == [("aa", 0.5)] * 2


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_identifier(
            make_df(spark, [("a", lang) for lang in ALPHABETS], LABELLED_SCHEMA)
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=(5000, 3))
    labels = (margins + rng.gumbel(size=margins.shape)).argmax(axis=1)
    assert fit_temperature(4 * margins, labels) == pytest.approx(4, rel=0.1)
