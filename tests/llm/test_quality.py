"""Tests for the quality rule ensemble: held-out accuracy, lasso optimality and compiled scoring."""

import random

import numpy as np
import pytest

from paywarden.llm.quality import QualityModel, train_quality_model
from paywarden.llm.rule_fitting import (
    generate_candidate_rules,
    holds,
    fit_lasso_logistic,
)
from paywarden.llm.text_statistics import STATISTICS, text_statistics
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(size: int, seed: int) -> list[tuple[str, int]]:
    """Generate synthetic prose (label 1) and three kinds of corrupted text (label 0)."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "#$ "),
        lambda text: text[:9] * 40,
    ]
    texts = (random_text(rng, rng.randint(20, 200)) for _ in range(size))
    return [
        (text, 1) if n % 2 else (rng.choice(corruptions)(text), 0)
        for n, text in enumerate(texts)
    ]


def train(spark, examples, **options) -> QualityModel:
    labels_df = make_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    docs_df = with_conflicting_columns(
        documents(spark, (text for text, _ in examples)), "label", "quality"
    )
    return train_quality_model(
        docs_df.union(docs_df), labels_df.union(labels_df), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark, make_labelled_texts(300, seed=1) + [(None, 0), ("x", None), ("y", 7)]
    )


def test_model_classifies_held_out_texts_with_few_rules(spark, model):
    held_out = make_labelled_texts(200, seed=2)
    scores = collect_rows(
        model.score(documents(spark, (text for text, _ in held_out))), "doc_id", "score"
    )
    assert sum((score >= 0.7) == held_out[n][1] for n, score in scores) >= 196
    assert model.examples == 301 and 0 < len(model.describe()) == len(model.rules) < 25


def test_compiled_rules_match_fitted_rules_on_edge_cases(spark, model):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS + [text for text, _ in make_labelled_texts(10, seed=3)]
    )
    stats_df = docs_df.select("doc_id", text_statistics("text").alias("s")).select(
        "doc_id", "s.*"
    )
    features = np.array(collect_rows(stats_df))[:, 1:]
    margins = model.intercept + sum(
        weight * holds(rule, features) for rule, weight in model.rules
    )
    scored_df = model.score(
        with_conflicting_columns(docs_df.union(docs_df), "score", "statistics")
    )
    scores = [score for _, score in collect_rows(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(np.repeat(1 / (1 + np.exp(-margins)), 2))
    assert not features[:2].any() and scored_df.columns == [
        "doc_id",
        "text",
        "statistics",
        "score",
    ]
    plan = get_physical_plan(model.score(docs_df).filter("score > 0.7"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_text_statistics_match_expected_values(spark):
    [[actual]] = (
        documents(spark, ["A a a #1\nA a a #1"])
        .select(text_statistics("text"))
        .collect()
    )
    expected = [
        2 / 17,
        2 / 17,
        7 / 17,
        0,
        2 / 17,
        8,
        17 / 8,
        4,
        2 / 8,
        5 / 8,
        4 / 8,
        2 / 8,
        1 / 2,
    ]
    assert actual.asDict() == pytest.approx(dict(zip(STATISTICS, expected)))


def test_training_sample_is_capped_and_deterministic(spark):
    first, second = (
        train(spark, make_labelled_texts(90, seed=4), max_examples=40) for _ in range(2)
    )
    assert first == second and first.examples == 40


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(spark, label):
    model = train(spark, [(text, label) for text, _ in make_labelled_texts(20, seed=5)])
    [(score,)] = set(
        collect_rows(model.score(documents(spark, EDGE_CASE_TEXTS)), "score")
    )
    assert abs(score - label) < 0.05


def test_training_and_scoring_handle_empty_input(spark):
    model = train(spark, [])
    assert collect_rows(model.score(documents(spark, ["text", None])), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_lasso_converges_on_noisy_conjunctions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 4))
    true_labels = (features[:, 0] > 0.4) & (features[:, 2] <= 0.7)
    labels = (true_labels ^ (rng.random(2000) < 0.1)).astype(float)
    rules = generate_candidate_rules(features, labels, trees=20, depth=3, seed=0)
    design_matrix = np.column_stack(
        [np.ones(2000, bool), *(holds(rule, features) for rule in rules)]
    )
    penalties = np.array([0] + [0.006] * len(rules))
    weights = fit_lasso_logistic(design_matrix, labels, penalties)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-(design_matrix @ weights))) - labels) / 2000
    )
    assert (np.abs(gradient) <= penalties + 5e-4).all()
    assert np.count_nonzero(weights) < len(rules) / 5
    assert np.mean((design_matrix @ weights > 0) == true_labels) > 0.98
