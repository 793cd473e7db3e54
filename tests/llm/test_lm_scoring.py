"""Tests for Bloom filter language models against exact in-memory n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from paywarden.llm import lm_scoring
from paywarden.llm.bloom_counts import build_filter, query_levels, estimate_counts
from paywarden.llm.lm_scoring import Smoothing, score_texts
from paywarden.llm.ngram_model import train_ngram_model
from paywarden.session import overridden
from tests.builders import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    documents,
    spaced_words,
    with_conflicting_columns,
)

BOUNDARY_TOKEN = " "


def make_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    words = [rng.randrange(200)]
    while len(words) < num_words:
        words.append((7 * words[-1] + rng.randrange(3)) % 200)
    return " ".join(f"W{word}" for word in words)


def ngrams_per_token(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = [BOUNDARY_TOKEN, *spaced_words(text), BOUNDARY_TOKEN]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def expected_scores(train_texts: list, texts: list, order: int) -> list[tuple]:
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in ngrams_per_token(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    normalizer, (max_weight, pseudocount) = (
        sum(unigram_counts) + len(unigram_counts) + 1,
        Smoothing(),
    )

    def quantized_count(ngram: tuple) -> float:
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def probability(ngrams: list[tuple]) -> float:
        if len(ngrams) == 1:
            return (quantized_count(ngrams[0]) + 1) / normalizer
        context_count = quantized_count(ngrams[-1][:-1])
        weight = max_weight * context_count / (context_count + pseudocount)
        return weight * quantized_count(ngrams[-1]) / max(context_count, 1) + (
            1 - weight
        ) * probability(ngrams[:-1])

    return [
        (
            doc_id,
            len(token_ngrams),
            sum(counts[ngrams[0]] > 0 for ngrams in token_ngrams),
            math.fsum(
                math.log10((counts[ngrams[0]] + 1) / normalizer)
                for ngrams in token_ngrams
            ),
            math.fsum(math.log10(probability(ngrams)) for ngrams in token_ngrams),
        )
        for doc_id, token_ngrams in enumerate(
            ngrams_per_token(text, order) for text in texts
        )
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_sharded_scores_match_exact_counts(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "_ROUTED_BATCH_BYTES", 5000)
    rng = random.Random(order)
    train_texts = [make_markov_text(rng, 300) for _ in range(100)] + EDGE_CASE_TEXTS[
        :-1
    ] * 2
    texts = (
        [make_markov_text(rng, 300) for _ in range(20)]
        + EDGE_CASE_TEXTS
        + ["never seen"]
    )
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "batch", "shard", "keys"
    )
    with overridden(spark, SMALL_ARROW_BATCH_CONF):
        model = train_ngram_model(
            with_conflicting_columns(documents(spark, train_texts), "shard"), order
        )
        actual = collect_rows(score_texts(docs, model))
    assert "Exchange" not in get_physical_plan(score_texts(docs, model))
    assert_same_rows(
        collect_rows(score_texts(docs, model, max_broadcast_bytes=0)), actual
    )
    expected = expected_scores(train_texts, texts, order)
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    assert [row[4] for row in actual[:20]] == pytest.approx(
        [row[4] for row in expected[:20]], 0.02
    )
    assert all(math.isfinite(score) and score < 0 for *_, score in actual)


def test_word_order_affects_model_score_but_not_baseline(spark):
    rng = random.Random(0)
    model = train_ngram_model(
        documents(spark, [make_markov_text(rng, 300) for _ in range(100)])
    )
    text = make_markov_text(rng, 200)
    docs = documents(spark, [text, " ".join(rng.sample(text.split(), 200))])
    (*_, baseline, ordered_score), (*_, shuffled_baseline, shuffled_score) = (
        collect_rows(score_texts(docs, model))
    )
    assert (
        baseline == pytest.approx(shuffled_baseline)
        and ordered_score > baseline + 100 > shuffled_score + 100
    )


def test_counts_stay_exact_around_uint8_limit(spark):
    counts = 1, 254, 255, 256, 510, 511, 70_000
    train_texts = ["".join(f"w{n} " * n for n in counts)]
    texts = [f"w{n}" for n in counts]
    model = train_ngram_model(documents(spark, train_texts))
    actual = collect_rows(score_texts(documents(spark, texts), model).drop("score"))
    assert model.total_tokens == sum(counts) + 1
    assert_same_rows(
        actual, [row[:4] for row in expected_scores(train_texts, texts, 2)]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_handles_empty_tables_duplicate_rows_and_null_ids(spark, max_broadcast_bytes):
    model = train_ngram_model(documents(spark, []))
    docs = make_df(
        spark, [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
    )
    scored_df = score_texts(docs, model, max_broadcast_bytes=max_broadcast_bytes)
    assert collect_rows(scored_df) == [
        (1, 3, 0, 0.0, 0.0),
        (1, 3, 0, 0.0, 0.0),
        (None, 1, 0, 0.0, 0.0),
    ]
    assert score_texts(
        docs.limit(0), model, max_broadcast_bytes=max_broadcast_bytes
    ).isEmpty()


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = np.append(rng.zipf(1.6, 20_000).clip(max=2**40), np.zeros(20_000, int))
    bloom_filter = build_filter(keys[:20_000], counts[:20_000])
    levels = query_levels(
        bloom_filter, keys, np.zeros(40_000, int), np.full(40_000, len(bloom_filter))
    )
    level_errors = np.frexp(estimate_counts(levels))[1] - np.frexp(counts)[1]
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.03
