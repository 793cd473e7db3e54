"""Tests for word tokenisation and hashing, checked against regex reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paywarden.llm.batches import chunks
from paywarden.llm.words import ALPHANUMERIC, NON_SPACE, rolling_hashes, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, plain_words, spaced_words

TEXTS = st.lists(st.none() | st.text() | st.text("aAb \n.É", max_size=90), max_size=6)


def assert_one_to_one(values, hashes) -> None:
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    "table, split", [(NON_SPACE, spaced_words), (ALPHANUMERIC, plain_words)]
)
@settings(max_examples=150)
@given(texts=TEXTS, keep_short=st.booleans())
def test_words_and_ngrams_match_regex_reference(table, split, texts, keep_short):
    words = split_words(pa.array(texts, pa.string()), table)
    expected = [split(text) for text in texts]
    assert words.spelled(0, len(words.starts)) == [
        w.encode() for tokens in expected for w in tokens
    ]
    hashes, offsets = rolling_hashes(words.hashes(), words.bounds, 3, keep_short)
    ngrams_per_text = [
        list(zip(tokens, tokens[1:], tokens[2:]))
        or [tuple(tokens)] * (keep_short and bool(tokens))
        for tokens in expected
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_per_text))
    assert_one_to_one(
        [ngram for ngrams in ngrams_per_text for ngram in ngrams], hashes.tolist()
    )


def test_word_hash_depends_on_every_byte():
    words = ["\0" * size for size in range(1, 50)]
    words += [
        "a" * pos + "b" + "a" * (n - pos) for n in range(50) for pos in range(n + 1)
    ]
    hashes = split_words(pa.array([" ".join(words * 2)]), NON_SPACE).hashes()
    assert_one_to_one(words * 2, hashes.tolist())


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    slices = list(chunks(texts, 1000))
    assert len(slices) > 3
    assert [
        text for chunk in slices for text in texts[chunk].to_pylist()
    ] == EDGE_CASE_TEXTS * 3
