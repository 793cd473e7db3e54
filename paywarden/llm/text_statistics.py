"""Document-level text quality statistics for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from paywarden.llm.batches import (
    to_bytes_list,
    to_struct_array,
    count_unique,
    make_text_udf,
)
from paywarden.llm.words import NON_SPACE, rolling_hashes, split_words

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
# Each character class is measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "punctuation_share": _SENTENCE_PUNCTUATION,
    "symbol_share": set(string.punctuation) - set(_SENTENCE_PUNCTUATION),
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES.values()] for b in range(256)],
    float,
)
# Count distinct words per segment, since the ratio over a whole text falls as its length grows.
_WORDS_PER_SEGMENT = 100

STATISTICS = (
    *_CHARACTER_CLASSES,
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def _compute_text_statistics(
    text: bytes, words: np.ndarray, trigrams: np.ndarray
) -> list[float]:
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    segment_ids = np.arange(len(words), dtype=np.uint64) // _WORDS_PER_SEGMENT
    word_count = max(len(words), 1)
    return [
        *(histogram @ _BYTE_CLASS_MATRIX / max(len(text), 1)),
        len(words),
        len(text) / word_count,
        len(words) / max(len(lines), 1),
        len(count_unique(words + segment_ids)[0]) / word_count,
        (count_unique(words)[1].max(initial=1) - 1) / word_count,
        np.count_nonzero(words[1:] == words[:-1]) / word_count,
        (len(trigrams) - len(count_unique(trigrams)[0])) / word_count,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]


def _compute_chunk_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_SPACE)
    hashes = words.hashes()
    trigrams, bounds = rolling_hashes(hashes, words.bounds, 3)
    per_text_args = (
        to_bytes_list(texts),
        np.split(hashes, words.bounds[1:-1]),
        np.split(trigrams, bounds[1:-1]),
    )
    return to_struct_array(
        **dict(
            zip(
                STATISTICS,
                np.array(list(map(_compute_text_statistics, *per_text_args))).T,
            )
        )
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the :data:`STATISTICS`. All fields are 0 for a null or empty text."""
    return make_text_udf(
        _compute_chunk_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)
