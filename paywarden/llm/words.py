"""Tokenize a chunk of texts and compute 64-bit hashes of words and word n-grams.

Only A-Z is lowercased and only ASCII characters delimit words, so everything operates on UTF-8
bytes and no result depends on the Unicode version. Two distinct words or n-grams have a hash
collision probability of one in 2**64.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from paywarden.llm.batches import to_bytes_list, lengths_to_offsets, concat_ranges

# Lookup tables of word bytes. Both exclude whitespace; ALPHANUMERIC also excludes ASCII symbols.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """A chunk of tokenized texts. The words of text ``i`` are ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated, lowercased texts. ``origins`` are the byte offsets of the
    texts in ``data``, and ``starts`` and ``ends`` are the byte offsets of the words.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelled(self, start: int, end: int) -> list[bytes]:
        return [
            self.data[a:b] for a, b in zip(self.starts[start:end], self.ends[start:end])
        ]

    def hashes(self) -> np.ndarray:
        """Hash each word in eight-byte blocks, vectorised across all words."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def split_words(texts: pa.Array, word_byte_table: bytes) -> TokenizedTexts:
    """Tokenize each text using ``word_byte_table``, either ``NON_SPACE`` or ``ALPHANUMERIC``."""
    encoded = to_bytes_list(texts)
    data = b" ".join([b"", *encoded, b" " * 8]).lower()
    text_offsets = 1 + lengths_to_offsets([len(text) + 1 for text in encoded])
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedTexts(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def rolling_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``width`` words, and each text's offsets into the hashes.

    N-grams never span texts. With ``keep_short``, a non-empty text of fewer than ``width`` words
    yields a single n-gram.
    """
    word_counts = np.diff(bounds)
    padded = np.insert(hashes, np.repeat(bounds[1:], width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    window_hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + num_windows]
    ngram_counts = np.maximum(
        word_counts - width + 1, np.minimum(word_counts, int(keep_short))
    )
    text_starts = bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    return mix64(
        window_hashes[concat_ranges(text_starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
