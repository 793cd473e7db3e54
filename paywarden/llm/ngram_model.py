"""Count all n-grams of a corpus into a sharded log-frequency Bloom filter.

Each task pre-aggregates its n-gram counts and shuffles them as packed arrays to shards that are
range-partitioned by hash, so a frequent word costs one entry per task. Each shard sizes its filter
for the keys it receives, so the model grows with the corpus and no n-gram is pruned. Shards also
store exact unigram counts as a baseline for the filter's scores.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import (
    lengths_to_offsets,
    chunks,
    concat_ranges,
    find_run_starts,
    count_unique,
)
from paywarden.llm.bloom_counts import build_filter
from paywarden.llm.words import GOLDEN_RATIO_64, NON_SPACE, mix64, split_words
from paywarden.session import get_shuffle_partitions
from paywarden.workspace import saved_with

SHARD_KEYS_SCHEMA = "shard long, lows binary, highs binary"

# Tasks aggregate this many keys at a time. Shards are sized to receive about a million keys each.
_KEYS_PER_FLUSH = 3 * 2**20
_TEXT_BYTES_PER_SHARD = 2**23
_SHARDS_PER_TASK = 4
_END_OF_TEXT = np.uint64(0)


class NgramModel(NamedTuple):
    """A trained model. ``table`` has a row per shard: filter ``cells``, ``tokens``, ``counts``."""

    table: DataFrame
    order: int
    shards: int
    total_tokens: int
    distinct_tokens: int
    filter_bytes: int


def compute_ngram_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-gram ending at each token, for every n up to ``order``.

    Returns the keys, a mask of which n-grams exist, and each text's token count (its words plus
    an end-of-text token). One text's end token also serves as the next text's start token.
    Unigram keys are even and all others are odd.
    """
    words = split_words(texts, NON_SPACE)
    token_counts = words.counts() + 1
    keys = [np.insert(words.hashes(), words.bounds[1:], _END_OF_TEXT) & ~np.uint64(1)]
    for _ in range(1, order):
        keys.append(mix64((np.roll(keys[-1], 1) + 2) * GOLDEN_RATIO_64 + keys[0]) | 1)
    positions = concat_ranges(np.zeros_like(token_counts), token_counts)
    return np.stack(keys), positions >= np.arange(order)[:, None] - 1, token_counts


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard id. Keys are range-partitioned in ascending order."""
    return ((keys >> 32).view(np.int64) * shards) >> 32


def is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 0


def to_shard_local_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to their low 32 bits, except for unigram keys, which keep all 64.

    This halves most of the shuffled data. About one in two thousand of a shard's million n-grams
    then collides with another, which is small compared with the filter's false positive rate.
    """
    return np.where(is_unigram(keys), keys, keys.astype(np.uint32))


def partition_by_shard(
    shards: int, keys: np.ndarray, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Partition ascending ``keys`` and their values into packed columns with one row per shard."""
    shard_ids = get_shard_ids(keys, shards)
    unigram_mask = is_unigram(keys)
    run_starts = find_run_starts(shard_ids)
    split_points = run_starts[1:]
    columns = {
        "lows": np.split(keys.astype(np.uint32), split_points),
        "highs": np.split(
            (keys[unigram_mask] >> 32).astype(np.uint32),
            lengths_to_offsets(unigram_mask)[split_points],
        ),
    } | {name: np.split(array, split_points) for name, array in values.items()}
    return {"shard": pa.array(shard_ids[run_starts])} | {
        name: pack_arrays(columns[name]) for name in columns
    }


def decode_shard_keys(rows: pa.Table) -> np.ndarray:
    """Decode :func:`partition_by_shard` rows, in order, to :func:`to_shard_local_keys` form."""
    keys = unpack_arrays(rows["lows"], np.uint32).astype(np.uint64)
    keys[is_unigram(keys)] |= (
        unpack_arrays(rows["highs"], np.uint32).astype(np.uint64) << 32
    )
    return keys


def pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def unpack_arrays(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, plus one terminator byte per text."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )


def iter_key_batches(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    """Yield the keys of all n-grams in a task's texts, in arrays of bounded size."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        for chunk in chunks(batch["text"]):
            keys, valid_mask, _ = compute_ngram_keys(batch["text"][chunk], order)
            buffer.append(keys[valid_mask])
            if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
                buffer = [np.concatenate(buffer)]
                yield buffer.pop()
    if buffer:
        yield np.concatenate(buffer)


def _to_uint8_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys with uint8 counts. The few counts above 255 span multiple entries."""
    keys, counts = count_unique(keys)
    full_entries, remainders = np.divmod(counts - 1, 255)
    end_offsets = np.cumsum(full_entries + 1)
    partial_counts = np.full(end_offsets[-1], 255, np.uint8)
    partial_counts[end_offsets - 1] = remainders + 1
    return keys.repeat(full_entries + 1), partial_counts


def _build_shard(received: pa.Table) -> pa.Table:
    keys = decode_shard_keys(received)
    sort_indices = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_indices])
    counts = np.add.reduceat(
        unpack_arrays(received["counts"], np.uint8)[sort_indices],
        run_starts,
        dtype=np.int64,
    )
    keys = keys[sort_indices[run_starts]]
    unigram_mask = is_unigram(keys)
    return pa.table(
        {
            "shard": received["shard"][:1],
            "cells": pack_arrays([build_filter(keys, counts)]),
            "tokens": pack_arrays([keys[unigram_mask]]),
            "counts": pack_arrays([counts[unigram_mask]]),
            "total": [int(counts[unigram_mask].sum())],
        }
    )


def train_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in the full ``text`` of each row.

    Texts are split on ASCII whitespace with A-Z lower-cased, and an end-of-text token is appended.
    A null or empty text has only that token. Duplicate rows are each counted, other columns are
    ignored, and empty input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select("text")
    min_shards = _SHARDS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    shards = max(min_shards, count_text_bytes(texts) * order // _TEXT_BYTES_PER_SHARD)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in map(_to_uint8_counts, iter_key_batches(batches, order)):
            yield pa.record_batch(partition_by_shard(shards, keys, counts=counts))

    partial_counts_df = texts.mapInArrow(
        count_ngrams, f"{SHARD_KEYS_SCHEMA}, counts binary"
    )
    shards_df = partial_counts_df.groupBy("shard").applyInArrow(
        _build_shard,
        "shard long, cells binary, tokens binary, counts binary, total long",
    )
    shard_metrics = (
        F.col("total"),
        F.shiftright(F.octet_length("tokens"), 3),
        F.octet_length("cells"),
    )
    table, totals = saved_with(
        shards_df, F.struct(*map(F.sum, shard_metrics)), "ngram-model"
    )
    return NgramModel(
        table.drop("total"), order, shards, *(total or 0 for total in totals)
    )
