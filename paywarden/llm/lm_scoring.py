"""Text scoring with n-gram counts stored in a log-frequency Bloom filter.

A model within the size limit is broadcast, so scoring needs no shuffle. For a larger model, each
batch of texts shuffles its distinct n-grams to the model's shards to look up their counts. Both
strategies query the same filters and produce identical scores.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import (
    lengths_to_offsets,
    chunks,
    find_sorted_indices,
    count_unique,
)
from paywarden.llm.bloom_counts import query_levels, estimate_counts
from paywarden.llm.ngram_model import (
    SHARD_KEYS_SCHEMA,
    NgramModel,
    partition_by_shard,
    is_unigram,
    iter_key_batches,
    compute_ngram_keys,
    pack_arrays,
    decode_shard_keys,
    get_shard_ids,
    count_text_bytes,
    unpack_arrays,
    to_shard_local_keys,
)

_FIGURES = "n_tokens long, n_known long, base_score double, score double"
_ARRAYS = {"cells": np.uint64, "tokens": np.uint64, "counts": np.int64}
# N-grams are deduplicated per batch, so larger batches need fewer lookups overall.
_ROUTED_BATCH_BYTES = 2**24

# Maps sorted keys to their Bloom filter levels and exact unigram counts.
CountLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Smoothing(NamedTuple):
    """Interpolated smoothing: a context seen c times has weight ``trust * c / (c + doubt)``.

    The remaining weight goes to the next lower order, down to add-one smoothed unigram frequencies.
    """

    trust: float = 0.7
    doubt: float = 100.0


class _Scorer(NamedTuple):
    order: int
    total_tokens: int
    distinct_tokens: int
    smoothing: Smoothing

    def figures(
        self, rows: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        keys, is_valid, lengths = compute_ngram_keys(rows["text"], self.order)
        unique_keys, inverse = np.unique(keys[is_valid], return_inverse=True)
        levels, exact_counts = lookup_counts(unique_keys)
        counts = np.zeros(keys.shape)
        counts[is_valid] = np.minimum(estimate_counts(levels), self.total_tokens)[
            inverse
        ]
        exact_counts = exact_counts[inverse[: keys.shape[1]]]
        denominator = self.total_tokens + self.distinct_tokens + 1
        probs = (counts[0] + 1) / denominator
        for n in range(1, self.order):
            context_counts = np.roll(counts[n - 1], 1) * is_valid[n]
            # An n-gram can't outnumber its prefix or suffix; capping removes many false positives.
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            scale = self.smoothing.trust / (context_counts + self.smoothing.doubt)
            probs += scale * (counts[n] - context_counts * probs)
        starts = lengths_to_offsets(lengths)[:-1]
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10((exact_counts + 1) / denominator), starts
                ),
                "score": np.add.reduceat(np.log10(probs), starts),
            }
        )


def _lookup_exact_counts(
    tokens: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    unigram_indices = np.flatnonzero(is_unigram(keys))
    token_indices = find_sorted_indices(tokens, keys[unigram_indices])
    exact_counts = np.zeros(len(keys), np.int64)
    exact_counts[unigram_indices[token_indices >= 0]] = counts[
        token_indices[token_indices >= 0]
    ]
    return exact_counts


def _collect_model(model: NgramModel) -> tuple[np.ndarray, ...]:
    """Collect the filter offsets, then the cells, tokens and counts concatenated in shard order."""
    sizes = {name: np.zeros(model.shards, np.int64) for name in _ARRAYS}
    # An empty shard has no row and is treated as a filter with one empty cell.
    sizes["cells"][:] = 1
    for row in model.table.select(
        "shard", *(F.length(n).alias(n) for n in _ARRAYS)
    ).collect():
        for name in _ARRAYS:
            sizes[name][row["shard"]] = row[name] // 8
    offsets = {name: lengths_to_offsets(sizes[name]) for name in _ARRAYS}
    arrays = {
        name: np.zeros(offsets[name][-1], dtype) for name, dtype in _ARRAYS.items()
    }
    for row in model.table.toLocalIterator():
        for name, dtype in _ARRAYS.items():
            start, end = offsets[name][row["shard"] :][:2]
            arrays[name][start:end] = np.frombuffer(row[name], dtype)
    return offsets["cells"], *arrays.values()


def _score_with_broadcast(
    texts: DataFrame, model: NgramModel, scorer: _Scorer, schema: str
) -> DataFrame:
    bc_model = texts.sparkSession.sparkContext.broadcast(_collect_model(model))

    def lookup_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets, cells, tokens, counts = bc_model.value
        shard_ids = get_shard_ids(keys, len(offsets) - 1)
        levels = query_levels(
            cells,
            to_shard_local_keys(keys),
            offsets[shard_ids],
            np.diff(offsets)[shard_ids],
        )
        return levels, _lookup_exact_counts(tokens, counts, keys)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                scorer.figures(batch[chunk], lookup_counts)
                for chunk in chunks(batch["text"])
            )

    return texts.mapInArrow(score_partition, schema)


def _lookup_shard_counts(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Return a one-byte filter level per requested key and an exact count per unigram."""
    keys = decode_shard_keys(asked)
    cells, tokens, counts = (
        unpack_arrays(shard[name], dtype) for name, dtype in _ARRAYS.items()
    )
    cells = cells if len(cells) else np.zeros(1, np.uint64)
    levels = query_levels(
        cells, keys, np.zeros(len(keys), int), np.full(len(keys), len(cells))
    )

    def pack_by_request(values: np.ndarray, key_col: str) -> pa.Array:
        ends = np.cumsum(pc.binary_length(asked[key_col]).to_numpy() // 4)
        return pack_arrays(np.split(values, ends)[:-1])

    return pa.table(
        {
            "asker": asked["asker"],
            "answerer": asked["shard"],
            "levels": pack_by_request(levels, "lows"),
            "exact": pack_by_request(
                _lookup_exact_counts(tokens, counts, keys[is_unigram(keys)]), "highs"
            ),
        }
    )


def _score_with_shuffle(
    texts: DataFrame, model: NgramModel, scorer: _Scorer, schema: str
) -> DataFrame:
    n_shards = model.shards
    n_batches = count_text_bytes(texts) // _ROUTED_BATCH_BYTES + 1
    # Replicate the shards so that each replica serves less than two batches' worth of lookups.
    n_replicas = max(n_batches // n_shards, 1)

    def get_distinct_keys(batch: pa.Table) -> np.ndarray:
        key_batches = iter_key_batches(batch.to_batches(), scorer.order)
        return count_unique(
            np.concatenate([count_unique(keys)[0] for keys in key_batches])
        )[0]

    def build_requests(batch: pa.Table) -> pa.Table:
        columns = partition_by_shard(n_shards, get_distinct_keys(batch))
        return pa.table(
            {**columns, "asker": pa.repeat(batch["batch"][0], len(columns["shard"]))}
        )

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        # Responses sorted by shard line up with the sorted keys, so keys need not be shuffled back.
        batch_keys = get_distinct_keys(batch)
        responses = responses.sort_by("answerer")
        levels = unpack_arrays(responses["levels"], np.uint8)
        exact_counts = np.zeros(len(batch_keys), np.int64)
        exact_counts[is_unigram(batch_keys)] = unpack_arrays(
            responses["exact"], np.int64
        )

        def lookup_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = np.searchsorted(batch_keys, keys)
            return levels[indices], exact_counts[indices]

        row_chunks = (
            rows[chunk] for rows in batch.to_batches() for chunk in chunks(rows["text"])
        )
        return pa.Table.from_batches(
            [scorer.figures(rows, lookup_counts) for rows in row_chunks]
        )

    batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches))
    batched = texts.withColumn("batch", batch_id).groupBy("batch")
    requests = batched.applyInArrow(build_requests, f"{SHARD_KEYS_SCHEMA}, asker long")
    requests = requests.withColumn("copy", (F.col("asker") % n_replicas).cast("int"))
    replicas = model.table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    responses = (
        requests.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(
            _lookup_shard_counts,
            "asker long, answerer long, levels binary, exact binary",
        )
    )
    return batched.cogroup(responses.groupBy("asker")).applyInArrow(score_batch, schema)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Score the full text of each row of ``docs`` (doc_id, text), returning one row per input row.

    ``score`` is the text's log10 probability under the filter's smoothed n-gram counts, and
    ``base_score`` is its log10 probability under exact unigram counts with add-one smoothing.
    ``n_known`` is how many of its ``n_tokens`` are in the model's vocabulary. A null text is scored
    as an empty one, which has one token. Duplicate rows and null ids are kept, and other columns
    are ignored. If the vocabulary is empty, every token is the unknown token and all scores are 0.
    """
    if not (0 <= smoothing.trust < 1 and smoothing.doubt > 0):
        raise ValueError("trust must be from 0 to below 1, and doubt above 0")
    texts = docs.select("doc_id", "text")
    scorer = _Scorer(model.order, model.total_tokens, model.distinct_tokens, smoothing)
    can_broadcast = (
        model.filter_bytes + 16 * model.distinct_tokens <= max_broadcast_bytes
    )
    score_fn = _score_with_broadcast if can_broadcast else _score_with_shuffle
    return score_fn(texts, model, scorer, f"doc_id {texts.dtypes[0][1]}, {_FIGURES}")
