"""Detect and remove passages of benchmark items in training text.

Each task splits its texts into shards, builds a word-level FM-index per shard and searches it for
every benchmark window (word n-gram). The corpus is never shuffled. The benchmark is broadcast in
blocks of bounded size, and the corpus is scanned once per block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import (
    to_list_array,
    to_struct_array,
    find_sorted_indices,
    concat_ranges,
    find_run_starts,
    count_unique,
    make_text_udf,
    temp_column_name,
    with_struct_fields,
)
from paywarden.llm.fm_index import FmIndex
from paywarden.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    rolling_hashes,
    split_words,
)
from paywarden.workspace import saved

_SPANS_TYPE = (
    "array<struct<first_word:long,end_word:long,first_byte:long,end_byte:long>>"
)
# FM-index symbols: the separator between texts, and the lowest symbol assigned to a word.
_BOUNDARY, _FIRST_WORD = 1, 2


def _unique_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the (left, right) pairs. Values must fit in 32 bits."""
    return np.divmod(count_unique(left << 32 | right)[0], 2**32)


def _build_window_index(items: pa.Table, width: int) -> dict:
    """Index the items' distinct windows as word ID sequences, with the items containing each."""
    words = split_words(items["text"], ALPHANUMERIC)
    word_hashes = words.hashes()
    window_hashes, bounds = rolling_hashes(
        word_hashes, words.bounds, width, keep_short=True
    )
    window_counts = np.diff(bounds)
    _, first_indices, window_ids = np.unique(
        window_hashes, return_index=True, return_inverse=True
    )
    vocabulary, word_ids = np.unique(word_hashes, return_inverse=True)
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    window_ids, item_indices = _unique_pairs(
        window_ids, np.repeat(encoded_ids.indices.to_numpy(), window_counts)
    )
    return {
        "vocabulary": vocabulary,
        "spelling": word_ids,
        "starts": concat_ranges(words.bounds[:-1], window_counts)[first_indices],
        "lengths": np.repeat(np.minimum(words.counts(), width), window_counts)[
            first_indices
        ],
        "owner_bounds": np.append(find_run_starts(window_ids), len(window_ids)),
        "owners": item_indices,
        "item_ids": encoded_ids.dictionary,
    }


def _find_occurrences(
    words: TokenizedTexts, window_index: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window ID, text index and shard-relative word offset of every window match."""
    vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
    fm_index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _BOUNDARY))
    vocab_indices = find_sorted_indices(vocabulary, window_index["vocabulary"])
    symbols = np.where(vocab_indices < 0, -1, vocab_indices + _FIRST_WORD)[
        window_index["spelling"]
    ]
    first_rows, counts = fm_index.search(
        symbols, window_index["starts"], window_index["lengths"]
    )
    positions = fm_index.locate(concat_ranges(first_rows, counts))
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    return (
        np.repeat(np.arange(len(counts)), counts),
        text_indices,
        positions - text_indices,
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges into a list of spans per text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_new_span = starts > np.roll(max_ends, 1)
    is_new_span[find_run_starts(text_indices)] = True
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    text_indices = text_indices[is_new_span]
    spans = to_struct_array(
        first_word=starts - words.bounds[text_indices],
        end_word=ends - words.bounds[text_indices],
        first_byte=words.starts[starts] - words.origins[text_indices],
        end_byte=words.ends[ends - 1] - words.origins[text_indices],
    )
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(words.bounds))), spans
    )


def _search_shard(
    texts: pa.Array, earlier: pa.ListArray, *, sent: Broadcast
) -> pa.Array:
    """Match a shard against the broadcast benchmark block and merge in the ``earlier`` spans."""
    window_index = sent.value
    words = split_words(texts, ALPHANUMERIC)
    window_ids, text_indices, starts = _find_occurrences(words, window_index)
    ends = starts + window_index["lengths"][window_ids]
    text_offsets = np.repeat(words.bounds[:-1], earlier.value_lengths().to_numpy())
    starts = np.append(
        starts, text_offsets + earlier.flatten().field("first_word").to_numpy()
    )
    ends = np.append(
        ends, text_offsets + earlier.flatten().field("end_word").to_numpy()
    )
    text_indices, window_ids = _unique_pairs(text_indices, window_ids)
    item_offsets = window_index["owner_bounds"][window_ids]
    item_counts = window_index["owner_bounds"][window_ids + 1] - item_offsets
    text_indices, item_indices = _unique_pairs(
        np.repeat(text_indices, item_counts),
        window_index["owners"][concat_ranges(item_offsets, item_counts)],
    )
    bounds = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return to_struct_array(
        n_words=words.counts(),
        spans=_merge_spans(words, starts, ends),
        item_ids=to_list_array(bounds, window_index["item_ids"].take(item_indices)),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    one_in: int = 20,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Annotate each document with the overlap of its full ``text`` and the ``benchmark``.

    ``benchmark`` has the columns (item_id, text). Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Every n-gram of ``window`` words in an item is
    searched for; shorter items must match in full. The following columns are added, replacing any
    with the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    - ``spans``: the runs of matched words, as 0-based word and UTF-8 byte offsets.
    - ``item_ids``: the distinct matching items, in ascending order.
    - ``contaminated``: whether there is a match and at least ``1 / one_in`` of the words match.

    A null text or item is treated as empty. Duplicate documents are kept, and duplicate items are
    deduplicated. An item with a null ID still matches but is omitted from ``item_ids``. An empty
    benchmark matches nothing.

    Args:
        shard_bytes: bytes of text per FM-index. A longer text is indexed without being split.
        block_bytes: bytes of benchmark text to broadcast at a time.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select("item_id", "text").distinct()
    ids_type = f"array<{items.dtypes[0][1]}>"
    num_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    result_col = temp_column_name()
    spans_col = temp_column_name()
    ids_col = temp_column_name()
    docs = docs.withColumns(
        {spans_col: F.array().cast(_SPANS_TYPE), ids_col: F.array().cast(ids_type)}
    )
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(block_items.toArrow(), window)
        )
        return_schema = f"n_words long, spans {_SPANS_TYPE}, item_ids {ids_type}"
        search_udf = make_text_udf(
            partial(_search_shard, sent=index_broadcast), return_schema, shard_bytes
        )
        docs = docs.withColumn(result_col, search_udf("text", spans_col)).withColumns(
            {
                spans_col: F.col(result_col)["spans"],
                ids_col: F.array_union(ids_col, F.col(result_col)["item_ids"]),
            }
        )
        if block < num_blocks - 1:
            docs = saved(docs, "partly-searched")
            index_broadcast.destroy()
    n_words = F.col(result_col)["n_words"]
    n_hit = F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    contamination = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.col(spans_col).alias("spans"),
        F.sort_array(F.array_compact(ids_col)).alias("item_ids"),
        ((n_hit > 0) & (one_in * n_hit >= n_words)).alias("contaminated"),
    )
    return with_struct_fields(docs, contamination).drop(result_col, spans_col, ids_col)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` found by :func:`find_contamination`, leaving other text unchanged."""
    segment_starts = F.concat(F.array(F.lit(0).cast("long")), spans["end_byte"])
    segment_ends = F.concat(
        spans["first_byte"], F.array(F.octet_length(text).cast("long"))
    )

    def concat_segments(args: Column) -> Column:
        segments = F.zip_with(
            args.firsts,
            args.ends,
            lambda start, end: args.data.substr(start + 1, end - start),
        )
        return F.array_join(segments.cast("array<string>"), "")

    # Pass the inputs as a struct: referenced directly inside a lambda, the text column could
    # resolve to an output column that replaces it.
    inputs = F.struct(
        text.cast("binary").alias("data"),
        segment_starts.alias("firsts"),
        segment_ends.alias("ends"),
    )
    return F.when(
        F.size(spans) > 0, F.transform(F.array(inputs), concat_segments)[0]
    ).otherwise(text)
