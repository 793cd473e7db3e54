"""MinHash signatures and exact Jaccard clustering for sets of word shingles."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from paywarden.llm.batches import (
    to_struct_array,
    lengths_to_offsets,
    count_unique,
    make_text_udf,
)
from paywarden.llm.words import NON_SPACE, mix64, rolling_hashes, split_words

# A signature stores the low two bytes of each minimum hash.
DIGIT_BYTES = 2
_MAX_MATMUL_CELLS = 2**21


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes; a shorter text has one."""
    words = split_words(texts, NON_SPACE)
    shingles, offsets = rolling_hashes(
        words.hashes(), words.bounds, width, keep_short=True
    )
    return [
        count_unique(text_shingles)[0]
        for text_shingles in np.split(shingles, offsets[1:-1])
    ]


def _compute_sketches(texts: pa.Array, *, width: int, digits: int) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    # An odd multiplier permutes the 32-bit hashes, which are already uniformly distributed.
    multipliers = mix64(np.arange(1, digits + 1, dtype=np.uint64)).astype(np.uint32) | 1
    signatures = np.zeros((len(shingle_sets), digits), np.uint16)
    min_hashes = np.array(
        [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
    )
    signatures[sizes > 0] = min_hashes.T.astype(np.uint16)
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
        ),
        signature=pa.array([signature.tobytes() for signature in signatures]),
    )


def sketch(text: Column | str, width: int, digits: int) -> Column:
    """Return a struct of the shingle set's ``n_shingles``, 128-bit ``digest`` and ``signature``."""
    return_type = "n_shingles long, digest binary, signature binary"
    return make_text_udf(
        partial(_compute_sketches, width=width, digits=digits), return_type
    )(text)


def cluster_by_jaccard(sets: Sequence[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component of Jaccard-similar sets.

    Intended for a small number of sets. Intersection sizes are computed as a matrix product over
    the shingles that occur in more than one set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    columns = np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]] - 1
    intersections = np.diag(sizes)
    block_size = max(1, min(_MAX_MATMUL_CELLS // len(sets), is_shared.sum()))
    for start in range(0, is_shared.sum(), block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros((len(sets), block_size), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    adjacency = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )
    labels = np.arange(len(sets))
    while (
        (min_labels := np.where(adjacency, labels, len(sets)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels
