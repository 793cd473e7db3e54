"""A log-frequency Bloom filter: approximate counts of 64-bit keys in about two bytes each.

See Talbot and Osborne, "Randomised Language Modelling for Statistical Machine Translation"
(2007). Each count is quantised to its bit length, and the key is inserted once per level up to
that length. A lookup probes successive levels until one fails, so the level is never
underestimated, and is overestimated at the filter's false positive rate of about 2%.
"""

import numpy as np

from paywarden.llm.words import GOLDEN_RATIO_64, mix64

_BITS_PER_INSERTION = 10
_BITS_PER_PROBE = 4
_LEVEL_SALTS = np.arange(1, 64, dtype=np.uint64) * GOLDEN_RATIO_64
_LEVEL_MIDPOINTS = np.append(0, (3 * 2.0 ** np.arange(len(_LEVEL_SALTS)) - 1) / 2)


def _compute_probe(
    keys: np.ndarray, level: int, sizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and bit mask. One block per probe means one memory access."""
    hashes = mix64(keys + _LEVEL_SALTS[level])
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return ((hashes >> 32).view(np.int64) * sizes) >> 32, masks


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter of 64-bit blocks, sized for the given distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    blocks = np.zeros(int(levels.sum()) * _BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(blocks, *_compute_probe(keys, level, len(blocks)))
    return blocks


def query_levels(
    blocks: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the number of consecutive probes each key passes, as uint8; 0 if it is not found.

    ``blocks`` may hold several filters. ``offsets`` and ``sizes`` locate the filter for each key.
    """
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(len(_LEVEL_SALTS)):
        block_indices, masks = _compute_probe(keys[active], level, sizes[active])
        active = active[blocks[offsets[active] + block_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level + 1
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return _LEVEL_MIDPOINTS[levels]
