"""An FM-index over one shard's sequence of word IDs.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The
Burrows-Wheeler transform is stored in a wavelet tree, and only a sample of the suffix array is
kept. All methods are vectorized over patterns or rows.
"""

import numpy as np

from paywarden.llm.batches import lengths_to_offsets, find_run_starts

_SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Only the last symbol may be 0.

    Each iteration sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied[order]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(rows))
        ranks[tied] = np.repeat(rows[run_starts], run_lengths)
        still_tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = ranks[tied] << 32 | ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.cells = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.before = lengths_to_offsets(np.bitwise_count(self.cells))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.cells[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).view(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self.before[positions >> 6] + np.bitwise_count(
            self.cells[positions >> 6] & low_mask
        )


class WaveletTree:
    """A levelwise wavelet tree: one bit vector per symbol bit, with its nodes stored contiguously.

    ``shifts[level][child]`` is the offset that converts a rank within the level to a position in
    that child.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.depth = max(int(symbols.max()).bit_length(), 1)
        histogram = np.bincount(symbols, minlength=2**self.depth)
        self.levels, self.shifts = [], []
        for bit_index in reversed(range(self.depth)):
            bits = symbols & (1 << bit_index) != 0
            zeros, ones = histogram.reshape(-1, 2, 2**bit_index).sum(axis=2).T
            self.levels.append(_RankBitVector(bits))
            self.shifts.append(
                np.column_stack([np.cumsum(ones) - ones, np.cumsum(zeros)]).ravel()
            )
            is_right_child = np.tile([False, True], len(ones))
            right_mask = np.repeat(
                is_right_child, np.column_stack([zeros, ones]).ravel()
            )
            next_level = np.empty_like(symbols)
            next_level[right_mask], next_level[~right_mask] = symbols.compress(
                bits
            ), symbols.compress(~bits)
            symbols = next_level

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: each symbol's rank at its position plus the smaller-symbol count.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        node = np.zeros_like(positions)
        for bit_index, level, shifts in zip(
            reversed(range(self.depth)), self.levels, self.shifts
        ):
            node = (
                node << 1 | level.at(positions)
                if symbols is None
                else symbols >> bit_index
            )
            ones = level.rank(positions)
            positions = np.where(node & 1, ones, positions - ones) + shifts[node]
        return positions


class FmIndex:
    """An index for exact pattern matching over a sequence of positive integers."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % _SAMPLE_INTERVAL == 0
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[suffixes - 1])
        self.sampled = _RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count for each pattern ``symbols[start:start + length]``.

        Uses backward search and drops a pattern as soon as its row range is empty. Symbols that
        are not in the indexed sequence must be passed as -1.
        """
        row_ranges = np.tile([[0], [self.size]], len(starts))
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - step - 1]
            row_ranges[:, active[next_symbols < 0]] = 0
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            row_ranges[:, active] = self.transform.sorted_place(
                row_ranges[:, active], next_symbols
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self.sampled.at(rows) == 1
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_place(rows[~is_sampled])
        return positions
