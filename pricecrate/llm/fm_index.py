"""An FM-index over one shard of word ids (Ferragina and Manzini, "Indexing Compressed Text", 2005).

All operations are vectorized over arrays of queries.
"""

import numpy as np

NO_SYMBOL = -1

_SAMPLE_INTERVAL = 16


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class FMIndex:
    """Finds all occurrences of patterns in a sequence of positive symbols, without storing the sequence.

    The Burrows-Wheeler transform is stored as a wavelet matrix: one bit vector per symbol bit, least significant
    first, with a stable partition that moves the zeros to the front between levels. The last level is therefore
    sorted by symbol, and following the ranks down the levels gives the row of the suffix that is one symbol longer.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)

        is_sampled = suffixes % _SAMPLE_INTERVAL == 0
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

        self._levels, bwt = [], text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = (bwt & 1 << level).astype(bool)
            self._levels.append(BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of sorted suffixes that start with each pattern, using backward search.

        Each pattern is a row of symbols, padded with ``NO_SYMBOL``. Its symbols must occur in the indexed sequence.
        """
        ranges = np.tile([[0], [self._size]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((symbols != NO_SYMBOL) & (ranges[0] < ranges[1]))
            ranges[:, active] = self._extend(ranges[:, active], symbols[active])
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each suffix in ``rows`` by extending it left to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._sampled_rows[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            rows = self._extend(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions

    def _extend(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the rows reached by prepending ``symbols``, or by default each row's preceding symbol (LF mapping)."""
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(rows)
            is_one = bits[rows] if symbols is None else symbols >> level & 1
            rows = np.where(is_one, bits.zeros + ranks, rows - ranks)
        return rows


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. ``text`` must end with a unique smallest symbol.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that are still tied.
    """
    order = np.arange(len(text))
    ranks = text.astype(np.int64)
    tied, prefix_length = np.arange(len(text)), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        order[tied] = suffixes = suffixes[key_order]
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length = 2 * prefix_length
    return order
