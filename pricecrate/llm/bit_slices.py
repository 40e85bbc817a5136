"""Bit-sliced index of integer vectors, with top-k inner product search using bitmap arithmetic.

A *slice* holds one bit of one attribute for all rows, packed 64 rows per word, so each bitwise operation processes
many rows at once (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

_WORD, _NUMBER = np.dtype("<u8"), np.dtype("<i8")
# Queries are batched so that one pass sums about this many bitmap words per attribute bit, which fit in the CPU cache.
_WORDS_PER_PASS = 2**16


class Matches(NamedTuple):
    """Parallel arrays of query indices, matched row ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def best(self, k: int) -> Self:
        """Return the top ``k`` matches per query, breaking ties by the smaller id."""
        order = np.lexsort((self.ids, -self.scores, self.queries))
        sorted_queries = self.queries[order]
        top_k_indices = order[
            np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
        ]
        return Matches(*(values[top_k_indices] for values in self))


class Segment:
    """A bit-sliced block of rows, sorted by ``ids``.

    ``slices[attribute, bit]`` holds that bit (least significant first) of each value minus the attribute's minimum.
    """

    def __init__(self, ids: np.ndarray, minimums: np.ndarray, slices: np.ndarray):
        self.ids = ids
        self.minimums = minimums
        self.slices = slices

    @classmethod
    def of_rows(cls, ids: np.ndarray, values: np.ndarray) -> Self:
        order = np.argsort(ids, kind="stable")
        minimums = values.min(axis=0)
        offsets = np.ascontiguousarray((values[order] - minimums).T)
        bit_positions = range(max(int(offsets.max()).bit_length(), 1))
        return cls(
            ids[order],
            minimums,
            np.stack(
                [_pack_bits(offsets & 1 << bit != 0) for bit in bit_positions], axis=1
            ),
        )

    @classmethod
    def from_bytes(cls, ids: bytes, minimums: bytes, slices: bytes) -> Self:
        ids = np.frombuffer(ids, _NUMBER)
        minimums = np.frombuffer(minimums, _NUMBER)
        return cls(
            ids,
            minimums,
            np.frombuffer(slices, _WORD).reshape(
                len(minimums), -1, (len(ids) + 63) // 64
            ),
        )

    def to_bytes(self) -> dict[str, bytes]:
        arrays = {
            "ids": self.ids.astype(_NUMBER),
            "minimums": self.minimums.astype(_NUMBER),
            "slices": self.slices,
        }
        return {name: array.tobytes() for name, array in arrays.items()}

    @cached_property
    def values(self) -> np.ndarray:
        """The exact vectors, decoded from all slices."""
        offsets = np.zeros((len(self.minimums), len(self.ids)), np.int64)
        for bit in range(self.slices.shape[1]):
            offsets |= (
                _unpack_bits(self.slices[:, bit], len(self.ids)).astype(np.int64) << bit
            )
        return np.ascontiguousarray(offsets.T) + self.minimums

    def search(
        self,
        weights: np.ndarray,
        exclude_ids: np.ndarray | None,
        k: int,
        summed_slices: int,
    ) -> Matches:
        """Return the top ``k`` rows by inner product for each query in ``weights``, skipping its id in ``exclude_ids``.

        Only the ``summed_slices`` most significant slices of each attribute are summed. The dropped bits change the
        difference between two such sums by less than the L1 norm of the weights. So only rows within that margin of
        the k-th highest sum can be in the top k, and these candidates are rescored exactly.
        """
        num_attributes, num_bits, num_words = self.slices.shape
        dropped_bits = max(num_bits - summed_slices, 0)
        quantised = self.slices[:, dropped_bits:]
        operands = np.concatenate([quantised, ~quantised, np.zeros_like(quantised[:1])])
        weights = np.pad(
            weights[:, :num_attributes],
            [(0, 0), (0, max(num_attributes - weights.shape[1], 0))],
        )
        l1_norms = np.abs(weights).sum(axis=1)
        margins = l1_norms + (-l1_norms >> dropped_bits)

        results = []
        batch_size = max(_WORDS_PER_PASS // (num_attributes * num_words), 1)
        for start in range(0, len(weights), batch_size):
            batch = slice(start, start + batch_size)
            sums = weighted_sums(operands, weights[batch])
            row_mask = _pack_bits(
                np.ones(len(self.ids), bool)
                if exclude_ids is None
                else self.ids != exclude_ids[batch, None]
            )
            thresholds = np.maximum(kth_highest(sums, row_mask, k) - margins[batch], 0)
            query_indices, row_indices = np.nonzero(
                _unpack_bits(
                    at_least_bitmap(sums, thresholds) & row_mask, len(self.ids)
                )
            )
            scores = np.einsum(
                "ij,ij->i", self.values[row_indices], weights[batch][query_indices]
            )
            results.append(
                Matches(query_indices + start, self.ids[row_indices], scores).best(k)
            )
        return Matches.joined(results)


def weighted_sums(operands: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return each query's weighted attribute sum, plus a per-query constant, as slices (least significant first).

    ``operands`` holds the attributes' slices, then their complements, which represent the negated attributes,
    and then an all-zero attribute. Each signed digit of a weight adds one operand, shifted to the digit's position.
    """
    attribute_indices = np.arange(weights.shape[1])
    num_bits = operands.shape[1]
    addends = []
    for digits in _signed_digits(weights):
        indices = np.where(
            digits == 0,
            len(operands) - 1,
            attribute_indices + len(attribute_indices) * (digits < 0),
        )
        addends.append(
            np.sort(indices)[:, : max(np.count_nonzero(digits, axis=1).max(), 1)].T
        )

    sums, carries = [], []
    while carries or len(sums) < len(addends) + num_bits - 1:
        bit = len(sums)
        shifted = [
            operands[indices, bit - shift]
            for shift, indices in enumerate(addends)
            if 0 <= bit - shift < num_bits
        ]
        sum_slice, carries = _carry_save_add(np.concatenate(shifted + carries))
        sums.append(sum_slice)
    return sums


def kth_highest(sums: list[np.ndarray], row_mask: np.ndarray, k: int) -> np.ndarray:
    """Find each query's k-th highest sum within ``row_mask`` by radix select, or 0 if it has fewer than ``k`` rows."""
    value = np.zeros(len(sums[0]), np.int64)
    remaining_k = np.full(len(sums[0]), k)
    candidates = row_mask
    for bitmap in reversed(sums):
        higher = candidates & bitmap
        count = np.bitwise_count(higher).sum(axis=1, dtype=np.int64)
        is_bit_set = count >= remaining_k
        value = 2 * value + is_bit_set
        remaining_k = np.where(is_bit_set, remaining_k, remaining_k - count)
        candidates = np.where(is_bit_set[:, None], higher, candidates ^ higher)
    return value


def at_least_bitmap(sums: list[np.ndarray], thresholds: np.ndarray) -> np.ndarray:
    """Return the bitmap of rows whose sum is greater than or equal to their query's threshold."""
    result = ~np.zeros_like(sums[0])
    for bit, bitmap in enumerate(sums):
        result = np.where(
            thresholds[:, None] >> bit & 1, result & bitmap, result | bitmap
        )
    return result


def _signed_digits(weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the non-adjacent form: digits of -1, 0 or 1, least significant first, with the fewest non-zero digits."""
    for _ in range(int(np.abs(weights).max()).bit_length() + 1):
        digits = (weights & 1) * (2 - (weights & 3))
        yield digits
        weights = (weights - digits) >> 1


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position, overwriting them. Return the sum slice and the carries to the next bit."""
    carries = []
    while group_size := len(bitmaps) // 3:
        first = bitmaps[:group_size]
        second = bitmaps[group_size : 2 * group_size]
        bitmaps = bitmaps[2 * group_size :]
        partial_sum = first ^ second
        first &= second
        first |= np.bitwise_and(partial_sum, bitmaps[:group_size], out=second)
        bitmaps[:group_size] ^= partial_sum
        carries.append(first)
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    words = np.zeros((*flags.shape[:-1], (flags.shape[-1] + 63) // 64), _WORD)
    words.view(np.uint8)[..., : (flags.shape[-1] + 7) // 8] = np.packbits(
        flags, axis=-1, bitorder="little"
    )
    return words


def _unpack_bits(bitmaps: np.ndarray, num_rows: int) -> np.ndarray:
    return np.unpackbits(
        bitmaps.view(np.uint8), axis=-1, count=num_rows, bitorder="little"
    ).view(bool)
