"""Shingle sets and near-duplicate detection within one tile (a bounded group of texts)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pricecrate.llm import setsketch
from pricecrate.llm.words import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    Words,
    counts_to_offsets,
    expand_ranges,
)

_MAX_PAIRS_PER_BATCH = 4096
_BITSET_WORDS_PER_BATCH = _COUNTS_AT_ONCE = 2**20
# Matrix multiplication counts one value for this many pairs in the time an index lookup takes for one pair.
_PAIRS_PER_LOOKUP = 400


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least ``min_percent`` over ``shingle_words``-word shingles.

    The LSH bands and the sketch estimate are each tuned to miss a pair at the threshold with probability at most
    ``miss_probability``, and a more similar pair far less often. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80
    registers: int = 200
    miss_probability: float = 1e-6

    @cached_property
    def band_width(self) -> int:
        return setsketch.band_width(
            self.registers, self.min_percent / 100, self.miss_probability
        )

    @property
    def bands(self) -> int:
        return self.registers // self.band_width


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = Words(texts, WHITE_SPACE, lower=True)
    starts = words.window_starts(shingle_words)
    text_hashes = np.split(
        words.window_hashes(shingle_words)[starts],
        np.searchsorted(starts, words.offsets[1:-1]),
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in map(np.sort, text_hashes)
    ]


def link_near_duplicates(
    shingle_sets: Sequence[np.ndarray],
    registers: np.ndarray,
    labels: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return label pairs (edges) that connect the near-duplicates in a tile. There are fewer edges than texts.

    Texts with the same label are already known to be connected. A pair must share an LSH band, pass the joint
    likelihood filter, and then pass the exact Jaccard check on the full sets.
    """
    unique_labels, roots = np.unique(labels, return_inverse=True)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    candidate_mask = np.triu(_shares_lsh_band(registers, config), 1) & (
        roots[:, None] != roots
    )
    candidates = np.flatnonzero(candidate_mask)
    bitsets = None

    while len(candidates):
        left, right = np.divmod(candidates[:_MAX_PAIRS_PER_BATCH], len(shingle_sets))
        candidates = candidates[_MAX_PAIRS_PER_BATCH:]
        left, right = np.compress(roots[left] != roots[right], [left, right], axis=1)
        likelihood = setsketch.JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_likely = likelihood.allows(config.min_percent / 100, config.miss_probability)
        left, right = left[is_likely], right[is_likely]
        if len(left):
            bitsets = _build_bitsets(shingle_sets) if bitsets is None else bitsets
            overlap = _intersection_sizes(bitsets, left, right)
            is_match = 100 * overlap >= config.min_percent * (
                sizes[left] + sizes[right] - overlap
            )
            roots = _united(roots, left[is_match], right[is_match])
    return np.column_stack([labels, unique_labels[roots]])[
        labels != unique_labels[roots]
    ]


def link_near_duplicates_by_diff(
    diffs: pa.ListArray,
    sizes: np.ndarray,
    labels: np.ndarray,
    blocks: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Exact variant of ``link_near_duplicates`` for sets of known ``sizes``, encoded as diffs from one reference set.

    The symmetric difference of two sets equals the symmetric difference of their diffs. If the sets come from two
    blocks, only cross-block pairs are compared.
    """
    unique_labels, roots = np.unique(labels, return_inverse=True)
    diff_sizes = diffs.value_lengths().to_numpy().astype(np.int64)
    percent = config.min_percent
    # A pair meets the threshold if the weighted overlap of its diffs covers the sum of its two deficits.
    deficits = (100 + percent) * diff_sizes - (100 - percent) * sizes.astype(np.int64)
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    for rows, overlap in _iter_intersection_counts(diffs.take(left), diffs.take(right)):
        left_deficits = deficits[left[rows]]
        right_deficits = deficits[right]
        min_overlap = (
            (left_deficits + right_deficits.min()) // (200 + 2 * percent)
        ).astype(overlap.dtype)
        i, j = np.nonzero(overlap >= min_overlap[:, None])
        is_match = (200 + 2 * percent) * overlap[i, j].astype(
            np.int64
        ) >= left_deficits[i] + right_deficits[j]
        roots = _united(roots, left[rows][i[is_match]], right[j[is_match]])
    return np.column_stack([labels, unique_labels[roots]])[
        labels != unique_labels[roots]
    ]


def _iter_intersection_counts(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch of ``left`` sets as a slice, along with its intersection sizes with every ``right`` set.

    Values shared by many pairs are counted by dense matrix multiplication, and the rest through an inverted index.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    set_ids = [
        np.repeat(np.arange(len(side)), side.value_lengths()) for side in (left, right)
    ]
    freqs = [
        np.bincount(side_codes, minlength=len(encoded.dictionary))
        for side_codes in codes
    ]
    is_dense = freqs[0] * freqs[1] > max(
        len(left) * len(right) // _PAIRS_PER_LOOKUP, len(left) + len(right)
    )
    dense = [
        np.zeros((len(side), np.count_nonzero(is_dense)), np.float32)
        for side in (left, right)
    ]
    for matrix, side_ids, side_codes in zip(dense, set_ids, codes, strict=True):
        matrix[
            side_ids[is_dense[side_codes]],
            (np.cumsum(is_dense) - 1)[side_codes[is_dense[side_codes]]],
        ] = 1

    postings = set_ids[1][np.argsort(codes[1])]
    offsets = counts_to_offsets(freqs[1])
    rare_set_ids = set_ids[0][~is_dense[codes[0]]]
    rare_codes = codes[0][~is_dense[codes[0]]]
    cost = counts_to_offsets(
        len(right)
        + np.bincount(rare_set_ids, freqs[1][rare_codes], len(left)).astype(np.int64)
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(cost[:-1] // _COUNTS_AT_ONCE)) + 1, len(left)]
    ):
        batch = slice(*np.searchsorted(rare_set_ids, [start, end]))
        range_ids, indices = expand_ranges(
            offsets[rare_codes[batch]], offsets[rare_codes[batch] + 1]
        )
        overlap = (dense[0][start:end] @ dense[1].T).astype(np.int32)
        np.add.at(
            overlap.reshape(-1),
            (rare_set_ids[batch][range_ids] - start) * len(right) + postings[indices],
            np.int32(1),
        )
        yield slice(start, end), overlap


def _shares_lsh_band(registers: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    bands = registers[:, : config.bands * config.band_width].reshape(
        len(registers), config.bands, -1
    )
    band_hashes = bands @ np.cumprod(np.full(config.band_width, GOLDEN_RATIO_64))
    shares_band = np.zeros((len(band_hashes), len(band_hashes)), bool)
    for band in np.ascontiguousarray(band_hashes.T):
        shares_band |= band[:, None] == band
    return shares_band


def _build_bitsets(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset with one bit per shingle that occurs in at least two sets."""
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[is_shared]
    bit_pos = np.cumsum(counts > 1)[codes[is_shared]]
    bitsets = np.zeros((len(shingle_sets), bit_pos.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        rows * bitsets.shape[1] + bit_pos // 64,
        1 << (bit_pos % 64).astype(np.uint64),
    )
    return bitsets


def _intersection_sizes(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    num_batches = len(left) * bitsets.shape[1] // _BITSET_WORDS_PER_BATCH + 1
    batches = np.array_split(np.stack([left, right]), num_batches, axis=1)
    return np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in batches
        ]
    )


def _united(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components joined by the given edges (union-find), keeping the smallest root of each."""
    while (roots[left] != roots[right]).any():
        parents = np.arange(len(roots))
        np.minimum.at(
            parents,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
        roots = parents[roots]
    return roots
