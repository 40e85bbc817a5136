"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element generates an infinite sequence of exponentially spaced points, each mapped to a register. A
register stores the truncated logarithm of its smallest point. The sketch of a union is therefore the element-wise
maximum of the sketches, and the probability that two sets match in a register approximates their Jaccard similarity.
"""

from collections.abc import Sequence

import numpy as np

from pricecrate.llm.words import GOLDEN_RATIO_64

REGISTER_DTYPE = np.dtype("<u2")

# The paper's parameters for 16-bit registers: the logarithm base and the exponential rate of the points.
_BASE, _RATE = 1.001, 20
# The shifts and multipliers of the SplitMix64 generator.
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_CHOICE_BITS = 24


def compute_sketches(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of ``n_registers`` registers per set of 64-bit hashes. An empty set yields all zeros."""
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    minima = np.full((len(sets), n_registers), np.inf)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(
            n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64
        )
        bits = _splitmix64(elements + (draw_indices[:, None] + 1) * GOLDEN_RATIO_64)
        gaps = -np.log(
            ((bits >> _CHOICE_BITS).view(np.int64) + 0.5) / 2.0 ** (64 - _CHOICE_BITS)
        )
        points = last_points + (
            gaps if len(draw_indices) == 1 else np.cumsum(gaps, axis=0)
        )
        register_indices = (bits & 2**_CHOICE_BITS - 1).view(
            np.int64
        ) * n_registers >> _CHOICE_BITS
        np.minimum.at(
            minima.reshape(-1),
            (set_indices * n_registers + register_indices).ravel(),
            points.ravel(),
        )
        # Points only increase, so an element whose last point exceeds all minima of its set can't update any register.
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
        n_draws += len(draw_indices)
    levels = np.floor(1 - np.log(minima / (n_registers * _RATE)) / np.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def band_width(n_registers: int, similarity: float, miss_probability: float) -> int:
    """Return the most registers per LSH band whose false negative rate at ``similarity`` is at most ``miss_probability``."""
    widths = [
        width
        for width in range(1, n_registers + 1)
        if (1 - similarity**width) ** (n_registers // width) <= miss_probability
    ]
    if not widths:
        raise ValueError(
            f"{n_registers} registers are too few to find sets with a similarity of {similarity}"
        )
    return max(widths)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity ``J`` of set pairs, given their sketches and known cardinalities.

    If ``u`` and ``v`` are the sets' fractions of their summed cardinalities, a register is greater in the first sketch
    with probability ``u - vJ``, and in the second with ``v - uJ``. These are the paper's limits as the base approaches 1.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(first > second, axis=1)
        self._smaller = np.count_nonzero(first < second, axis=1)
        self._size = first.shape[1]
        self._u = first_sizes / (first_sizes + second_sizes)
        self._v = 1 - self._u
        self._size_ratio = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's similarity."""
        u_term = self._u**2 * (self._size - self._greater)
        v_term = self._v**2 * (self._size - self._smaller)
        root = np.sqrt(
            (u_term - v_term) ** 2
            + 4 * self._greater * self._smaller * (self._u * self._v) ** 2
        )
        return (u_term + v_term - root) / (2 * self._size * self._u * self._v)

    def allows(self, similarity: float, miss_probability: float) -> np.ndarray:
        """Return a mask of the pairs that may reach ``similarity``.

        Uses a likelihood-ratio test with a false negative rate of about ``miss_probability``.
        """
        mle = self.estimate()
        is_likely = (mle >= similarity) | (
            self._log(similarity) - self._log(mle) >= np.log(miss_probability)
        )
        return is_likely & (self._size_ratio >= similarity)

    def _log(self, similarity: np.ndarray | float) -> np.ndarray:
        outcomes = (
            (self._greater, self._u - self._v * similarity),
            (self._smaller, self._v - self._u * similarity),
            (self._size - self._greater - self._smaller, similarity),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    for shift, multiplier in _SPLITMIX_ROUNDS:
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    return bits ^ bits >> 31
