"""Vector bin packing of a single pool of pieces using the dot-product heuristic.

One sequence is open at a time. Of the pieces that fit, it takes the one whose demand vector has the largest dot
product with the remaining capacity, both normalized by the limits (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics
for Vector Bin Packing", 2011). Pieces with equal demands share a queue, so a step is linear in the distinct demands.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits of one sequence. By default only the token limit is binding, which suits plain documents."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


class Piece(NamedTuple):
    """The token range ``[start, stop)`` of a ``row``, with the sorted spans in it that contribute to the loss."""

    row: int
    start: int
    stop: int
    loss_spans: Sequence[Sequence[int]]

    @property
    def length(self) -> int:
        return self.stop - self.start

    @property
    def loss_tokens(self) -> int:
        return sum(end - begin for begin, end in self.loss_spans)

    def split(self, max_tokens: int, loss_budget: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder. Either may be empty."""
        split_pos = min(self.stop, self.start + max_tokens)
        for begin, end in self.loss_spans:
            if end - begin > loss_budget:
                split_pos = min(split_pos, begin + loss_budget)
                break
            loss_budget -= end - begin
        head_spans = [
            (begin, min(end, split_pos))
            for begin, end in self.loss_spans
            if begin < split_pos
        ]
        tail_spans = [
            (max(begin, split_pos), end)
            for begin, end in self.loss_spans
            if end > split_pos
        ]
        return Piece(self.row, self.start, split_pos, head_spans), Piece(
            self.row, split_pos, self.stop, tail_spans
        )


def dot_product_packing(
    pieces: Sequence[Piece], limits: SequenceLimits, min_fill: float = 0.0
) -> Iterator[tuple[Piece, int, int]]:
    """Yield each piece with its sequence index and token offset. Pieces with equal demands are packed in FIFO order.

    Whole pieces can't always fill a sequence: no two fit if all are just over half its length. So if none fits and
    the token fill ratio is below ``min_fill``, pieces are scored on the part that fits. The best one is split and
    its remainder is requeued. Nothing is split once all pending pieces fit into one more sequence.
    """
    pending = _PendingPieces(pieces, limits)
    capacity = np.array(astuple(limits))
    sequence_index, remaining = 0, capacity
    while pending.total[1]:
        piece = pending.take_best(remaining)
        is_underfilled = (
            remaining[0]
            and remaining[1]
            and limits.tokens - remaining[0] < min_fill * limits.tokens
        )
        if not piece and is_underfilled and (pending.total > capacity).any():
            piece, tail = pending.take_best(remaining, whole=False).split(
                int(remaining[0]), int(remaining[2])
            )
            pending.add(tail)
        if piece and piece.length:
            yield piece, sequence_index, limits.tokens - int(remaining[0])
            remaining = remaining - _demand_vector(piece)
        else:
            sequence_index = sequence_index + 1
            remaining = capacity


def _demand_vector(piece: Piece) -> tuple[int, int, int]:
    return piece.length, 1, piece.loss_tokens


class _PendingPieces:
    """Pieces not yet packed, queued by demand vector. ``total`` is the sum of their demands."""

    def __init__(self, pieces: Sequence[Piece], limits: SequenceLimits):
        self._capacity = np.array(astuple(limits), float)
        self._queues = defaultdict(deque)
        self._kinds = np.empty((3, len(pieces)))
        self.total = np.zeros(3, np.int64)
        for piece in pieces:
            if piece.length > limits.tokens or piece.loss_tokens > limits.loss_tokens:
                raise ValueError(
                    f"a piece exceeds {limits}; cut the pieces with the same limits"
                )
            self.add(piece)

    def add(self, piece: Piece) -> None:
        demands = _demand_vector(piece)
        if demands not in self._queues:
            self._kinds[:, len(self._queues)] = demands
        self._queues[demands].append(piece)
        self.total += demands

    def take_best(self, remaining: np.ndarray, whole: bool = True) -> Piece | None:
        demand_matrix = self._kinds[:, : len(self._queues)]
        weights = remaining / self._capacity**2
        if whole:
            scores = (
                weights
                @ demand_matrix
                * (
                    (demand_matrix[0] <= remaining[0])
                    & (demand_matrix[2] <= remaining[2])
                )
            )
        else:
            scores = weights @ np.minimum(demand_matrix, remaining[:, None])
        best_index = scores.argmax()
        if not (scores[best_index] and remaining[1]):
            return None

        demands = tuple(map(int, demand_matrix[:, best_index]))
        piece = self._queues[demands].popleft()
        if not self._queues[demands]:
            del self._queues[demands]
            demand_matrix[:, best_index:-1] = demand_matrix[:, best_index + 1 :]
        self.total -= demands
        return piece
