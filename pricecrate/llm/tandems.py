"""Find all runs (maximal tandem repeats) in a sequence using its suffix array, inverse suffix array and LCP array.

A square ``ww`` is *branching* if the next symbol differs from the first symbol of ``w``. Every run ends in one, and its
other squares are left rotations of it (Stoye and Gusfield, "Simple and Flexible Detection of Contiguous Repeats
Using a Suffix Tree", 2002). LCP intervals replace the suffix tree nodes (Abouelhoda, Kurtz and Ohlebusch,
"Replacing Suffix Trees with Enhanced Suffix Arrays", 2004). The search takes O(n log n) symbol comparisons.
"""

from collections.abc import Iterator

import numpy as np

from pricecrate.llm.fm_index import suffix_array
from pricecrate.llm.words import expand_ranges

_AT_ONCE = 2**20


def find_maximal_runs(text: np.ndarray) -> np.ndarray:
    """Return the start, length and smallest period of each run as three rows, sorted by start and then period.

    A run spans at least two periods and cannot be extended in either direction. ``text`` must end with a sentinel:
    a unique smallest symbol.
    """
    ends, periods = np.concatenate(
        [np.empty((2, 0), np.int64), *_find_branching_squares(text)], axis=1
    )
    order = np.lexsort((periods, ends))
    ends = ends[order]
    periods = periods[order]
    runs = [np.empty((3, 0), np.int64)]
    # Extend the shortest square at each end position as far left as possible. Longer squares in that run are redundant.
    while len(ends):
        is_shortest = np.diff(ends, prepend=-1) != 0
        end = ends[is_shortest]
        period = periods[is_shortest]
        length = 2 * period + _longest_common_extension(
            text, end - 2 * period - 1, end - period - 1, step=-1
        )
        runs.append(np.stack([end - length, length, period]))
        exceeds_run = 2 * periods > length[np.cumsum(is_shortest) - 1]
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    all_runs = np.concatenate(runs, axis=1)
    return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]


def _find_branching_squares(text: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the ends and periods of the branching squares: suffix pairs whose LCP equals their distance in the text.

    Each nonzero LCP entry separates one child of an LCP interval of that depth from the later children. Each suffix
    on the smaller side checks whether the suffix ``depth`` positions before or after it is on the larger side.
    """
    suffixes = suffix_array(text)
    ranks = np.empty_like(suffixes)
    ranks[suffixes] = np.arange(len(text))
    lcp = np.append(_build_lcp_array(text, suffixes, ranks), 0)

    splits = np.flatnonzero(lcp)
    depths, last_index = lcp[splits], len(lcp) - 1
    ends = _find_first_below(lcp, splits + 1, depths)
    starts = last_index - _find_first_below(
        lcp[::-1], last_index - splits + 1, depths + 1
    )
    left = np.stack([starts, splits])
    right = np.stack([splits, ends])
    is_left_smaller = splits - starts <= ends - splits
    smaller = np.where(is_left_smaller, left, right)
    larger = np.where(is_left_smaller, right, left)

    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(smaller[1] - smaller[0]) // _AT_ONCE)) + 1
    )
    for batch in np.split(np.arange(len(splits)), batch_bounds):
        range_ids, rows = expand_ranges(*smaller[:, batch])
        position, depth, (start, end) = (
            suffixes[rows],
            depths[batch[range_ids]],
            larger[:, batch[range_ids]],
        )
        for candidate in (position - depth, position + depth):
            rank = ranks.take(candidate, mode="clip")
            is_square = (candidate >= 0) & (start <= rank) & (rank < end)
            yield np.stack(
                [(np.maximum(position, candidate) + depth)[is_square], depth[is_square]]
            )


def _build_lcp_array(
    text: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each suffix and its predecessor in the suffix array.

    If the same symbol precedes both, the LCP is one less than at the previous text position, so only the other pairs
    are compared (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    positions = np.arange(len(text))
    predecessors = suffixes[ranks - 1]
    irreducible = np.flatnonzero(
        (text[positions - 1] != text[predecessors - 1]) & (text == text[predecessors])
    )
    match_ends = positions.copy()
    match_ends[irreducible] += _longest_common_extension(
        text, irreducible, predecessors[irreducible], step=1
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffixes]


def _longest_common_extension(
    text: np.ndarray, first: np.ndarray, second: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length from each pair of positions, scanning forwards or backwards in doubling strides.

    A comparison stops at either end of the text, because the index wraps around to the unique sentinel.
    """
    lengths = np.zeros(len(first), np.int64)
    active = np.arange(len(first))
    stride = 1
    while len(active):
        stride = max(min(2 * stride, _AT_ONCE // len(active)), 1)
        offsets = step * (lengths[active] + np.arange(stride)[:, None])
        differs = text.take(first[active] + offsets, mode="wrap") != text.take(
            second[active] + offsets, mode="wrap"
        )
        has_mismatch = differs.any(axis=0)
        lengths[active] += np.where(has_mismatch, differs.argmax(axis=0), stride)
        active = active[~has_mismatch]
    return lengths


def _find_first_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is below the corresponding limit.

    The last value must be below every limit. Searches not resolved within the start's own pair of elements recurse
    on the pairwise minima.
    """
    if not len(starts):
        return starts
    values = np.pad(values, (0, len(values) % 2))
    indices = np.where(values[starts] < limits, starts, starts | 1)
    pending = np.flatnonzero(values[indices] >= limits)
    pair_starts = 2 * _find_first_below(
        np.minimum(values[0::2], values[1::2]),
        starts[pending] // 2 + 1,
        limits[pending],
    )
    indices[pending] = pair_starts + (values[pair_starts] >= limits[pending])
    return indices
