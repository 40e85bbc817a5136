"""A generalised suffix automaton that accepts every substring of a set of token sequences.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text", 1985.
"""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. Its suffix link leads to the next shorter suffix."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves = [{}]
        self._links = [-1]
        self._lengths = [0]
        prefix_states = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefix_states.append((state, (sequence_id, end)))
        self._places = [set() for _ in self._moves]
        for state, end_position in prefix_states:
            while state:
                self._places[state].add(end_position)
                state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest accepted substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def matches(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Return the match length for each ``(sequence, end)`` matching at least the last ``min_length`` tokens read."""
        match_lengths = {}
        while state and length >= min_length:
            match_lengths = dict.fromkeys(self._places[state], length) | match_lengths
            state = self._links[state]
            length = self._lengths[state]
        return match_lengths

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add({}, 0, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest substring is exactly one token longer, cloning a state if needed."""
        successor = self._moves[state][token]
        if self._lengths[successor] == self._lengths[state] + 1:
            return successor
        clone = self._add(
            dict(self._moves[successor]),
            self._links[successor],
            self._lengths[state] + 1,
        )
        self._links[successor] = clone
        while state >= 0 and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
