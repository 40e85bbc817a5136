"""Compile a BPE tokenizer into a deterministic transducer from bytes to token counts.

A state holds the unresolved input: the character class of the current pre-token, the suffix of that pre-token
that later bytes could still merge differently, and an incomplete UTF-8 character. A transition gives the next
state and the number of finalized tokens. Merges need only bounded lookahead (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so there are finitely many states. There are too many to enumerate,
so each transition is compiled lazily and cached in the transition table.
"""

import json
import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

# The regex that splits a word-level tokenizer's normalized text into pre-tokens, and the contractions it matches.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_SPACE, _LETTERS, _DIGIT, _SIGNS, _APOSTROPHE = range(5)
# Sentinel bytes that never occur in valid UTF-8.
TEXT_END, _SPECIAL_TOKEN = 0xFE, 0xFF
# Byte-level BPE maps a space to another symbol, so a literal space is safe to use as a delimiter.
_SPELLED_SPACE, _HELD_BACK = "Ġ", " "
_COUNT_BITS = 10
_LANES = 8192

State = tuple[int, str, bytes]

START_STATE: State = (_SPACE, "", b"")


def is_word_bpe(spec: dict) -> bool:
    """Return whether a tokenizer spec describes lowercasing byte-level BPE with an end-of-word suffix."""
    split_step, *remaining_steps = (spec["pre_tokenizer"] or {}).get(
        "pretokenizers"
    ) or [{}]
    options = [
        spec["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "normalized")
    ]
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and split_step
        == {
            "type": "Split",
            "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and [
            (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
            for step in remaining_steps
        ]
        == [("ByteLevel", False, False)]
        and bool(spec["model"].get("end_of_word_suffix"))
        and all(len(token["content"].split()) == 1 for token in spec["added_tokens"])
        and not any(options)
    )


def is_plain_bpe(spec: dict) -> bool:
    """Return whether a tokenizer spec describes byte-level BPE that preserves case and whitespace."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        spec["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and "merges" in model
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(map(model.get, unsupported_options))
        and not any(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
        and len({token["normalized"] for token in spec["added_tokens"]}) <= 1
    )


class TokenRules(ABC):
    """Computes individual transitions from a tokenizer's normalizer, pre-tokenizer and merge rules."""

    def __init__(self, spec: dict):
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        tokens = (
            token.removesuffix(self._word_end) for token in spec["model"]["vocab"]
        )
        self._token_starts = {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        }

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        spec_without_model = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._cut = Tokenizer.from_str(
            json.dumps(spec_without_model)
        ).pre_tokenizer.pre_tokenize_str
        self._spell = lru_cache(2**16)(self._spell)
        self._merge_open = lru_cache(2**16)(self._merge_open)

    def prepare(self, text: str) -> bytes:
        """Encode text as UTF-8, replacing each special token with a single sentinel byte."""
        return bytes([_SPECIAL_TOKEN]).join(
            map(self._encode, self._specials.split(text))
        )

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Consume one byte and return the next state and the number of tokens emitted."""
        state_class, pending, partial_char = state
        if byte in (TEXT_END, _SPECIAL_TOKEN):
            return START_STATE, self._finish(pending.replace(_HELD_BACK, "")) + (
                byte == _SPECIAL_TOKEN
            )
        partial_char = (partial_char if 0x80 <= byte < 0xC0 else b"") + bytes([byte])
        if len(partial_char) <= (partial_char[0] >= 0xC0) + (
            partial_char[0] >= 0xE0
        ) + (partial_char[0] >= 0xF0):
            return (state_class, pending, partial_char), 0
        total = 0
        for char_class, symbols in self._spell(partial_char):
            state_class, pending, emitted = self._read(
                state_class, pending, char_class, symbols
            )
            total += emitted
        return (state_class, pending, b""), total

    def _encode(self, text: str) -> bytes:
        return text.encode()

    @abstractmethod
    def _spell(self, char_bytes: bytes) -> list[tuple[int, str]]:
        """Normalize one character and return the class and BPE symbols of each resulting character."""

    @abstractmethod
    def _extend(
        self, state_class: int, pending: str, char_class: int, symbols: str
    ) -> tuple[int, str, int]:
        """Extend the current pre-token or start a new one, once a contraction has been ruled out."""

    def _read(
        self, state_class: int, pending: str, char_class: int, symbols: str
    ) -> tuple[int, str, int]:
        """Advance the pre-tokenizer pattern by one character."""
        emitted = 0
        if state_class == _APOSTROPHE:
            if pending + symbols in _CONTRACTIONS:
                return _SPACE, "", self._finish(pending + symbols)
            if symbols and any(
                contraction.startswith(pending + symbols)
                for contraction in _CONTRACTIONS
            ):
                return _APOSTROPHE, pending + symbols, 0
            state_class, pending, emitted = (
                (_LETTERS, pending[1:], self._finish("'"))
                if pending[1:]
                else (_SIGNS, "'", 0)
            )
        state_class, pending, finalized = self._extend(
            state_class, pending, char_class, symbols
        )
        return state_class, pending, emitted + finalized

    def _settle(self, pending: str) -> tuple[str, int]:
        """Strip the leading tokens that further input cannot change, returning the remainder and their count.

        The token containing the last symbol can only start where the remaining suffix is a prefix of some token.
        Symbols before that position merge independently, so leading tokens shared by all such splits are final.
        """
        if pending in self._token_starts:
            return pending, 0
        split_points = (
            pos for pos in range(1, len(pending)) if pending[pos:] in self._token_starts
        )
        finalized = 0
        for tokens in zip(
            *[self._merge_open(pending[:pos]) for pos in split_points], strict=False
        ):
            if len(set(tokens)) > 1:
                break
            pending, finalized = pending[len(tokens[0]) :], finalized + 1
        return pending, finalized

    def _finish(self, pending: str) -> int:
        """Count the tokens in the remainder of a completed pre-token."""
        return (
            len(self._merge([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _merge_open(self, symbols: str) -> list[str]:
        return self._merge(list(symbols))

    def _merge(self, tokens: list[str]) -> list[str]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        ranks = [get_rank(pair, inf) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < inf:
            pos = ranks.index(min_rank)
            tokens[pos] += tokens.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], tokens[pos]), inf)
            if pos < len(ranks):
                ranks[pos] = get_rank((tokens[pos], tokens[pos + 1]), inf)
        return tokens


class _WordBpeRules(TokenRules):
    """Rules for word-level BPE: NFC-normalize, lowercase, drop whitespace and make each digit a pre-token."""

    def _encode(self, text: str) -> bytes:
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        ).encode()

    def _spell(self, char_bytes: bytes) -> list[tuple[int, str]]:
        classified = []
        for char in normalizers.Lowercase().normalize_str(
            char_bytes.decode(errors="ignore")
        ):
            if pre_tokens := self._cut(char):
                is_letter, is_punctuation = (
                    len(self._cut(prefix + char)) == 1 for prefix in "a!"
                )
                classified.append(
                    (
                        _LETTERS if is_letter else _SIGNS if is_punctuation else _DIGIT,
                        pre_tokens[0][0],
                    )
                )
            else:
                classified.append((_SPACE, ""))
        return classified

    def _extend(
        self, state_class: int, pending: str, char_class: int, symbols: str
    ) -> tuple[int, str, int]:
        emitted = 0
        if state_class != char_class:
            pending, emitted = "", self._finish(pending)
            if symbols == "'":
                return _APOSTROPHE, symbols, emitted
        if char_class in (_SPACE, _DIGIT):
            return _SPACE, "", emitted + self._finish(symbols)
        pending, finalized = self._settle(pending + symbols)
        return char_class, pending, emitted + finalized


class _PlainBpeRules(TokenRules):
    """Rules for plain byte-level BPE.

    A pre-token is a run of letters, digits or punctuation with an optional leading space, or a run of whitespace.
    The last whitespace character belongs to its run only if the text ends there, so it is buffered.
    """

    def _spell(self, char_bytes: bytes) -> list[tuple[int, str]]:
        classified = []
        for char in char_bytes.decode(errors="ignore"):
            probes = ((_LETTERS, "a"), (_DIGIT, "1"), (_SIGNS, "!"))
            matching_classes = (
                char_class
                for char_class, prefix in probes
                if len(self._cut(prefix + char)) == 1
            )
            classified.append((next(matching_classes, _SPACE), self._cut(char)[0][0]))
        return classified

    def _extend(
        self, state_class: int, pending: str, char_class: int, symbols: str
    ) -> tuple[int, str, int]:
        run, _, buffered = pending.partition(_HELD_BACK)
        if char_class == _SPACE:
            run, emitted = (
                self._settle(run + buffered)
                if state_class == _SPACE
                else ("", self._finish(run))
            )
            return _SPACE, run + _HELD_BACK + symbols, emitted
        emitted = 0
        if state_class != char_class:
            standalone, pending = (
                ("", buffered) if buffered == _SPELLED_SPACE else (buffered, "")
            )
            emitted = self._finish(run) + self._finish(standalone)
            if pending + symbols == "'":
                return _APOSTROPHE, symbols, emitted
        pending, finalized = self._settle(pending + symbols)
        return char_class, pending, emitted + finalized


def get_rules_class(spec: dict) -> type[TokenRules]:
    """Return the rules class for a tokenizer spec. Raises ``ValueError`` if the tokenizer is unsupported."""
    if is_word_bpe(spec):
        return _WordBpeRules
    if is_plain_bpe(spec):
        return _PlainBpeRules
    raise ValueError(
        "only byte-level BPE tokenizers can be compiled: plain ones, or lower-casing ones with word ends"
    )


class Transducer:
    """A lazily compiled transition table that is cleared whenever it reaches ``capacity`` states or rows.

    The state and a byte's high nibble select a row, and the low nibble selects the transition within it. Most states
    only see a narrow range of bytes, so they need few rows. Row 0 stays empty, and 0 means not yet compiled.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 2**19):
        spec = json.loads(tokenizer_json)
        self.rules = get_rules_class(spec)(spec)
        self._capacity = capacity
        self._clear()

    def run(
        self, entry_states: Sequence[State], chunks: np.ndarray
    ) -> tuple[list[State], list[int]]:
        """Process each row of bytes from its entry state and return the exit states and token counts."""
        exit_states, counts = [], []
        for start in range(0, len(entry_states), _LANES):
            state_ids = self._numbers_of(entry_states[start : start + _LANES])
            emitted = np.zeros(len(state_ids), np.int64)
            for column in np.ascontiguousarray(chunks[start : start + _LANES].T):
                transitions = self._transitions(state_ids, column)
                state_ids = transitions >> _COUNT_BITS
                emitted += transitions & 2**_COUNT_BITS - 1
            exit_states += [self._states[state_id] for state_id in state_ids.tolist()]
            counts += emitted.tolist()
        return exit_states, counts

    def _transitions(self, state_ids: np.ndarray, column: np.ndarray) -> np.ndarray:
        if max(len(self._states), self._used_rows) >= self._capacity:
            active_states = [self._states[state_id] for state_id in state_ids.tolist()]
            self._clear()
            state_ids = self._numbers_of(active_states)
        transitions = self._cells.take(
            self._rows.take(state_ids << 4 | column >> 4) << 4 | column & 15
        )
        if len(misses := np.flatnonzero(transitions == 0)):
            transitions[misses] = list(
                map(self._compile, state_ids[misses].tolist(), column[misses].tolist())
            )
        return transitions

    def _compile(self, state_id: int, byte: int) -> int:
        slot = state_id << 4 | byte >> 4
        if not (row := self._rows.item(slot)):
            self._rows[slot] = row = self._used_rows = self._used_rows + 1
        cell = row << 4 | byte & 15
        if not (transition := self._cells.item(cell)):
            next_state, emitted = self.rules.step(self._states[state_id], byte)
            self._cells[cell] = transition = (
                self._number_of(next_state) << _COUNT_BITS | emitted
            )
        return transition

    def _numbers_of(self, states: Sequence[State]) -> np.ndarray:
        return np.fromiter(map(self._number_of, states), np.int32, len(states))

    def _number_of(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _clear(self) -> None:
        self._states, self._numbers, self._used_rows = [None], {}, 0
        self._rows, self._cells = np.zeros(
            (2, 16 * (self._capacity + 2 * _LANES + 1)), np.int32
        )
