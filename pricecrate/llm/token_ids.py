"""Token ids from a ``tokenizers`` file, with each distinct word encoded only once."""

import json
import os
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricecrate.llm.transducer import is_word_bpe
from pricecrate.llm.words import WHITE_SPACE, Words

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_MAX_CACHED_WORDS = 2**21
_PIECES_PER_TEXT = 512

# The letters of Latin-1, which stay single letters when normalised, and the signs that often follow a word.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,:;!?")]#*$%&'


class Encoder:
    """Encodes shards of valid UTF-8 texts without adding special tokens."""

    def __init__(self, definition: str):
        # A task has one core; the library would otherwise start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = is_word_bpe(spec)
        word_end = spec["model"].get("end_of_word_suffix") or ""
        vocabulary = self._tokenizer.get_vocab()
        self._end_ids = np.array(
            [number for token, number in vocabulary.items() if token.endswith(word_end)]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. Word-level BPE never looks across white space; other tokenizers get whole texts."""
        if self._by_word:
            words = Words(texts, WHITE_SPACE)
            ids = self._of_words(words.vocabulary.cast(pa.large_string())).take(
                words.ids
            )
            cuts = words.offsets
        else:
            ids = self._of_texts(texts.fill_null("").to_pylist())
            cuts = slice(None)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[cuts][1:-1])

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Letters followed by signs are two pieces whatever their case, so such words are looked up in two parts."""
        if not len(words):
            return pa.array([], _TOKEN_IDS_TYPE)
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        signs = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(signs)),
            pc.binary_length(words),
        )
        halves = pc.if_else(is_plain, pc.ascii_lower(letters), words), pc.if_else(
            is_plain, signs, ""
        )
        parts = pc.dictionary_encode(pa.concat_arrays(halves))
        ids = self._remembered(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _remembered(self, parts: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        places = np.full(len(parts) + 1, -1)
        places[pc.index_in(self._known, parts).fill_null(-1).to_numpy()] = np.arange(
            len(self._known)
        )
        is_new = places[:-1] < 0
        is_letters = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        for chosen, encode in (
            (is_new & is_letters, self._of_pieces),
            (is_new & ~is_letters, self._of_texts),
        ):
            new = parts.filter(chosen)
            places[:-1][chosen] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            self._ids = pa.concat_arrays(
                [self._ids, encode(new.to_numpy(zero_copy_only=False).tolist())]
            )
        return self._ids.take(places[:-1])

    def _of_pieces(self, pieces: list[str]) -> pa.Array:
        """Each piece has exactly one id that ends a word, so many can be encoded as one text, which is faster."""
        ids = self._of_texts(
            list(map(" ".join, batched(pieces, _PIECES_PER_TEXT)))
        ).values
        ends = np.flatnonzero(np.isin(ids.to_numpy(), self._end_ids)) + 1
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids)

    def _of_texts(self, texts: list[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in texts],
            _TOKEN_IDS_TYPE,
        )

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
