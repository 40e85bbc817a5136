"""Split a shard of texts into words, stored as flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2^64 divided by the golden ratio: an odd multiplier with evenly distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``."""
    return np.diff(counts_to_offsets(values)[offsets])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    range_indices = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(ends - starts)[:-1])[range_indices],
    )


def per_text(
    values: pa.Array, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group ``values`` into one list per text. The values must be sorted by ``text_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(np.int32), values
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


class Words:
    """The words of a batch of texts, in order. A word is a maximal run of non-separator bytes.

    ``data`` holds the newline-terminated texts, located by ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, or equivalently ``vocabulary[ids[i]]``. Text ``t`` has the words from ``offsets[t]``
    up to ``offsets[t + 1]``. Separators must be ASCII and include the newline; ``lower`` lowercases ASCII letters.
    """

    def __init__(self, texts: pa.Array, separators: bytes, lower: bool = False):
        contents = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        joined = b"\n".join([*contents, b""])
        self.data = joined.lower() if lower else joined
        self.text_offsets = counts_to_offsets(
            [len(content) + 1 for content in contents]
        )

        boundaries = np.flatnonzero(np.diff(self.marks(separators), prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), buffers
        )
        encoded = pc.dictionary_encode(
            words_and_separators.take(np.arange(0, len(boundaries), 2))
        )
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def marks(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(code in byte_set for code in range(256))), bool
        )

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(byte_set)), self.text_offsets)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` words. A shorter text with words is one window."""
        is_start = self.remaining >= width
        is_start[self.offsets[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start)

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` words starting at each word, truncated at the end of its text."""
        word_hashes = np.append(
            hash_values(self.vocabulary)[self.ids], np.zeros(width, np.uint64)
        )
        hashes = np.zeros(len(self), np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_RATIO_64
            np.add(
                hashes,
                word_hashes[offset : offset + len(self)],
                out=hashes,
                where=self.remaining > offset,
            )
        return hashes
