"""Count tokens without materialising them, using a transducer compiled from the tokenizer.

Texts are split into fixed-size chunks regardless of token boundaries, and all chunks of a shard run through the
transducer as one batch. Each chunk yields a map from its possible entry states to an exit state and a token
count. Map composition is associative, so a parallel prefix scan gives the exact count up to any chunk.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricecrate.llm.shards import cache_per_worker, with_shard_results
from pricecrate.llm.transducer import (
    START_STATE,
    TEXT_END,
    State,
    Transducer,
    get_rules_class,
)
from pricecrate.llm.words import counts_to_offsets

StateMap = dict[State, tuple[State, int]]

_LOOK_BACK_BYTES = 24


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, falling back to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    chunk_bytes: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids the ``tokenizers`` library produces for each full text.

    BOS and EOS tokens are not added, but a special token that appears literally in a text counts as one. Null,
    empty and blank texts have 0 tokens. Rows are counted independently, without a shuffle, so duplicate rows get
    the same result and empty input gives empty output. Only the driver needs the tokenizer file; an unsupported
    tokenizer is rejected there, before any task starts.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_rules_class(json.loads(tokenizer_json))
    get_transducer = cache_per_worker(
        documents.sparkSession, Transducer, tokenizer_json
    )
    return with_shard_results(
        documents,
        [text],
        "n_tokens bigint",
        lambda texts: [count_shard_tokens(get_transducer(), texts, chunk_bytes)],
    )


def count_shard_tokens(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int
) -> np.ndarray:
    """Count the tokens of each text in a shard. Its last chunk is padded with end markers, which reset the state."""
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    prepared = [
        transducer.rules.prepare(content.decode(errors="replace"))
        for content in contents
    ]
    chunk_counts = [len(content) // chunk_bytes + 1 for content in prepared]
    pad_byte = bytes([TEXT_END])
    padded = b"".join(
        content.ljust(n * chunk_bytes, pad_byte)
        for content, n in zip(prepared, chunk_counts, strict=True)
    )
    state_maps = _build_state_maps(
        transducer, np.frombuffer(padded, np.uint8).reshape(-1, chunk_bytes)
    )
    return np.diff(
        np.append(0, _cumulative_token_counts(state_maps))[
            counts_to_offsets(chunk_counts)
        ]
    )


def _build_state_maps(transducer: Transducer, chunks: np.ndarray) -> list[StateMap]:
    """Run each chunk from a predicted entry state, then from the previous chunk's exit states until none is new."""
    state_maps = [{} for _ in chunks]
    pending = list(enumerate(_predict_entry_states(transducer, chunks)))
    while pending:
        indices, entry_states = map(list, zip(*pending, strict=True))
        exit_states, counts = transducer.run(entry_states, chunks[indices])
        for i, entry_state, exit_state, count in zip(
            indices, entry_states, exit_states, counts, strict=True
        ):
            state_maps[i][entry_state] = exit_state, count
        next_entries = (
            (i + 1, state) for i, state in zip(indices, exit_states, strict=True)
        )
        pending = {
            (i, state)
            for i, state in next_entries
            if i < len(state_maps) and state not in state_maps[i]
        }
    return state_maps


def _predict_entry_states(transducer: Transducer, chunks: np.ndarray) -> list[State]:
    """Predict entry states by running the previous chunk from its last space. Only a longer pre-token mispredicts."""
    tails = chunks[:-1, -_LOOK_BACK_BYTES:]
    is_space = tails == ord(" ")
    precedes_space = is_space.cumsum(axis=1) < is_space.sum(axis=1, keepdims=True)
    states, _ = transducer.run(
        [START_STATE] * len(tails), np.where(precedes_space, TEXT_END, tails)
    )
    return [START_STATE, *states]


def _cumulative_token_counts(state_maps: list[StateMap]) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk, using a Hillis-Steele scan over the state maps.

    Column ``k`` of a row corresponds to the ``k``-th entry state of a map. After the pass with distance ``d``,
    each row is the composition of its own map and the ``2d - 1`` before it.
    """
    state_columns = [
        {state: i for i, state in enumerate(states)}
        for states in (*state_maps[1:], [START_STATE])
    ]
    width = max(map(len, state_maps))
    table = [
        [(next_columns[state], count) for state, count in state_map.values()]
        + [(0, 0)] * (width - len(state_map))
        for state_map, next_columns in zip(state_maps, state_columns, strict=True)
    ]
    exits, counts = np.array(table, np.int64).transpose(2, 0, 1)
    distance = 1
    while distance < len(state_maps):
        entry_columns = exits[:-distance]
        counts[distance:] = counts[:-distance] + np.take_along_axis(
            counts[distance:], entry_columns, axis=1
        )
        exits[distance:] = np.take_along_axis(exits[distance:], entry_columns, axis=1)
        distance *= 2
    return counts[:, 0]
