"""Tests that packing preserves every token exactly once, respects all three limits, and keeps padding low."""

import zlib
from collections import defaultdict
from itertools import accumulate
from operator import le, sub
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricecrate.llm.bin_packing import SequenceLimits, Piece, dot_product_packing
from pricecrate.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
    assign_to_sequences,
)
from pricecrate.llm.queries import build_packing_plan, packing_report
from pricecrate.llm.token_counts import resolve_tokenizer_path
from pricecrate.llm.token_ids import Encoder
from tests.llm.corpora import edge_case_texts, create_documents_df, generate_text
from tests.support.compare import assert_rows_equal, rows


def validate_packing_plan(pieces, token_ids_by_doc):
    """Validate a packing plan against the expected token IDs and return the token count of each sequence."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(ids) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()
        )
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def sum_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans), strict=True)
        assert starts == (0, *accumulate(lengths[:-1]))
        return sum(lengths)

    totals = {
        doc_id: sum_contiguous_spans(spans) for doc_id, spans in by_document.items()
    }
    assert totals == {doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()}
    return list(map(sum_contiguous_spans, by_sequence.values()))


def test_packs_every_token_once_with_low_padding(spark, corpus, library_ids):
    ids = {doc_id: [*library_ids(text), 2] for doc_id, text in corpus.texts.items()}
    sizes = validate_packing_plan(packing_report(spark, corpus.folder).collect(), ids)
    assert all(size <= 4096 for size in sizes)
    assert len(sizes) <= 1.01 * sum(sizes) / 4096 + 1


def test_splits_documents_just_over_half_capacity_to_fill_sequences(spark, library_ids):
    rng = Random(2)
    texts = {
        doc_id: " ".join(rng.choices(["red", "green", "blue"], k=2100))
        for doc_id in [None, *range(39)]
    }
    ids = {doc_id: [*library_ids(text), 2] for doc_id, text in texts.items()}
    sizes = validate_packing_plan(
        build_packing_plan(create_documents_df(spark, list(texts.items()))).collect(),
        ids,
    )
    assert sorted(sizes) == [40 * 2101 - 20 * 4096, *[4096] * 20]


def test_splitting_duplicate_rows_preserves_token_count(spark):
    pieces = build_packing_plan(
        create_documents_df(spark, [(1, "red " * 2100)] * 10)
    ).collect()
    assert (
        sum(piece.length for piece in pieces) == 21010
        and len({piece.sequence_id for piece in pieces}) == 6
    )


def test_does_not_split_unless_it_reduces_sequence_count(spark):
    assert_rows_equal(
        build_packing_plan(create_documents_df(spark, ["red " * 2100] * 2)).select(
            "length", "offset"
        ),
        [(2101, 0)] * 2,
    )


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    shard=st.lists(
        edge_case_texts | st.text(st.characters(max_codepoint=255), max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoding_matches_tokenizer_library(encoder, library_ids, shard):
    assert [ids.tolist() for ids in encoder.encode(pa.array(shard))] == list(
        map(library_ids, shard)
    )


@pytest.mark.parametrize("min_fill", [0.0, 0.8, 1.0])
def test_instruction_data_round_trips_under_all_limits(
    spark, tokenizer_path, library_ids, min_fill
):
    rng = Random(1)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    # Synthetic prompts and answers, including nulls, duplicates and examples too long for one sequence.
    sizes = [(rng.choice([1, 9, 70]), rng.choice([1, 5, 30])) for _ in range(200)]
    examples = [
        (doc_id, generate_text(doc_id, prompt_len), generate_text(-doc_id, answer_len))
        for doc_id, (prompt_len, answer_len) in enumerate(sizes)
    ]
    examples += [
        (200, None, None),
        (None, "no", "id"),
        (201, "same", "row"),
        (201, "same", "row"),
    ]
    examples_df = spark.createDataFrame(
        examples, "doc_id bigint, question string, text string"
    )
    pieces_df = tokenize_and_split(
        examples_df, tokenizer_path, 2, limits, prompt="question"
    )
    assigned_df = assign_to_sequences(
        pieces_df, limits, pool_size=100, min_fill=min_fill
    )
    assert (assigned_df.count() > pieces_df.count()) == (min_fill > 0)
    starts = {
        (piece.sequence_id, piece.offset): piece.start
        for piece in assigned_df.collect()
    }

    tokens = []
    sequences = assemble_sequences(assigned_df, limits, pad_id=-1).collect()
    assert_rows_equal(
        pack_sequences(pieces_df, limits, 100, min_fill, pad_id=-1), sequences
    )
    for sequence in sequences:
        assert (
            len(sequence.input_ids) == 128
            and len(sequence.doc_ids) <= 4
            and sum(sequence.loss_mask) <= 48
        )
        for index, (token, segment, is_loss_token) in enumerate(
            zip(*sequence[2:], strict=True)
        ):
            if segment:
                offset = sequence.segment_ids.index(segment)
                position = starts[sequence.sequence_id, offset] + index - offset
                tokens.append(
                    (sequence.doc_ids[segment - 1], position, token, is_loss_token)
                )
            else:
                assert (token, is_loss_token) == (-1, False)
    expected = [
        (doc_id, position, token, position >= len(library_ids(prompt)))
        for doc_id, prompt, answer in examples
        for position, token in enumerate(
            [*library_ids(prompt), *library_ids(answer), 2]
        )
    ]
    assert sorted(tokens, key=str) == sorted(expected, key=str)


def run_packing(demands, limits, min_fill=0.0):
    pieces = [
        Piece(row, 0, length, [(length - loss_tokens, length)])
        for row, (length, loss_tokens) in enumerate(demands)
    ]
    return [
        (piece.row, piece.length, *placement)
        for piece, *placement in dot_product_packing(pieces, limits, min_fill)
    ]


def test_dot_product_packing_pairs_complementary_pieces():
    placements = run_packing([(7, 1), (7, 1), (3, 3), (3, 3)], SequenceLimits(10, 5, 4))
    assert sorted(placements) == [
        (0, 7, 0, 3),
        (1, 7, 1, 3),
        (2, 3, 0, 0),
        (3, 3, 1, 0),
    ]


@given(st.lists(st.tuples(st.integers(1, 40), st.integers(0, 24)), max_size=40))
def test_each_step_selects_feasible_piece_with_largest_dot_product(sizes):
    limits = 64, 4, 32
    pending = {
        row: (prompt_tokens + loss_tokens, 1, loss_tokens)
        for row, (prompt_tokens, loss_tokens) in enumerate(sizes)
    }

    def score_candidates(capacity):
        candidates = {
            row: demand
            for row, demand in pending.items()
            if all(map(le, demand, capacity))
        }
        return {
            row: np.dot(demand, capacity / np.square(limits))
            for row, demand in candidates.items()
        }

    capacity, current_sequence_id = limits, 0
    for row, _, sequence_id, offset in run_packing(
        [demand[::2] for demand in pending.values()], SequenceLimits(*limits)
    ):
        if sequence_id != current_sequence_id:
            assert sequence_id == current_sequence_id + 1 and not score_candidates(
                capacity
            )
            capacity, current_sequence_id = limits, sequence_id
        assert (
            score_candidates(capacity)[row] == max(score_candidates(capacity).values())
            and offset == limits[0] - capacity[0]
        )
        capacity = tuple(map(sub, capacity, pending.pop(row)))
    assert not pending


def test_split_remainder_is_requeued_without_priority():
    placements = run_packing(
        [(6, 6), (6, 6), (7, 7), (9, 9)], SequenceLimits(10, 10, 10), min_fill=0.9
    )
    assert placements == [
        (3, 9, 0, 0),
        (2, 7, 1, 0),
        (0, 3, 1, 7),
        (1, 6, 2, 0),
        (0, 3, 2, 6),
    ]


def test_very_short_documents_fill_their_sequences(spark):
    plan_df = build_packing_plan(create_documents_df(spark, ["red " * 8] * 4000))
    assert_rows_equal(
        plan_df.selectExpr("count(DISTINCT sequence_id)", "sum(length)", "count(*)"),
        [(9, 36_000, 4000)],
    )


def test_piece_exceeding_limit_raises():
    with pytest.raises(ValueError, match="exceeds"):
        run_packing([(5, 5)], SequenceLimits(10, 5, 4))


def test_duplicate_rows_are_distributed_across_pools(spark, tokenizer_path):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, [(1, "")] * 1000), tokenizer_path, 2
    )
    sequences = rows(
        assign_to_sequences(pieces_df, SequenceLimits(segments=1000), pool_size=100)
        .groupBy("sequence_id")
        .count()
    )
    assert (
        sum(count for _, count in sequences) == 1000
        and max(count for _, count in sequences) < 200
    )


def test_packing_is_independent_of_partitioning(spark, tokenizer_path):
    pieces_df = tokenize_and_split(
        create_documents_df(
            spark, [generate_text(seed, seed % 7 * 90) for seed in range(300)]
        ),
        tokenizer_path,
        2,
    )
    single_partition_df, multi_partition_df = (
        assign_to_sequences(pieces_df.repartition(count), pool_size=50)
        for count in (1, 5)
    )
    assert_rows_equal(single_partition_df, rows(multi_partition_df))


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\nand a line"
    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 7]
    pieces_df = tokenize_and_split(create_documents_df(spark, [text, None]), path, 7)
    assert_rows_equal(
        pieces_df.select("ids"),
        [(np.array(token_ids, "<u4").tobytes(),) for token_ids in (ids, [7])],
    )
