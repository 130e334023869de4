"""Tests comparing chunked tokenization with direct tokenizer output, and sequence packing with brute-force search."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotwise.llm.corpus import get_tokenizer_path
from lotwise.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from lotwise.llm.tokens import tokenize_into_pieces
from lotwise.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def assert_contiguous_packing(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_concatenated_pieces_match_full_text_tokenization(spark):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
        " ",
        " ",
        *"aZ7.é日🙂'",
        "'s",
        "<|endoftext|>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        " a" * 63,
        " a" * 64,
        random_text(1, 250_000),
    ]
    actual = defaultdict(list)
    for row in (
        tokenize_into_pieces(
            make_documents(spark, enumerate(texts)), get_tokenizer_path(), 64
        )
        .orderBy("piece")
        .collect()
    ):
        assert (row.start, 4 * row.length) == (len(actual[row.doc_id]), len(row.ids))
        assert row.length == 64 or row.piece == 0 < row.length < 64
        actual[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [actual[doc_id] for doc_id in range(len(texts))] == [
        [*encoding.ids, 0] for encoding in expected
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(loads):
        return sum(count**2 for load, count in Counter(loads).items() if 0 < load < 30)

    rng = random.Random(1)
    packer = SumOfSquaresPacker(30)
    loads = []
    for size in (rng.randint(1, 30) for _ in range(400)):
        candidates = [(i, load) for i, load in enumerate(loads) if load + size <= 30]
        costs = {
            i: (sum_of_squares([*loads[:i], load + size, *loads[i + 1 :]]), -load)
            for i, load in candidates or [(len(loads), 0)]
        }
        sequence_id, offset = packer.place(size)
        assert (
            costs[sequence_id]
            == min(costs.values())
            == (costs[sequence_id][0], -offset)
        )
        loads[sequence_id : sequence_id + 1] = [offset + size]


def test_parallel_packing_is_near_optimal_and_order_independent(spark):
    lengths = np.minimum(
        np.random.default_rng(0).lognormal(5.5, 1, 6_000).astype(int) + 1, 2_048
    ).tolist()
    pieces_df = literal_table(spark, enumerate(lengths), "number long, length long")
    packed = pack_pieces(pieces_df, pieces_per_lane=2_000).collect()
    assert assert_contiguous_packing(packed, 2_048) <= 1.01 * sum(lengths) / 2_048
    assert sorted(packed) == sorted(
        pack_pieces(pieces_df.repartition(5), pieces_per_lane=2_000).collect()
    )


def test_identical_pieces_are_distributed_across_all_lanes(spark):
    packed_df = pack_pieces(
        spark.range(30_000, numPartitions=24).selectExpr("512L AS length"),
        pieces_per_lane=10_000,
    )
    assert packed_df.selectExpr("sequence_id >> 32").distinct().count() == 3
    assert 7_500 <= packed_df.select("sequence_id").distinct().count() < 7_503


def test_pieces_with_invalid_lengths_are_left_unassigned(spark):
    rows = [(None,), (0,), (-3,), (11,), (10,), (5,), (5,)]
    packed = pack_pieces(
        with_conflicting_columns(literal_table(spark, rows, "length long")), capacity=10
    ).collect()
    assert {
        row.length for row in packed if row.sequence_id is None and row.offset is None
    } == {None, 0, -3, 11}
    assert (
        assert_contiguous_packing(
            [row for row in packed if row.sequence_id is not None], 10
        )
        == 2
        and len(packed) == 7
    )
    assert_conflicting_columns_preserved(packed)


def test_packed_sequences_decode_to_original_documents(spark):
    rows = [
        (1, "to be or not"),
        (1, "to be or not"),
        (None, "nameless"),
        (2, None),
        (3, "that is the question"),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents(spark, rows)), get_tokenizer_path(), 8
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    actual = []
    for sequence in assemble_sequences(pack_pieces(pieces_df, 8)).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += [
            (doc_id, tokenizer.decode(ids[:-1].tolist()) or None)
            for doc_id, ids in zip(sequence.doc_ids, pieces)
        ]
    assert Counter(actual) == Counter(rows)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )
