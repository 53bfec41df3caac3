"""Tests that packing plans are valid and near-optimal, and that packed token IDs match the reference tokenizer."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartflow.llm.corpus import tokenizer_file
from cartflow.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from cartflow.llm.packing_plan import plan_packing
from cartflow.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from cartflow.llm.text_encoder import LETTERS, PUNCTUATION, TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, random_text
from tests.support import values

REFERENCE_TOKENIZER = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
ENCODER = TextEncoder(REFERENCE_TOKENIZER)


def validate_and_count_sequences(
    pieces: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence_id, offset, length) pieces fit without gaps or overlaps, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(
    length_counts: dict[int, int], capacity: int, **options
) -> int:
    pieces = sorted(
        (
            rank + n,
            first_sequence + n // per_sequence,
            offset + n % per_sequence * length,
            length,
        )
        for length, rank, count, first_sequence, per_sequence, offset in plan_packing(
            length_counts, capacity, **options
        )
        for n in range(count)
    )
    assert [(piece[0], piece[3]) for piece in pieces] == list(
        enumerate(sorted(Counter(length_counts).elements()))
    )
    return validate_and_count_sequences([piece[1:] for piece in pieces], capacity)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 20))
def test_every_piece_is_assigned_exactly_once(length_counts, groups):
    count_planned_sequences(length_counts, 60, groups=groups)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert (
        count_planned_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100, groups=5)
        == 900
    )


def test_plan_for_ten_billion_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(1).lognormal(6.4, 1, 100_000).astype(int) % 2048 + 1
    length_counts = {
        length: count * 100_000 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(length_counts, 2048)
    num_sequences = max(
        placement.first_sequence + placement.pieces // placement.per_sequence
        for placement in plan
    )
    assert len(plan) < 50_000
    assert (
        num_sequences
        <= 1.006 * sum(length * count for length, count in length_counts.items()) / 2048
    )


@pytest.mark.parametrize("length", [0, 61, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="between 1 and 60"):
        plan_packing({length: 1}, 60)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, CHAT_TOKENIZER])
def test_packed_token_ids_match_reference_tokenizer(spark, name, either_plan):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    rows = [(n, random_text(n, n)) for n in range(60)] + EDGE_CASE_ROWS
    rows += [
        (70, "a " * 63),
        (71, "a " * 64),
        (72, random_text("long", 9000)),
        (73, "It's 12<|endoftext|>x.\x1c Y, ÀÿßЖ's"),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents(spark, rows), tokenizer_file(name), 0, capacity=64
        ),
        capacity=64,
    )
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset :][: p.length].tolist(),
        )
        for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert validate_and_count_sequences(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 64
    ) == len(sequences)


def test_packs_duplicate_pieces_and_preserves_extra_columns(spark):
    pieces_df = make_documents(spark, [(None, None)] * 5).withColumns(
        {"length": F.lit(30), "offset": F.lit("stale")}
    )
    packed_df = pack_pieces(pieces_df, capacity=64).filter(
        "id = 'extra' AND rank = 'extra' AND row = 'extra'"
    )
    assert (
        validate_and_count_sequences(
            values(packed_df, "sequence_id", "offset", "length"), 64
        )
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                make_documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 0
            )
        ).collect()
        == []
    )


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, data_root):
    pieces = values(
        packed_pieces(spark, str(data_root / "sf0.01")),
        "sequence_id",
        "offset",
        "length",
    )
    assert validate_and_count_sequences(pieces, 2048) <= math.ceil(
        1.01 * sum(length for _, _, length in pieces) / 2048
    )


@settings(max_examples=500, deadline=None)
@given(
    st.text(
        st.sampled_from(LETTERS + PUNCTUATION * 5 + " \n'1́\xa0" * 5)
        | st.characters(codec="utf-8")
    )
)
def test_encoder_fast_paths_match_reference_tokenizer(text):
    (ids,) = ENCODER.encode(pa.array([text]))
    assert (
        ids.tolist() == REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    )
