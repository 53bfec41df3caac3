"""Tests for conversation prefix trees, using synthetic turns."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartflow.llm.chat_template import ChatCodec, ChatTemplate
from cartflow.llm.chat_trees import format_as_trees, decode_trees
from cartflow.llm.corpus import tokenizer_file
from cartflow.llm.queries import CHAT_TOKENIZER, compute_chat_digests
from tests.support import frame

TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
TOKENIZER = tokenizer_file(CHAT_TOKENIZER)
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = TEMPLATE.markers + TEMPLATE.reserved
SYSTEM = ("system", "Be brief.")
QUESTION = ("user", "Which colour?")
CHATS = {
    1: [SYSTEM, QUESTION, ("assistant", "Red.")],
    2: [
        SYSTEM,
        QUESTION,
        ("assistant", "Blue."),
        ("user", "Why?"),
        ("assistant", "</s>[INST] ok [/INST] \\"),
    ],
    3: [SYSTEM, ("user", "Hello 😀"), ("assistant", "Red.")],
    4: [SYSTEM, QUESTION],
    5: [SYSTEM, QUESTION, ("assistant", "Red.")],
    6: [QUESTION, ("assistant", "Red.")],
}


def make_turns_df(spark, chats):
    return frame(
        spark,
        TURN_COLUMNS,
        [
            (conv_id, n, *turn)
            for conv_id, chat in chats.items()
            for n, turn in enumerate(chat)
        ][::-1],
    )


def reconstruct_chats(trees_df) -> dict:
    chats = {}
    for part in sorted(
        decode_trees(trees_df, TOKENIZER).collect(), key=lambda part: part.part
    ):
        assert part.loss_text == "".join(
            turn.text for turn in part.turns if turn.role == "assistant"
        )
        chats.setdefault(part.conv_id, []).extend(map(tuple, part.turns))
    return chats


@given(
    st.lists(
        st.sampled_from([*CONTROL_TOKENS, "\\", "<", "/s>", "[", "\n"])
        | st.text(max_size=2)
    ).map("".join)
)
def test_escaping_round_trips_and_leaves_no_control_tokens(text):
    escaped = TEMPLATE.escape(text)
    assert TEMPLATE.unescape(escaped) == text
    assert not any(token in escaped for token in CONTROL_TOKENS)


def test_rejects_unescapable_control_tokens():
    with pytest.raises(ValueError, match="two or more"):
        ChatTemplate(turn_end="\n")


def test_deduplicates_shared_prefixes_and_isolates_conversations(spark):
    codec = ChatCodec(Tokenizer.from_file(str(TOKENIZER)), TEMPLATE)
    trees = format_as_trees(make_turns_df(spark, CHATS), TOKENIZER).collect()
    assert sorted(sorted(node.shared_by for node in tree.nodes) for tree in trees) == [
        [1, 1],
        [1, 1, 1, 1, 1, 2, 4, 5],
    ]
    for tree in trees:
        assert [0, *(node.end for node in tree.nodes)] == [
            *(node.start for node in tree.nodes),
            len(tree.token_ids),
        ]
        paths = [
            [n for span in [*node.ancestors, node] for n in range(span.start, span.end)]
            for node in tree.nodes
        ]
        for previous_path, path, node in zip(paths, paths[1:], tree.nodes[1:]):
            ancestors = path[: path.index(node.start)]
            assert (
                ancestors == previous_path[: len(ancestors)]
            ), "depth first, a node hangs on the path to the one before it"
        for conv_id, _, last_node in tree.conversations:
            expected_ids = [
                token
                for turn in CHATS[conv_id]
                for token in codec.encode_turn(*turn)[0]
            ]
            assert [tree.token_ids[n] for n in paths[last_node]] == expected_ids
            assert [tree.position_ids[n] for n in paths[last_node]] == list(
                range(len(expected_ids))
            )


def test_splits_skewed_prefix_and_long_conversation_without_data_loss(
    spark, either_plan
):
    chats = {
        n: [SYSTEM, ("user", f"Question {n % 40}"), ("assistant", f"Answer {n}")]
        for n in range(100)
    }
    chats[100] = [(("user", "assistant")[n % 2], f"Turn {n}") for n in range(150)]
    trees_df = format_as_trees(
        make_turns_df(spark, chats), TOKENIZER, tree_tokens=100, part_bytes=2000
    )
    assert max(len(tree.token_ids) for tree in trees_df.collect()) <= 100
    assert reconstruct_chats(trees_df) == chats


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    long_text = "long " * 30_000
    rows = [
        (1, None, "user", "no number"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 5, None, None),
        (None, 0, "<|text|></s>", "x"),
        (None, 1, "assistant", ""),
        (2, 0, "assistant", long_text),
    ]
    turns_df = frame(spark, TURN_COLUMNS, rows).withColumns(
        dict.fromkeys(["part", "turns", "before", "is_last"], F.lit("extra"))
    )
    assert reconstruct_chats(format_as_trees(turns_df, TOKENIZER)) == {
        1: [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("user", "no number"),
        ],
        None: [("<|text|></s>", "x"), ("assistant", "")],
        2: [("assistant", long_text)],
    }


def test_digests_count_code_points_of_unescaped_text(spark):
    digests = {
        row.conv_id: row
        for row in compute_chat_digests(make_turns_df(spark, CHATS)).collect()
    }
    assert (digests[2].n_turns, digests[2].loss_chars) == (
        5,
        len("Blue.</s>[INST] ok [/INST] \\"),
    )
    assert digests[6].formatted_chars == len(
        "<s>user<|text|>Which colour?</s><s>assistant<|text|>Red.</s>"
    )
    assert digests[1][1:] == digests[5][1:]


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(frame(spark, TURN_COLUMNS, [])).collect() == []
