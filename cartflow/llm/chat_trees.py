"""Format conversations as prefix trees, so that a model computes shared leading turns only once.

Sorting conversations by their turns puts them in depth-first order: of all earlier conversations,
the immediate predecessor has the longest common prefix. Each task can therefore build trees from its
partition using only a stack. Range partitioning spreads even the most common first turn across many tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, compress
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartflow.llm.arrays import Batches, merge_intervals
from cartflow.llm.chat_template import ChatCodec, ChatTemplate
from cartflow.llm.corpus import text_or_empty
from cartflow.llm.text_encoder import broadcast_tokenizer
from cartflow.operators.aggregate import summarize
from cartflow.operators.running import sum_before, with_running_aggregates

TRAINED_ROLE = "assistant"
MAX_TREE_TOKENS = 16_384
PART_BYTES = 1024 * 1024
# Per-turn overhead, in addition to the role and text.
TURN_BYTES = 256
BATCH_ROWS = 64

INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(
            pa.struct(
                INTERVAL_FIELDS
                | {
                    "ancestors": pa.list_(pa.struct(INTERVAL_FIELDS)),
                    "shared_by": pa.int32(),
                }
            )
        ),
        "conversations": pa.list_(
            pa.struct(
                {"conv_id": pa.int64(), "part": pa.int64(), "last_node": pa.int32()}
            )
        ),
    }
)
DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def format_as_trees(
    turns: DataFrame,
    tokenizer_path: Path | str,
    template: ChatTemplate = ChatTemplate(),
    tree_tokens: int = MAX_TREE_TOKENS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one training sequence per prefix tree of the conversations in ``turns`` (conv_id, turn, role, text).

    - token_ids: the tokens of each node (one turn), emitted once in depth-first order.
    - position_ids: each token's position within the conversations that contain it.
    - loss_mask: true for assistant text tokens.
    - nodes: each node's half-open token interval, its ancestors' intervals, and the number of
      conversations that share it. A token attends to the ancestors and causally within its own node.
    - conversations: the conv_id, part and last node of each conversation.

    A new tree starts at a partition boundary or when another conversation would exceed ``tree_tokens``, and
    repeats the prefix. Tree boundaries may therefore vary, but the decoded conversations do not. After
    every ``part_bytes``, a conversation is split at the next turn into a new part starting at position 0.

    Rows are ordered by turn (nulls last), role and text, and duplicate rows are kept as repeated turns. A null
    role or text is treated as empty, rows with a null conv_id form one conversation, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    role = F.coalesce("role", F.lit("")).alias("role")
    normalized = turns.select(
        F.col("conv_id").cast("bigint"),
        F.isnull("turn").alias("is_last"),
        "turn",
        role,
        text_or_empty(),
    )
    sort_columns = ["is_last", "turn", "role", "text"]
    turn_size = F.octet_length("role") + F.octet_length("text") + TURN_BYTES
    with_offsets = with_running_aggregates(
        normalized, "conv_id", sort_columns, before=sum_before(turn_size)
    )
    part = F.expr(f"coalesce(before, 0) DIV {part_bytes}").alias("part")
    conversations = summarize(
        with_offsets,
        "conv_id",
        part,
        turns=F.sort_array(F.collect_list(F.struct(*sort_columns))),
    )

    depth_first_keys = [
        F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"])),
        "conv_id",
        "part",
    ]
    sorted_conversations = conversations.repartitionByRange(
        *depth_first_keys
    ).sortWithinPartitions(*depth_first_keys)

    def encode_partition(batches: Batches) -> Batches:
        yield from _to_batches(
            _build_trees(
                _iter_rows(batches), ChatCodec(tokenizer.value, template), tree_tokens
            ),
            TREE_SCHEMA,
        )

    return sorted_conversations.mapInArrow(
        encode_partition, from_arrow_schema(TREE_SCHEMA)
    )


def decode_trees(
    trees: DataFrame,
    tokenizer_path: Path | str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each conversation part from the tokens that its last token attends to.

    Returns conv_id, part, formatted, turns (role and text) and loss_text (the unescaped text selected by the loss mask).
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_path)

    def decode_partition(batches: Batches) -> Batches:
        codec = ChatCodec(tokenizer.value, template)
        yield from _to_batches(
            (
                part
                for tree in _iter_rows(batches)
                for part in _decode_parts(tree, codec)
            ),
            DECODED_SCHEMA,
        )

    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(decode_partition, from_arrow_schema(DECODED_SCHEMA))


@dataclass
class _Turn:
    """An encoded turn of the current conversation, with its node index once added to the current tree."""

    said: tuple[str, str]
    ids: list[int]
    text_places: range
    node: int = 0


def _build_trees(
    conversations: Iterable[dict], codec: ChatCodec, tree_tokens: int
) -> Iterator[dict]:
    tree, stack = None, []
    for conversation in conversations:
        messages = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
        prefix_len = 0
        while (
            prefix_len < min(len(stack), len(messages))
            and stack[prefix_len].said == messages[prefix_len]
        ):
            prefix_len += 1
        stack[prefix_len:] = [
            _Turn(turn, *codec.encode_turn(*turn)) for turn in messages[prefix_len:]
        ]
        new_token_count = sum(len(turn.ids) for turn in stack[prefix_len:])
        is_full = prefix_len and (
            (new_token_count and len(tree["token_ids"]) + new_token_count > tree_tokens)
            or len(tree["conversations"]) >= tree_tokens
        )
        if is_full or not prefix_len:
            if tree:
                yield tree
            tree, prefix_len = {name: [] for name in TREE_SCHEMA.names}, 0
        for depth in range(prefix_len, len(stack)):
            stack[depth].node = _add_node(
                tree,
                stack[depth],
                tree["nodes"][stack[depth - 1].node] if depth else None,
            )
        for turn in stack:
            tree["nodes"][turn.node]["shared_by"] += 1
        tree["conversations"].append(
            (conversation["conv_id"], conversation["part"], stack[-1].node)
        )
    if tree:
        yield tree


def _add_node(tree: dict, turn: _Turn, parent: dict | None) -> int:
    ancestors = (
        merge_intervals([*parent["ancestors"], (parent["start"], parent["end"])])
        if parent
        else []
    )
    start = len(tree["token_ids"])
    position = sum(span_end - span_start for span_start, span_end in ancestors)
    loss_indices = turn.text_places if turn.said[0] == TRAINED_ROLE else ()
    tree["token_ids"] += turn.ids
    tree["position_ids"] += range(position, position + len(turn.ids))
    tree["loss_mask"] += [index in loss_indices for index in range(len(turn.ids))]
    tree["nodes"].append(
        {
            "start": start,
            "end": start + len(turn.ids),
            "ancestors": ancestors,
            "shared_by": 0,
        }
    )
    return len(tree["nodes"]) - 1


def _decode_parts(tree: dict, codec: ChatCodec) -> Iterator[dict]:
    for conversation in tree["conversations"]:
        node = tree["nodes"][conversation["last_node"]]
        token_ids, loss_mask = [], []
        for interval in [*node["ancestors"], node]:
            token_ids += tree["token_ids"][interval["start"] : interval["end"]]
            loss_mask += tree["loss_mask"][interval["start"] : interval["end"]]
        formatted = codec.decode(token_ids)
        loss_text = codec.decode(list(compress(token_ids, loss_mask)))
        decoded = {
            "formatted": formatted,
            "turns": codec.turns(formatted),
            "loss_text": codec.template.unescape(loss_text),
        }
        yield conversation | decoded


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), BATCH_ROWS):
            yield from batch.slice(offset, BATCH_ROWS).to_pylist()


def _to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, BATCH_ROWS)
    )
