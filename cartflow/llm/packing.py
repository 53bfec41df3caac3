"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver, with at most one row per length. The
resulting packing plan identifies pieces by rank, so a join assigns each piece its sequence and offset.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import Batches, slice_batches
from cartflow.llm.corpus import (
    document_id,
    releasing_shuffles,
    with_row_fields,
    text_or_empty,
)
from cartflow.llm.numbering import with_row_numbers
from cartflow.llm.packing_plan import NUM_SIZE_GROUPS, Placement, plan_packing
from cartflow.llm.text_encoder import TOKEN_ID_DTYPE, TextEncoder, broadcast_tokenizer
from cartflow.operators.aggregate import summarize
from cartflow.session import checkpoint, limit_arrow_batches

MAX_SEQUENCE_LENGTH = 2048

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: Path | str,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns doc_id, piece (zero-based), start, length and token_ids (little-endian uint32 values).
    Null or empty text produces only the EOS token. Each row produces its own pieces regardless of its
    id, and other columns are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        encode = TextEncoder(tokenizer.value).encode
        for batch in slice_batches(batches):
            pieces = []
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                token_ids = np.append(text_ids, eos_token_id).astype(TOKEN_ID_DTYPE)
                for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
                    piece_tokens = token_ids[start : start + capacity]
                    pieces.append(
                        (
                            doc_id,
                            piece_idx,
                            start,
                            len(piece_tokens),
                            piece_tokens.tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), PIECE_SCHEMA)

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return docs.select(document_id(), text_or_empty()).mapInArrow(
        tokenize_batches, schema
    )


@releasing_shuffles
def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    groups: int = NUM_SIZE_GROUPS,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Each ``length`` must be between 1 and ``capacity``. Sequences are numbered from 0 and filled
    without gaps. Pieces of equal length are assigned in row hash order, and duplicate rows are placed
    separately. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    # Checkpoint to keep the ids that distinguish duplicate rows stable and to avoid tokenizing twice.
    rows = checkpoint(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    sort_keys = rows.select(
        "id",
        F.col("row.length").cast("bigint").alias("length"),
        F.xxhash64("row").alias("draw"),
    )
    ranked = with_row_numbers(sort_keys, ["length", "draw", "id"], "rank")

    placements = plan_packing(
        dict(ranked.groupBy("length").count().collect()), capacity, groups
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    # The plan is safe to broadcast: it has a few rows per length and per configuration, regardless of piece count.
    assignments = (
        ranked.join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "id",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    packed = rows.join(assignments.hint("shuffle_hash"), "id")
    return packed.select(
        with_row_fields(sequence_id=F.col("sequence_id"), offset=F.col("offset"))
    ).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its sequence_id, concatenated token_ids and the start offsets of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = summarize(packed_pieces, "sequence_id", pieces=pieces)
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
