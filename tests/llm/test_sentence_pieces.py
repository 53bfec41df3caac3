"""Tests that encoding via the chunk lookup table matches running SentencePiece on whole texts."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from cartflow.llm.corpus import tokenizer_file
from cartflow.llm.queries import SENTENCEPIECE_MODEL, sentence_piece_round_trip
from cartflow.llm.sentence_pieces import decode_token_ids, encode_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, random_text
from tests.support import get_physical_plan, values

MODEL_PATH = tokenizer_file(SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.mark.parametrize("block_bytes", [20_000, 10**9])
def test_token_ids_and_decoded_texts_match_reference_tokenizer(spark, block_bytes):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "a",
        "12",
        ".",
        "<s>",
        "<unk>",
        *"漢😀\x00ﬁ\ufffd",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1500)]
    rows += [(-1, random_text("long", 30_000)), *EDGE_CASE_ROWS]
    encoded_df = encode_documents(make_documents(spark, rows), MODEL_PATH, block_bytes)
    expected = [
        (
            doc_id,
            ids := REFERENCE_TOKENIZER.encode(text or ""),
            REFERENCE_TOKENIZER.decode(ids),
        )
        for doc_id, text in rows
    ]
    assert sort_rows(
        encoded_df.withColumn(
            "text", decode_token_ids("token_ids", MODEL_PATH)
        ).collect()
    ) == sort_rows(expected)


def test_rejects_model_with_piece_spanning_word_boundary(spark, tmp_path):
    # Alter one piece of the real model so that it spans a word boundary.
    (tmp_path / "altered.model").write_bytes(
        MODEL_PATH.read_bytes().replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="span two words"):
        encode_documents(make_documents(spark, []), tmp_path / "altered.model")


def test_handles_empty_texts_and_empty_input(spark):
    assert values(
        encode_documents(make_documents(spark, [(1, None), (2, "")]), MODEL_PATH)
    ) == [(1, []), (2, [])]
    assert encode_documents(make_documents(spark, []), MODEL_PATH).collect() == []


def test_query_matches_reference_digests_and_reuses_shuffle_exchange(spark, data_root):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = REFERENCE_TOKENIZER.encode(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(REFERENCE_TOKENIZER.decode(ids)),
            )
        )
    result_df = sentence_piece_round_trip(spark, str(data_root / "sf0.001"))
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert "ReusedExchange" in get_physical_plan(result_df)
