"""Tests for the corpus pipeline, using one synthetic case per stage."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cartflow.llm.corpus import tokenizer_file
from cartflow.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, random_text
from tests.support import write_table

COLUMNS = DOCUMENT_SCHEMA | {
    "n_chars": "bigint",
    "removed_lines": "string",
    "pii_spans": "string",
    "original": "string",
}
FOOTER = random_text("footer", 12)
CLEAN_TEXTS = {n: random_text(n, 60 + n) for n in range(60)}
EDGE_CASE_TEXTS = {
    60: random_text(60, 80).replace(" ", " ### "),
    61: f"{random_text(61, 50)}\n{FOOTER}",
    62: f"{random_text(62, 50)}\n{FOOTER}!",
    63: CLEAN_TEXTS[3].replace(" ", "\t"),
    64: f"{random_text(64, 90)} someone@example.org",
}
EXPECTED_TEXTS = CLEAN_TEXTS | {
    61: EDGE_CASE_TEXTS[61],
    62: random_text(62, 50),
    64: f"{random_text(64, 90)} [EMAIL]",
}


def write_corpus(spark, data_dir) -> str:
    rows = [
        *(CLEAN_TEXTS | EDGE_CASE_TEXTS).items(),
        (5, CLEAN_TEXTS[5]),
        *EDGE_CASE_ROWS,
    ]
    full_rows = [
        (doc_id, text, "en", None, len(text or ""), "extra", "extra", "extra")
        for doc_id, text in rows
    ]
    return write_table(spark, data_dir, "documents", COLUMNS, full_rows)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, tmp_path):
    docs_df = spark.read.parquet(write_corpus(spark, tmp_path))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows = docs_df.collect()
        assert docs_df.dtypes == list(COLUMNS.items())
        assert all(
            row[2:] == ("en", None, len(row.text), "extra", "extra", "extra")
            for row in rows
        )
        stage_outputs.append(sorted(row[:2] for row in rows))
    assert stage_outputs == [
        sorted(
            [
                *(CLEAN_TEXTS | EDGE_CASE_TEXTS).items() - {(60, EDGE_CASE_TEXTS[60])},
                (5, CLEAN_TEXTS[5]),
            ]
        ),
        sorted(
            [
                *(
                    EXPECTED_TEXTS | {63: EDGE_CASE_TEXTS[63], 64: EDGE_CASE_TEXTS[64]}
                ).items(),
                (5, CLEAN_TEXTS[5]),
            ]
        ),
        sorted((EXPECTED_TEXTS | {64: EDGE_CASE_TEXTS[64]}).items()),
        sorted(EXPECTED_TEXTS.items()),
    ]


def test_pipeline_tokenizes_and_packs_cleaned_texts(spark, tmp_path):
    write_corpus(spark, tmp_path)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(
        (piece.doc_id, np.frombuffer(piece.token_ids, "<u4").tolist())
        for piece in pieces
    ) == [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for doc_id, text in sorted(EXPECTED_TEXTS.items())
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_table(spark, tmp_path, "documents", COLUMNS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
