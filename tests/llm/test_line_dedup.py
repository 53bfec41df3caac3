"""Tests for fuzzy line deduplication, checked against an all-pairs comparison."""

import random
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from cartflow.llm import line_dedup
from cartflow.llm.line_arrays import VectorizedLineSimilarity
from cartflow.llm.line_dedup import remove_similar_lines
from cartflow.llm.line_similarity import LineSimilarity
from cartflow.llm.queries import similar_line_removal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    make_documents,
    replace_word,
    sort_rows,
    random_text,
    split_words,
)
from tests.support import get_physical_plan, values, write_table


@pytest.fixture(params=[LineSimilarity, VectorizedLineSimilarity])
def similarity(request) -> type[LineSimilarity]:
    return request.param


def shingles(line: str) -> set[str]:
    return {line[n : n + 5] for n in range(max(len(line) - 4, 1))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def brute_force_line_dedup(rows: list[tuple[int, str]]) -> list[tuple]:
    numbered_lines = (
        (doc_id, n, line)
        for doc_id, text in sorted(rows)
        for n, line in enumerate(text.split("\n"))
    )
    lines = [
        (doc_id, n, line) for doc_id, n, line in numbered_lines if split_words(line)
    ]
    labels = brute_force_components(
        [shingles(line) for _, _, line in lines], lambda a, b: jaccard(a, b) >= 0.8
    )
    duplicate_keys = {lines[n][:2] for n, label in enumerate(labels) if label != n}
    return sort_rows(
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) not in duplicate_keys
            ),
        )
        for doc_id, text in rows
    )


def test_large_lsh_buckets_match_brute_force(
    spark, monkeypatch, similarity, either_plan
):
    """Single-hash bands make nearly every pair a candidate, and the first line of most buckets has few matches."""
    monkeypatch.setattr(line_dedup, "TILE_LINES", 8)
    rng = random.Random(1)
    lines = [random_text(n, 20) for n in range(6)]
    for _ in range(200):
        lines.append(rng.choice(lines))
        for _ in range(rng.randrange(4)):
            lines[-1] = replace_word(
                lines[-1], rng.randrange(20), random_text(rng.random(), 1)
            )
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    result_df = remove_similar_lines(
        make_documents(spark, rows), similarity(bands=12, band_rows=1)
    )
    assert sort_rows(
        result_df.select("doc_id", "text").collect()
    ) == brute_force_line_dedup(rows)


def test_default_bands_have_high_recall_and_no_false_positives_near_threshold(
    spark, similarity
):
    rows, similarities = [], {}
    for n in range(0, 3000, 2):
        line = random_text(n, (2, 4, 8, 12, 30, 100)[n // 2 % 6])
        extended_line = (
            line + random_text(-n, 30)[: (len(line) - 4) // 4 + (n % 5 == 0)]
        )
        rows += [(n, line), (n + 1, extended_line)]
        similarities[n + 1] = jaccard(shingles(line), shingles(extended_line))
    duplicate_ids = {doc_id for doc_id, score in similarities.items() if score >= 0.8}
    detected_ids = set(
        values(
            remove_similar_lines(make_documents(spark, rows), similarity()).filter(
                "text = ''"
            ),
            "doc_id",
        )
    )
    assert detected_ids <= duplicate_ids < set(similarities)
    assert len(detected_ids) >= 0.96 * len(duplicate_ids)


def test_handles_edge_case_rows_blank_lines_and_duplicates_within_document(
    spark, similarity
):
    long_line = random_text("long", 20_000)
    rows = [
        (1, "menu\n\n \nmenu\nMenu\n\n😀"),
        (2, f"😀\n{long_line}\n😁"),
        (3, replace_word(long_line, 7, "changed")),
        (None, "menu\nmine"),
    ]
    expected = [
        (1, "menu\n\n \nMenu\n\n😀", [3]),
        (2, f"{long_line}\n😁", [0]),
        (3, "", [0]),
        (None, "mine", [0]),
    ]
    docs_df = make_documents(spark, rows + EDGE_CASE_ROWS)
    result_df = remove_similar_lines(docs_df, similarity())
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    actual = (
        result_df.filter("line = 'extra' AND key = 'extra'")
        .select("doc_id", "text", "removed_lines")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        expected + [(*row, []) for row in EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(spark, similarity):
    assert remove_similar_lines(make_documents(spark, []), similarity()).collect() == []


def test_vectorized_kernels_unpickle_without_cartflow_installed():
    script = "import pickle, sys; sys.modules['cartflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(VectorizedLineSimilarity()),
        check=True,
    )


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    line = random_text("shared", 60)
    rows = [(1, line), (2, f"{replace_word(line, 7, 'changed')}\nits own line")]
    write_table(
        spark, tmp_path, "documents", {"doc_id": "bigint", "text": "string"}, rows
    )
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df, "simple"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    result_df = similar_line_removal(spark, str(tmp_path)).checkpoint()
    assert values(result_df, "doc_id", "text", "n_removed") == [
        (1, line, 0),
        (2, "its own line", 1),
    ]
    assert not [plan for plan in plans if "InArrow" in plan or "Python" in plan]


def test_shingle_sets_use_whole_stage_codegen(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    texts_df = spark.createDataFrame(
        [(1, random_text(1, 20)), (2, random_text(2, 20))], "line bigint, text string"
    )
    pairs_df = spark.createDataFrame([(1, 2)], "low bigint, high bigint")
    for result_df in (
        line_dedup._verify_pairs(pairs_df, texts_df, LineSimilarity()),
        LineSimilarity().bitmaps(texts_df),
    ):
        operators = [
            op
            for op in get_physical_plan(result_df, "simple").splitlines()
            if re.search("array_(distinct|union)", op)
        ]
        assert operators
        assert all(op.lstrip(" :+-").startswith("*(") for op in operators)


def test_jaccard_counts_repeated_shingles_once(spark, similarity):
    line = random_text("pair", 40)
    lines = [
        "ab",
        "aaaaaaaa",
        "😀" * 6 + line,
        line,
        f"{line} {line}",
        replace_word(line, 7, "changed"),
    ]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in lines for b in lines], "a string, b string"
    )
    actual = similarity().with_jaccard(pairs_df, "a", "b").collect()
    assert sorted(actual) == sorted(
        (a, b, jaccard(shingles(a), shingles(b))) for a in lines for b in lines
    )
