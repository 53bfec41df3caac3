"""Tests for substring deduplication and its suffix automaton, checked against brute force."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartflow.llm.queries import REPEATED_SPAN_REMOVAL_SQL, repeated_span_removal
from cartflow.llm.substring_dedup import remove_repeated_spans
from cartflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_word,
    sort_rows,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql

SHORT_TEXTS = st.lists(st.sampled_from("abc"), min_size=1, max_size=12).map(" ".join)


def brute_force_substring_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(
            " ".join(words[n : n + min_words])
            for n in range(len(words) - min_words + 1)
        )

    min_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= {ngram: doc_id for _, ngram in enumerate_ngrams(text)}
    for doc_id, text in rows:
        starts = [
            n
            for n, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {n + offset for n in starts for offset in range(min_words)}
        remaining_words = [
            word
            for n, word in enumerate(split_words(text))
            if n not in removed_positions
        ]
        results.append(
            (doc_id, len(split_words(text)), sorted(removed_positions), remaining_words)
        )
    return sort_rows(results)


def collect_dedup_results(result_df) -> list[tuple]:
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            [n for span in row.removed_spans for n in range(*span)],
            split_words(row.text),
        )
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), SHORT_TEXTS), min_size=1),
    SHORT_TEXTS,
    st.integers(0, 5),
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, text, doc_id
):
    automaton = SuffixAutomaton.of(
        pa.table(list(zip(*passages)), names=["doc_id", "text"])
    )
    words = text.split()
    vocabulary = automaton.vocabulary.to_pylist()
    earlier_passages = [
        passage for passage_doc_id, passage in passages if passage_doc_id < doc_id
    ]
    expected_lengths = [
        max(
            (
                end - start
                for start in range(end)
                if any(" ".join(words[start:end]) in p for p in earlier_passages)
            ),
            default=0,
        )
        for end in range(1, len(words) + 1)
    ]
    word_ids = [vocabulary.index(word) if word in vocabulary else -2 for word in words]
    assert list(automaton.matching_statistics(word_ids, doc_id)) == expected_lengths
    size_bytes = automaton.vocabulary.nbytes + sum(
        len(array) * array.itemsize for array in automaton[1:]
    )
    texts = [passage for _, passage in passages]
    assert size_bytes <= SuffixAutomaton.most_bytes(
        len(" ".join(texts).split()), sum(map(len, texts))
    )


def test_removes_only_repeated_spans_of_at_least_fifty_words(spark):
    passage = random_text("passage", 50)
    long_text = random_text("long", 12_000)
    rows = [
        (1, f"first {passage} end"),
        (2, f"kept\n\n{passage.replace(' ', '\t ')}\nalso  kept"),
        (3, replace_word(passage, 49, "changed")),
        (4, f"{random_text('own', 60)} {random_text('own', 60)}"),
        (5, long_text),
        (6, replace_word(long_text, 5000, "changed")),
        (7, "again " * 9000),
        (8, "again " * 70),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents(spark, rows)
    result_df = remove_repeated_spans(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_words", "removed_spans"]
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, 50)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert (rows_by_id[2].text, rows_by_id[9001].text, rows_by_id[2].spans) == (
        "kept\n\nalso  kept",
        None,
        "extra",
    )
    assert rows_by_id[6].removed_spans == [(0, 5000), (5001, 12_000)]


def test_large_duplicate_clusters_across_many_shards_match_brute_force(
    spark, either_plan
):
    rng = random.Random(2)
    template = random_text("template", 120)
    passage = random_text("common", 30)
    texts = [
        replace_word(template, rng.randrange(120), f"edit{rng.randrange(3)}")
        for _ in range(80)
    ]
    texts += [
        f"{random_text(n % 50, 12)} {passage} {random_text(-n, 9)}" for n in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(30)]
    rng.shuffle(texts)
    rows = [(n // 2 * 2, text) for n, text in enumerate(texts)]
    result_df = remove_repeated_spans(
        make_documents(spark, rows), min_words=12, shard_words=150
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, 12)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        repeated_span_removal(spark, str(data_dir)), REPEATED_SPAN_REMOVAL_SQL, data_dir
    )
