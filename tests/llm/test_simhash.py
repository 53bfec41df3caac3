"""Tests for SimHash fingerprints and connected components, checked against brute force."""

import random

import pytest
import xxhash

from cartflow.llm import simhash
from cartflow.llm.queries import simhash_duplicates
from cartflow.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    brute_force_components,
    make_documents,
    replace_word,
    sort_rows,
    random_text,
    min_id_per_component,
    split_words,
)
from tests.support import frame, write_table

ORIGINAL_TEXT = random_text("original", 300)
ROWS = [(n, replace_word(ORIGINAL_TEXT, 3 * n, "edit")) for n in range(60)] + [
    (n, random_text(n, n - 59)) for n in range(60, 90)
]
ROWS += [
    (90, "ONE"),
    (91, "É"),
    (92, "é"),
    (93, random_text("long", 70_000)),
    *EDGE_CASE_ROWS,
]


def compute_reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[n : n + 4] for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def are_close(a: int, b: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= 4


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    doc_ids = [row[0] for row in ROWS]
    fingerprints = [compute_reference_simhash(row[1]) for row in ROWS]
    labels = brute_force_components(fingerprints, are_close)
    return list(
        zip(doc_ids, fingerprints, min_id_per_component(doc_ids, labels), labels)
    )


def test_query_fingerprints_and_components_match_brute_force(spark, tmp_path, expected):
    write_table(spark, tmp_path, "documents", DOCUMENT_SCHEMA, ROWS)
    expected_rows = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component, _ in expected
    ]
    assert sort_rows(simhash_duplicates(spark, str(tmp_path)).collect()) == sort_rows(
        expected_rows
    )


def test_keeps_exactly_one_unmodified_row_per_component(spark, expected, either_plan):
    docs_df = make_documents(spark, ROWS)
    deduplicated = drop_near_duplicates(docs_df, tile_rows=4).collect()
    assert set(deduplicated) <= set(docs_df.collect())
    assert sort_rows((row.doc_id,) for row in deduplicated) == sort_rows(
        {row[3]: (row[2],) for row in expected}.values()
    )


@pytest.mark.parametrize("parts", [1, 2, 4, 8])
def test_tile_pruning_preserves_connected_components(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash, "BUSY_CELLS", {parts: 0})
    rng = random.Random(parts)
    fingerprints = [0, 15, 2**64 - 1, 2**60 - 1]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
                )
            )
    signed = [(fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints]
    pairs = find_near_duplicate_pairs(
        frame(spark, {"fingerprint": "bigint"}, zip(signed)), tile_rows=5
    ).collect()
    edges = set(map(frozenset, pairs))
    assert brute_force_components(
        signed, lambda *pair: frozenset(pair) in edges or pair[0] == pair[1]
    ) == (brute_force_components(signed, are_close))


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents(spark, [])).collect() == []
