"""Tests for the multi-index and embedding near-duplicate search, checked against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from cartflow.llm.embedding_dedup import (
    EmbeddingSearchConfig,
    embedding_components,
    tune_index,
)
from cartflow.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.corpora import brute_force_components, sort_rows
from tests.support import frame, values

EMBEDDING_COLUMNS = {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_embeddings_and_links(spark, vectors: np.ndarray, labels: np.ndarray):
    vectors = vectors.astype(np.float32)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return (
        frame(
            spark,
            EMBEDDING_COLUMNS,
            zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        ),
        adjacency,
    )


def test_cells_are_probed_in_order_of_distance():
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [
            [*first_half, *second_half]
            for first_half in index.front
            for second_half in index.back
        ]
    )
    cells_by_distance = np.argsort(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    for num_probes in (1, 4, 11, 99):
        assert np.array_equal(
            index.nearest_cells(vectors, num_probes), cells_by_distance[:, :num_probes]
        )
    assert index.visits_to_reach(vectors[0], cells_by_distance[0]).tolist() == list(
        range(1, 37)
    )


def test_recall_near_threshold_is_high_when_probing_subset_of_cells(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [originals, 3 * rotate_vectors(originals, rng.uniform(0.92, 0.95, 2000), rng)]
    )
    embeddings_df, adjacency = make_embeddings_and_links(
        spark, vectors, np.arange(4000) % 2
    )
    config = EmbeddingSearchConfig(cell_rows=8, sample_rows=1500)

    neighbor_counts = np.array(
        values(embedding_components(embeddings_df, config), "vec_id", "n_links")
    )[:, 1]
    assert (neighbor_counts <= adjacency.sum(axis=1)).all()
    assert neighbor_counts.sum() >= 0.98 * adjacency.sum()
    tuned = tune_index(embeddings_df, config)
    assert tuned.measured_recall >= 0.99
    assert tuned.visits < len(tuned.index.front) ** 2 / 4


def test_dense_cluster_has_exact_neighbor_counts_across_tiles(spark, either_plan):
    rng = np.random.default_rng(3)
    centers = normalize_rows(rng.normal(size=(100, 16)))
    near_duplicates = rotate_vectors(
        np.repeat(centers[:1], 150, axis=0), rng.uniform(0.95, 1, 150), rng
    )
    vectors = np.concatenate([centers, near_duplicates, near_duplicates[:20]])
    embeddings_df, adjacency = make_embeddings_and_links(
        spark, vectors, (np.arange(270) % 10 == 0).astype(int)
    )
    components = brute_force_components(range(270), lambda a, b: adjacency[a, b])
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in range(270)
    ]
    assert (
        values(
            embedding_components(
                embeddings_df, EmbeddingSearchConfig(target_recall=1.0, tile_rows=16)
            )
        )
        == expected
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 1e37], 1),
        (None, [1e-40, 0.0], 1),
        (None, [5.0], 1),
    ]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
        (None, 0, None, True),
    ]
    embeddings_df = frame(spark, EMBEDDING_COLUMNS, rows).withColumns(
        dict.fromkeys(["space", "digest", "x"], F.lit("extra"))
    )
    assert sort_rows(embedding_components(embeddings_df).collect()) == sort_rows(
        singletons + linked
    )


def test_handles_single_vector_and_empty_input(spark):
    assert values(
        embedding_components(frame(spark, EMBEDDING_COLUMNS, [(4, [2.0], 1)]))
    ) == [(4, 0, 4, True)]
    assert embedding_components(frame(spark, EMBEDDING_COLUMNS, [])).collect() == []
