"""Near-duplicate embedding detection using an inverted multi-index and cosine similarity verification.

The codebooks are fitted on a bounded sample. Each distinct vector is assigned to one cell and probes
its nearest cells, with the probe count tuned to the target recall. A cell's indexed and probing
vectors are split into tiles, and each pair of tiles returns link counts and a spanning forest, so
no single task has to hold a skewed cell or all of its pairs.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import Batches, LocalUnionFind
from cartflow.llm.corpus import releasing_shuffles
from cartflow.llm.multi_index import MultiIndex, normalize_rows, pad_or_truncate
from cartflow.llm.union_find import UnionFind
from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup
from cartflow.session import checkpoint

FEWEST_CODEWORDS, MOST_CODEWORDS = 4, 1024


@dataclass(frozen=True)
class EmbeddingSearchConfig:
    """Similarity threshold and index tuning parameters for the near-duplicate search.

    The codebooks are fitted on at most ``sample_rows`` vectors, the first ``query_rows`` of which are
    used to measure recall. Codebooks are sized for ``cell_rows`` vectors per cell for the largest label.
    """

    threshold: float = 0.93
    target_recall: float = 0.99
    sample_rows: int = 16_384
    query_rows: int = 1_024
    cell_rows: int = 256
    tile_rows: int = 1_024


class TunedIndex(NamedTuple):
    """A fitted index, the number of cells each vector probes, and the recall measured on the sampled queries."""

    index: MultiIndex
    visits: int
    measured_recall: float


@releasing_shuffles
def embedding_components(
    embeddings: DataFrame, search: EmbeddingSearchConfig = EmbeddingSearchConfig()
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of ``embeddings`` (vec_id, embedding, label).

    Rows are linked if their labels match and their cosine similarity meets the threshold. n_links is
    the number of directly linked rows, component_id is the smallest id in the connected component, and
    kept is true if that is the row's own id. Rows with a null label, a null or zero vector, or a null
    or infinite element are never linked, nor are vectors of different dimensions. Duplicate rows are
    linked to each other. component_id is null only if all ids in the component are null. Other columns
    are ignored.
    """
    rows = _with_space_and_digest(embeddings)
    vectors = _distinct_vectors(rows)
    components = vectors.selectExpr(
        "digest", "copies - 1 AS n_links", "vec_id AS component_id"
    )
    if not vectors.isEmpty():
        tuned = _fit_and_tune_index(vectors, search)
        matches = checkpoint(_compare_in_cells(_assign_cells(vectors, tuned), search))
        members = UnionFind(matches.select("node", "root")).find(
            vectors.drop("embedding"), "node", "root"
        )
        component_ids = Lookup(
            summarize(members, "root", component_id=F.min("vec_id")), ["root"]
        )
        degrees = summarize(matches, "node", degree=F.sum("degree"))
        with_degrees = component_ids.join(members).join(degrees, "node", "left")
        components = with_degrees.selectExpr(
            "digest", "coalesce(degree, 0) + copies - 1 AS n_links", "component_id"
        )

    results = Lookup(components.filter("n_links > 0"), ["digest"]).join(
        rows.select("vec_id", "digest")
    )
    filled = results.selectExpr(
        "vec_id",
        "nvl(n_links, 0L) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    return filled.withColumn("kept", F.expr("vec_id <=> component_id"))


def tune_index(
    embeddings: DataFrame, search: EmbeddingSearchConfig = EmbeddingSearchConfig()
) -> TunedIndex:
    """Return the index ``embedding_components`` would use, to preview cost and recall. Requires a valid vector."""
    return _fit_and_tune_index(
        _distinct_vectors(_with_space_and_digest(embeddings)), search
    )


def _with_space_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add the search space (label and dimension) and a 128-bit digest of space and vector, null for invalid rows."""
    is_valid = F.expr("""label IS NOT NULL AND exists(embedding, x -> x <> 0)
           AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))""")
    space = F.to_json(F.struct("label", F.size("embedding").alias("size")))
    digest = F.struct(
        F.xxhash64(space, "embedding").alias("a"),
        F.xxhash64("embedding", space).alias("b"),
    )
    return embeddings.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        space.alias("space"),
        F.when(is_valid, digest).alias("digest"),
    )


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter("digest IS NOT NULL")
    distinct = summarize(
        valid_rows,
        "digest",
        "space",
        "embedding",
        vec_id=F.min("vec_id"),
        copies=F.count("*"),
    )
    return checkpoint(distinct.withColumn("node", F.monotonically_increasing_id()))


def _fit_and_tune_index(
    vectors: DataFrame, search: EmbeddingSearchConfig
) -> TunedIndex:
    """Fit the codebooks and tune the probe count to the target recall on both true and at-threshold neighbors."""
    num_vectors, max_space_size = (
        vectors.groupBy("space").count().agg(F.sum("count"), F.max("count")).first()
    )
    # Downsample first so that each task does not contribute a full sample to the limit.
    downsampled = vectors.filter(
        F.pmod("digest.a", F.lit(num_vectors)) < 2 * search.sample_rows + 30
    )
    sample = (
        downsampled.orderBy("digest.b")
        .limit(search.sample_rows)
        .select("node", "space", "embedding")
        .toArrow()
    )
    points = [
        normalize_rows(vector.values.to_numpy()[None]) for vector in sample["embedding"]
    ]
    ((dimension, _),) = Counter(point.shape[1] for point in points).most_common(1)
    points = np.concatenate([pad_or_truncate(point, dimension) for point in points])
    num_codewords = min(
        max(math.ceil(math.sqrt(max_space_size / search.cell_rows)), FEWEST_CODEWORDS),
        MOST_CODEWORDS,
    )
    index = MultiIndex.fit(points, num_codewords)

    queries = sample.take(np.arange(min(len(sample), search.query_rows)))
    neighbor_histogram = _count_probes_for_true_neighbors(
        vectors, index, queries, search
    )
    threshold_histogram = _count_probes_at_threshold(
        index, points[: search.query_rows], search.threshold
    )
    num_probes = max(
        _quantile(counts, search.target_recall)
        for counts in (neighbor_histogram, threshold_histogram)
    )
    num_missed = sum(
        count
        for required_probes, count in neighbor_histogram.items()
        if required_probes > num_probes
    )
    return TunedIndex(
        index, num_probes, 1 - num_missed / max(neighbor_histogram.total(), 1)
    )


def _count_probes_for_true_neighbors(
    vectors: DataFrame,
    index: MultiIndex,
    queries: pa.Table,
    search: EmbeddingSearchConfig,
) -> Counter:
    """Find the queries' true neighbors by brute force and return a histogram of the probes needed to reach them."""

    def count_probes(batches: Batches) -> Batches:
        query_batches = list(_batch_by_space(queries.to_batches(), search.query_rows))
        counts = Counter()
        for space, rows, points in _batch_by_space(batches, search.tile_rows):
            for _, query_rows, query_points in (
                group for group in query_batches if group[0] == space
            ):
                is_link = query_points @ points.T >= search.threshold
                is_link &= (
                    query_rows["node"].to_numpy()[:, None] != rows["node"].to_numpy()
                )
                cells = index.cells(points)
                for query in np.flatnonzero(is_link.any(axis=1)):
                    counts.update(
                        index.visits_to_reach(
                            query_points[query], cells[is_link[query]]
                        ).tolist()
                    )
        if counts:
            yield pa.record_batch(
                {"visits": list(counts), "links": list(counts.values())}
            )

    histograms = vectors.select("node", "space", "embedding").mapInArrow(
        count_probes, "visits bigint, links bigint"
    )
    return Counter(dict(histograms.groupBy("visits").sum("links").collect()))


def _count_probes_at_threshold(
    index: MultiIndex, points: np.ndarray, threshold: float
) -> Counter:
    """Return the probe histogram for random neighbors at the threshold, as true neighbors may be rare or very close."""
    noise = np.random.default_rng(0).normal(size=points.shape)
    orthogonal = noise - points * (noise * points).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    cells = index.cells(threshold * points + math.sqrt(1 - threshold**2) * orthogonal)
    return Counter(
        index.visits_to_reach(point, cell[None]).item()
        for point, cell in zip(points, cells)
    )


def _quantile(counts: Counter, probability: float) -> int:
    values = sorted(counts) or [1]
    return values[
        np.searchsorted(
            np.cumsum([counts[value] for value in values]), probability * counts.total()
        )
    ]


def _batch_by_space(
    batches: Batches, max_rows: int
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
    """Yield (space, rows, unit vectors) for batches of at most ``max_rows`` rows from the same search space."""
    for batch in batches:
        spaces = batch["space"].dictionary_encode()
        for code, space in enumerate(spaces.dictionary.to_pylist()):
            row_indices = np.flatnonzero(spaces.indices.to_numpy() == code)
            for start in range(0, len(row_indices), max_rows):
                rows = batch.take(row_indices[start : start + max_rows])
                yield space, rows, normalize_rows(_to_matrix(rows["embedding"]))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _assign_cells(vectors: DataFrame, tuned: TunedIndex) -> DataFrame:
    """Add the cells that each vector probes, starting with the cell it is assigned to."""

    def add_cells(batches: Batches) -> Batches:
        for _, rows, points in _batch_by_space(batches, MOST_CODEWORDS):
            yield rows.append_column(
                "cells", pa.array(list(tuned.index.nearest_cells(points, tuned.visits)))
            )

    rows = vectors.select("node", "copies", "space", "embedding")
    return checkpoint(
        rows.mapInArrow(add_cells, f"{rows.schema.toDDL()}, cells array<int>")
    )


def _compare_in_cells(
    indexed_vectors: DataFrame, search: EmbeddingSearchConfig
) -> DataFrame:
    """Return (node, degree, root) rows, each with a partial link count and a node in the same component."""

    def count_tiles(row_count: Column) -> Column:
        return F.ceil(row_count / search.tile_rows)

    probes = indexed_vectors.withColumn("cell", F.explode("cells")).withColumn(
        "is_resident", F.expr("cell = cells[0]")
    )
    grid_sizes = summarize(
        probes,
        "space",
        "cell",
        across=count_tiles(F.count_if("is_resident")),
        down=count_tiles(F.count("*")),
    )
    probes_with_grid = Lookup(grid_sizes.filter("across > 0"), ["space", "cell"]).join(
        probes, "inner"
    )
    # Replicate each probing vector across one row of the cell's tile grid, and each indexed one also down one column.
    tile_assignments = F.expr("""concat(
            transform(sequence(0L, across - 1), n -> (pmod(xxhash64(node), down) AS y, n AS x, false AS stays)),
            if(is_resident,
               transform(sequence(0L, down - 1), n -> (n AS y, pmod(xxhash64(node), across) AS x, true AS stays)),
               array()))""")
    replicated = probes_with_grid.select(
        "space",
        "cell",
        "node",
        "copies",
        "embedding",
        "cells",
        F.inline(tile_assignments),
    )
    by_tile = replicated.groupBy("space", "cell", "y", "x")
    return by_tile.applyInArrow(
        lambda rows: _verify_candidates(rows, search.threshold),
        "node bigint, degree bigint, root bigint",
    )


def _verify_candidates(rows: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, is_indexed = (
        rows[name].to_numpy() for name in ("node", "copies", "stays")
    )
    points = normalize_rows(_to_matrix(rows["embedding"].combine_chunks()))
    cells = _to_matrix(rows["cells"].combine_chunks())
    queries = np.flatnonzero(~is_indexed)
    candidates = np.flatnonzero(is_indexed)
    query_idx, match_idx = np.nonzero(
        points[queries] @ points[candidates].T >= threshold
    )
    query_idx = queries[query_idx]
    match_idx = candidates[match_idx]

    # If two vectors probe each other's cells, the pair is found twice. Keep it where the smaller node is the query.
    assigned_cells, assigned_cell_idx = np.unique(cells[:, 0], return_inverse=True)
    probe_mask = np.zeros((len(rows), len(assigned_cells) + 1), bool)
    np.put_along_axis(
        probe_mask,
        np.where(
            np.isin(cells, assigned_cells), np.searchsorted(assigned_cells, cells), -1
        ),
        True,
        axis=1,
    )
    is_canonical = (nodes[query_idx] < nodes[match_idx]) | ~probe_mask[
        match_idx, assigned_cell_idx[query_idx]
    ]
    query_idx = query_idx[is_canonical]
    match_idx = match_idx[is_canonical]

    degrees = np.zeros(len(rows), np.int64)
    forest = LocalUnionFind(len(rows))
    np.add.at(degrees, query_idx, copies[match_idx])
    np.add.at(degrees, match_idx, copies[query_idx])
    forest.link(query_idx, match_idx)
    linked = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": nodes[linked],
            "degree": degrees[linked],
            "root": nodes[forest.roots[linked]],
        }
    )
