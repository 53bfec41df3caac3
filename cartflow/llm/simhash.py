"""Near-duplicate document detection with SimHash (Charikar, 2002), using exact tiled comparison.

Distinct fingerprints are bucketed into cells by popcount, and each cell is split into tiles of
bounded size. The Hamming distance between two fingerprints is at least the difference of their
popcounts, so only tiles in neighboring cells are compared. Each tile pair is compared with XOR and
popcount, and emits a spanning forest of its matches. For a large corpus, popcounts are computed
over two, four or eight separate segments, whose differences add up and prune far more pairs.
"""

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import Batches, LocalUnionFind, slice_batches
from cartflow.llm.corpus import (
    KEY_TYPE,
    document_key,
    to_keyed_rows,
    releasing_shuffles,
    dedup_order,
    text_or_empty,
)
from cartflow.llm.numbering import long_array
from cartflow.llm.union_find import UnionFind
from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup
from cartflow.operators.skew import get_shuffle_partitions
from cartflow.session import checkpoint, limit_arrow_batches

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TILE_ROWS = 16_384
# Approximate number of cells that hold nearly all random fingerprints, keyed by segment count.
BUSY_CELLS = {8: 400_000, 4: 2_500, 2: 120}
# A cell id is a single long, with each segment's popcount packed as a digit in this base.
CELL_BASE = 128
# Shingle batches are sized to avoid overflowing 16-bit counters, and pair batches to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 65_535
PAIR_BATCH_SIZE = 65_536


@releasing_shuffles
def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return doc_id, fingerprint (a long) and component_id for each row of ``docs``.

    Fingerprints match if their Hamming distance is at most ``radius``. component_id is the smallest
    id in the document's connected component, or null if all of its ids are null. ASCII letters are
    lowercased. Text shorter than a shingle forms one shingle, and null or blank text has fingerprint
    zero, which matches like any other. Duplicate rows share a component, and other columns are ignored.
    """
    clustered = _cluster_documents(docs, shingle_words, radius, tile_rows)
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


@releasing_shuffles
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one full row per component of ``simhash_components``: the one with the smallest id, nulls last.

    Ties are broken by row content, so the result is deterministic.
    """
    flagged = _cluster_documents(docs, shingle_words, radius, tile_rows).select(
        "key", F.expr("key = keeper").alias("stays")
    )
    key_counts = summarize(flagged, "key", "stays", copies=F.count("*"))
    duplicate_keys = Lookup(
        key_counts.filter("NOT stays OR copies > 1").drop("copies"), ["key"]
    )
    tied_keys = Lookup(duplicate_keys.table.filter("stays").select("key"), ["key"])
    keyed_rows = to_keyed_rows(docs)
    deduplicated = duplicate_keys.join(keyed_rows, "left_anti")
    if tied_keys.size:
        deduplicated = deduplicated.union(
            summarize(
                tied_keys.join(keyed_rows, "left_semi"),
                "key",
                row=F.min_by("row", F.to_json("row")),
            )
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus ``keeper``, the key of its component's canonical document."""

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            fingerprints = pa.array(
                [_fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_key(), text_or_empty())
    fingerprinted = checkpoint(
        texts.mapInArrow(add_fingerprints, f"key {KEY_TYPE}, fingerprint bigint")
    )
    edges = find_near_duplicate_pairs(
        fingerprinted.select("fingerprint"), radius, tile_rows
    )
    members = UnionFind(edges).find(fingerprinted, "fingerprint", "component")
    duplicate_clusters = summarize(
        members, "component", keeper=F.min(dedup_order())["key"], size=F.count("*")
    ).filter("size > 1")
    return (
        Lookup(duplicate_clusters.drop("size"), ["component"])
        .join(members)
        .withColumn("keeper", F.coalesce("keeper", "key"))
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(digests)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return pairs of ``fingerprint`` longs that form the same connected components as all pairs within ``radius``."""
    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    num_fingerprints = distinct.count()
    parts = next(
        (
            parts
            for parts, num_cells in BUSY_CELLS.items()
            if num_fingerprints >= num_cells * tile_rows
        ),
        1,
    )
    segment_bits = BITS // parts
    popcount_exprs = (
        f"bit_count(fingerprint >>> {segment * segment_bits} << {BITS - segment_bits})"
        for segment in range(parts)
    )
    cell_expr = " + ".join(
        f"{popcount} * {CELL_BASE**position}L"
        for position, popcount in enumerate(popcount_exprs)
    )
    bucketed = distinct.withColumn("cell", F.expr(cell_expr))

    cells = Lookup(
        summarize(bucketed, "cell", tiles=F.ceil(F.count("*") / tile_rows)), ["cell"]
    )
    tile = F.struct(
        "cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("number")
    ).alias("tile")
    tiles = checkpoint(
        summarize(
            cells.join(bucketed, "inner"), tile, prints=F.collect_list("fingerprint")
        )
    )

    # Use only non-negative offsets so that each unordered pair of cells is generated once.
    offsets = long_array(
        offset for offset in _neighbor_cell_offsets(parts, radius) if offset >= 0
    )
    neighbor_cells = tiles.select("tile", F.explode(offsets).alias("step")).selectExpr(
        "tile", "tile.cell + step AS cell"
    )
    tile_pairs = (
        cells.join(neighbor_cells, "inner")
        .selectExpr("tile", "cell", "explode(sequence(0L, tiles - 1)) AS number")
        .selectExpr("tile", "struct(cell, number) AS other")
        .filter("tile <= other")
    )
    joined = tile_pairs.join(tiles.hint("merge"), "tile").join(
        tiles.toDF("other", "others").hint("merge"), "other"
    )

    def compare_tile_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in zip(batch["prints"], batch["others"]):
                yield _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    repartitioned = joined.repartition(get_shuffle_partitions(joined), "tile", "other")
    return repartitioned.select("prints", "others").mapInArrow(
        compare_tile_pairs, "a bigint, b bigint"
    )


def _neighbor_cell_offsets(parts: int, radius: int) -> Iterator[int]:
    """Yield the offsets from a cell id to all cells whose popcounts are within an L1 distance of ``radius``."""
    if not parts:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        yield from (
            delta + CELL_BASE * offset
            for offset in _neighbor_cell_offsets(parts - 1, radius - abs(delta))
        )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> pa.RecordBatch:
    fingerprints = np.concatenate([left, right])
    union_find = LocalUnionFind(len(fingerprints))
    rows_per_batch = PAIR_BATCH_SIZE // len(right) + 1
    for start in range(0, len(left), rows_per_batch):
        differing_bits = left[start : start + rows_per_batch, None] ^ right
        distances = np.bitwise_count(differing_bits.view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            union_find.link(start + rows, len(left) + columns)
    nodes, roots = union_find.links()
    return pa.record_batch({"a": fingerprints[nodes], "b": fingerprints[roots]})
