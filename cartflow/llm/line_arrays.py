"""Vectorized versions of the LSH bands and Jaccard similarity in ``line_similarity``, run in Python workers.

Spark interprets a lambda once per shingle, which costs several times as much as the rest of line
deduplication. This module hashes and sorts the shingles of thousands of lines at once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import (
    Batches,
    slice_batches,
    mixed,
    lengths_to_offsets,
    find_run_starts,
    sliding_reduce,
)
from cartflow.llm.line_similarity import (
    BITMAP_WORDS,
    SPARSE_COPIES,
    SPARSE_RING,
    LineSimilarity,
)

# Bytes of text per chunk, sized so that the working arrays fit in the CPU cache.
CACHE_BLOCK_BYTES = 64 * 1024
# A hash ring point packs the line index into its upper 32 bits and a hash into its lower 32 bits.
HALF_HASH_BITS = np.uint64(32)


class VectorizedLineSimilarity(LineSimilarity):
    """NumPy implementation of ``LineSimilarity`` with the same metric and banding but different hash functions."""

    def with_buckets(self, lines: DataFrame) -> DataFrame:
        def add_buckets(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                buckets = [
                    self._buckets(chunk["text"])
                    for chunk in slice_batches([batch], CACHE_BLOCK_BYTES)
                ]
                yield batch.drop_columns("text").append_column(
                    "buckets", pa.concat_arrays(buckets)
                )

        return lines.mapInArrow(
            add_buckets, f"{lines.drop('text').schema.toDDL()}, buckets array<bigint>"
        )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        def build_bitmaps(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                sizes, bits = [], []
                for hashes in map(np.sort, self._each_line(batch["text"])):
                    bit_positions = hashes[find_run_starts(hashes)].view(np.int64) % (
                        64 * BITMAP_WORDS
                    )
                    sizes.append(len(bit_positions))
                    bits.append(
                        np.packbits(
                            np.bincount(bit_positions, minlength=64 * BITMAP_WORDS) & 1
                        ).view(np.int64)
                    )
                yield pa.record_batch(
                    {"line": batch["line"], "size": sizes, "bits": bits}
                )

        return lines.mapInArrow(
            build_bitmaps, "line bigint, size bigint, bits array<bigint>"
        )

    def with_jaccard(
        self, pairs: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        def compute_jaccard(left_hashes: np.ndarray, right_hashes: np.ndarray) -> float:
            union_size = _distinct_count(np.concatenate([left_hashes, right_hashes]))
            return (
                _distinct_count(left_hashes)
                + _distinct_count(right_hashes)
                - union_size
            ) / union_size

        @F.arrow_udf("double")
        def jaccard_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                list(
                    map(
                        compute_jaccard,
                        self._each_line(left_texts),
                        self._each_line(right_texts),
                    )
                ),
                pa.float64(),
            )

        return pairs.withColumn("jaccard", jaccard_udf(left_col, right_col))

    def _each_line(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in slice_batches(
            [pa.record_batch({"text": texts})], CACHE_BLOCK_BYTES
        ):
            hashes, counts = self._hashes(chunk["text"])
            yield from (
                hashes[start:end]
                for start, end in pairwise(lengths_to_offsets(counts).tolist())
            )

    def _hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the shingle count per line. Short lines are padded with line feeds."""
        lines = [
            line.ljust(self.shingle_chars, "\n")
            for line in texts.to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, lines), np.int64)
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        cross_line_starts = np.cumsum(lengths)[:-1, None] - np.arange(
            1, self.shingle_chars
        )
        hashes = np.delete(
            sliding_reduce(code_points, self.shingle_chars, mixed),
            cross_line_starts.ravel(),
        )
        return hashes, lengths - self.shingle_chars + 1

    def _buckets(self, texts: pa.Array) -> pa.ListArray:
        hashes, counts = self._hashes(texts)
        line_prefixes = np.arange(len(texts), dtype=np.uint64) << HALF_HASH_BITS
        points = np.sort(np.repeat(line_prefixes, counts) | hashes >> HALF_HASH_BITS)
        points = points[find_run_starts(points)]
        sizes = np.diff(np.searchsorted(points, line_prefixes), append=len(points))
        ring_mask = np.column_stack(
            [sizes >= SPARSE_RING, sizes <= self.most_sparse_shingles]
        )

        sparse_points = points[np.repeat(ring_mask[:, 1], sizes)][:, None]
        replicas = mixed(
            mixed(
                sparse_points << HALF_HASH_BITS >> HALF_HASH_BITS,
                np.arange(SPARSE_COPIES, dtype=np.uint64),
            ),
            0,
        )
        buckets = np.zeros((*ring_mask.shape, self.bands), np.uint64)
        for ring_type, rings in enumerate(
            [
                points,
                np.sort(
                    sparse_points >> HALF_HASH_BITS << HALF_HASH_BITS
                    | replicas >> HALF_HASH_BITS,
                    axis=None,
                ),
            ]
        ):
            buckets[ring_mask[:, ring_type], ring_type] = self._bands(
                rings, line_prefixes[ring_mask[:, ring_type], None]
            )
        offsets = lengths_to_offsets(ring_mask.sum(axis=1)) * self.bands
        return pa.ListArray.from_arrays(
            offsets, buckets[ring_mask].ravel().view(np.int64)
        )

    def _bands(self, rings: np.ndarray, line_prefixes: np.ndarray) -> np.ndarray:
        """Hash the points that follow each band's start position on each line's ring."""
        starts = np.searchsorted(rings, line_prefixes)
        ends = np.searchsorted(rings, line_prefixes + (1 << HALF_HASH_BITS))
        bands = (np.arange(self.bands, dtype=np.uint64) << HALF_HASH_BITS) // np.uint64(
            self.bands
        )
        band_offsets = np.searchsorted(rings, line_prefixes | bands) - starts
        for step in range(self.band_rows):
            bands = mixed(
                bands,
                rings[starts + (band_offsets + step) % (ends - starts)] - line_prefixes,
            )
        return bands


def _distinct_count(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return 1 + np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1])
