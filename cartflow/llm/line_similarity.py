"""MinHash LSH bands and Jaccard similarity for lines of text, as DataFrame expressions.

Signatures use one-permutation hashing. A line's shingle hashes are placed on a hash ring, and each
band takes the first few hashes after its own start position. Two lines collide in a band about as
often as with independent permutations, but each shingle is hashed once instead of a hundred times.

Spark interprets expressions inside lambdas, so sorting and set operations are kept outside of them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# UTF-32 is fixed-width, so a shingle can be sliced by byte offset without scanning the line.
CHARACTER_BYTES = 4
# With fewer shingles than this the bands would overlap too much, so each shingle is replicated on the ring.
SPARSE_RING = 40
SPARSE_COPIES = 4
BITMAP_WORDS = 16


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so a lambda does not recompute or copy it per element."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row rather than in each downstream filter or per exploded element."""
    return df.withColumn(name, F.explode(F.array(value)))


@dataclass(frozen=True)
class LineSimilarity:
    """Line similarity settings. The default bands give about 98% recall at similarity 0.8, and nearly 100% above."""

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 16
    band_rows: int = 6

    @property
    def most_sparse_shingles(self) -> int:
        """Maximum shingle count for a sparse ring.

        Lines with ``SPARSE_RING`` up to this many shingles get both ring types, so linked lines always share one.
        """
        return math.ceil(SPARSE_RING / self.threshold)

    def with_buckets(self, lines: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with ``buckets``, the hashes of its LSH bands."""
        signatures = lines.withColumn(
            "hashes", F.array_distinct(self._shingles("text", F.hash))
        )
        replicas = F.transform(
            "hashes",
            lambda h: F.array(*(F.hash(h, F.lit(n)) for n in range(SPARSE_COPIES))),
        )
        rings = {
            "dense": F.when(F.size("hashes") >= SPARSE_RING, F.sort_array("hashes")),
            "sparse": F.when(
                F.size("hashes") <= self.most_sparse_shingles,
                F.sort_array(F.flatten(replicas)),
            ),
        }
        starts = [(band << 32) // self.bands - (1 << 31) for band in range(self.bands)]
        bands_sql = ", ".join(
            f"xxhash64({band}, slice(closed, int(array_position(marked, {start})) - {band}, {self.band_rows}))"
            for band, start in enumerate(starts)
        )
        for name, ring in rings.items():
            # Sort the band start positions together with the hashes to find each band's offset in the ring.
            ring_with_starts = F.sort_array(F.concat(name, F.lit(starts)))
            signatures = (
                signatures.withColumn(name, ring)
                .withColumns(
                    {
                        "marked": ring_with_starts,
                        "closed": F.concat(name, F.slice(name, 1, self.band_rows)),
                    }
                )
                .withColumn(
                    name, F.expr(f"if(closed IS NULL, array(), array({bands_sql}))")
                )
            )
        return signatures.select(
            *lines.drop("text").columns, F.concat(*rings).alias("buckets")
        )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Return the distinct shingle count (``size``) and XOR bitmap (``bits``) for each (line, text) row.

        Each distinct shingle toggles one bit, so the Hamming distance between two bitmaps is a lower
        bound on the number of shingles in which the lines differ.
        """
        hashed = lines.withColumn("hashes", self._shingles("text", F.xxhash64))
        shingles = hashed.select(
            "line", F.explode(F.array_distinct("hashes")).alias("shingle")
        )
        xor_exprs = (
            f"bit_xor(if(pmod(shingle >> 6, {BITMAP_WORDS}) = {word}, 1L << int(shingle & 63), 0L))"
            for word in range(BITMAP_WORDS)
        )
        return shingles.groupBy("line").agg(
            F.count("*").alias("size"), F.array(*map(F.expr, xor_exprs)).alias("bits")
        )

    def with_jaccard(
        self, pairs: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        """Add ``jaccard``, the Jaccard similarity of two lines' shingle sets. Shingles are compared by 64-bit hash."""
        left_hashes = self._shingles(left_col, F.xxhash64)
        right_hashes = self._shingles(right_col, F.xxhash64)
        hashed = with_column_evaluated_once(
            with_column_evaluated_once(pairs, "own", left_hashes), "other", right_hashes
        )
        # array_union preserves order, so the position of a sentinel after the left hashes gives their distinct count.
        with_union = with_column_evaluated_once(
            hashed, "united", F.expr("array_union(array_append(own, 0L), other)")
        )
        total_size = F.expr(
            "array_position(united, 0L) - 1 + size(array_distinct(other))"
        )
        union_size = F.size("united") - 1
        return with_union.select(
            *pairs.columns, ((total_size - union_size) / union_size).alias("jaccard")
        )

    def _shingles(self, text_col: str, hash_func: Callable[[Column], Column]) -> Column:
        width = self.shingle_chars * CHARACTER_BYTES

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1),
                F.greatest(F.length(encoded) - width + 1, F.lit(1)),
                F.lit(CHARACTER_BYTES),
            )
            return F.transform(
                starts, lambda start: hash_func(F.substring(encoded, start, width))
            )

        return bind_once(F.encode(text_col, "UTF-32"), hash_shingles)
