"""Lookups of rows or array elements against a table with one row per key."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.aggregate import union_by_name, summarize
from cartflow.operators.skew import hot_key_condition
from cartflow.session import checkpoint

BROADCAST_SETTING = "spark.cartflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# The Bloom filter of a large table has one row per 64-bit word, and a key sets a few bits of one word.
FILTER_ROW_BYTES = 16
FILTER_KEYS_PER_WORD = 4
FILTER_BITS_PER_KEY = 4

type KeysOf = Callable[[Column], Sequence[Column]]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for reuse across joins.

    Tables up to ``spark.cartflow.broadcastBytes`` are broadcast, so the other side is not shuffled.
    Larger tables use a sort-merge join, with hot keys joined separately by broadcast.
    Set ``may_broadcast=False`` for a table that grows in proportion to the other side and is never
    worth broadcasting. It is then only counted, and gets the same query plan at every size.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], may_broadcast: bool = True
    ):
        self.table = checkpoint(table)
        self.keys = list(keys)
        self.values = [name for name in table.columns if name not in keys]
        byte_size_expr = (
            "sum(octet_length(to_json(struct(*))))" if may_broadcast else "0"
        )
        self.size, json_bytes = self.table.selectExpr(
            "count(*)", byte_size_expr
        ).first()
        threshold = get_broadcast_threshold(table.sparkSession) if may_broadcast else 0
        self.is_small = may_broadcast and (json_bytes or 0) <= threshold
        self._filter_words = min(
            self.size // FILTER_KEYS_PER_WORD + 1, threshold // FILTER_ROW_BYTES
        )

    @classmethod
    def of_keys(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Build a lookup from the distinct keys in ``rows``."""
        return cls(rows.select(*keys).distinct(), keys)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the table on its keys. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.

        With a large table, ``rows`` is read up to three times; checkpoint it first if it is expensive to compute.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        sort_merge_table = self.table.hint("merge")
        is_hot = hot_key_condition(rows, self._typed(map(F.col, self.keys)))
        if is_hot is None:
            return rows.join(sort_merge_table, self.keys, how)
        # Safe to broadcast: there are at most a few hot keys per shuffle partition, with one lookup row each.
        hot_joined = rows.filter(is_hot).join(
            F.broadcast(self.table.filter(is_hot)), self.keys, how
        )
        return (
            rows.filter(~is_hot)
            .join(sort_merge_table, self.keys, how)
            .unionByName(hot_joined)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to the table, prefiltering to reduce the shuffle when most rows do not match."""
        candidates = self.narrow(rows)
        return candidates if self.is_small else self.join(candidates, "left_semi")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` without a shuffle, keeping every match. The result is exact for a small table.

        For a large table, a Bloom filter of its keys is broadcast instead. The filter is capped at
        the broadcast threshold, so a lower threshold can produce more false positives.
        """
        if self.is_small:
            return self.join(rows, "left_semi")
        return self._join_filter(rows, "left_semi") if self._filter_words > 0 else rows

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that ``narrow`` filters out, without a shuffle. None of them has a match."""
        if self.is_small:
            return self.join(rows, "left_anti")
        return (
            self._join_filter(rows, "left_anti")
            if self._filter_words > 0
            else rows.limit(0)
        )

    def match_elements(
        self,
        rows: DataFrame,
        array: str,
        keys_of: KeysOf,
        output: str,
        in_place: bool = True,
    ) -> DataFrame:
        """Look up each element of the ``array`` column by the join keys that ``keys_of`` returns for it.

        Keeps every row and adds ``output``: an unordered array with one (element, match) struct per
        matched element. The array is empty, never null, when nothing matches.
        Set ``in_place=False`` for a table that grows with the data, even while it is small.
        """
        strategy = (
            self._match_in_place if in_place and self.is_small else self._match_by_join
        )
        return strategy(rows, array, keys_of, output).withColumn(
            output, F.coalesce(output, F.array())
        )

    def _typed(self, parts: Iterable[Column]) -> list[Column]:
        """Cast key values to the table's key types, since equal numbers of different types hash differently."""
        return [
            part.try_cast(self.table.schema[name].dataType)
            for part, name in zip(parts, self.keys, strict=True)
        ]

    def _filter_place(self) -> tuple[Column, Column]:
        """Return the Bloom filter word index and bitmask for a row's key."""
        key_hash = F.xxhash64(*self._typed(map(F.col, self.keys)))
        offsets = (
            F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
            for n in range(FILTER_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
            for offset in offsets
        )
        return F.pmod(key_hash, F.lit(self._filter_words)), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._filter_place()
        key_masks = self.table.select(word_index.alias("_word"), mask.alias("_bits"))
        return checkpoint(summarize(key_masks, "_word", _bits=F.bit_or("_bits")))

    def _join_filter(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._filter_place()
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(self._filter), might_contain, how)

    def _match_in_place(
        self, rows: DataFrame, array: str, keys_of: KeysOf, output: str
    ) -> DataFrame:
        """Match elements against a hash index passed as a scalar subquery, avoiding an explode and regroup.

        The table is known to be small, so a single task can build the index. Spark map lookups are
        linear scans, so the index is an array of small maps, one per hash bucket.
        """
        num_buckets = self.size // 2 + 1

        def build_key(parts: Sequence[Column]) -> Column:
            return (
                parts[0]
                if len(parts) == 1
                else F.struct(*(p.alias(k) for p, k in zip(parts, self.keys)))
            )

        def get_bucket(parts: Sequence[Column]) -> Column:
            return F.pmod(F.hash(*parts), F.lit(num_buckets))

        def look_up(element: Column) -> Column:
            parts = self._typed(keys_of(element))
            return F.struct(
                element.alias("element"),
                F.col("_index")[get_bucket(parts)][build_key(parts)].alias("match"),
            )

        key_cols = [F.col(name) for name in self.keys]
        entries = self.table.select(
            get_bucket(key_cols), F.struct(build_key(key_cols), F.struct(*self.values))
        ).toDF("bucket", "entry")
        bucket_ids = self.table.sparkSession.range(num_buckets, numPartitions=1).toDF(
            "bucket"
        )
        buckets = summarize(
            union_by_name([entries, bucket_ids]).coalesce(1),
            "bucket",
            entries=F.collect_list("entry"),
        )
        sorted_buckets = F.sort_array(F.collect_list(F.struct("bucket", "entries")))
        index = buckets.agg(
            F.transform(
                sorted_buckets, lambda bucket: F.map_from_entries(bucket["entries"])
            )
        )
        matches = F.filter(
            F.transform(array, look_up), lambda result: result["match"].isNotNull()
        )
        return (
            rows.withColumn("_index", index.scalar())
            .withColumn(output, matches)
            .drop("_index")
        )

    def _match_by_join(
        self, rows: DataFrame, array: str, keys_of: KeysOf, output: str
    ) -> DataFrame:
        # Row ids distinguish duplicate rows, and the checkpoint keeps the ids stable across retries.
        rows_with_id = checkpoint(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
        elements = rows_with_id.withColumn("element", F.explode(array))
        keyed = elements.select("_row", "element", *keys_of(F.col("element"))).toDF(
            "_row", "element", *self.keys
        )
        pairs = F.collect_list(
            F.struct("element", F.struct(*self.values).alias("match"))
        )
        matches = summarize(self.join(keyed, "inner"), "_row", **{output: pairs})
        return rows_with_id.join(matches, "_row", "left").drop("_row")
