"""Exact substring deduplication with suffix automata: remove long word spans found in an earlier document.

The reference text is split into shards of bounded size, each shard gets a suffix automaton, and
documents are streamed through the automata to compute matching statistics. Streaming every document
through every shard would be quadratic, so shards are built from whole passage families (see
``passages``), and each passage probes only the one shard that can contain its windows.

The automata of the most heavily probed shards are broadcast, as many as are guaranteed to fit the broadcast
threshold, so their probes need no shuffle. The remaining shards are shuffled and cogrouped with their probes.
"""

import re
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartflow.llm.arrays import Batches, slice_batches, merge_intervals, find_run_starts
from cartflow.llm.corpus import (
    KEY_TYPE,
    document_key,
    to_keyed_rows,
    releasing_shuffles,
    with_row_fields,
    text_or_empty,
)
from cartflow.llm.passages import LOCATION_COLUMNS, find_shared_passages
from cartflow.llm.suffix_automaton import SuffixAutomaton
from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup, get_broadcast_threshold
from cartflow.operators.skew import get_shuffle_partitions
from cartflow.session import checkpoint, limit_arrow_batches

MIN_WORDS = 50
SHARD_WORDS = 100_000
# Anchor length as a fraction of the window. Shorter anchors give fewer rows, but more false-positive passages.
ANCHOR_FRACTION = 0.4
# Each task streams about this multiple of a shard's word count through its own replica of the automaton.
PROBES_PER_REPLICA = 20
MAX_BROADCAST_SHARDS = 1024

SPAN_SCHEMA = pa.schema(dict.fromkeys([*LOCATION_COLUMNS, "end"], pa.int64()))
SPAN_REMOVAL_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


@releasing_shuffles
def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return every row of ``docs``, removing spans of at least ``min_words`` that also occur under a smaller doc_id.

    Words are compared exactly, ignoring the ASCII whitespace between them, and always against the original
    input. Each word is removed from ``text`` along with its trailing whitespace. ``n_words`` is the word
    count before removal, and ``removed_spans`` holds the maximal half-open ranges of removed word indices.

    Null text stays null and has no words. Rows with the same id are never deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns pass through; an existing
    ``n_words`` or ``removed_spans`` is overwritten.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_key(), text_or_empty()).selectExpr(
        "key.*", "0L AS start", "text"
    )
    passages = _split_large_families(
        texts.where("doc_id IS NOT NULL"), min_words, shard_words
    )
    references = checkpoint(_get_reference_passages(passages))
    num_shards = (references.agg(F.sum("words")).first()[0] or 0) // shard_words + 1
    shard = F.pmod("family", F.lit(num_shards)).alias("shard")
    probes = passages.where("is_probe").select(
        shard, *LOCATION_COLUMNS, "words", "text"
    )
    spans = _match(
        references.select(shard, "doc_id", "words", "text"),
        probes,
        min_words,
        shard_words,
    )

    key = F.struct("doc_id", "text_hash").cast(KEY_TYPE).alias("key")
    spans_by_doc = summarize(spans, key, spans=F.collect_set(F.array("start", "end")))
    docs_with_spans = Lookup(spans_by_doc, ["key"], may_broadcast=False).join(
        to_keyed_rows(docs)
    )
    deduplicated = docs_with_spans.select(
        "row",
        F.arrow_udf(_remove_spans, from_arrow_schema(SPAN_REMOVAL_SCHEMA))(
            "row.text", "spans"
        ).alias("cut"),
    )
    text = F.coalesce("cut.text", "row.text")
    updated_row = with_row_fields(
        text=text, n_words=F.col("cut.n_words"), removed_spans=F.col("cut.spans")
    )
    return deduplicated.select(updated_row).select("row.*")


def _get_reference_passages(passages: DataFrame) -> DataFrame:
    return summarize(
        passages.where("is_reference"),
        "family",
        "text",
        "words",
        doc_id=F.min("doc_id"),
    )


def _split_large_families(
    texts: DataFrame, window_size: int, shard_words: int
) -> DataFrame:
    """Find shared passages, regrouping families too large for a shard (e.g. many near-duplicates) by full windows."""
    passages = find_shared_passages(
        texts, window_size, max(round(ANCHOR_FRACTION * window_size), 1)
    )
    family_sizes = summarize(
        _get_reference_passages(passages.withColumn("text", F.xxhash64("text"))),
        "family",
        words=F.sum("words"),
    )
    oversized_families = Lookup(
        family_sizes.where(F.col("words") > shard_words).select("family"), ["family"]
    )
    if not oversized_families.size:
        return passages
    regrouped = find_shared_passages(
        oversized_families.join(passages, "left_semi").select(
            *LOCATION_COLUMNS, "text"
        ),
        window_size,
        window_size,
    )
    return oversized_families.join(passages, "left_anti").unionByName(regrouped)


def _match(
    references: DataFrame, probes: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Find the probe spans that occur in a reference passage with the same shard and a smaller doc_id."""
    shard_sizes = summarize(
        references,
        "shard",
        words=F.sum("words"),
        text_bytes=F.sum(F.octet_length("text")),
    )
    shard_loads = checkpoint(
        summarize(probes, "shard", load=F.sum("words")).join(shard_sizes, "shard")
    )
    hot_shards = shard_loads.orderBy(F.desc("load"), "shard").take(MAX_BROADCAST_SHARDS)
    cumulative_bytes = accumulate(
        SuffixAutomaton.most_bytes(row.words, row.text_bytes) for row in hot_shards
    )
    threshold = get_broadcast_threshold(references.sparkSession)
    is_broadcast = F.col("shard").isin(
        [
            row.shard
            for row, total in zip(hot_shards, cumulative_bytes)
            if total <= threshold
        ]
    )

    num_replicas = F.ceil(F.col("load") / (PROBES_PER_REPLICA * shard_words))
    replica_counts = shard_loads.where(~is_broadcast).select(
        "shard", num_replicas.alias("copies")
    )
    broadcast_matches = _match_by_broadcast(
        references.where(is_broadcast), probes.where(is_broadcast), min_words
    )
    return broadcast_matches.union(
        _match_by_shuffle(
            references, probes, Lookup(replica_counts, ["shard"]), min_words
        )
    )


def _match_by_broadcast(
    references: DataFrame, probes: DataFrame, min_words: int
) -> DataFrame:
    def build_automaton(key: tuple, passages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": [key[0]],
                "arrays": [cloudpickle.dumps(tuple(SuffixAutomaton.of(passages)))],
            }
        )

    serialized = (
        references.groupBy("shard")
        .applyInArrow(build_automaton, "shard bigint, arrays binary")
        .collect()
    )
    automata = probes.sparkSession.sparkContext.broadcast(
        {row.shard: cloudpickle.loads(row.arrays) for row in serialized}
    )

    def match_probes(batches: Batches) -> Batches:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, end in pairwise([*find_run_starts(shards), len(batch)]):
                automaton = SuffixAutomaton(*automata.value[shards[start]])
                yield from _find_matching_spans(
                    automaton, [batch.slice(start, end - start)], min_words
                )

    return probes.sortWithinPartitions("shard").mapInArrow(
        match_probes, from_arrow_schema(SPAN_SCHEMA)
    )


def _match_by_shuffle(
    references: DataFrame, probes: DataFrame, replica_counts: Lookup, min_words: int
) -> DataFrame:
    def match_probes(passages: pa.Table, probe_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_matching_spans(
                SuffixAutomaton.of(passages), probe_table.to_batches(), min_words
            ),
            SPAN_SCHEMA,
        )

    replicated_references = replica_counts.join(references, "inner").withColumn(
        "copy", F.expr("explode(sequence(0L, copies - 1))")
    )
    salted_probes = replica_counts.join(probes, "inner").withColumn(
        "copy", F.pmod(F.xxhash64(*LOCATION_COLUMNS), "copies")
    )
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns)
        .repartition(get_shuffle_partitions(side), "shard", "copy")
        .groupBy("shard", "copy")
        for side in (replicated_references, salted_probes)
    )
    return left.cogroup(right).applyInArrow(
        match_probes, from_arrow_schema(SPAN_SCHEMA)
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, probes: Batches, min_words: int
) -> Batches:
    for batch in slice_batches(probes):
        doc_ids, text_hashes, offsets = (
            batch[name].to_pylist() for name in LOCATION_COLUMNS
        )
        matches = [
            (doc_ids[row], text_hashes[row], offsets[row] + start, offsets[row] + end)
            for row, start, end in automaton.repeated_spans(
                batch["text"], doc_ids, min_words
            )
        ]
        if matches:
            yield pa.record_batch(list(zip(*matches)), SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Return each text's word count, merged spans and remaining text (null if there are no spans to remove)."""
    results = []
    for value, raw_spans in zip(texts.cast(pa.binary()), found):
        text, spans, remaining_text = (
            value.as_py() or b"",
            merge_intervals(raw_spans.as_py() or []),
            None,
        )
        if spans:
            word_offsets = [
                *(word.start() for word in re.finditer(rb"\S+", text)),
                len(text),
            ]
            boundaries = [
                0,
                *(word_offsets[word_idx] for span in spans for word_idx in span),
                len(text),
            ]
            remaining_text = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        results.append((len(text.split()), spans, remaining_text))
    return pa.array(results, pa.struct(SPAN_REMOVAL_SCHEMA))
