"""Group the passages of a corpus into families so that all copies of a word window share a family.

Each window gets an anchor: the minimum hash of its word n-grams, as in winnowing (Schleimer et al.,
2003). Identical windows have the same anchor and adjacent windows usually do too, so only a few
rows per hundred words are shuffled. An anchor's family is a blocking key derived from the location
of its first occurrence, and consecutive windows in one family form a passage. This module only
generates candidates for comparison; the caller checks for actual duplicates.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartflow.llm.arrays import (
    Batches,
    slice_batches,
    mixed,
    find_run_starts,
    sliding_reduce,
    split_words,
)
from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup
from cartflow.session import checkpoint

# All windows of a passage start in one chunk of this many words, which bounds passage size for any text length.
CHUNK_WORDS = 4096
# A text or passage is identified by its document and its word offset within that document.
LOCATION_COLUMNS = ["doc_id", "text_hash", "start"]
RUN_SCHEMA = pa.schema(
    dict.fromkeys([*LOCATION_COLUMNS, "anchor", "first", "windows"], pa.int64())
)
PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys([*LOCATION_COLUMNS, "words", "family"], pa.int64())
    | {"is_reference": pa.bool_(), "is_probe": pa.bool_(), "text": pa.string()}
)


def find_shared_passages(
    texts: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Return the passages of ``texts`` (location columns plus text) whose anchors occur in multiple documents.

    Probe passages may duplicate text from an earlier document. A family's reference passages contain
    the first occurrence of each of its repeated windows, and little else when anchors span whole windows.
    """
    runs = checkpoint(
        texts.mapInArrow(
            lambda batches: _find_anchor_runs(batches, window_size, anchor_size),
            from_arrow_schema(RUN_SCHEMA),
        )
    )
    anchors = summarize(
        runs,
        "anchor",
        owner=F.min("doc_id"),
        at=F.min_by("first", "doc_id"),
        latest=F.max("doc_id"),
    )
    shared_runs = Lookup(
        anchors.where("owner < latest"), ["anchor"], may_broadcast=False
    ).join(runs, "inner")
    is_reference = (
        "doc_id = owner AND first = at"
        if anchor_size == window_size
        else "doc_id < latest"
    )
    run_struct = F.expr(
        f"""struct(first, windows, xxhash64(owner, at DIV {CHUNK_WORDS}) AS family,
                   {is_reference} AS is_reference, doc_id > owner AS is_probe)"""
    )
    runs_per_text = summarize(
        shared_runs, *LOCATION_COLUMNS, runs=F.sort_array(F.collect_set(run_struct))
    )
    texts_with_runs = Lookup(runs_per_text, LOCATION_COLUMNS, may_broadcast=False).join(
        texts, "inner"
    )
    return checkpoint(
        texts_with_runs.mapInArrow(
            lambda batches: _extract_passages(batches, window_size),
            from_arrow_schema(PASSAGE_SCHEMA),
        )
    )


def _find_anchor_runs(batches: Batches, window_size: int, anchor_size: int) -> Batches:
    """Emit one row per run of consecutive windows with the same anchor."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        if len(words.codes) < window_size:
            continue
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        anchors = sliding_reduce(
            sliding_reduce(hashes, anchor_size, mixed),
            window_size - anchor_size + 1,
            np.minimum,
        )
        window_starts = np.flatnonzero(
            words.rows[: len(anchors)] == words.rows[window_size - 1 :]
        )
        anchors = anchors[window_starts].view(np.int64)
        row_indices = words.rows[window_starts]
        positions = (
            window_starts
            + (batch["start"].to_numpy() - words.offsets[:-1])[row_indices]
        )
        run_starts = find_run_starts(anchors, row_indices, positions // CHUNK_WORDS)
        locations = batch.select(LOCATION_COLUMNS).take(row_indices[run_starts]).columns
        window_counts = np.diff(run_starts, append=len(row_indices))
        yield pa.record_batch(
            [*locations, anchors[run_starts], positions[run_starts], window_counts],
            RUN_SCHEMA,
        )


def _extract_passages(batches: Batches, window_size: int) -> Batches:
    """Merge adjacent runs of the same family into passages and extract their text."""
    for batch in slice_batches(batches):
        row_indices = batch["runs"].value_parent_indices().to_numpy()
        fields = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["runs"].flatten().flatten()
        )
        positions, window_counts, families, is_reference, is_probe = fields
        # The cumulative gap stays constant across contiguous runs.
        cumulative_gaps = positions - (np.cumsum(window_counts) - window_counts)
        passage_starts = find_run_starts(
            row_indices, families, cumulative_gaps, positions // CHUNK_WORDS
        )
        lengths = np.add.reduceat(window_counts, passage_starts) + window_size - 1
        row_indices = row_indices[passage_starts]
        positions = positions[passage_starts]

        texts, words, current_row = [], [], None
        for row, start, length in zip(
            row_indices, positions - batch["start"].to_numpy()[row_indices], lengths
        ):
            if row != current_row:
                words = batch["text"][row].as_buffer().to_pybytes().split()
                current_row = row
            texts.append(b" ".join(words[start : start + length]))
        doc_keys = batch.select(["doc_id", "text_hash"]).take(row_indices).columns
        passage_flags = (
            np.logical_or.reduceat(flags, passage_starts)
            for flags in (is_reference, is_probe)
        )
        yield pa.record_batch(
            [
                *doc_keys,
                positions,
                lengths,
                families[passage_starts],
                *passage_flags,
                texts,
            ],
            PASSAGE_SCHEMA,
        )
