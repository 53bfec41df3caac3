"""Filter out documents whose statistics are outliers for their language and source.

Two fixed rules reject texts that are too short or too repetitive. Each remaining document gets a
feature vector of transformed statistics and is rejected if that vector is too far from the robust
center of its peer group (see ``robust_covariance``). Only the statistics are shuffled, never the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import (
    Batches,
    EncodedWords,
    slice_batches,
    sliding_reduce,
    split_words,
)
from cartflow.llm.corpus import (
    KEY_TYPE,
    document_key,
    releasing_shuffles,
    text_or_empty,
)
from cartflow.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_models,
    with_robust_distance,
)
from cartflow.operators.lookup import Lookup
from cartflow.session import checkpoint, limit_arrow_batches

REPEAT_WORDS = 5
# Character classes counted within words.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}
STATISTICS = [
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
]
# Maps each feature to its scale: a difference that is negligible even if the peer group has no
# variance. Log and arcsine transforms bring lengths and proportions closer to a normal distribution.
FEATURES = {
    "ln(word_chars / n_words)": 0.15,
    "asin(sqrt(n_symbols / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.10,
    "asin(sqrt(n_non_letters / word_chars))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_stutters / n_words))": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Documents are compared within groups defined by the ``peers`` columns.

    Groups smaller than ``min_peers`` fall back to coarser ones by dropping columns from last to first.
    ``coverage`` is the fraction of a normal population that the distance threshold would retain.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    peers: Sequence[str] = ("lang", "source")
    min_peers: int = 50
    coverage: float = 0.9999


@releasing_shuffles
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return doc_id, the ``STATISTICS`` columns, base_failed, distance and kept for each row of ``docs``.

    n_dup_lines counts non-blank lines that duplicate an earlier line, n_repeat_words counts words in
    5-grams that repeat within the text, and n_stutters counts words identical to the previous word.
    Rows that fail a fixed rule, such as null and empty texts, are excluded from fitting and have no
    distance. Null is treated as a regular language or source value. Ids do not affect the result,
    rows are not deduplicated, and other columns are ignored.
    """
    return _evaluate_quality(docs, rules).select(
        "key.doc_id", *STATISTICS, "base_failed", "distance", "kept"
    )


@releasing_shuffles
def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, preserving all columns."""
    rejected_keys = (
        _evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select("key", F.xxhash64("populations").alias("peers"))
    )
    keyed_docs = docs.select(
        document_key(),
        F.xxhash64(_peer_group_keys(rules)).alias("peers"),
        F.struct("*").alias("row"),
    )
    return (
        Lookup(rejected_keys.distinct(), ["key", "peers"])
        .join(keyed_docs, "left_anti")
        .select("row.*")
    )


def _peer_group_keys(rules: QualityRules) -> Column:
    values = F.array(*(F.col(name).cast("string") for name in rules.peers)).cast(
        "array<string>"
    )
    return F.array(
        *(
            F.to_json(F.slice(values, 1, prefix_length))
            for prefix_length in range(len(rules.peers), -1, -1)
        )
    )


def _evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        document_key(), _peer_group_keys(rules).alias("populations"), text_or_empty()
    )
    schema = ", ".join(
        [
            f"key {KEY_TYPE}",
            "populations array<string>",
            *(f"{name} bigint" for name in STATISTICS),
        ]
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | is_repetitive
    feature_vector = F.when(
        ~base_failed,
        F.array(*(F.expr(feature) / scale for feature, scale in FEATURES.items())),
    )
    doc_stats = checkpoint(
        texts.mapInArrow(_compute_text_statistics, schema).withColumns(
            {"base_failed": base_failed, "point": feature_vector}
        )
    )

    models = fit_robust_models(
        doc_stats.filter("NOT base_failed"), len(FEATURES), rules.min_peers
    )
    scored_docs = with_robust_distance(
        doc_stats, models, len(FEATURES), levels=len(rules.peers) + 1
    )
    max_distance = chi_square_quantile(rules.coverage, len(FEATURES)) ** 0.5
    return scored_docs.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)
    )


def _compute_text_statistics(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        word_stats = {"word_chars": pc.utf8_length(words.vocabulary)}
        word_stats |= {
            name: pc.count_substring_regex(words.vocabulary, pattern)
            for name, pattern in CHARACTER_CLASSES.items()
        }
        text_stats = {
            name: words.sum_per_text(counts.to_numpy()[words.codes])
            for name, counts in word_stats.items()
        }
        text_stats["n_words"] = np.diff(words.offsets)
        text_stats["n_lines"], text_stats["n_dup_lines"] = _count_lines(batch["text"])
        text_stats["n_repeat_words"] = words.sum_per_text(_flag_repeated_words(words))
        repeats_previous_word = (np.diff(words.codes, prepend=-1) == 0) & (
            np.diff(words.rows, prepend=-1) == 0
        )
        text_stats["n_stutters"] = words.sum_per_text(repeats_previous_word)
        yield pa.record_batch(
            {"key": batch["key"], "populations": batch["populations"]}
            | {name: text_stats[name] for name in STATISTICS}
        )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    counts, distinct_counts = np.array(
        [(len(lines), len(set(lines))) for lines in lines_per_text], np.int64
    ).T
    return counts, counts - distinct_counts


def _flag_repeated_words(words: EncodedWords) -> np.ndarray:
    """Flag words in windows that repeat within their text. Prefix doubling gives identical windows the same id."""
    num_words = len(words.codes)
    if num_words < REPEAT_WORDS:
        return np.zeros(num_words, bool)
    window_ids = sliding_reduce(
        _encode_pairs(words.rows, words.codes), REPEAT_WORDS, _encode_pairs
    )
    # A window that crosses a text boundary contains words from both texts, so its id is unique.
    window_starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_repeated = np.zeros(num_words, bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[window_starts + offset] = True
    return is_repeated


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
