"""Tests for quality metrics (checked against brute force) and robust estimates on data with known outliers."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartflow.llm.quality import drop_low_quality, judge_quality
from cartflow.llm.queries import quality_verdicts
from cartflow.llm.robust_covariance import chi_square_quantile, fit_robust_models
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    random_text,
    split_words,
)
from tests.support import frame, values

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_robust_estimate_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300.0], [300.0, 900.0]])
    inliers = rng.multivariate_normal([10, -20], covariance, 8000)
    points = np.concatenate([inliers, rng.normal([200, -200], 5, (4000, 2))]).tolist()
    points_df = frame(
        spark,
        {"populations": "array<string>", "point": "array<double>"},
        [(["all"], p) for p in points],
    )
    (model,) = fit_robust_models(points_df, dimension=2, min_rows=10).table.collect()
    whitening = np.reshape(model.whitening, (2, 2))
    assert model.center == pytest.approx([10, -20], abs=4)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.25)


def test_metrics_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "é#", "\n", "\n", "\r", " ", "<😀> ", " "]
    rows = (
        [(n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
        + [(-1, random_text("long", 40_000) * 2)]
        + EDGE_CASE_ROWS
    )
    actual = (
        judge_quality(make_documents(spark, rows))
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert all(
        row.kept is False if row.base_failed else row.kept is not None for row in actual
    )


def test_detects_outliers_per_language_and_source(spark, either_plan):
    rows = [(n, random_text(n, 30 + n), "en", "web") for n in range(100)]
    rows += [
        (n, random_text(n, 50).upper(), "en", "telegrams") for n in range(100, 160)
    ]
    rows += [
        (160, random_text(160, 50), "en", "rare"),
        (161, random_text(161, 50), None, None),
        rows[0],
    ]
    bad_rows = [
        (100, random_text(100, 50).upper(), "en", "web"),
        (201, random_text(201, 50).replace(" ", " | "), "en", "web"),
    ]
    bad_rows += [
        (202, random_text(202, 50).upper(), "en", "rare"),
        (None, random_text(203, 50).replace(" ", "### "), "xx", None),
    ]
    bad_rows += [(204, "too short", "en", "web"), (205, None, "en", "web")]
    bad_rows += [(206, " ".join(sorted(random_text(206, 30).split() * 5)), "en", "web")]
    assert values(drop_low_quality(make_documents(spark, rows + bad_rows))) == values(
        make_documents(spark, rows)
    )


def test_handles_single_document_and_empty_input(spark):
    assert values(
        judge_quality(make_documents(spark, [(1, random_text(1, 20))])), "kept"
    ) == [True]
    assert drop_low_quality(make_documents(spark, [])).collect() == []


def test_predictions_agree_with_held_out_labels(spark, data_root):
    predictions = {
        row.doc_id: row
        for row in quality_verdicts(spark, str(data_root / "sf0.01")).collect()
    }
    labels = pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    labeled_rows = [
        (label["quality"], predictions[label["doc_id"]]) for label in labels
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labeled_rows
                if is_good and not row.base_failed
            ]
        )
        >= 0.99
    )
    assert np.mean([row.kept for is_good, row in labeled_rows if not is_good]) <= 0.1
