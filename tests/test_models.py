"""Tests for models and estimates with no SQL equivalent, checked against brute force or held-out carts."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import zip_longest

import numpy as np
import pytest

from cartflow.models import recommendations, risk
from cartflow.models.recommendations import recommend_products
from cartflow.models.segments import segment_shoppers
from cartflow.models.themes import NO_THEME_LABEL, NO_REASON_LABEL, other_reason_themes
from cartflow.plans.cleaning import clean_carts, get_shopper_carts, filter_valid_carts
from cartflow.plans.enrichment import current_catalog
from cartflow.queries import baskets, behavior, dashboard, records
from cartflow.schemas import MAIN, PRODUCT_FEED_SCHEMA, RAW_CART_SCHEMA
from cartflow.sources.tables import read_table
from tests.odd_tables import write_edge_case_tables
from tests.support import parse_timestamp, cart, frame, make_raw_cart, values


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(spark, edge_case_dir, scale=3)
    return str(edge_case_dir)


@pytest.fixture(scope="module")
def carts(spark, data_dir):
    return filter_valid_carts(dashboard.cleaned_carts(spark, data_dir)).collect()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def rule_flags(row):
    return row.cart_value > 500, row.product_count > 5, row.device_type == "Mobile"


def test_risk_factor_weights_match_least_squares(spark, data_dir, carts):
    design_matrix = np.array([(1, *rule_flags(row)) for row in carts], dtype=float)
    expected = np.linalg.lstsq(design_matrix, [float(row.abandoned) for row in carts])[
        0
    ]
    actual = behavior.risk_factor_weights(spark, data_dir).collect()
    assert [row.factor for row in actual] == [
        "base",
        "high_value",
        "many_units",
        "on_mobile",
    ]
    assert [row.carts for row in actual] == design_matrix.sum(axis=0).tolist()
    assert [row.fitted_weight for row in actual] == pytest.approx(expected)


def test_collinear_factors_yield_null_weights(spark):
    rows = [cart(1), cart(2, cart_value=600, product_count=6)]
    rows += [row | {"device_type": "Mobile"} for row in rows]
    assert (
        values(
            risk.fit_risk_factor_weights(clean_carts(frame(spark, MAIN.columns, rows))),
            "fitted_weight",
        )
        == [None] * 4
    )


def test_abandonment_model_holdout_loss_is_within_baseline_tolerance(
    spark, data_dir, carts, tmp_path
):
    cutoff_date = behavior.FIRST_SCORED_DAY
    result = risk.train_and_score(
        dashboard.cleaned_carts(spark, data_dir), cutoff_date, str(tmp_path / "model")
    )
    assert (
        tuple(
            json.loads((tmp_path / "model" / risk.EVALUATION_FILE).read_text()).values()
        )
        == result[1:]
    )
    scores = dict(values(result.scores, "cart_id", "abandon_probability"))
    train_groups = group_rows(
        (row for row in carts if row.transaction_date < cutoff_date), rule_flags
    )
    rates = {
        flags: (sum(row.abandoned for row in rows) + 1) / (len(rows) + 2)
        for flags, rows in train_groups.items()
    }
    holdout = [row for row in carts if row.transaction_date >= cutoff_date]

    def log_loss(predict_proba):
        return -np.mean(
            [
                math.log(
                    predict_proba(row) if row.abandoned else 1 - predict_proba(row)
                )
                for row in holdout
            ]
        )

    assert sorted(scores) == sorted(row.cart_id for row in holdout)
    assert result.log_loss == pytest.approx(log_loss(lambda row: scores[row.cart_id]))
    assert result.baseline_log_loss == pytest.approx(
        log_loss(lambda row: rates.get(rule_flags(row), 0.5))
    )
    assert result.log_loss <= result.baseline_log_loss + 0.015


def test_abandonment_model_has_no_target_leakage(spark, tmp_path):
    abandoned_fields = {
        "abandoned": True,
        "abandonment_reason": "price",
        "session_duration_minutes": 1,
    }
    rows = [
        cart(cart_id, **abandoned_fields if cart_id % 2 else {})
        for cart_id in range(20)
    ]
    rows += [cart(20, "2025-04-01"), cart(21, "2025-04-01", **abandoned_fields)]
    result = risk.train_and_score(
        clean_carts(frame(spark, MAIN.columns, rows)),
        date(2025, 4, 1),
        str(tmp_path / "model"),
    )
    assert values(result.scores, "abandon_probability") == pytest.approx(
        [0.5, 0.5], abs=0.01
    )


def test_forecast_matches_full_regression(spark, data_dir, carts):
    first_day, last_day = (
        agg_fn(row.transaction_date for row in carts) for agg_fn in (min, max)
    )
    train_days = (last_day - first_day).days
    design_matrix = np.array(
        [[day, *np.eye(7)[day % 7]] for day in range(train_days + 14)]
    )
    actual = group_rows(
        values(behavior.daily_revenue_forecast(spark, data_dir)), lambda row: row[0]
    )
    groups = group_rows(carts, lambda row: row.category_group)
    assert actual.keys() == groups.keys()
    for group, rows in groups.items():
        series = np.zeros((train_days + 1, 2))
        for row in rows:
            series[(row.transaction_date - first_day).days] += (
                float(row.revenue),
                float(row.potential_revenue),
            )
        expected = (
            design_matrix[train_days:]
            @ np.linalg.lstsq(design_matrix[:train_days], series[:train_days])[0]
        )
        assert [row[1:3] for row in actual[group]] == [
            (last_day + timedelta(offset), train_days) for offset in range(14)
        ]
        assert np.array([row[3:] for row in actual[group]]) == pytest.approx(
            expected, rel=1e-9, abs=1e-9
        )


def test_eventual_conversion_matches_fixed_point_iteration(spark, data_dir):
    transitions = defaultdict(Counter)
    shopper_carts_df = get_shopper_carts(
        read_table(spark, data_dir, "main_cart_events")
    )
    sorted_carts = values(
        shopper_carts_df, "user_id", "cart_time", "cart_id", "abandonment_category"
    )
    for user_carts in group_rows(sorted_carts, lambda row: row[0]).values():
        for (_, cart_time, _, category), next_cart in zip_longest(
            user_carts, user_carts[1:]
        ):
            if category != "Completed Cart":
                user_returned = next_cart and next_cart[1] - cart_time <= timedelta(
                    hours=168
                )
                transitions[category][next_cart[3] if user_returned else "lost"] += 1
    probs = Counter({"Completed Cart": 1.0})
    for _ in range(500):
        for category, targets in transitions.items():
            probs[category] = (
                sum(count * probs[target] for target, count in targets.items())
                / targets.total()
            )
    assert values(behavior.eventual_conversion_by_reason(spark, data_dir)) == [
        (
            category,
            targets.total(),
            targets["Completed Cart"],
            targets["lost"],
            pytest.approx(probs[category]),
        )
        for category, targets in sorted(transitions.items())
    ]


def test_segmentation_converges_to_compact_clusters(spark, data_root):
    shoppers = behavior.shopper_segments(spark, str(data_root / "sf0.1")).collect()
    features = np.array(
        [
            (math.log(count), rate, math.log(value))
            for _, count, rate, value, _ in shoppers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in shoppers])
    assert set(segments) == set(range(5))
    centroids = [features[segments == segment].mean(axis=0) for segment in range(5)]
    distances = np.array(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.97
    assert np.choose(segments, distances).sum() <= (features**2).sum() / 2


def test_identical_shoppers_share_a_segment(spark):
    rows = [cart(n, user_id=n or None, abandoned=n > 3 or None) for n in range(7)]
    segments_df = segment_shoppers(get_shopper_carts(frame(spark, MAIN.columns, rows)))
    members = group_rows(
        values(segments_df, "user_id", "segment"), lambda row: row[1]
    ).values()
    assert sorted([user for user, _ in segment] for segment in members) == [
        [1, 2, 3],
        [4, 5, 6],
    ]


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, data_dir, tmp_path
):
    raw_carts_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("raw_carts", "shop_products")
    )
    catalog = set(values(feed_df, "product_id"))
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in raw_carts_df.dropna(subset=["user_id", "products"]).collect():
        for product in catalog & {line.id for line in row.products}:
            (train if row.batch_time < baskets.RECOMMENDATIONS_AS_OF else holdout)[
                row.user_id
            ].add(product)
    popularity = Counter(product for products in train.values() for product in products)
    bestsellers = sorted(catalog, key=lambda product: (-popularity[product], product))

    result = recommend_products(
        raw_carts_df,
        current_catalog(feed_df),
        baskets.RECOMMENDATIONS_AS_OF,
        str(tmp_path / "figures"),
    )
    suggestions = group_rows(values(result.suggestions), lambda row: row[0])
    assert suggestions.keys() <= train.keys()
    metrics = np.zeros(3)
    for user, seen in train.items():
        baseline = [
            product for product in bestsellers[: len(seen) + 5] if product not in seen
        ][:5]
        suggested = {row[2] for row in suggestions[user]}
        relevant = holdout[user] - seen
        assert [row[1] for row in suggestions[user]] == list(
            range(1, len(baseline) + 1)
        )
        assert (
            len(suggested) == len(baseline)
            and suggested <= catalog
            and not suggested & seen
        )
        metrics += (
            bool(relevant),
            bool(relevant & suggested),
            bool(relevant & set(baseline)),
        )
    assert (
        result[1:]
        == tuple(metrics)
        == tuple(json.loads((tmp_path / "figures").read_text()).values())
    )
    assert result.hits > result.baseline_hits or result.test_users < 2000


def test_holdout_carts_do_not_affect_recommendations(spark, tmp_path):
    catalog = current_catalog(
        frame(
            spark, PRODUCT_FEED_SCHEMA, [(n, n, 1, 0, "ab"[n % 2]) for n in range(12)]
        )
    )
    train = [make_raw_cart(n, (n, 1), (n % 3, 1), user_id=n % 4) for n in range(8)]
    holdout = [
        make_raw_cart(n, (11, 1), user_id=n, batch_time="2025-06-28") for n in range(9)
    ]
    as_of = parse_timestamp("2025-06-28")
    without_holdout, with_holdout = (
        values(
            recommend_products(
                frame(spark, RAW_CART_SCHEMA, rows),
                catalog,
                as_of,
                f"{tmp_path}/{len(rows)}",
            ).suggestions
        )
        for rows in (train, train + holdout)
    )
    assert without_holdout == with_holdout


def test_similar_abandonment_reasons_share_a_theme(spark):
    reasons = ["Delivery too slow"] * 3 + [
        "Sorry, delivery takes weeks",
        "No voucher",
        "voucher!",
        "my VOUCHER",
    ]
    reasons += ["Cat on keyboard", None, "", "High price"]
    rows = [
        cart(cart_id, abandoned=True, abandonment_reason=reason)
        for cart_id, reason in enumerate(reasons)
    ]
    themes_df = other_reason_themes(frame(spark, MAIN.columns, rows))
    assert values(themes_df, "theme", "abandoned_carts", "lost_revenue") == [
        (NO_REASON_LABEL, 2, 20),
        (NO_THEME_LABEL, 1, 10),
        ("delivery", 4, 40),
        ("voucher", 3, 30),
    ]


def test_approx_unique_users_are_within_tolerance_for_each_period(
    spark, data_dir, carts
):
    first_day = min(row.transaction_date for row in carts)
    users_by_period = defaultdict(list)
    for row in carts:
        day = row.transaction_date
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in period_starts.items():
            users_by_period[period].append(row.user_id)
    assert values(dashboard.approx_unique_users(spark, data_dir)) == [
        (*period, len(ids), pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2))
        for period, ids in sorted(users_by_period.items())
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, carts):
    groups = group_rows(carts, lambda row: (row.category_group, row.abandoned))
    actual = dashboard.approx_cart_value_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.total_carts for row in actual} == {
        group: len(rows) for group, rows in groups.items()
    }
    for row in actual:
        amounts = sorted(cart_row.cart_value for cart_row in groups[row[:2]])
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), row[3:], strict=True
        ):
            rank = amounts.index(estimate)
            assert rank <= (quantile + 0.005) * len(amounts)
            assert rank + amounts.count(estimate) >= (quantile - 0.005) * len(amounts)


def test_approx_heavy_users_finds_heavy_hitters_within_error_bounds(spark, data_dir):
    counts = Counter(
        values(
            read_table(spark, data_dir, "cart_events").dropna(subset="user_id"),
            "user_id",
        )
    )
    total = counts.total()
    actual = values(records.approx_heavy_users(spark, data_dir))
    assert {user for user, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for user, estimate, total_rows in actual:
        assert (
            counts[user] >= 0.004 * total
            and abs(estimate - counts[user]) <= 0.001 * total
            and total_rows == total
        )


def test_recommendation_ranking_respects_task_row_limit(
    spark, tmp_path, configure, monkeypatch
):
    catalog = current_catalog(
        frame(
            spark, PRODUCT_FEED_SCHEMA, [(n, n, 1, 0, "ab"[n % 2]) for n in range(12)]
        )
    )
    carts_df = frame(
        spark,
        RAW_CART_SCHEMA,
        [make_raw_cart(n, (n % 12, 1), user_id=n) for n in range(400)],
    )
    partition_sizes = []

    def checkpoint_spy(df):
        checkpointed_df = df.checkpoint()
        if "suggestion_rank" in checkpointed_df.columns:
            partition_sizes.extend(
                Counter(
                    values(
                        checkpointed_df.selectExpr("spark_partition_id() AS task"),
                        "task",
                    )
                ).values()
            )
        return checkpointed_df

    configure("spark.cartflow.taskRows", 200)
    monkeypatch.setattr(recommendations, "checkpoint", checkpoint_spy)
    result = recommend_products(
        carts_df, catalog, parse_timestamp("2025-06-28"), str(tmp_path / "figures")
    )
    assert result.suggestions.count() == 2000 and max(partition_sizes) <= 200
