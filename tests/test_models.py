"""Tests for model accuracy on holdout data and for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_df_with_columns,
    collect_rows,
    select,
    write_extract,
)
from tradehall.models import (
    demand,
    jobs,
    queries,
    recommendations,
    repeat_purchase,
    segments,
)
from tradehall.models.queries import FORECAST_START, HISTORY_END
from tradehall.plans.trial import read
from tradehall.schemas import PRODUCT_SUBMISSIONS, PRODUCTS, PURCHASES

TRAIN_SALES_SQL = f"sales WHERE record_time < '{HISTORY_END}'"
HOLDOUT_SALES_SQL = f"sales WHERE record_time >= '{HISTORY_END}'"
NAMED_SUBMISSIONS_SQL = "product_submissions WHERE product_name IS NOT NULL"
VALID_PRICE_SQL = "isfinite(price) AND price > 0"


def get_model_metrics(warehouse) -> dict[str, float]:
    return dict(jobs.model_quality(warehouse).select("measure", "value").collect())


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_recommendations_beat_popularity_baseline(spark, warehouse, large_sample_dir):
    recs = jobs.learn_recommendations(
        warehouse, *read(spark, large_sample_dir, PURCHASES), HISTORY_END
    ).collect()
    history = select(
        large_sample_dir,
        f"SELECT DISTINCT customer_id, product_id FROM {TRAIN_SALES_SQL}",
    )
    purchased = group_by_key(history)
    buyer_counts = Counter(product for _, product in history)
    recs_by_customer = group_by_key((row.customer_id, row) for row in sorted(recs))
    assert recs_by_customer.keys() == purchased.keys()
    for customer, rows in recs_by_customer.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len(
                {
                    product
                    for product in products
                    if buyer_counts[product] and product not in purchased[customer]
                }
            )
            == 10
        )

    top_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )[: 10 + max(map(len, purchased.values()))]
    baseline = {
        (customer, candidate)
        for customer, items in purchased.items()
        for candidate in [p for p in top_products if p not in items][:10]
    }
    holdout = set(
        select(
            large_sample_dir, f"SELECT customer_id, product_id FROM {HOLDOUT_SALES_SQL}"
        )
    )
    hits = len(holdout & {(row.customer_id, row.product_id) for row in recs})
    assert get_model_metrics(warehouse) == {
        "model_hits": hits,
        "baseline_hits": len(holdout & baseline),
    }
    assert hits > 1.2 * len(holdout & baseline)


def test_recommendations_exclude_purchased_products(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_ROW", 4)
    purchased = {1: range(30), 2: range(28), 3: range(1)}
    sales = [
        (f"{customer}-{n}", customer, f"p{n:02}", 1.0, 7, at(minutes=n))
        for customer, numbers in purchased.items()
        for n in numbers
    ]
    recs, _ = recommendations.recommend_products(
        create_df(spark, PURCHASES, sales * 2), HISTORY_END
    )
    expected = [
        (2, 1, "p28"),
        (2, 2, "p29"),
        *((3, rank, f"p{rank:02}") for rank in range(1, 11)),
    ]
    assert_same_rows(recs.drop("score"), expected)


def test_recommendations_match_brute_force_scoring_including_rare_rules(
    spark, as_if_large
):
    rng = random.Random(0)
    products = [f"p{number:03}" for number in range(150)]
    purchased = {
        customer: list(
            dict.fromkeys(["hub", *rng.choices(products, k=rng.randint(1, 6))])
        )
        for customer in range(300)
    }
    buyer_counts = Counter(product for items in purchased.values() for product in items)
    pair_counts = Counter(
        frozenset(pair) for items in purchased.values() for pair in pairwise(items)
    )

    def score(items: list[str], product: str) -> float:
        rule_scores = (
            (pair_counts[frozenset((item, product))] - 0.9) / (buyer_counts[item] + 5)
            for item in items
        )
        return max(buyer_counts[product] * 2 / buyer_counts.total(), *rule_scores)

    ranked = {
        customer: sorted(
            (-score(items, candidate), candidate)
            for candidate in buyer_counts.keys() - items
        )[:10]
        for customer, items in purchased.items()
    }
    expected = [
        (customer, rank, candidate, -neg_score)
        for customer, top_k in ranked.items()
        for rank, (neg_score, candidate) in enumerate(top_k, 1)
    ]
    sales = [
        (f"{customer}-{n}", customer, item, 1.0, 7, at(minutes=n))
        for customer in purchased
        for n, item in enumerate(purchased[customer])
    ]
    recs, _ = recommendations.recommend_products(
        create_df(spark, PURCHASES, sales), HISTORY_END
    )
    assert_same_rows(recs, expected, tolerance=1e-12)


def test_oldest_purchases_affect_repeat_purchase_probability(spark, sample_dir):
    old_sales = [
        (f"old-{units}-{n}", -units, "lamp", 1.0, 7, at(days=-66))
        for units in (1, 500)
        for n in range(units)
    ]
    [purchases] = read(spark, sample_dir, PURCHASES)
    predictions = repeat_purchase.predict_repeat_purchase(
        purchases.union(create_df(spark, PURCHASES, old_sales)), HISTORY_END
    )
    one_time_buyer_prob, frequent_buyer_prob = (
        row.probability
        for row in predictions.filter("customer_id < 0").orderBy("past_units").collect()
    )
    assert abs(frequent_buyer_prob - one_time_buyer_prob) > 0.001


def test_forecast_uses_oldest_sales_and_is_stable_across_history_lengths(spark):
    def forecast(history_days: int, *extra_rows: tuple) -> list:
        days = [
            FORECAST_START - timedelta(days=days_ago)
            for days_ago in range(1, history_days + 1)
        ]
        sales = [("leisure", day, 3_000 if day.weekday() > 4 else 100) for day in days]
        daily_units = create_df_with_columns(
            spark, "category day units", [*sales, *extra_rows]
        )
        forecast_df = demand.forecast_category_demand(
            daily_units, FORECAST_START, days=7
        )
        return [row.forecast_units for row in sorted(forecast_df.collect())]

    for history_days in (7, 20, 21):
        assert forecast(history_days) == pytest.approx(
            [100, 100, 3_000, 3_000, 100, 100, 100], rel=0.05
        )
    assert min(forecast(200, ("vintage", FORECAST_START - timedelta(days=200), 50))) > 0


def test_category_predictions_meet_accuracy_threshold(
    spark, warehouse, large_sample_dir
):
    inputs = read(spark, large_sample_dir, PRODUCTS, PRODUCT_SUBMISSIONS)
    predictions = jobs.learn_categories(warehouse, *inputs).collect()
    labels = dict(
        select(
            large_sample_dir,
            f"SELECT request_id, lower(trim(category, ' ')) FROM {NAMED_SUBMISSIONS_SQL}",
        )
    )
    assert sorted(row.request_id for row in predictions) == sorted(labels)
    assert all(0 < row.confidence <= 1 for row in predictions)
    accuracy = np.mean(
        [
            predicted == labels[request_id]
            for request_id, predicted, _ in predictions
            if labels[request_id] is not None
        ]
    )
    assert accuracy >= 0.8 and get_model_metrics(warehouse)[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_suggested_prices_beat_median_baseline(spark, warehouse, sample_dir, tmp_path):
    inputs = read(spark, sample_dir, PRODUCTS, PRODUCT_SUBMISSIONS)
    suggested = dict(
        jobs.learn_prices(warehouse, *inputs, str(tmp_path / "model")).collect()
    )
    assert suggested.keys() == {
        request_id
        for (request_id,) in select(
            sample_dir, f"SELECT request_id FROM {NAMED_SUBMISSIONS_SQL}"
        )
    }

    actual_prices = select(
        sample_dir,
        f"SELECT DISTINCT request_id, price FROM {NAMED_SUBMISSIONS_SQL} AND {VALID_PRICE_SQL}",
    )
    [(median,)] = select(
        sample_dir, f"SELECT median(price) FROM listings WHERE {VALID_PRICE_SQL}"
    )
    error = np.mean(
        [
            abs(math.log(suggested[request_id] / price))
            for request_id, price in actual_prices
        ]
    )
    median_error = np.mean(
        [abs(math.log(median / price)) for _, price in actual_prices]
    )
    assert error <= 0.75 * median_error
    expected = {
        "submissions": len(actual_prices),
        "model_error": error,
        "median_error": median_error,
    }
    assert get_model_metrics(warehouse) == pytest.approx(expected, rel=0.01)


def test_repeat_buyers_get_higher_probabilities(spark, warehouse, large_sample_dir):
    predictions = jobs.learn_repeat_purchases(
        warehouse, *read(spark, large_sample_dir, PURCHASES), HISTORY_END
    ).collect()
    past_units = select(
        large_sample_dir,
        f"SELECT customer_id, count(*) FROM {TRAIN_SALES_SQL} GROUP BY ALL",
    )
    assert_same_rows([row[:2] for row in predictions], past_units)

    horizon_end = HISTORY_END + timedelta(days=30)
    holdout_buyers = set(
        select(
            large_sample_dir,
            f"SELECT customer_id FROM {HOLDOUT_SALES_SQL} AND record_time < '{horizon_end}'",
        )
    )
    repurchased = np.array([row[:1] in holdout_buyers for row in predictions])
    probabilities = np.array([row.probability for row in predictions])
    auc = (
        np.sign(
            np.subtract.outer(probabilities[repurchased], probabilities[~repurchased])
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.65 and abs(probabilities.mean() - repurchased.mean()) <= 0.1
    assert get_model_metrics(warehouse)["area_under_roc"] == pytest.approx(auc)


@pytest.mark.parametrize("extract", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    customers = collect_rows(queries.segment_customers(spark, extract_dir))
    assert_same_rows(
        [row[:4] for row in customers],
        select(extract_dir, "SELECT * FROM customer_measures"),
        tolerance=1e-9,
    )

    features, labels = np.log1p([row[1:4] for row in customers]), np.array(
        [row[4] for row in customers]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            ((features - features[labels == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert np.choose(labels, distances).sum() <= 0.32 * (features**2).sum()


def test_identical_customers_share_one_segment(spark):
    sales = create_df(
        spark,
        PURCHASES,
        [
            (f"sale-{customer}", customer, "lamp", math.nan, 7, at())
            for customer in range(3)
        ],
    )
    assert_same_rows(
        segments.segment_customers(sales),
        [(customer, 0, 1, 0.0, 0) for customer in range(3)],
    )


def test_forecast_beats_trailing_mean_baseline(spark, warehouse, large_sample_dir):
    inputs = read(spark, large_sample_dir, PURCHASES, PRODUCTS)
    forecast = jobs.learn_demand(warehouse, *inputs, FORECAST_START).collect()
    units_sold = Counter(
        {
            row[:2]: row[2]
            for row in select(large_sample_dir, "SELECT * FROM daily_units")
        }
    )
    days = [FORECAST_START + timedelta(days=offset) for offset in range(-28, 14)]
    baselines = [
        (
            category,
            day,
            sum(units_sold[category, past_day] for past_day in days[:28]) / 28,
        )
        for category in {
            category for category, day in units_sold if day < FORECAST_START
        }
        for day in days[28:]
    ]
    assert_same_rows(
        [(*row[:2], row.baseline_units) for row in forecast], baselines, tolerance=1e-12
    )

    assert all(row.forecast_units >= 0 for row in forecast)
    error, baseline_error = (
        sum(abs(row[column] - units_sold[row[:2]]) for row in forecast)
        for column in (2, 3)
    )
    assert error < baseline_error
    assert get_model_metrics(warehouse) == pytest.approx(
        {"forecast_error": error, "baseline_error": baseline_error}
    )


def test_high_volume_forecast_captures_trend_and_weekly_seasonality_per_category(spark):
    rng = np.random.default_rng(7)
    weekly_profiles = {
        "leisure": [800] * 5 + [1_400] * 2,
        "office": [600] * 5 + [300] * 2,
        "rare": [2] * 7,
    }
    days = [FORECAST_START + timedelta(days=offset) for offset in range(-105, 14)]
    sales = [
        (category, day, int(rng.poisson(profile[day.weekday()] * 1.003**day_index)))
        for category, profile in weekly_profiles.items()
        for day_index, day in enumerate(days)
    ]
    daily_units = create_df_with_columns(spark, "category day units", sales)
    errors = demand.forecast_errors(
        demand.forecast_category_demand(daily_units, FORECAST_START), daily_units
    ).first()
    assert errors.forecast_error < 0.5 * errors.baseline_error


def before(cutoff: date):
    return lambda sales: [sale for sale in sales if sale[-1].date() < cutoff]


def nullify_column(column: str):
    index = PRODUCT_SUBMISSIONS.columns.index(column)
    return lambda rows: [(*row[:index], None, *row[index + 1 :]) for row in rows]


# Maps each model to the table containing its holdout data and a function that masks that data.
LEAKAGE_MASKS = {
    queries.recommend_products: (PURCHASES, before(HISTORY_END)),
    queries.predict_repeat_purchase: (PURCHASES, before(HISTORY_END)),
    queries.forecast_category_demand: (PURCHASES, before(FORECAST_START)),
    queries.predict_category: (PRODUCT_SUBMISSIONS, nullify_column("category")),
    queries.suggest_price: (PRODUCT_SUBMISSIONS, nullify_column("price")),
}


@pytest.mark.parametrize("query", LEAKAGE_MASKS)
def test_edge_case_predictions_are_finite_and_free_of_leakage(
    spark, awkward_dir, tmp_path, query
):
    predictions = collect_rows(query(spark, awkward_dir))
    values = [value for row in predictions for value in row]
    assert (
        values
        and None not in values
        and all(math.isfinite(v) for v in values if isinstance(v, float))
    )

    table, mask = LEAKAGE_MASKS[query]
    tables = generate_edge_case_tables()
    masked_dir = write_extract(tmp_path, tables | {table: mask(tables[table])})
    assert_same_rows(query(spark, masked_dir), predictions, tolerance=1e-9)


@pytest.mark.parametrize("query", [*LEAKAGE_MASKS, queries.segment_customers])
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
