"""Tests that sketch estimates stay within their error bounds when compared with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

from pyspark.sql.functions import explode, lit, sequence

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_df_with_columns,
    select,
)
from tradehall.analytics import queries, sketches
from tradehall.schemas import PURCHASES


def test_buyer_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = {
        (seller_id, month): counts
        for seller_id, month, *counts in select(data_dir, "SELECT * FROM exact_buyers")
    }
    estimates = queries.seller_buyers(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        for estimate, count in zip(row[2:], exact_counts[row[:2]], strict=True):
            assert estimate >= 1 and abs(estimate - count) <= max(0.05 * count, 1)


def test_overlapping_batches_merge_into_sketches_of_bounded_size(spark, warehouse):
    def load_batch(first_buyer_id: int, last_buyer_id: int, sold_at) -> None:
        sale_df = create_df(spark, PURCHASES, [("sale", 0, "lamp", 1.0, 7, sold_at)])
        buyer_id_col = explode(
            sequence(lit(first_buyer_id).cast("long"), lit(last_buyer_id))
        )
        sketches.sketch_seller_buyers(
            warehouse, sale_df.withColumn("customer_id", buyer_id_col)
        )

    load_batch(1, 60_000, at())
    load_batch(40_001, 100_000, at(days=1))
    load_batch(90_001, 150_000, at(days=30))
    for last_month, expected_buyers in (
        (date(2025, 3, 1), 100_000),
        (date(2025, 4, 1), 150_000),
    ):
        estimate = (
            sketches.seller_buyers_between(warehouse, date(2025, 3, 1), last_month)
            .first()
            .buyers
        )
        assert abs(estimate - expected_buyers) < 0.05 * expected_buyers
    assert [
        len(row.sketch) < 9_000
        for row in warehouse.read(sketches.BUYER_SKETCHES).collect()
    ] == [True, True]


def test_quantiles_are_observed_prices_within_rank_error_bound(spark, data_dir):
    prices_by_category = dict(select(data_dir, "SELECT * FROM prices_paid"))
    quantiles = queries.price_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in quantiles],
        [
            (category, percentile, len(prices))
            for category, prices in prices_by_category.items()
            for percentile in sketches.PERCENTILES
        ],
    )
    for category, percentile, units, price in quantiles:
        min_rank = bisect_left(prices_by_category[category], price) + 1
        max_rank = bisect_right(prices_by_category[category], price)
        tolerance = 0.005 * units + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= units * percentile / 100 <= max_rank + tolerance
        )


def assert_hot_product_estimates(estimates: list, exact_counts: Counter) -> None:
    expected_total = exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * expected_total
    } <= {row.product_id for row in estimates}
    for product_id, estimate, total_rows in estimates:
        assert (
            total_rows == expected_total
            and exact_counts[product_id] >= 0.004 * expected_total
        )
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * expected_total


def test_hot_products_finds_heavy_hitters(spark, data_dir):
    requests = select(
        data_dir,
        "SELECT product_id FROM purchase_requests WHERE product_id IS NOT NULL",
    )
    assert_hot_product_estimates(
        queries.hot_products(spark, data_dir).collect(),
        Counter(product_id for (product_id,) in requests),
    )


def test_hot_products_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    product_ids = [
        *["hot"] * 60_000,
        *["just"] * 1_000,
        *["not quite"] * 799,
        *map(str, range(138_201)),
    ]
    random.Random(1).shuffle(product_ids)
    requests_df = create_df_with_columns(
        spark, "product_id", [(product_id,) for product_id in product_ids]
    )
    assert_hot_product_estimates(
        sketches.hot_products(requests_df).collect(), Counter(product_ids)
    )
