"""Tests for the physical plans of the main jobs when their tables are too large to broadcast."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import desc

from tests.shop import SECRET, SESSION_ROWS, USER_ROWS, document
from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    create_df,
    select,
    settings,
)
from tradehall.accounts import queries as accounts
from tradehall.accounts.sessions import open_sessions
from tradehall.catalog.listings import get_first_listing_columns
from tradehall.catalog.loading import ingest_products
from tradehall.catalog.submissions import submit_products
from tradehall.plans.trial import read
from tradehall.purchases import checkout
from tradehall.purchases import queries as purchases
from tradehall.schemas import (
    LOGIN_ATTEMPTS,
    PRODUCT_DOCUMENTS,
    PRODUCT_SUBMISSIONS,
    PRODUCTS,
    PURCHASE_REQUESTS,
    SESSIONS,
    USERS,
)
from tradehall.sources.scratch import materialize


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_checkout_has_no_redundant_shuffles(spark, as_if_large, awkward_dir):
    plan = get_executed_plan(purchases.resolve_purchases(spark, awkward_dir))
    # Expected shuffles: requests 3 (deduplication, caller join, product join), sessions 2 (account join,
    # request join), listings 1, accounts 1. No product id needs a tie-break.
    assert len(re.findall("Exchange hashpartitioning", plan)) == 3 + 2 + 1 + 1
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|user_password", plan
    )


def test_descriptions_are_read_only_for_tie_breaking(spark, as_if_large, sample_dir):
    [products] = read(spark, sample_dir, PRODUCTS)
    listings = get_first_listing_columns(products, "price", "seller_id")
    assert_same_rows(
        listings,
        select(sample_dir, "SELECT product_id, price, seller_id FROM listings"),
    )
    description_files = [
        file
        for file in listings.inputFiles()
        if "product_description" in spark.read.parquet(file).columns
    ]
    assert spark.read.parquet(*description_files).count() < 0.03 * products.count()


def test_report_without_prices_prunes_catalog_scan_to_product_id(
    spark, as_if_large, awkward_dir
):
    plan = get_executed_plan(purchases.purchase_outcomes_hourly(spark, awkward_dir))
    assert re.findall(r"products\.parquet.*ReadSchema: (.*)", plan) == [
        "struct<product_id:string>"
    ]


def test_endpoint_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(endpoint,check_session)" in get_executed_plan(
        accounts.check_sessions(spark, awkward_dir)
    )


@pytest.mark.parametrize("threshold", ["8k", "-1"], ids=["broadcast", "too large"])
def test_lookup_tables_are_prefiltered_by_batch_join_keys(
    spark, large_sample_dir, threshold
):
    requests, *tables = read(
        spark, large_sample_dir, PURCHASE_REQUESTS, SESSIONS, USERS, PRODUCTS
    )
    batch = materialize(requests.orderBy(desc("received_at")).limit(20))
    expected = sorted(checkout.resolve_purchases(batch, *tables).collect())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        outcomes = checkout.resolve_purchases(batch, *tables)
        assert large_sample_dir not in get_executed_plan(outcomes)
        assert sorted(outcomes.collect()) == expected


def test_duplicate_request_checks_read_only_batch_week_partitions(
    spark, shop, monkeypatch
):
    sessions = create_df(spark, SESSIONS, SESSION_ROWS)
    users = create_df(spark, USERS, USER_ROWS)
    week_filters, original_read = [], shop.read
    monkeypatch.setattr(
        shop,
        "read",
        lambda table, weeks=None: week_filters.append(weeks)
        or original_read(table, weeks),
    )
    for _ in range(2):
        ingest_products(
            shop, create_df(spark, PRODUCT_DOCUMENTS, [(1, at(), document("chair"))])
        )
        submissions = create_df(
            spark, PRODUCT_SUBMISSIONS, [(1, at(), "seller", "Chair", "", "Seats", 1.0)]
        )
        submit_products(shop, submissions, sessions, users)
        open_sessions(
            shop,
            create_df(spark, LOGIN_ATTEMPTS, [(1, at(), "ann", True)]),
            users,
            SECRET,
        )
    assert week_filters and all(
        weeks in ([], [date(2025, 3, 3)]) for weeks in week_filters
    )
