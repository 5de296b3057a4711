"""Entry points that run the account, catalog and purchase reports on a data extract."""

from pyspark.sql import DataFrame, SparkSession

from tradehall.analytics import activity, affinity, sales, security, sketches
from tradehall.plans.trial import create_warehouse, read
from tradehall.schemas import (
    LOGIN_ATTEMPTS,
    PRODUCTS,
    PURCHASE_REQUESTS,
    PURCHASES,
    SESSIONS,
    USERS,
    VISITS,
)


def seller_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, buyers and exact revenue per seller and month."""
    return sales.seller_monthly_statements(*read(spark, data_dir, PURCHASES))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, buyers and revenue per category and day, with totals."""
    return sales.category_revenue_rollup(*read(spark, data_dir, PURCHASES, PRODUCTS))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return sales.top_products_per_category(*read(spark, data_dir, PURCHASES, PRODUCTS))


def category_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sell-through rate and median time to first sale per category."""
    return sales.category_sell_through(*read(spark, data_dir, PRODUCTS, PURCHASES))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase count, total spend and favourite category."""
    return sales.customer_profiles(*read(spark, data_dir, USERS, PURCHASES, PRODUCTS))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention rates for buyer cohorts defined by first purchase week."""
    return sales.buyer_cohort_retention(*read(spark, data_dir, PURCHASES))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account and session, or a single row for an account without sessions."""
    return activity.user_sessions(*read(spark, data_dir, USERS, SESSIONS))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return activity.peak_open_sessions(*read(spark, data_dir, SESSIONS))


def purchase_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its buyer's most recent login."""
    return activity.purchase_session_attribution(
        *read(spark, data_dir, PURCHASES, SESSIONS)
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active user counts for each day."""
    return activity.daily_active_users(
        *read(spark, data_dir, VISITS, SESSIONS, PURCHASES)
    )


def visit_login_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion funnel from visit to login to purchase."""
    return activity.visit_login_purchase_funnel(
        *read(spark, data_dir, VISITS, SESSIONS, PURCHASES)
    )


def lookalike_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose logins collide after normalisation."""
    return security.lookalike_logins(*read(spark, data_dir, USERS))


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins targeted by brute-force attacks."""
    return security.failed_login_bursts(*read(spark, data_dir, LOGIN_ATTEMPTS, USERS))


def score_suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by anomaly score."""
    inputs = read(
        spark, data_dir, USERS, SESSIONS, VISITS, LOGIN_ATTEMPTS, PURCHASE_REQUESTS
    )
    return security.score_suspicious_accounts(*inputs)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same customer on the same day."""
    return affinity.products_bought_together(*read(spark, data_dir, PURCHASES))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product sets of any size that are frequently bought together."""
    return affinity.frequent_product_sets(*read(spark, data_dir, PURCHASES))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product with its connected component in the co-purchase graph."""
    return affinity.copurchase_groups(*read(spark, data_dir, PURCHASES))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with similar buyer sets."""
    return affinity.similar_products(*read(spark, data_dir, PURCHASES))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product with its PageRank in the graph of purchase sequences."""
    return affinity.product_pagerank(*read(spark, data_dir, PURCHASES))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sale price quantiles per category."""
    return sketches.price_quantiles(*read(spark, data_dir, PURCHASES, PRODUCTS))


def hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids that account for a large share of purchase requests."""
    return sketches.hot_products(*read(spark, data_dir, PURCHASE_REQUESTS))


def seller_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's monthly and cumulative distinct buyers from stored sketches."""
    warehouse = create_warehouse(spark, data_dir)
    sketches.sketch_seller_buyers(warehouse, *read(spark, data_dir, PURCHASES))
    return sketches.seller_buyers_by_month(warehouse)
