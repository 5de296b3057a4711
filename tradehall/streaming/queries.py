"""Queries that run each streaming job over an extract until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tradehall.accounts.registration import contested_logins
from tradehall.accounts.sessions import logged_out_sessions
from tradehall.catalog.submissions import read_submitted_products
from tradehall.plans.trial import (
    TOKEN_SECRET,
    create_runner,
    create_topic,
    create_warehouse,
    stream,
)
from tradehall.purchases.checkout import purchase_outcomes
from tradehall.schemas import (
    LOGIN_ATTEMPTS,
    PRODUCT_DOCUMENTS,
    PRODUCT_SUBMISSIONS,
    PRODUCTS,
    PURCHASE_MESSAGES,
    PURCHASE_REQUESTS,
    PURCHASES,
    REGISTRATIONS,
    SESSION_REQUESTS,
    SESSIONS,
    STORED_PURCHASES,
    USERS,
    VISITS,
)
from tradehall.sources.extract import Extract
from tradehall.streaming import aggregates, alerts, services, spells


def stream_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase requests and return the stored outcome of each."""
    warehouse = create_warehouse(spark, data_dir)
    extract = Extract(spark, data_dir)
    requests = extract.stream(PURCHASE_REQUESTS)
    services.stream_purchases(
        create_runner(spark), warehouse, create_topic(spark), requests, extract
    ).awaitTermination()
    return purchase_outcomes(warehouse)


def stream_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product submissions and return the rows appended to the catalog."""
    warehouse = create_warehouse(spark, data_dir, PRODUCTS)
    extract = Extract(spark, data_dir)
    submissions = extract.stream(PRODUCT_SUBMISSIONS)
    services.stream_products(
        create_runner(spark), warehouse, submissions, extract
    ).awaitTermination()
    return read_submitted_products(warehouse).drop("request_id")


def stream_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed product documents to the catalog and return the full catalog."""
    warehouse = create_warehouse(spark, data_dir, PRODUCTS)
    inputs = stream(spark, data_dir, PRODUCT_DOCUMENTS)
    services.stream_product_documents(
        create_runner(spark), warehouse, *inputs
    ).awaitTermination()
    return warehouse.read(PRODUCTS)


def stream_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream registrations and return the created accounts with the number of requests for each login."""
    warehouse = create_warehouse(spark, data_dir, USERS)
    inputs = stream(spark, data_dir, REGISTRATIONS)
    services.stream_registrations(
        create_runner(spark), warehouse, *inputs
    ).awaitTermination()
    return contested_logins(warehouse)


def stream_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream login attempts and return all sessions, including the newly created ones."""
    warehouse = create_warehouse(spark, data_dir, SESSIONS)
    extract = Extract(spark, data_dir)
    attempts = extract.stream(LOGIN_ATTEMPTS)
    services.stream_logins(
        create_runner(spark), warehouse, attempts, TOKEN_SECRET, extract
    ).awaitTermination()
    return warehouse.read(SESSIONS)


def stream_logouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream session requests and return the logged-out sessions with their stored end times."""
    warehouse = create_warehouse(spark, data_dir, SESSIONS)
    inputs = stream(spark, data_dir, SESSION_REQUESTS)
    services.stream_logouts(create_runner(spark), warehouse, *inputs).awaitTermination()
    return logged_out_sessions(warehouse)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process login attempts and logouts in a single stream and return the resulting sessions."""
    warehouse = create_warehouse(spark, data_dir, SESSIONS)
    extract = Extract(spark, data_dir)
    inputs = stream(spark, data_dir, LOGIN_ATTEMPTS, SESSION_REQUESTS)
    services.stream_sessions(
        create_runner(spark), warehouse, *inputs, TOKEN_SECRET, extract
    ).awaitTermination()
    return warehouse.read(SESSIONS)


def stream_purchase_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase messages and return the sales added to the archive."""
    warehouse = create_warehouse(spark, data_dir, PURCHASES)
    inputs = stream(spark, data_dir, PURCHASE_MESSAGES)
    services.stream_purchase_archive(
        create_runner(spark), warehouse, *inputs
    ).awaitTermination()
    return (
        warehouse.read(STORED_PURCHASES)
        .filter(isnotnull("topic_offset"))
        .select(*PURCHASES.columns)
    )


def stream_seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases and return each seller's daily totals."""
    warehouse = create_warehouse(spark, data_dir)
    inputs = stream(spark, data_dir, PURCHASES)
    aggregates.stream_seller_revenue(
        create_runner(spark), warehouse, *inputs
    ).awaitTermination()
    return warehouse.read(aggregates.SELLER_REVENUE)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase requests and return the ten most requested products per 24-hour sliding window."""
    warehouse = create_warehouse(spark, data_dir)
    inputs = stream(spark, data_dir, PURCHASE_REQUESTS)
    aggregates.stream_trending_products(
        create_runner(spark), warehouse, *inputs
    ).awaitTermination()
    return warehouse.read(aggregates.TRENDING_PRODUCTS)


def stream_visit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed visits and return the activity sessions, including those still open."""
    warehouse = create_warehouse(spark, data_dir)
    inputs = stream(spark, data_dir, VISITS)
    spells.stream_visit_spells(
        create_runner(spark), warehouse, *inputs
    ).awaitTermination()
    return warehouse.read(spells.VISIT_SPELLS).select(*spells.SPELL_COLUMNS)


def stream_requests_after_logout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed purchase requests made after their token was logged out."""
    warehouse = create_warehouse(spark, data_dir)
    inputs = stream(spark, data_dir, PURCHASE_REQUESTS, SESSION_REQUESTS)
    alerts.stream_requests_after_logout(
        create_runner(spark), warehouse, *inputs
    ).awaitTermination()
    return warehouse.read(alerts.LOGOUT_ALERTS)
