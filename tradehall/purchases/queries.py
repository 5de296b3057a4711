"""Entry points for running the purchase jobs and reports on an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, isnotnull
from pyspark.sql.types import StructType

from tradehall.plans.trial import create_topic, create_warehouse, read
from tradehall.purchases import (
    archive,
    audit,
    checkout,
    messages,
    reconciliation,
    requests,
)
from tradehall.schemas import (
    LATER_PURCHASE_MESSAGES,
    MESSAGE_FIELDS,
    PRODUCT_DOCUMENTS,
    PRODUCTS,
    PURCHASE_MESSAGES,
    PURCHASE_REQUESTS,
    PURCHASES,
    SESSIONS,
    STORED_PURCHASES,
    USERS,
)

_CHECKOUT_TABLES = (PURCHASE_REQUESTS, SESSIONS, USERS, PRODUCTS)


def resolve_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each purchase request, priced from the catalog."""
    return checkout.resolve_purchases(*read(spark, data_dir, *_CHECKOUT_TABLES))


def resolve_purchases_in_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each purchase request, treating ended and expired sessions as unauthorised."""
    return checkout.resolve_purchases(
        *read(spark, data_dir, *_CHECKOUT_TABLES), require_open=True
    )


def publish_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted purchase requests to the topic, then read back and decode the messages."""
    topic = create_topic(spark)
    checkout.publish_purchases(
        create_warehouse(spark, data_dir),
        topic,
        *read(spark, data_dir, *_CHECKOUT_TABLES)
    )
    decoded = topic.sent().withColumn(
        "message", from_json("payload", StructType(list(MESSAGE_FIELDS)))
    )
    return decoded.select("message.*", "payload")


def find_unpublished_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted requests with no message in either topic extract, and resend the ``checkable`` ones."""
    purchase_requests, earlier, later = read(
        spark, data_dir, PURCHASE_REQUESTS, PURCHASE_MESSAGES, LATER_PURCHASE_MESSAGES
    )
    inputs = (
        purchase_requests,
        earlier.union(later),
        *read(spark, data_dir, SESSIONS, USERS, PRODUCTS),
    )
    return reconciliation.resend_unpublished_purchases(
        create_warehouse(spark, data_dir), create_topic(spark), *inputs
    )


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested product ids that are missing from the catalog."""
    return requests.unmatched_requests(*read(spark, data_dir, *_CHECKOUT_TABLES))


def stale_session_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made with an ended or expired session."""
    return requests.stale_session_requests(*read(spark, data_dir, *_CHECKOUT_TABLES))


def purchase_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase requests by hour and status."""
    return requests.purchase_outcomes_hourly(*read(spark, data_dir, *_CHECKOUT_TABLES))


def replay_catalog_and_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each purchase request from the catalog as of the time it was received."""
    return requests.replay_catalog_and_purchases(
        *read(spark, data_dir, PRODUCTS, PRODUCT_DOCUMENTS, PURCHASE_REQUESTS)
    )


def decode_purchase_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a typed row with an ``is_valid`` flag."""
    return messages.sort_out_messages(
        create_warehouse(spark, data_dir), *read(spark, data_dir, PURCHASE_MESSAGES)
    )


def topic_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and late records per topic partition."""
    return messages.topic_delivery_health(*read(spark, data_dir, PURCHASE_MESSAGES))


def merge_purchase_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic records into the archive and return it with new sales flagged as ``inserted``."""
    warehouse = create_warehouse(spark, data_dir, PURCHASES)
    archive.merge_purchase_messages(
        warehouse, *read(spark, data_dir, PURCHASE_MESSAGES)
    )
    return warehouse.read(STORED_PURCHASES).select(
        *PURCHASES.columns, isnotnull("topic_offset").alias("inserted")
    )


def build_purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the purchase fact table with product, customer and seller details."""
    warehouse = create_warehouse(spark, data_dir)
    archive.build_purchase_facts(
        warehouse, *read(spark, data_dir, PURCHASES, PRODUCTS, USERS)
    )
    return warehouse.read(archive.PURCHASE_FACTS)


def audit_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between archived purchases and the catalog or accounts."""
    return audit.audit_purchases(*read(spark, data_dir, PURCHASES, PRODUCTS, USERS))


def double_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges: purchases repeated within seconds."""
    return audit.double_purchases(*read(spark, data_dir, PURCHASES))
