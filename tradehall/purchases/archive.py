"""The archive of published purchases and the fact table built from it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, last_day, lit, struct

from tradehall.catalog.listings import get_first_listing_columns
from tradehall.functions import times
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ranking import first_per_key
from tradehall.purchases.messages import sort_out_messages
from tradehall.schemas import DATE, PURCHASES, STORED_PURCHASES, TEXT
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import optional, required

RECORD_ORDER = ("record_time", "topic_partition", "topic_offset")

PURCHASE_FACTS = PURCHASES.plus(
    required("sale_month", DATE),
    optional("product_name", TEXT),
    optional("category", TEXT),
    optional("customer_login", TEXT),
    optional("seller_login", TEXT),
    name="purchase_facts",
    partition_by="sale_month",
)


def deduplicate_sales(purchases: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate sales, selecting only ``sell_id`` and ``columns`` to keep the shuffle small."""
    return purchases.select("sell_id", *columns).distinct()


def _get_earliest_records(
    warehouse: Warehouse, purchase_messages: DataFrame
) -> DataFrame:
    warehouse.require(STORED_PURCHASES)
    valid_messages = sort_out_messages(warehouse, purchase_messages).filter("is_valid")
    return first_per_key(
        STORED_PURCHASES.conform(valid_messages), ["sell_id"], RECORD_ORDER
    )


def merge_purchase_messages(warehouse: Warehouse, purchase_messages: DataFrame) -> None:
    """Insert the earliest valid record of each sale not yet archived. Existing rows are never updated."""
    warehouse.append_new(
        STORED_PURCHASES, _get_earliest_records(warehouse, purchase_messages)
    )


def upsert_purchase_messages(
    warehouse: Warehouse, purchase_messages: DataFrame
) -> None:
    """Like ``merge_purchase_messages``, for records that come in any order over many calls.

    A sale that was stored from a redelivery is corrected when its earlier record turns up, so the archive
    does not depend on the order of arrival. Rows that did not come from the topic never change.
    """
    incoming = materialize(_get_earliest_records(warehouse, purchase_messages))
    existing = warehouse.matching(STORED_PURCHASES, incoming).select(
        "sell_id", struct(*RECORD_ORDER).alias("held")
    )
    existing_record = col("held")
    is_earlier = existing_record.topic_offset.isNotNull() & (
        struct(*RECORD_ORDER) < existing_record
    )
    changes = materialize(
        incoming.join(existing, "sell_id", "left").filter(
            existing_record.isNull() | is_earlier
        )
    )
    warehouse.append(STORED_PURCHASES, changes.filter(existing_record.isNull()))

    updates = changes.filter(existing_record.isNotNull())
    affected_times = updates.select(
        explode(array("held.record_time", "record_time")).alias("record_time")
    )
    warehouse.upsert(
        STORED_PURCHASES, updates, STORED_PURCHASES.partitions_of(affected_times)
    )


def enrich_purchases(
    purchases: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate sales and add the sale month, plus product, customer and seller details where available."""
    facts = (
        purchases.select(*PURCHASES.columns)
        .distinct()
        .withColumn("sale_month", times.month("record_time"))
    )
    skew = SkewHint(
        purchases, "sell_id", key_columns=("product_id", "customer_id", "seller_id")
    )
    product_details = get_first_listing_columns(products, "product_name", "category")
    facts = lookup(facts, product_details, "product_id", skew=skew)
    for party in ("customer", "seller"):
        logins = users.select(
            col("user_id").alias(f"{party}_id"),
            col("user_login").alias(f"{party}_login"),
        )
        facts = lookup(facts, logins, f"{party}_id", skew=skew)
    return facts.select(*PURCHASE_FACTS.columns)


def build_purchase_facts(
    warehouse: Warehouse,
    purchases: DataFrame,
    products: DataFrame,
    users: DataFrame,
    month: date | None = None,
) -> None:
    """Rebuild the month-partitioned fact table, or overwrite only the partition containing the date ``month``."""
    if month is None:
        warehouse.replace(PURCHASE_FACTS, enrich_purchases(purchases, products, users))
        return
    month_start = month.replace(day=1)
    month_sales = purchases.filter(
        times.day("record_time").between(month_start, last_day(lit(month_start)))
    )
    warehouse.replace_partitions(
        PURCHASE_FACTS, [month_start], enrich_purchases(month_sales, products, users)
    )
