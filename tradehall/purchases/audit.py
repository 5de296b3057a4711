"""Data quality checks for archived purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tradehall.accounts.rules import BUYING_ROLES
from tradehall.catalog.listings import get_first_listing_columns
from tradehall.functions import times
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import with_previous_row
from tradehall.purchases.archive import deduplicate_sales


def audit_purchases(
    purchases: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Validate purchases against the current catalog and accounts, returning one row per failed check."""
    listings = get_first_listing_columns(products, "price", "seller_id")
    listings = listings.select(
        "product_id", struct("price", "seller_id").alias("offer")
    )
    customers = users.select(col("user_id").alias("customer_id"), "user_role")
    sellers = users.select(
        col("user_id").alias("seller_id"), lit(True).alias("seller_known")
    )

    sales = deduplicate_sales(
        purchases, "customer_id", "product_id", "price", "seller_id"
    )
    dimensions = {
        "product_id": listings,
        "customer_id": customers,
        "seller_id": sellers,
    }
    skew = SkewHint(purchases, "sell_id", key_columns=list(dimensions))
    for join_key, dimension in dimensions.items():
        sales = lookup(sales, dimension, join_key, skew=skew)

    offer = col("offer")
    checks = {
        "unknown_product": offer.isNull(),
        "price_differs": offer.price != col("price"),
        "seller_differs": offer.seller_id != col("seller_id"),
        "unknown_customer": isnull("user_role"),
        "not_a_customer": ~col("user_role").isin(*BUYING_ROLES),
        "unknown_seller": isnull("seller_known"),
    }
    findings = array(
        *(when(condition, finding) for finding, condition in checks.items())
    )
    exploded = sales.select(
        "sell_id", explode(findings).alias("finding"), "product_id", "customer_id"
    )
    return exploded.filter(isnotnull("finding"))


def double_purchases(
    purchases: DataFrame, within: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find likely double charges: distinct sales with the same customer and product, at most ``within`` apart."""
    sales = deduplicate_sales(
        purchases, "customer_id", "product_id", "price", "record_time"
    )
    return (
        with_previous_row(
            sales,
            ["customer_id", "product_id"],
            ["record_time", "sell_id"],
            source=purchases,
        )
        .filter(col("record_time") <= col("previous.record_time") + lit(within))
        .select(
            "sell_id",
            col("previous.sell_id").alias("previous_sell_id"),
            "customer_id",
            "product_id",
            "price",
            times.elapsed(
                "previous.record_time", "record_time", times.MILLISECOND
            ).alias("gap_ms"),
        )
    )
