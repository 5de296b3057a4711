"""Price history and data quality reports for the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct, when

from tradehall.catalog.listings import get_first_listings, get_first_listing_columns
from tradehall.functions import money, text
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import with_row_number, with_previous_row
from tradehall.operators.ranking import median_bounds_per_key
from tradehall.sources.scratch import materialize


def price_history(products: DataFrame) -> DataFrame:
    """Build each product's price history from its appended rows, as validity intervals (SCD Type 2).

    If a product has several prices with the same timestamp, the lowest is used.
    """
    prices = products.groupBy("product_id", col("created_at").alias("valid_from")).agg(
        F.min("price").alias("price")
    )
    price_changes = (
        with_previous_row(
            prices, ["product_id"], ["valid_from"], carry=["price"], source=products
        )
        .filter(~col("price").eqNullSafe(col("previous.price")))
        .drop("previous")
    )
    periods = with_row_number(
        price_changes, ["product_id"], ["valid_from"], "period_number", source=products
    )
    period_ends = periods.select(
        "product_id",
        (col("period_number") - 1).alias("period_number"),
        col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["product_id", "period_number"], "left").select(
        "product_id",
        col("period_number").cast("int"),
        "price",
        "valid_from",
        "valid_to",
    )


def repeated_listings(products: DataFrame) -> DataFrame:
    """Find listings duplicated under a new product id, for example by a retried add-product request.

    Listings match on seller, product name and category, ignoring case and leading and trailing spaces in the
    last two. The oldest product in each group is the original; one row is returned for each of the others.
    """
    dedup_key = ["seller_id", "name", "shelf"]
    listings = get_first_listings(products).select(
        "product_id",
        "created_at",
        "seller_id",
        text.folded("product_name").alias("name"),
        text.folded("category").alias("shelf"),
    )
    listings = materialize(listings)
    original_id = min_by("product_id", struct("created_at", "product_id"))
    groups = listings.groupBy(*dedup_key).agg(
        original_id.alias("original_id"), count("*").alias("listings")
    )
    return (
        lookup(
            listings,
            groups.filter(col("listings") > 1),
            dedup_key,
            "inner",
            SkewHint(listings, "product_id"),
        )
        .filter(col("product_id") != col("original_id"))
        .select("product_id", "seller_id", "original_id", "listings")
    )


def price_outliers(products: DataFrame, factor: float = 20.0) -> DataFrame:
    """Return products whose price is invalid or more than ``factor`` times above or below the category median."""
    listings = materialize(
        get_first_listing_columns(products, "category", "seller_id", "price")
    )
    medians = median_bounds_per_key(
        listings.filter(money.is_positive("price")), "category", "price"
    )
    price = col("price")
    median = col("lower_middle")
    reason = (
        when(~money.is_finite(price), "not_finite")
        .when(price <= 0, "not_positive")
        .when(price > factor * median, "high")
        .when(factor * price < median, "low")
    )
    return (
        lookup(listings, medians, "category", skew=SkewHint(listings, "product_id"))
        .select(
            *listings.columns, median.alias("category_median"), reason.alias("reason")
        )
        .filter(isnotnull("reason"))
    )
