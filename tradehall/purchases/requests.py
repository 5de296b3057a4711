"""Traffic reports for the purchase endpoint."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from tradehall.accounts.authorization import has_token, session_expiry, with_caller
from tradehall.accounts.rules import BUYING_ROLES
from tradehall.catalog.documents import to_products, decode_documents
from tradehall.catalog.listings import get_product_ids
from tradehall.functions import text, times
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ranking import first_per_key
from tradehall.purchases.checkout import request_skew, with_status


def _filter_authorised_requests(
    requests: DataFrame, sessions: DataFrame, users: DataFrame, skew: SkewHint
) -> DataFrame:
    """Keep requests whose caller has a buying role. Reports apply whichever filter is most selective first."""
    return with_caller(requests, sessions, users, skew).filter(
        col("user_role").isin(*BUYING_ROLES)
    )


def unmatched_requests(
    purchase_requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Report lost demand from customer requests for product ids missing from the catalog.

    ``near_match`` flags ids that would match after lowercasing and trimming.
    """
    skew = request_skew(purchase_requests)
    catalog_ids = get_product_ids(products)
    requests = purchase_requests.filter(isnotnull("product_id")).distinct()
    lost_demand = (
        _filter_authorised_requests(
            lookup(requests, catalog_ids, "product_id", "left_anti", skew),
            sessions,
            users,
            skew,
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("requests"),
            count_distinct("user_id").alias("customers"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    candidates = catalog_ids.select(
        col("product_id").alias("meant"), lit(True).alias("found")
    )
    joined = lookup(
        lost_demand.withColumn("meant", text.folded("product_id")), candidates, "meant"
    )
    return joined.select(*lost_demand.columns, isnotnull("found").alias("near_match"))


def stale_session_requests(
    purchase_requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return purchases that succeed only because ended and expired sessions are still accepted."""
    skew = request_skew(purchase_requests)
    authorised = _filter_authorised_requests(
        purchase_requests.distinct(), sessions, users, skew
    ).withColumn("deadline", session_expiry())
    stale_requests = authorised.filter(col("received_at") >= col("deadline"))
    reason = when(col("deadline") == col("session_end"), "ended").otherwise("expired")
    accepted = lookup(
        stale_requests, get_product_ids(products), "product_id", "left_semi", skew
    )
    return accepted.select(
        "request_id", "user_id", "received_at", "deadline", reason.alias("reason")
    )


def purchase_outcomes_hourly(
    purchase_requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count purchase requests and distinct session tokens by hour and status, for endpoint monitoring."""
    hourly_counts = (
        with_status(purchase_requests, sessions, users, products)
        .groupBy(times.floor("received_at", times.HOUR).alias("hour_start"), "status")
        .agg(
            count("*").alias("requests"),
            count_distinct(when(has_token(), col("session_token"))).alias("tokens"),
        )
    )
    hour_total = F.sum("requests").over(Window.partitionBy("hour_start"))
    return hourly_counts.withColumn("hour_share", col("requests") / hour_total)


def replay_catalog_and_purchases(
    products: DataFrame, product_documents: DataFrame, purchase_requests: DataFrame
) -> DataFrame:
    """Price each request from the catalog as of the time it was received.

    The catalog is append-only and the earliest listing of an id takes precedence, so the point-in-time
    lookup only needs to compare the request time with that listing's creation time.
    """
    listing_columns = ["created_at", "price", "seller_id"]
    new_products = to_products(decode_documents(product_documents))
    catalog = products.select("product_id", *listing_columns).union(
        new_products.select("product_id", *listing_columns)
    )
    requests = purchase_requests.select(
        "request_id", "received_at", "product_id"
    ).distinct()

    is_listed = col("created_at") <= col("received_at")
    outcome = (
        when(isnull("created_at"), "unknown")
        .when(is_listed, "listed")
        .otherwise("not_yet_listed")
    )
    first_listings = first_per_key(catalog, ["product_id"], listing_columns)
    return lookup(
        requests,
        first_listings,
        "product_id",
        skew=SkewHint(purchase_requests, "request_id"),
    ).select(
        "request_id",
        outcome.alias("outcome"),
        col("created_at").alias("listed_at"),
        when(is_listed, col("price")).alias("price"),
        when(is_listed, col("seller_id")).alias("seller_id"),
    )
