"""Processing of sellers' add-product requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, substring_index, when

from tradehall import status
from tradehall.accounts.authorization import auth_error_status, with_caller
from tradehall.accounts.rules import LISTING_ROLES
from tradehall.catalog import ledger
from tradehall.functions import ids, money
from tradehall.operators.joins import SkewHint
from tradehall.schemas import (
    INT,
    PRODUCT_SUBMISSIONS,
    PRODUCTS,
    STORED_PRODUCTS,
    request_log,
)
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import required

OFFER_COLUMNS = ("product_name", "product_description", "category", "price")
ORIGIN = "submission"

# The session token is a credential, so it is not stored with rejected requests.
REJECTED_SUBMISSIONS = request_log(
    "refused_submissions",
    required("status", INT),
    *(PRODUCT_SUBMISSIONS.schema[name] for name in OFFER_COLUMNS),
)


def _resolve_submissions(
    submissions: DataFrame, sessions: DataFrame, users: DataFrame, skew: SkewHint
) -> DataFrame:
    """Add ``status`` and the caller's id as ``seller_id``. Validation errors take precedence over auth errors."""
    is_malformed = ~money.is_finite(money.to_float32("price"))
    for col_name in OFFER_COLUMNS:
        is_malformed |= isnull(col_name)
    status_code = coalesce(
        when(is_malformed, status.UNPROCESSABLE),
        auth_error_status(LISTING_ROLES),
        lit(status.OK),
    )
    return with_caller(submissions, sessions, users, skew).select(
        *submissions.columns,
        status_code.alias("status"),
        col("user_id").alias("seller_id"),
    )


def submit_products(
    warehouse: Warehouse,
    product_submissions: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
) -> None:
    """Append valid submissions from sellers and admins under new product ids, and reject all other requests.

    Idempotent: requests that were already applied or rejected are skipped.
    """
    warehouse.require(STORED_PRODUCTS)
    requests = product_submissions.distinct().withColumn(
        "origin", ids.label(ORIGIN, "request_id")
    )
    pending = ledger.filter_unapplied_requests(
        warehouse,
        ledger.APPLIED_SUBMISSIONS,
        warehouse.absent(REJECTED_SUBMISSIONS, requests),
    )
    outcomes = _resolve_submissions(
        pending, sessions, users, SkewHint(product_submissions, "request_id")
    )
    outcomes = materialize(outcomes.drop("session_token"))

    is_accepted = col("status") == status.OK
    new_products = outcomes.filter(is_accepted).withColumns(
        {
            "product_id": ids.deterministic_uuid("product", "request_id"),
            "price": money.to_float32("price"),
            "created_at": col("received_at"),
            "updated_at": col("received_at"),
        }
    )
    ledger.apply(warehouse, ledger.APPLIED_SUBMISSIONS, new_products)
    warehouse.append(REJECTED_SUBMISSIONS, outcomes.filter(~is_accepted))


def read_submitted_products(warehouse: Warehouse) -> DataFrame:
    """Return the catalog rows created by submissions, each with its ``request_id``."""
    products = warehouse.read(STORED_PRODUCTS).filter(
        col("origin").startswith(f"{ORIGIN}:")
    )
    return products.select(
        substring_index("origin", ":", -1).cast("long").alias("request_id"),
        *PRODUCTS.columns,
    )


def submission_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every processed submission with its status and, if it was accepted, its catalog row."""
    accepted = read_submitted_products(warehouse).select(
        "request_id", lit(status.OK).alias("status"), *PRODUCTS.columns
    )
    rejected = warehouse.read(REJECTED_SUBMISSIONS).select("request_id", "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)
