"""Process purchase requests and publish the resulting sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tradehall import status
from tradehall.accounts.authorization import (
    auth_error_status,
    session_expiry,
    with_caller,
)
from tradehall.accounts.rules import BUYING_ROLES
from tradehall.catalog.listings import get_first_listing_columns, get_product_ids
from tradehall.functions import ids
from tradehall.operators.joins import SkewHint, lookup, prefilter_for_batch
from tradehall.schemas import INT, MESSAGE_FIELDS, TEXT, request_log
from tradehall.sources.scratch import materialize
from tradehall.sources.topic import Topic
from tradehall.sources.warehouse import Warehouse
from tradehall.table import optional, required

RESPONSE_COLUMNS = ("request_id", "status", *(field.name for field in MESSAGE_FIELDS))

SALES = request_log("sales", *MESSAGE_FIELDS)
REFUSED_PURCHASES = request_log(
    "refused_purchases", required("status", INT), optional("product_id", TEXT)
)


def is_accepted() -> Column:
    return col("status") == status.OK


def request_skew(purchase_requests: DataFrame) -> SkewHint:
    """Build a skew hint for joins on hot session tokens and product ids."""
    return SkewHint(
        purchase_requests, "request_id", key_columns=("session_token", "product_id")
    )


def _evaluate_requests(
    requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    listings: DataFrame,
    skew: SkewHint,
    require_open: bool,
) -> DataFrame:
    """Join each request to its caller and listing, then validate its format, caller and product, in that order."""
    is_expired = lit(require_open) & (col("received_at") >= session_expiry())
    response_status = coalesce(
        when(isnull("product_id"), status.UNPROCESSABLE).when(
            is_expired, status.UNAUTHORIZED
        ),
        auth_error_status(BUYING_ROLES),
        when(col("listed"), status.OK).otherwise(status.BAD_REQUEST),
    )
    requests_with_caller = with_caller(requests, sessions, users, skew)
    joined = lookup(
        requests_with_caller,
        listings.withColumn("listed", lit(True)),
        "product_id",
        skew=skew,
    )
    return joined.withColumn("status", response_status)


def with_status(
    purchase_requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Deduplicate requests and add the caller and ``status``. Skips pricing, so only catalog ids are needed."""
    skew = request_skew(purchase_requests)
    return _evaluate_requests(
        purchase_requests.distinct(),
        sessions,
        users,
        get_product_ids(products),
        skew,
        require_open=False,
    )


def build_responses(
    purchase_requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    require_open: bool = False,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Build a response, including ``received_at``, for each request whose id is not in ``skip``.

    Price and seller come from the catalog, never from the buyer.
    """
    requests = purchase_requests.distinct()
    if skip is not None:
        requests = requests.join(skip, "request_id", "left_anti")
    requested_products = prefilter_for_batch(purchase_requests, products, "product_id")
    listings = get_first_listing_columns(requested_products, "price", "seller_id")
    sale_columns = {
        "customer_id": col("user_id"),
        "sell_id": ids.deterministic_uuid("sale", "request_id"),
        "price": col("price"),
        "seller_id": col("seller_id"),
    }
    return (
        _evaluate_requests(
            requests,
            sessions,
            users,
            listings,
            request_skew(purchase_requests),
            require_open,
        )
        .withColumns(
            {name: when(is_accepted(), value) for name, value in sale_columns.items()}
        )
        .select(*RESPONSE_COLUMNS, "received_at")
    )


def resolve_purchases(
    purchase_requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    require_open: bool = False,
) -> DataFrame:
    """Resolve a batch of purchase requests: validate session, account and role, and price each sale.

    Nothing is stored. With ``require_open``, requests made with an ended or expired session are refused.
    """
    return build_responses(
        purchase_requests, sessions, users, products, require_open
    ).drop("received_at")


def read_stored_responses(
    warehouse: Warehouse, purchase_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored sales for these requests and the ``request_id`` of each one already accepted or refused."""
    keys = purchase_requests.select(*SALES.key).distinct()
    sales = warehouse.matching(SALES, keys)
    refused = warehouse.matching(REFUSED_PURCHASES, keys)
    return sales, sales.select("request_id").union(refused.select("request_id"))


def publish_purchases(
    warehouse: Warehouse,
    topic: Topic,
    purchase_requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    require_open: bool = False,
) -> None:
    """Publish a message for each accepted purchase request and store refused requests separately.

    Sales are stored before they are published, and any that an earlier run stored for these requests are also
    passed to the topic. A retry after a failure therefore neither re-evaluates a request nor leaves a sale unsent.
    """
    existing_sales, processed_ids = read_stored_responses(warehouse, purchase_requests)
    responses = materialize(
        build_responses(
            purchase_requests,
            sessions,
            users,
            products,
            require_open,
            skip=processed_ids,
        )
    )
    new_sales = SALES.conform(responses.filter(is_accepted()))

    warehouse.append(REFUSED_PURCHASES, responses.filter(~is_accepted()))
    warehouse.append(SALES, new_sales)
    topic.send(new_sales.unionByName(existing_sales))


def purchase_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the stored response to every purchase request processed so far."""
    sales = warehouse.read(SALES).withColumn("status", lit(status.OK))
    responses = sales.unionByName(
        warehouse.read(REFUSED_PURCHASES), allowMissingColumns=True
    )
    return responses.select(*RESPONSE_COLUMNS)
