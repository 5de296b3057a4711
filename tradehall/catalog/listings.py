"""Product lookup and deduplication for a catalog with no primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from tradehall.functions import times
from tradehall.operators.joins import prefilter_for_batch
from tradehall.operators.ranking import first_per_key
from tradehall.schemas import PRODUCTS
from tradehall.session import is_broadcastable
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse

LISTING_ORDER = (
    "created_at",
    "product_name",
    "product_description",
    "category",
    "price",
    "seller_id",
    "updated_at",
)


def get_first_listings(products: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the oldest row for each product id, with any ``aggregates`` computed over all of that id's rows.

    Appends allow duplicate ids and lookups use the first match, so the oldest row takes precedence. The other
    columns break ties, which keeps the result independent of file order.
    """
    return first_per_key(products, ["product_id"], LISTING_ORDER, *aggregates)


def get_first_listing_columns(products: DataFrame, *columns: str) -> DataFrame:
    """Return ``product_id`` and the given ``columns`` of ``get_first_listings``, avoiding a shuffle of long text.

    Long text columns only break ties, so they are fetched for the few ids whose oldest rows differ in ``columns``.
    """
    if is_broadcastable(products):
        return get_first_listings(products).select("product_id", *columns)
    created_micros = times.epoch_micros("created_at")
    values = struct(*columns).alias("values")
    min_values = F.min(struct(created_micros, values))["values"]
    max_values = F.max(struct(-created_micros, values))["values"]
    oldest = materialize(
        products.groupBy("product_id").agg(
            min_values.alias("values"), (min_values != max_values).alias("tied")
        )
    )
    tied_ids = materialize(oldest.filter("tied").select("product_id"))
    resolved_ties = get_first_listings(
        prefilter_for_batch(tied_ids, products, "product_id")
    ).join(tied_ids, "product_id", "left_semi")
    return (
        oldest.filter("NOT tied")
        .select("product_id", "values.*")
        .union(resolved_ties.select("product_id", *columns))
    )


def get_product_ids(products: DataFrame) -> DataFrame:
    """Return the distinct product ids. Cheaper than ``get_first_listings``, as only one column is read."""
    return products.select("product_id").distinct()


def scan_products(
    warehouse: Warehouse, categories: Sequence[str] | None = None
) -> DataFrame:
    """Read the stored catalog, or only the partitions of the given categories."""
    return warehouse.read(PRODUCTS, categories)


def lookup_products(purchase_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the catalog entry for each requested product, with its request and catalog row counts."""
    request_counts = purchase_requests.groupBy("product_id").agg(
        count_distinct("request_id").alias("requests")
    )
    return get_first_listings(products, count("*").alias("catalog_rows")).join(
        request_counts, "product_id"
    )
