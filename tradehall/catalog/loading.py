"""Jobs that load products into the catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tradehall.catalog import ledger
from tradehall.catalog.documents import (
    InvalidDocumentError,
    decode_payloads,
    outcomes,
    quarantine_invalid_documents,
)
from tradehall.catalog.listings import get_first_listings
from tradehall.functions import money, times
from tradehall.operators.constraints import enforce_not_null
from tradehall.operators.joins import lookup
from tradehall.schemas import INITIAL_PRODUCTS, STORED_PRODUCTS
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse

# Seed data for a new installation when no product file is provided.
SEED_PRODUCTS = [
    (
        "550e8400-e29b-41d4-a716-446655440000",
        "iPhone 14",
        "Latest iPhone model",
        "Electronics",
        999.99,
        1,
    ),
    (
        "6ba7b810-9dad-11d1-80b4-00c04fd430c8",
        "MacBook Pro",
        "Apple laptop",
        "Computers",
        1999.99,
        1,
    ),
    (
        "6ba7b811-9dad-11d1-80b4-00c04fd430c8",
        "AirPods Pro",
        "Wireless earbuds",
        "Accessories",
        249.99,
        2,
    ),
]


def to_timestamped_products(
    df: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Cast ``df`` to products timestamped with ``load_time`` (default: now). A null required field fails the job."""
    load_timestamp = times.literal(load_time or datetime.now(UTC))
    typed = enforce_not_null(INITIAL_PRODUCTS.conform(df), INITIAL_PRODUCTS)
    return typed.withColumns(
        {"created_at": load_timestamp, "updated_at": load_timestamp}
    )


def init_products(
    warehouse: Warehouse,
    product_rows: DataFrame | None = None,
    load_time: datetime | None = None,
) -> None:
    """Recreate the catalog from the given rows, defaulting to the seed products.

    The old catalog is kept until the new rows are fully written. Its ledgers of applied requests are then dropped.
    """
    if product_rows is None:
        product_rows = INITIAL_PRODUCTS.of(warehouse.spark, SEED_PRODUCTS)
    warehouse.replace(STORED_PRODUCTS, to_timestamped_products(product_rows, load_time))
    warehouse.drop(ledger.APPLIED_DOCUMENTS)
    warehouse.drop(ledger.APPLIED_SUBMISSIONS)


def append_products(
    warehouse: Warehouse, product_rows: DataFrame, load_time: datetime | None = None
) -> None:
    """Append typed rows to the existing catalog. Rows have no idempotency key, so reruns append duplicates."""
    warehouse.require(STORED_PRODUCTS)
    products = to_timestamped_products(product_rows, load_time)
    warehouse.append(
        STORED_PRODUCTS, products.withColumn("price", money.to_float32("price"))
    )


def append_payloads(
    warehouse: Warehouse, payloads: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Append a product for each valid raw JSON ``payload`` and return every row's outcome.

    Raw payloads have no document id, so they are not deduplicated.
    """
    warehouse.require(STORED_PRODUCTS)
    decoded = materialize(decode_payloads(payloads).drop("payload"))
    append_products(warehouse, decoded.filter(isnull("reason")), load_time)
    return outcomes(decoded, *payloads.drop("payload").columns)


def add_product(
    warehouse: Warehouse, document: str, load_time: datetime | None = None
) -> DataFrame:
    """Append one JSON product document to the existing catalog, raising ``InvalidDocumentError`` if it is invalid."""
    payload = warehouse.spark.range(1, numPartitions=1).select(
        lit(document).alias("payload")
    )
    outcome = append_payloads(warehouse, payload, load_time)
    status, _, message = outcome.first()
    if status == "error":
        raise InvalidDocumentError(message)
    return outcome


def add_product_files(
    warehouse: Warehouse, files: str, load_time: datetime | None = None
) -> DataFrame:
    """Append products from files containing one JSON document each, and return every file's outcome."""
    raw_files = warehouse.spark.read.text(files, wholetext=True)
    payloads = raw_files.select(
        col("_metadata.file_path").alias("file"), col("value").alias("payload")
    )
    return append_payloads(warehouse, payloads, load_time)


def ingest_products(warehouse: Warehouse, product_documents: DataFrame) -> None:
    """Idempotently append valid JSON documents to the existing catalog and quarantine the invalid ones."""
    warehouse.require(STORED_PRODUCTS)
    valid = quarantine_invalid_documents(warehouse, product_documents)
    ledger.apply(
        warehouse,
        ledger.APPLIED_DOCUMENTS,
        ledger.filter_unapplied_requests(warehouse, ledger.APPLIED_DOCUMENTS, valid),
    )


def upsert_products(warehouse: Warehouse, product_documents: DataFrame) -> None:
    """Upsert JSON documents into the catalog by product id.

    The resulting catalog has one row per id. A category partition is rewritten only if it contains a duplicate
    id or is the old or new category of an incoming product.
    """
    warehouse.require(STORED_PRODUCTS)
    incoming = quarantine_invalid_documents(warehouse, product_documents)
    stored_counts = (
        warehouse.read(STORED_PRODUCTS).groupBy("product_id", "category").count()
    )
    combined_counts = stored_counts.drop("category").union(
        incoming.select("product_id", lit(1))
    )
    duplicate_ids = (
        combined_counts.groupBy("product_id")
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") > 1)
    )
    affected_categories = (
        lookup(stored_counts, duplicate_ids, "product_id", "left_semi")
        .select("category")
        .union(incoming.select("category"))
    )
    categories = materialize(affected_categories.distinct())

    listings = get_first_listings(warehouse.read(STORED_PRODUCTS, categories))
    warehouse.replace_partitions(
        STORED_PRODUCTS, categories, _merge_listings(listings, incoming)
    )
    ledger.record(warehouse, ledger.APPLIED_DOCUMENTS, incoming)


def _merge_listings(listings: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge both inputs into one row per id. The latest document sets all but ``created_at`` and ``origin``."""
    update_columns = [
        name
        for name in STORED_PRODUCTS.columns
        if name not in ("product_id", "created_at", "origin")
    ]
    updates = incoming.groupBy("product_id").agg(
        F.max(struct("received_at", "document_id", *update_columns)).alias("latest"),
        F.min(struct("created_at", "origin")).alias("first"),
    )
    latest = col("latest")
    return listings.join(updates, "product_id", "full").select(
        "product_id",
        *(
            coalesce(name, f"first.{name}").alias(name)
            for name in ("created_at", "origin")
        ),
        *(
            when(latest.isNull(), col(name)).otherwise(latest[name]).alias(name)
            for name in update_columns
        ),
    )
