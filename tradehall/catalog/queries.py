"""Entry points that run the catalog jobs and reports against an extract."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tradehall.catalog import (
    documents,
    export,
    listings,
    loading,
    maintenance,
    reports,
    search,
    submissions,
)
from tradehall.plans.trial import create_warehouse, read
from tradehall.schemas import (
    INITIAL_PRODUCTS,
    PRODUCT_DOCUMENTS,
    PRODUCT_SUBMISSIONS,
    PRODUCTS,
    PURCHASE_REQUESTS,
    SESSIONS,
    USERS,
)
from tradehall.sources.scratch import materialize, scratch_path
from tradehall.sources.warehouse import Warehouse

# Trial runs default to a fixed load timestamp so their results are comparable.
LOAD_TIME = datetime(2025, 7, 1)


def init_products_table(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Initialize the catalog from the extract's products with a single load timestamp and return it."""
    warehouse = create_warehouse(spark, data_dir)
    loading.init_products(
        warehouse, *read(spark, data_dir, INITIAL_PRODUCTS), load_time
    )
    return listings.scan_products(warehouse)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the extract's catalog into the category-partitioned table and return it."""
    return listings.scan_products(create_warehouse(spark, data_dir, PRODUCTS))


def append_products(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append the extract's products again, which narrows their prices to float32, and return the catalog."""
    warehouse = create_warehouse(spark, data_dir, PRODUCTS)
    loading.append_products(
        warehouse, *read(spark, data_dir, INITIAL_PRODUCTS), load_time
    )
    return listings.scan_products(warehouse)


def share_product_table(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Initialize the catalog, append raw payloads dated a day later, and read it by name from another Spark session."""
    warehouse = create_warehouse(spark, data_dir)
    products, product_documents = read(
        spark, data_dir, INITIAL_PRODUCTS, PRODUCT_DOCUMENTS
    )
    loading.init_products(warehouse, products, load_time)
    loading.append_payloads(
        warehouse,
        product_documents.distinct().select("payload"),
        load_time + timedelta(days=1),
    )
    return materialize(
        listings.scan_products(Warehouse(spark.newSession(), warehouse.namespace)),
        spark,
    )


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid product documents and return the catalog."""
    warehouse = create_warehouse(spark, data_dir, PRODUCTS)
    loading.ingest_products(warehouse, *read(spark, data_dir, PRODUCT_DOCUMENTS))
    return listings.scan_products(warehouse)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid product documents by product id and return the catalog."""
    warehouse = create_warehouse(spark, data_dir, PRODUCTS)
    loading.upsert_products(warehouse, *read(spark, data_dir, PRODUCT_DOCUMENTS))
    return listings.scan_products(warehouse)


def submit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the add-product requests and return each one's status, with its catalog row if accepted."""
    warehouse = create_warehouse(spark, data_dir, PRODUCTS)
    submissions.submit_products(
        warehouse, *read(spark, data_dir, PRODUCT_SUBMISSIONS, SESSIONS, USERS)
    )
    return submissions.submission_outcomes(warehouse)


def decode_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product document into a typed catalog row, or report its first validation error."""
    return documents.decode_documents(*read(spark, data_dir, PRODUCT_DOCUMENTS)).drop(
        "payload"
    )


def product_document_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result reported to the sender of each product document."""
    warehouse = create_warehouse(spark, data_dir)
    documents.check_documents(warehouse, *read(spark, data_dir, PRODUCT_DOCUMENTS))
    return documents.document_outcomes(warehouse)


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entry for each product referenced by a purchase request."""
    return listings.lookup_products(*read(spark, data_dir, PURCHASE_REQUESTS, PRODUCTS))


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the catalog's inverted index, then read it back."""
    warehouse = create_warehouse(spark, data_dir)
    search.update_search_index(warehouse, *read(spark, data_dir, PRODUCTS))
    return search.search_index(warehouse)


def export_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as JSON, then read it back and parse it."""
    output_dir = scratch_path(spark)
    export.export_products(*read(spark, data_dir, PRODUCTS), output_dir)
    return export.read_exported_products(spark, output_dir)


def export_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog paginated within each category, then read it back."""
    return export.export_pages(*read(spark, data_dir, PRODUCTS), scratch_path(spark))


def deduplicate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog and return it with removal stats per product."""
    return maintenance.deduplicate_catalog(create_warehouse(spark, data_dir, PRODUCTS))


def repair_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog price before and after migration to a decimal rounded to cents."""
    return maintenance.repair_prices(
        create_warehouse(spark, data_dir), *read(spark, data_dir, PRODUCTS)
    )


def merge_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for each category spelling before and after merging the variants."""
    return maintenance.merge_category_spellings(
        create_warehouse(spark, data_dir, PRODUCTS)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return reports.price_history(*read(spark, data_dir, PRODUCTS))


def repeated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that duplicate an earlier listing by the same seller."""
    return reports.repeated_listings(*read(spark, data_dir, PRODUCTS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose price is invalid or far from the category median."""
    return reports.price_outliers(*read(spark, data_dir, PRODUCTS))
