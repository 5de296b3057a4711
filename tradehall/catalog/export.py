"""Export the catalog as JSON, written by the executors. Existing exports are never overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    from_json,
    json_object_keys,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tradehall.catalog.listings import get_first_listings
from tradehall.functions.documents import to_json_document
from tradehall.operators.ordered import with_row_number
from tradehall.schemas import INITIAL_PRODUCTS, PRODUCTS, TEXT
from tradehall.table import required

PAGE_SIZE = 100

DOCUMENT_SCHEMA = StructType(
    [
        *INITIAL_PRODUCTS.fields,
        required("created_at", TEXT),
        required("updated_at", TEXT),
    ]
)


def export_products(products: DataFrame, folder: str) -> None:
    """Write all catalog rows to a new folder as UTF-8 JSON Lines."""
    products.select(to_json_document(struct(*PRODUCTS.columns))).write.text(folder)


def read_exported_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export, returning each raw ``document`` with its parsed fields and field count."""
    documents = spark.read.text(folder).select(col("value").alias("document"))
    return documents.withColumn(
        "fields", from_json("document", DOCUMENT_SCHEMA)
    ).select(
        "fields.*", size(json_object_keys("document")).alias("field_count"), "document"
    )


def paginate_catalog(products: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each category's products, ordered by id, into numbered JSON arrays of up to ``page_size`` items."""
    numbered = with_row_number(
        get_first_listings(products),
        ["category"],
        ["product_id"],
        "place",
        first=0,
        source=products,
    )
    page_number = call_function("div", col("place"), lit(page_size)) + 1
    page = sort_array(collect_list(struct(*PRODUCTS.columns)))
    return numbered.groupBy("category", page_number.alias("page_number")).agg(
        count("*").cast("int").alias("product_count"),
        F.min("product_id").alias("first_product_id"),
        F.max("product_id").alias("last_product_id"),
        to_json_document(page).alias("page_json"),
    )


def export_pages(
    products: DataFrame, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write the product list to a new folder in pages, since one JSON array cannot hold a large catalog."""
    pages = paginate_catalog(products, page_size)
    pages.write.parquet(folder)
    return products.sparkSession.read.schema(pages.schema).parquet(folder)
