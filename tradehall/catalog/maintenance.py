"""Maintenance jobs that fix the duplicates, small files and bad values left by unvalidated catalog appends."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tradehall.catalog.listings import get_first_listings
from tradehall.functions import money, text
from tradehall.operators.joins import SkewHint, lookup
from tradehall.schemas import DOUBLE, LONG, PRODUCTS, STORED_PRODUCTS
from tradehall.sources import compaction
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import optional, required

SHADOWED_PRODUCTS = STORED_PRODUCTS.plus(
    required("copies", LONG),
    required("row_hash", LONG),
    name="shadowed_products",
    key=("product_id", "row_hash"),
    partition_by=None,
)

PRODUCTS_IN_CENTS = replace(
    STORED_PRODUCTS,
    name="products_in_cents",
    fields=tuple(
        optional("price", money.CENTS) if f.name == "price" else f
        for f in STORED_PRODUCTS.fields
    ),
).plus(required("stored_price", DOUBLE))

INVALID_PRICES = replace(STORED_PRODUCTS, name="unusable_prices", partition_by=None)


def deduplicate_catalog(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the catalog by product id, keeping the row that purchases use and archiving the rest.

    Identical removed rows are archived once, with a ``copies`` count. The archive is written before the catalog is
    overwritten, so an interrupted run loses no rows. Returns the new catalog with this run's removal stats per id.
    """
    warehouse.require(STORED_PRODUCTS)
    products = warehouse.read(STORED_PRODUCTS)
    has_conflict = (F.min("price") != F.max("price")) | (
        F.min("seller_id") != F.max("seller_id")
    )
    deduplicated = materialize(
        get_first_listings(
            products,
            (count("*") - 1).alias("removed_rows"),
            has_conflict.alias("conflicting"),
        )
    )
    duplicates = (
        products.withColumn("copies", lit(1))
        .union(deduplicated.select(*products.columns, lit(-1)))
        .groupBy(*products.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn(
            "row_hash",
            xxhash64(*products.columns, "copies", isnull("product_description")),
        )
    )
    warehouse.append_new(SHADOWED_PRODUCTS, duplicates)
    warehouse.replace(STORED_PRODUCTS, deduplicated)

    removal_stats = deduplicated.filter(col("removed_rows") > 0).select(
        "product_id", "removed_rows", "conflicting"
    )
    catalog = warehouse.read(PRODUCTS).join(removal_stats, "product_id", "left")
    return catalog.fillna({"removed_rows": 0, "conflicting": False})


def compact_products(
    warehouse: Warehouse, target_file_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the catalog's small files and return row counts and before/after file counts per category."""
    files_before = compaction.compact(warehouse, STORED_PRODUCTS, target_file_bytes)
    files_after = compaction.count_files(warehouse, STORED_PRODUCTS)
    category_stats = (
        warehouse.read(PRODUCTS)
        .groupBy("category")
        .agg(
            count("*").alias("product_rows"),
            count_distinct("product_id").alias("product_ids"),
            F.max("updated_at").alias("newest"),
        )
    )
    for file_stats, col_name in (
        (files_before, "files_before"),
        (files_after, "files_after"),
    ):
        file_counts = file_stats.select(
            col("partition").alias("category"), col("files").alias(col_name)
        )
        category_stats = category_stats.join(file_counts, "category")
    return category_stats


def repair_prices(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Migrate catalog prices from floats to decimals rounded to cents and return the outcome for each price.

    The result goes to a separate table, so consumers can migrate independently. Rows with an invalid
    price are kept with a null price and also quarantined for the seller to correct.
    """
    converted = products.withColumns(
        {"stored_price": col("price"), "price": money.round_to_cents("price")}
    )
    warehouse.replace(PRODUCTS_IN_CENTS, converted)
    repaired = warehouse.read(PRODUCTS_IN_CENTS)
    is_invalid = isnull("price")
    warehouse.replace(
        INVALID_PRICES,
        repaired.filter(is_invalid).withColumn("price", col("stored_price")),
    )

    is_unchanged = col("price").cast("double") == col("stored_price")
    outcome = (
        when(is_invalid, "unusable").when(is_unchanged, "exact").otherwise("rounded")
    )
    return repaired.select(
        "product_id", "created_at", "stored_price", "price", outcome.alias("outcome")
    )


def merge_category_spellings(warehouse: Warehouse) -> DataFrame:
    """Standardize each category on its most frequent spelling and return the mapping with row counts.

    Spellings match if they differ only in case or leading and trailing spaces. Partitions of categories
    with a single spelling are not rewritten.
    """
    warehouse.require(STORED_PRODUCTS)
    spellings = (
        warehouse.read(PRODUCTS)
        .groupBy("category")
        .agg(count("*").alias("rows_before"))
    )
    spellings = spellings.withColumn("folded", text.folded("category"))
    most_frequent = min_by("category", struct(-col("rows_before"), "category"))
    canonical = spellings.groupBy("folded").agg(most_frequent.alias("merged_into"))
    category_mapping = materialize(
        lookup(spellings, canonical, "folded").select(
            "category", "merged_into", "rows_before"
        )
    )

    variants = category_mapping.filter(col("category") != col("merged_into"))
    affected_partitions = variants.select(
        explode(array("category", "merged_into"))
    ).distinct()
    products = warehouse.read(STORED_PRODUCTS, affected_partitions)
    mapped = lookup(
        products, category_mapping, "category", skew=SkewHint(products, "product_id")
    )
    warehouse.replace_partitions(
        STORED_PRODUCTS,
        affected_partitions,
        mapped.withColumn("category", col("merged_into")),
    )

    counts_after = (
        warehouse.read(PRODUCTS).groupBy("category").agg(count("*").alias("rows_after"))
    )
    return category_mapping.join(counts_after, "category", "left").fillna(
        {"rows_after": 0}
    )
