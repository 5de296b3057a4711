"""Approximate analytics using bounded-size, mergeable sketches built in a single pass."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tradehall.analytics.sales import join_sales_with_category
from tradehall.functions import money, times
from tradehall.schemas import BINARY, DATE, LONG
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table, required

BUYER_SKETCHES = Table(
    "seller_buyer_sketches",
    (
        required("seller_id", LONG),
        required("sale_month", DATE),
        required("sketch", BINARY),
    ),
    partition_by="sale_month",
)

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, for a standard error of about 1.2%.
SKETCH_LG_CONFIG_K = 13

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A quantile's rank error over n prices is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Counters allocated per potential heavy hitter. Keeps the count error below a tenth of the share threshold.
COUNTERS_PER_HOT_ID = 40

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
NUM_MERGE_GROUPS = 256


def sketch_seller_buyers(warehouse: Warehouse, purchases: DataFrame) -> None:
    """Merge purchases into the stored HyperLogLog sketches of buyers per seller and month.

    Adding a buyer is idempotent, so loads may overlap or be repeated.
    """
    new_sketches = purchases.groupBy(
        "seller_id", times.month("record_time").alias("sale_month")
    ).agg(hll_sketch_agg("customer_id", SKETCH_LG_CONFIG_K).alias("sketch"))
    if not warehouse.exists(BUYER_SKETCHES):
        warehouse.append(BUYER_SKETCHES, new_sketches)
        return
    warehouse.require(BUYER_SKETCHES)
    months = BUYER_SKETCHES.partitions_of(new_sketches)
    grouped = new_sketches.union(warehouse.read(BUYER_SKETCHES, months)).groupBy(
        "seller_id", "sale_month"
    )
    warehouse.replace_partitions(
        BUYER_SKETCHES, months, grouped.agg(hll_union_agg("sketch").alias("sketch"))
    )


def seller_buyers_by_month(warehouse: Warehouse) -> DataFrame:
    """Estimate each seller's monthly and cumulative distinct buyers using only the stored sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("seller_id").orderBy("sale_month")
    )
    return warehouse.read(BUYER_SKETCHES).select(
        "seller_id",
        "sale_month",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def seller_buyers_between(
    warehouse: Warehouse, first_month: date, last_month: date
) -> DataFrame:
    """Estimate each seller's distinct buyers over an inclusive range of months using only the stored sketches."""
    sketches = warehouse.read(BUYER_SKETCHES).filter(
        col("sale_month").between(first_month.replace(day=1), last_month)
    )
    return sketches.groupBy("seller_id").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    )


def price_quantiles(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute approximate sale price quantiles per category."""
    quantiles = percentile_approx(
        "price", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        join_sales_with_category(
            purchases.filter(money.is_finite("price")), products, "price", how="inner"
        )
        .groupBy("category")
        .agg(
            count("*").alias("units"),
            lit(list(PERCENTILES)).alias("percent"),
            quantiles.alias("price"),
        )
        .select("category", "units", inline(arrays_zip("percent", "price")))
        .select("category", "percent", "units", "price")
    )


def hot_products(purchase_requests: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters in bounded memory: product ids that appear in at least ``share`` of all request rows.

    There are no false negatives, and no id below 80% of ``share`` is reported.
    """
    threshold = 0.9 * share
    top_k = int(1 / threshold) + 1
    requests = purchase_requests.filter(isnotnull("product_id")).withColumn(
        "merger", spark_partition_id() % NUM_MERGE_GROUPS
    )
    counters = expr(
        f"approx_top_k_accumulate(product_id, {top_k * COUNTERS_PER_HOT_ID})"
    )
    partial_sketches = requests.groupBy("merger").agg(
        counters.alias("counters"), count("*").alias("rows")
    )
    summary = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_estimate(approx_top_k_combine(counters), {top_k})").alias(
            "top"
        ),
        F.sum("rows").alias("total_rows"),
    )
    estimates = summary.select(
        inline("top").alias("product_id", "estimated_rows"), "total_rows"
    )
    return estimates.filter(col("estimated_rows") >= threshold * col("total_rows"))
