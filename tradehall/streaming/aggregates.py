"""Aggregate tables maintained by streaming queries. Each table belongs to one query and its checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tradehall.functions import money, times
from tradehall.operators.ranking import top_n_per_key
from tradehall.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME
from tradehall.sources.warehouse import Warehouse
from tradehall.streaming.runner import StreamRunner, deduplicate_stream
from tradehall.table import Table, required

SELLER_REVENUE = Table(
    "seller_daily_revenue",
    (
        required("seller_id", LONG),
        required("sale_date", DATE),
        required("units", LONG),
        required("revenue", DOUBLE),
        required("last_sale", TIME),
    ),
    key=("seller_id", "sale_date"),
    partition_by="last_sale",
)

# Sliding window duration for trending products, and the hours of the day at which windows start.
WINDOW_HOURS = 24
START_HOURS = (0, 6, 12, 18)

TRENDING_PRODUCTS = Table(
    "trending_products",
    (
        required("window_start", TIME),
        required("place", INT),
        required("product_id", TEXT),
        required("requests", LONG),
    ),
    partition_by="window_start",
)


def stream_seller_revenue(
    runner: StreamRunner, warehouse: Warehouse, purchases: DataFrame
) -> StreamingQuery:
    """Update each seller's daily units and revenue as purchases arrive.

    The stream emits running totals rather than deltas, so batch writes are idempotent.
    """
    warehouse.create(SELLER_REVENUE)
    sales = purchases.select("sell_id", "seller_id", "price", "record_time")
    totals = (
        deduplicate_stream(sales, "sell_id", "record_time")
        .groupBy("seller_id", window("event_time", "1 day"))
        .agg(
            F.count("*").alias("units"),
            money.finite_sum("price").alias("revenue"),
            F.max("record_time").alias("last_sale"),
        )
        .withColumn("sale_date", times.day("last_sale"))
    )
    return runner.start(
        totals.drop("window"),
        lambda batch, _: warehouse.upsert(SELLER_REVENUE, batch),
        "update",
    )


def _count_requests_per_window(requests: DataFrame) -> DataFrame:
    """Count requests per ``window_start`` and product.

    Windows that start on the same day share one state row, which cuts the number of state rows by more than half.
    """
    combined_window = window(
        "event_time", f"{START_HOURS[-1] + WINDOW_HOURS} hours", "1 day"
    )
    midnight = times.from_instant("window.start")
    counters = [
        struct(
            (midnight + lit(start_hour * times.HOUR)).alias("window_start"),
            count_if(
                col("hour").between(start_hour, start_hour + WINDOW_HOURS - 1)
            ).alias("requests"),
        )
        for start_hour in START_HOURS
    ]
    return (
        requests.select(combined_window, "product_id", "received_at")
        .withColumn("hour", times.elapsed(midnight, "received_at", times.HOUR))
        .groupBy("window", "product_id")
        .agg(array(*counters).alias("counters"))
        .select("product_id", inline("counters"))
        .filter(col("requests") > 0)
    )


def stream_trending_products(
    runner: StreamRunner,
    warehouse: Warehouse,
    purchase_requests: DataFrame,
    count: int = 10,
) -> StreamingQuery:
    """Track the most requested products over a 24-hour window that slides every six hours.

    Counts only increase, so a window's top products can be recomputed from its previous ones and the current batch.
    """
    warehouse.create(TRENDING_PRODUCTS)
    requests = purchase_requests.filter(isnotnull("product_id")).select(
        "request_id", "received_at", "product_id"
    )
    counts = _count_requests_per_window(
        deduplicate_stream(requests, "request_id", "received_at")
    )

    def get_top_products(df: DataFrame) -> DataFrame:
        return top_n_per_key(
            df, ["window_start"], [desc("requests"), "product_id"], count
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        weeks = TRENDING_PRODUCTS.partitions_of(batch)
        candidates = get_top_products(batch).unionByName(
            warehouse.read(TRENDING_PRODUCTS, weeks)
        )
        latest_counts = candidates.groupBy("window_start", "product_id").agg(
            F.max("requests").alias("requests")
        )
        warehouse.replace_partitions(
            TRENDING_PRODUCTS, weeks, get_top_products(latest_counts)
        )

    return runner.start(counts, process_batch, "update")
