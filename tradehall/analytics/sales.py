"""Sales reports by seller, category and customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    desc,
    grouping,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tradehall.accounts.rules import CUSTOMER
from tradehall.catalog.listings import get_first_listing_columns
from tradehall.functions import money, times
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ranking import median_bounds_per_key, top_n_per_key
from tradehall.purchases.archive import deduplicate_sales
from tradehall.sources.scratch import materialize


def join_sales_with_category(
    purchases: DataFrame, products: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Return deduplicated sales with the given columns and the product's ``category``."""
    categories = get_first_listing_columns(products, "category")
    sales = deduplicate_sales(purchases, "product_id", *columns)
    return lookup(sales, categories, "product_id", how, SkewHint(purchases, "sell_id"))


def seller_monthly_statements(purchases: DataFrame) -> DataFrame:
    """Aggregate units, buyers and revenue per seller and month. Revenue is exact to the cent."""
    amount = zeroifnull(money.round_to_cents("price")).cast("decimal(28,2)")
    statements = (
        deduplicate_sales(
            purchases, "seller_id", "customer_id", "product_id", "price", "record_time"
        )
        .groupBy("seller_id", times.month("record_time").alias("sale_month"))
        .agg(
            F.count("*").alias("units"),
            count_distinct("customer_id").alias("buyers"),
            count_distinct("product_id").alias("products_sold"),
            F.sum(amount).alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("seller_id").orderBy("sale_month")
    return statements.withColumn(
        "revenue_to_date", F.sum("revenue").over(cumulative_window)
    )


def category_revenue_rollup(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Report units, buyers and revenue per category and day, with category subtotals and a grand total.

    Purchases of unknown products count under a null category.
    """
    grain = (
        when(grouping("sale_date") == 0, "day")
        .when(grouping("category") == 0, "category")
        .otherwise("all")
    )
    report = (
        join_sales_with_category(
            purchases, products, "customer_id", "price", "record_time"
        )
        .withColumn("sale_date", times.day("record_time"))
        .rollup("category", "sale_date")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("units"),
            count_distinct("customer_id").alias("buyers"),
            money.finite_sum("price").alias("revenue"),
        )
    )
    # A rollup over empty input has no grand total row, so add a placeholder.
    placeholder_total = purchases.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    grouped = report.unionByName(placeholder_total, allowMissingColumns=True).groupBy(
        "grain", "category", "sale_date"
    )
    return grouped.agg(
        *(
            zeroifnull(F.max(name)).alias(name)
            for name in ("units", "buyers", "revenue")
        )
    )


def top_products_per_category(
    purchases: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the best-selling products in each category, with their share of its units."""
    units = purchases.groupBy("product_id").agg(
        count_distinct("sell_id").alias("units")
    )
    listings = get_first_listing_columns(products, "product_name", "category")
    product_sales = materialize(listings.join(units, "product_id"))
    category_totals = product_sales.groupBy("category").agg(
        F.sum("units").alias("category_units")
    )
    share = col("units") / col("category_units")
    return (
        top_n_per_key(product_sales, ["category"], [desc("units"), "product_id"], count)
        .join(category_totals, "category")
        .select(
            "category",
            "place",
            "product_id",
            "product_name",
            "units",
            share.alias("unit_share"),
        )
    )


def category_sell_through(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Report the product count, sell-through rate and median time to first sale per category."""
    listings = materialize(
        get_first_listing_columns(products, "category", "seller_id", "created_at")
    )
    sale_times = purchases.select("product_id", "record_time").distinct()
    sales = lookup(
        sale_times, listings, "product_id", "inner", SkewHint(purchases, "record_time")
    )
    time_to_first_sale = materialize(
        sales.filter(col("record_time") >= col("created_at"))
        .groupBy("product_id", "category")
        .agg(
            F.min(times.elapsed("created_at", "record_time", times.MICROSECOND)).alias(
                "wait"
            )
        )
        .drop("product_id")
    )
    category_counts = listings.groupBy("category").agg(
        F.count("*").alias("listed"), count_distinct("seller_id").alias("sellers")
    )
    median_hours = (
        (col("lower_middle") + col("upper_middle"))
        / 2
        / (times.HOUR / times.MICROSECOND)
    )
    return (
        category_counts.join(
            median_bounds_per_key(time_to_first_sale, "category", "wait"),
            "category",
            "left",
        )
        .withColumn("sold", zeroifnull("values"))
        .select(
            *category_counts.columns,
            "sold",
            (col("sold") / col("listed")).alias("sold_share"),
            median_hours.alias("median_hours_to_sale"),
        )
    )


def customer_profiles(
    users: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise purchases, spending and favourite category per customer, including those with no purchases."""
    category_sort_key = when(isnotnull("category"), struct(-col("units"), "category"))
    profiles = (
        join_sales_with_category(
            purchases, products, "customer_id", "price", "record_time"
        )
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("units"),
            money.finite_sum("price").alias("spent"),
            F.min("record_time").alias("first"),
            F.max("record_time").alias("last"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("spent").alias("spent"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
            F.min(category_sort_key).category.alias("favourite_category"),
        )
    )
    customers = users.filter(col("user_role") == CUSTOMER).select(
        col("user_id").alias("customer_id")
    )
    all_profiles = customers.join(profiles, "customer_id", "left")
    return all_profiles.withColumns(
        {name: zeroifnull(name) for name in ("units", "spent")}
    )


def buyer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention for buyer cohorts defined by first purchase week."""
    weekly_buyers = purchases.select(
        "customer_id", times.week("record_time").alias("week")
    ).distinct()
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        weekly_buyers.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("buyers") / col("cohort_size"))
    )
