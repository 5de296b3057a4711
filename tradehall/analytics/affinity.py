"""Product affinity analytics based on customer purchases."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, size, struct

from tradehall.functions import times
from tradehall.operators.graphs import connected_components, pagerank
from tradehall.operators.itemsets import find_frequent_itemsets
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import with_previous_row
from tradehall.operators.overlap import (
    OverlapThresholds,
    find_connecting_pairs,
    find_overlapping_pairs,
)
from tradehall.purchases.archive import deduplicate_sales
from tradehall.sources.scratch import materialize


def get_basket_items(purchases: DataFrame) -> DataFrame:
    """Return distinct product (``item``) and basket (``group``) pairs, with one basket per customer and day."""
    basket = struct("customer_id", times.day("record_time").alias("day"))
    return materialize(
        purchases.select(
            col("product_id").alias("item"), basket.alias("group")
        ).distinct()
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("group").distinct().count()


def _get_sold_products(purchases: DataFrame) -> DataFrame:
    return purchases.select(col("product_id").alias("node")).distinct()


def products_bought_together(purchases: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in baskets, in both directions, with confidence and lift."""
    items = get_basket_items(purchases)
    shared_baskets = col("shared")

    def build_association_rule(antecedent: str, consequent: str) -> Column:
        return struct(
            col(antecedent).alias("product_id"),
            col(consequent).alias("other_product_id"),
            shared_baskets.alias("baskets"),
            (shared_baskets / col(f"{antecedent}_groups")).alias("confidence"),
        )

    lift = (
        shared_baskets
        / col("item_groups")
        / col("other_groups")
        * _count_baskets(items)
    )
    rules = inline(
        array(
            build_association_rule("item", "other"),
            build_association_rule("other", "item"),
        )
    )
    return find_overlapping_pairs(items, OverlapThresholds(min_baskets)).select(
        rules, lift.alias("lift")
    )


def frequent_product_sets(
    purchases: DataFrame,
    min_baskets: int = 3,
    min_share: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    items = get_basket_items(purchases)
    itemsets = find_frequent_itemsets(
        items, max(min_baskets, ceil(min_share * _count_baskets(items)))
    )
    return itemsets.select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("groups").alias("baskets"),
    )


def copurchase_groups(
    purchases: DataFrame,
    min_baskets: int = 2,
    min_similarity: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Group products into connected components, using co-purchase pairs that meet the thresholds as edges."""
    pairs = find_connecting_pairs(
        get_basket_items(purchases), OverlapThresholds(min_baskets, min_similarity)
    )
    edges = pairs.select(col("item").alias("source"), col("other").alias("target"))
    components = materialize(
        connected_components(_get_sold_products(purchases), edges).toDF(
            "product_id", "group_id"
        )
    )
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(
        components, sizes, "group_id", skew=SkewHint(components, "product_id")
    ).select(*components.columns, "group_size")


def similar_products(
    purchases: DataFrame,
    min_buyers: int = 3,
    min_similarity: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of their buyer sets."""
    buyers = purchases.select(
        col("product_id").alias("item"), col("customer_id").alias("group")
    ).distinct()
    union_size = col("item_groups") + col("other_groups") - col("shared")
    return find_overlapping_pairs(
        materialize(buyers),
        OverlapThresholds(similarity=min_similarity, groups=min_buyers),
    ).select(
        col("item").alias("product_id"),
        col("other").alias("other_product_id"),
        col("shared").alias("shared_buyers"),
        (col("shared") / union_size).alias("similarity"),
    )


def product_pagerank(purchases: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute product PageRank on the graph of transitions between each customer's consecutive purchases."""
    sales = deduplicate_sales(purchases, "customer_id", "product_id", "record_time")
    transitions = (
        with_previous_row(
            sales,
            ["customer_id"],
            ["record_time", "sell_id"],
            carry=["product_id"],
            source=purchases,
        )
        .select(
            col("previous.product_id").alias("source"),
            col("product_id").alias("target"),
        )
        .filter(col("source") != col("target"))
    )
    edges = transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    return pagerank(_get_sold_products(purchases), edges, iterations).toDF(
        "product_id", "score"
    )
