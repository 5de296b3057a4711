"""Frequent itemset mining by pattern growth from frequent pairs.

MLlib's FP-growth collects each group into one row and holds the tree of all groups containing an item in a
single task's memory. This implementation uses joins and aggregations, which are distributed and can spill to disk.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.overlap import OverlapThresholds, find_overlapping_pairs
from tradehall.sources.scratch import materialize


def find_frequent_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Return each sorted set of two or more ``items`` whose support count (``groups``) is at least ``min_support``.

    ``members`` must be a materialized table of distinct (``item``, ``group``) pairs.
    """
    pairs = materialize(
        find_overlapping_pairs(members, OverlapThresholds(shared=min_support))
    )
    pair_itemsets = pairs.select(
        array("item", "other").alias("items"), col("shared").alias("groups")
    )

    levels = []
    frontier = _build_first_level(members, pairs)
    while not frontier.isEmpty():
        levels.append(_build_next_level(frontier, min_support))
        frontier = levels[-1].filter(size("rest") > 1)
    if not levels:
        return pair_itemsets
    extensions = _count_extension_support(reduce(DataFrame.union, levels))
    return pair_itemsets.union(
        extensions.select(sort_array(array_append("prefix", col("item"))), "groups")
    )


def _build_first_level(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the conditional pattern bases for single-item prefixes.

    Each row represents ``weight`` groups that contain ``prefix`` and exactly the frequent extensions in ``rest``.
    Each itemset grows from its least frequent item, so a hot item only appears as an extension, and ``rest`` is
    bounded by the number of frequent pairs an item belongs to rather than by group size.
    """
    item, other = col("item"), col("other")
    item_is_rarer = col("item_groups") <= col("other_groups")
    ordered_pairs = pairs.select(
        when(item_is_rarer, item).otherwise(other).alias("item"),
        when(item_is_rarer, other).otherwise(item).alias("partner"),
    )
    candidates = lookup(
        members, ordered_pairs, "item", "inner", SkewHint(members, "group")
    )
    matches = lookup(
        candidates,
        members.withColumnRenamed("item", "partner"),
        ["group", "partner"],
        "left_semi",
    )
    patterns = matches.groupBy("group", "item").agg(
        sort_array(collect_list("partner")).alias("rest")
    )
    level = patterns.filter(size("rest") > 1).select(
        array("item").alias("prefix"), "rest", lit(1).alias("weight")
    )
    return materialize(level)


def _build_next_level(level: DataFrame, min_support: int) -> DataFrame:
    """Extend the prefix with each item in ``rest``, keeping only the subsequent items that are still frequent."""
    extended = (
        level.select("*", posexplode("rest").alias("index", "item"))
        .filter(col("index") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    frequent = _count_extension_support(extended).filter(col("groups") >= min_support)
    allowed = frequent.groupBy("prefix").agg(collect_list("item").alias("allowed"))
    pruned = lookup(extended, allowed, "prefix", "inner").withColumn(
        "rest", array_intersect("rest", "allowed")
    )
    return materialize(
        pruned.filter(size("rest") > 0).select("prefix", "rest", "weight")
    )


def _count_extension_support(level: DataFrame) -> DataFrame:
    extensions = level.select("prefix", explode("rest").alias("item"), "weight")
    return extensions.groupBy("prefix", "item").agg(F.sum("weight").alias("groups"))
