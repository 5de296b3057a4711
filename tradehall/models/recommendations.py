"""Recommend each buyer's next products from the transitions between consecutive purchases.

The model is a first-order Markov chain over the order in which customers first bought each product. Each
purchase adds one transition, so training scales linearly even for a customer who bought every product.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    stack,
)

from tradehall.functions import times
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import with_row_number, with_previous_row
from tradehall.operators.ranking import top_n_per_key
from tradehall.session import shuffle_partitions
from tradehall.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Absolute discount subtracted from every transition count, since most single-customer transitions are noise.
DISCOUNT = 0.9

# Shrinks the confidence for products with few buyers, as if this many extra buyers had bought nothing else.
SHRINKAGE = 5

RANKS_PER_ROW = 1_000

_RECOMMENDATION_KEY = ["customer_id", "product_id"]


def get_first_purchases(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Return the first purchase time (``bought_at``) per customer and product, for purchases before ``cutoff``."""
    past_purchases = purchases.filter(times.day("record_time") < cutoff)
    return materialize(
        past_purchases.groupBy(*_RECOMMENDATION_KEY).agg(
            F.min("record_time").alias("bought_at")
        )
    )


def rank_by_popularity(history: DataFrame) -> DataFrame:
    """Count each product's ``buyers`` and assign a ``rank`` in descending order of that count."""
    buyer_counts = history.groupBy("product_id").agg(
        count("*").alias("buyers"), (-count("*")).alias("rarity")
    )
    return materialize(
        with_row_number(buyer_counts, [], ["rarity", "product_id"], "rank").drop(
            "rarity"
        )
    )


def build_adjacency_rules(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Build rules ranked by the ``confidence`` that ``neighbour`` is bought directly before or after ``product_id``."""
    transitions = with_previous_row(
        history, ["customer_id"], ["bought_at", "product_id"]
    ).filter(isnotnull("previous"))
    pair_columns = ("product_id", "previous.product_id")
    pair_counts = (
        transitions.groupBy(
            least(*pair_columns).alias("a"), greatest(*pair_columns).alias("b")
        )
        .agg(count("*").alias("customers"))
        .select(
            stack(lit(2), "a", "b", "b", "a").alias("product_id", "neighbour"),
            "customers",
        )
    )
    confidence = (col("customers") - DISCOUNT) / (col("buyers") + SHRINKAGE)
    rules = lookup(
        pair_counts,
        popularity.drop("rank"),
        "product_id",
        skew=SkewHint(history, "neighbour"),
    )
    rules = rules.select(
        "product_id",
        "neighbour",
        confidence.alias("confidence"),
        (-confidence).alias("doubt"),
    )
    ranked = with_row_number(
        rules, ["product_id"], ["doubt", "neighbour"], "rank", source=history
    )
    return materialize(ranked.drop("doubt"))


def _compute_search_depths(history: DataFrame, top_n: int) -> DataFrame:
    """Compute how many ranks must be searched, at most, to find each customer's ``top_n`` unpurchased products."""
    return history.groupBy("customer_id").agg((count("*") + top_n).alias("depth"))


def _explode_ranks(df: DataFrame, *keys: str) -> DataFrame:
    """Explode each row into one row per ``rank`` from 1 to ``depth``, in two stages to avoid large arrays."""
    chunks = df.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(RANKS_PER_ROW)))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *keys, "start"
    )
    ranks = sequence("start", least(col("start") + RANKS_PER_ROW - 1, "depth"))
    return repartitioned.select(*keys, explode(ranks).alias("rank"))


def recommend_popular_products(
    history: DataFrame, popularity: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products by number of ``buyers``."""
    candidate_ranks = _explode_ranks(
        _compute_search_depths(history, top_n), "customer_id"
    )
    unpurchased = lookup(
        candidate_ranks,
        popularity,
        "rank",
        "inner",
        SkewHint(candidate_ranks, "customer_id"),
    ).join(history, _RECOMMENDATION_KEY, "left_anti")
    return top_n_per_key(unpurchased, ["customer_id"], ["rank"], top_n).select(
        "customer_id", "place", "product_id", "buyers"
    )


def _get_candidate_rules(history: DataFrame, rules: DataFrame, top_n: int) -> DataFrame:
    """Return the rules for each customer's purchased products that could rank in that customer's ``top_n``.

    Rules beyond the search depth are safe to prune: at least ``top_n`` rules for unpurchased products outrank them.
    """
    rule_counts = rules.groupBy("product_id").agg(count("*").alias("rules"))
    purchased = lookup(
        history.select(*_RECOMMENDATION_KEY),
        _compute_search_depths(history, top_n),
        "customer_id",
        skew=SkewHint(history, "product_id"),
    )
    purchased = lookup(
        purchased, rule_counts, "product_id", "inner", SkewHint(history, "customer_id")
    )
    candidate_ranks = materialize(
        _explode_ranks(
            purchased.withColumn("depth", least("depth", "rules")), *_RECOMMENDATION_KEY
        )
    )
    matched_rules = lookup(
        candidate_ranks,
        rules,
        ["product_id", "rank"],
        "inner",
        SkewHint(candidate_ranks, "customer_id"),
    )
    return matched_rules.select(
        "customer_id",
        col("neighbour").alias("product_id"),
        col("confidence").alias("score"),
    )


def recommend_products(
    purchases: DataFrame, cutoff: date, top_n: int = NUM_RECOMMENDATIONS
) -> tuple[DataFrame, DataFrame]:
    """Return the exact ``top_n`` unpurchased products and a popularity baseline for each buyer before ``cutoff``.

    A ``score`` is the highest confidence of any rule for the buyer's products, floored at the probability of the
    product being one of a purchase's two neighbours based on popularity alone.
    """
    history = get_first_purchases(purchases, cutoff)
    popularity = rank_by_popularity(history)
    baseline = materialize(recommend_popular_products(history, popularity, top_n))
    baseline_scores = baseline.select(
        *_RECOMMENDATION_KEY, col("buyers") * 2 / max(history.count(), 1)
    )
    candidates = _get_candidate_rules(
        history, build_adjacency_rules(history, popularity), top_n
    ).union(baseline_scores)
    scored = (
        candidates.groupBy(*_RECOMMENDATION_KEY)
        .agg(F.max("score").alias("score"))
        .join(history, _RECOMMENDATION_KEY, "left_anti")
    )
    top_products = top_n_per_key(
        scored, ["customer_id"], [desc("score"), "product_id"], top_n
    )
    return top_products.select("customer_id", "place", "product_id", "score"), baseline


def count_hits(
    predictions: DataFrame, baseline: DataFrame, purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row counting the model and baseline recommendations their customers bought on or after ``cutoff``."""
    recommendations = predictions.select(
        *_RECOMMENDATION_KEY, lit(True).alias("model")
    ).union(baseline.select(*_RECOMMENDATION_KEY, lit(False)))
    held_out = (
        purchases.filter(times.day("record_time") >= cutoff)
        .select(*_RECOMMENDATION_KEY)
        .distinct()
    )
    return recommendations.join(held_out, _RECOMMENDATION_KEY).agg(
        count_if("model").alias("model_hits"),
        count_if(~col("model")).alias("baseline_hits"),
    )
