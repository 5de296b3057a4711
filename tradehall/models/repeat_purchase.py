"""Predict repeat purchase probability with logistic regression on recency and frequency features."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tradehall.functions import times
from tradehall.operators.ordered import total, with_running_aggregates
from tradehall.purchases.archive import deduplicate_sales
from tradehall.sources.scratch import materialize

HORIZON = timedelta(days=30)

# Half-lives of a purchase's weight, in days: slow decay captures habits, fast decay captures recent interest.
HABIT_HALF_LIFE, INTEREST_HALF_LIFE = 28, 7

_FEATURES = ("units", "days", "recent_days", "recency")


def _with_features(daily_sales: DataFrame, as_of: date) -> DataFrame:
    """Build features for customers with purchases before ``as_of``, labelled by whether they have bought since."""
    age = datediff(lit(as_of), "day")
    observed_days = daily_sales.agg(F.max(age)).scalar()

    def log_decayed_rate(amount: Column, half_life: int) -> Column:
        # Scoring uses a longer history than training, so normalize the decayed sum by the weight of the observed days.
        decayed_sum = F.sum(when(age > 0, amount * F.pow(0.5, age / half_life)))
        return log1p(
            try_divide(decayed_sum, 1 - F.pow(0.5, F.max("observed_days") / half_life))
        )

    by_customer = daily_sales.withColumn("observed_days", observed_days).groupBy(
        "customer_id"
    )
    customer_features = by_customer.agg(
        F.sum(when(age > 0, col("units"))).alias("past_units"),
        log_decayed_rate(col("units"), HABIT_HALF_LIFE).alias("units"),
        log_decayed_rate(lit(1), HABIT_HALF_LIFE).alias("days"),
        log_decayed_rate(lit(1), INTEREST_HALF_LIFE).alias("recent_days"),
        log(F.min(when(age > 0, age))).alias("recency"),
        bool_or(age <= 0).cast("double").alias("label"),
    )
    existing_customers = customer_features.filter(isnotnull("past_units"))
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        existing_customers
    )


def predict_repeat_purchase(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Predict each buyer's probability of a purchase in the 30 days from ``cutoff``, using earlier purchases.

    The model is trained with the cutoff shifted back 30 days. If the training data does not contain both classes,
    every buyer gets the Laplace-smoothed repeat purchase rate.
    """
    sales = deduplicate_sales(
        purchases.filter(times.day("record_time") < cutoff),
        "customer_id",
        "record_time",
    )
    daily_sales = materialize(
        sales.groupBy("customer_id", times.day("record_time").alias("day")).agg(
            count("*").alias("units")
        )
    )
    train_df = materialize(
        _with_features(daily_sales, cutoff - HORIZON).select("features", "label")
    )
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()

    buyers = _with_features(daily_sales, cutoff)
    if 0 < num_positives < num_examples:
        buyers = (
            LogisticRegression(regParam=1 / num_examples, tol=1e-4)
            .fit(train_df)
            .transform(buyers)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    return buyers.select("customer_id", "past_units", probability.alias("probability"))


def repeat_purchase_quality(
    predictions: DataFrame, purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row with the exact ROC AUC and the predicted and actual repeat rates for the 30-day holdout."""
    held_out = purchases.filter(
        times.day("record_time").between(cutoff, cutoff + HORIZON - times.DAY)
    )
    held_out_buyers = held_out.select(
        "customer_id", lit(True).alias("bought")
    ).distinct()
    counts_by_score = (
        predictions.join(held_out_buyers, "customer_id", "left")
        .groupBy("probability")
        .agg(
            count("bought").cast("double").alias("hits"),
            count_if(isnull("bought")).alias("misses"),
        )
    )
    positives = col("hits")
    negatives = col("misses")
    mann_whitney_u = F.sum(positives * (col("misses_below") + negatives / 2))
    return with_running_aggregates(
        counts_by_score, [], ["probability"], misses_below=total(negatives)
    ).agg(
        try_divide(mann_whitney_u, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        (
            F.sum(col("probability") * (positives + negatives))
            / F.sum(positives + negatives)
        ).alias("mean_probability"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("share_who_bought"),
    )
