"""Predict a product's category from its text with naive Bayes.

Categories are free text and the vocabulary is unbounded, so the model is a table of significant (term, label)
pairs rather than a dense matrix that would have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    min_by,
    sqrt,
    struct,
)

from tradehall.catalog.listings import get_first_listings
from tradehall.functions import text
from tradehall.models.features import get_named_submissions, text_terms
from tradehall.operators.joins import SkewHint, lookup
from tradehall.schemas import DOUBLE, TEXT
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table, required

CATEGORY_MODEL = Table(
    "category_model",
    (
        required("term", TEXT),
        required("label", TEXT),
        required("prior", DOUBLE),
        required("weight", DOUBLE),
    ),
)

# Keep a (term, label) pair if its count exceeds the expected count by this factor and by this many standard
# deviations. Without a minimum lift, even the weakest association would be significant in a large enough catalog.
MIN_LIFT = 1.5
SIGNIFICANCE_THRESHOLD = 3.0
SMOOTHING = 0.3

# Added to every text and mapped to the most common label, so texts with only unseen words still get a prediction.
_BIAS_TERM = ""


def _explode_terms() -> Column:
    return explode(array_append(text_terms(), _BIAS_TERM)).alias("term")


def train_category_model(warehouse: Warehouse, products: DataFrame) -> None:
    """Train and save a model of the catalog's categories, ignoring case and leading or trailing spaces.

    Each ``weight`` is the smoothed log lift of a label over its ``prior``, given the term.
    """
    labelled = get_first_listings(products).select(
        text.folded("category").alias("label"), _explode_terms()
    )
    pair_counts = materialize(labelled.groupBy("term", "label").count())
    label_counts = pair_counts.filter(col("term") == _BIAS_TERM)
    priors = label_counts.select(
        "label",
        (col("count") / label_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    term_counts = pair_counts.groupBy("term").agg(F.sum("count").alias("term_count"))
    pair_stats = lookup(
        pair_counts, term_counts, "term", skew=SkewHint(pair_counts, "label")
    )

    observed = col("count")
    expected = col("term_count") * col("prior")
    significant_pairs = (
        lookup(pair_stats, priors, "label", skew=SkewHint(pair_counts, "term"))
        .filter(
            observed
            > greatest(
                MIN_LIFT * expected, expected + SIGNIFICANCE_THRESHOLD * sqrt(expected)
            )
        )
        .select(
            "term",
            "label",
            "prior",
            log((observed + SMOOTHING) / (expected + SMOOTHING)).alias("weight"),
        )
    )
    fallback = (
        priors.orderBy(desc("prior"), "label")
        .limit(1)
        .select(lit(_BIAS_TERM), "label", "prior", lit(0.0))
    )
    warehouse.replace(CATEGORY_MODEL, significant_pairs.union(fallback))


def predict_category(warehouse: Warehouse, product_submissions: DataFrame) -> DataFrame:
    """Predict a category and its probability for each named submission using the saved model.

    Labels with no matching terms keep their priors, which are summed into one term of the normalizing constant.
    """
    submissions = get_named_submissions(
        product_submissions, "product_name", "product_description"
    )
    skew = SkewHint(product_submissions.select(_explode_terms()), "request_id")
    matched_terms = lookup(
        submissions.select("request_id", _explode_terms()),
        warehouse.read(CATEGORY_MODEL),
        "term",
        "inner",
        skew,
    )
    unmatched_odds = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("score"))
    return (
        matched_terms.groupBy("request_id", "label", "prior")
        .agg((log("prior") + F.sum("weight")).alias("score"))
        .withColumn(
            "odds",
            exp(col("score") - F.max("score").over(Window.partitionBy("request_id"))),
        )
        .groupBy("request_id")
        .agg(
            min_by("label", struct(-col("score"), "label")).alias("predicted_category"),
            (1 / (F.sum("odds") + unmatched_odds)).alias("confidence"),
        )
    )


def category_accuracy(
    predictions: DataFrame, product_submissions: DataFrame
) -> DataFrame:
    """Return one row with the number of labelled ``submissions`` and the prediction ``accuracy`` on them."""
    labelled = get_named_submissions(product_submissions, "category").filter(
        isnotnull("category")
    )
    is_correct = col("predicted_category") == text.folded("category")
    return predictions.join(labelled, "request_id").agg(
        count("*").alias("submissions"), avg(is_correct.cast("int")).alias("accuracy")
    )
