"""Suggest a price from a product's text and category with ridge regression on log price."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from tradehall.catalog.listings import get_first_listings
from tradehall.functions import money, text
from tradehall.models.features import get_named_submissions, text_terms
from tradehall.sources.scratch import materialize

# L2 regularization: shrinks a term's coefficient towards zero as if this many extra products showed no effect.
REG_PARAM = 2.0

# Default number of hash buckets for terms, independent of catalog size.
NUM_FEATURES = 2**16

# Training stops when an iteration's relative loss improvement falls below this value, with no iteration limit.
TOLERANCE = 1e-4
_NO_LIMIT = 2**31 - 1

# Log prices are clipped to this magnitude so that exp() returns a finite, positive double.
_LOG_LIMIT = 700.0


def _feature_terms() -> Column:
    category_term = concat_ws("", lit("category:"), text.folded("category"))
    return array_append(text_terms(), category_term).alias("terms")


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df).drop("terms")


def _get_priced_products(products: DataFrame) -> DataFrame:
    return get_first_listings(products).filter(money.is_positive("price"))


def train_price_model(
    products: DataFrame, model_path: str, num_features: int = NUM_FEATURES
) -> None:
    """Train the price model on the catalog and save it to a new directory.

    If the catalog has no valid prices, the model always suggests a price of 1.
    """
    train_df = materialize(
        _hash_features(
            _get_priced_products(products).select(
                _feature_terms(), log("price").alias("label")
            ),
            num_features,
        )
    )
    num_examples = train_df.count()
    if num_examples == 0:
        train_df = products.sparkSession.createDataFrame(
            [(0.0, Vectors.sparse(num_features, {}))], train_df.schema
        )
    ridge = LinearRegression(
        regParam=REG_PARAM / max(num_examples, 1),
        standardization=False,
        solver="l-bfgs",
        maxIter=_NO_LIMIT,
        tol=TOLERANCE,
    )
    ridge.fit(train_df).save(model_path)


def suggest_price(product_submissions: DataFrame, model_path: str) -> DataFrame:
    """Suggest a price for each named submission using a saved model."""
    submissions = get_named_submissions(
        product_submissions, "product_name", "product_description", "category"
    )
    model = LinearRegressionModel.load(model_path)
    predictions = model.transform(
        _hash_features(
            submissions.select("request_id", _feature_terms()), model.numFeatures
        )
    )
    clipped_log_price = greatest(least("prediction", lit(_LOG_LIMIT)), lit(-_LOG_LIMIT))
    return predictions.select(
        "request_id", exp(clipped_log_price).alias("suggested_price")
    )


def price_errors(
    predictions: DataFrame, product_submissions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with the mean absolute log errors of the model and a median-price baseline."""
    median_price = (
        _get_priced_products(products).agg(percentile_approx("price", 0.5)).scalar()
    )
    actual_prices = get_named_submissions(product_submissions, "price").filter(
        money.is_positive("price")
    )
    errors = predictions.join(actual_prices, "request_id").select(
        F.abs(log("suggested_price") - log("price")).alias("model"),
        F.abs(log(median_price) - log("price")).alias("median"),
    )
    return errors.agg(
        count("*").alias("submissions"),
        avg("model").alias("model_error"),
        avg("median").alias("median_error"),
    )
