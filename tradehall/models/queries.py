"""Queries that train and score the models on a data extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradehall.models import jobs, segments
from tradehall.plans.trial import create_warehouse, read
from tradehall.schemas import PRODUCT_SUBMISSIONS, PRODUCTS, PURCHASES
from tradehall.sources.scratch import scratch_path

# Default cutoffs: purchases on or after these dates are held out for evaluation.
HISTORY_END = date(2025, 4, 1)
FORECAST_START = date(2025, 4, 17)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END
) -> DataFrame:
    """Recommend ten products to each customer with a purchase before ``cutoff``."""
    return jobs.learn_recommendations(
        create_warehouse(spark, data_dir), *read(spark, data_dir, PURCHASES), cutoff
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each submitted product."""
    return jobs.learn_categories(
        create_warehouse(spark, data_dir),
        *read(spark, data_dir, PRODUCTS, PRODUCT_SUBMISSIONS)
    )


def suggest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a price for each submitted product."""
    inputs = read(spark, data_dir, PRODUCTS, PRODUCT_SUBMISSIONS)
    return jobs.learn_prices(
        create_warehouse(spark, data_dir), *inputs, scratch_path(spark)
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase in the 30 days from ``cutoff``."""
    return jobs.learn_repeat_purchases(
        create_warehouse(spark, data_dir), *read(spark, data_dir, PURCHASES), cutoff
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value (RFM), and assign one of five segments."""
    return segments.segment_customers(*read(spark, data_dir, PURCHASES))


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast daily unit sales per category for the two weeks from ``cutoff``."""
    return jobs.learn_demand(
        create_warehouse(spark, data_dir),
        *read(spark, data_dir, PURCHASES, PRODUCTS),
        cutoff
    )
