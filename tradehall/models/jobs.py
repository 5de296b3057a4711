"""Jobs that train each model, generate predictions and record evaluation metrics on held-out data."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tradehall.functions import times
from tradehall.models import (
    categories,
    demand,
    prices,
    recommendations,
    repeat_purchase,
)
from tradehall.schemas import DOUBLE, TEXT, TIME
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table, optional, required

log = logging.getLogger(__name__)

_QUALITY_METRICS = Table(
    "model_quality",
    (required("model", TEXT), required("measure", TEXT), optional("value", DOUBLE)),
)
MODEL_QUALITY = _QUALITY_METRICS.plus(required("measured_at", TIME))


def _log_quality_metrics(
    warehouse: Warehouse, model_name: str, metrics_df: DataFrame
) -> None:
    metrics = metrics_df.first().asDict()
    log.info("%s: %s", model_name, metrics)
    metric_rows = _QUALITY_METRICS.of(
        warehouse.spark, [(model_name, name, value) for name, value in metrics.items()]
    )
    warehouse.append(
        MODEL_QUALITY,
        metric_rows.withColumn("measured_at", times.literal(datetime.now(UTC))),
    )


def model_quality(warehouse: Warehouse) -> DataFrame:
    """List the quality metrics recorded by the model jobs."""
    return warehouse.read(MODEL_QUALITY)


def learn_categories(
    warehouse: Warehouse, products: DataFrame, product_submissions: DataFrame
) -> DataFrame:
    """Train and save the category model, predict categories for the submissions, and record its accuracy."""
    categories.train_category_model(warehouse, products)
    predictions = materialize(
        categories.predict_category(warehouse, product_submissions)
    )
    _log_quality_metrics(
        warehouse,
        "categories",
        categories.category_accuracy(predictions, product_submissions),
    )
    return predictions


def learn_prices(
    warehouse: Warehouse,
    products: DataFrame,
    product_submissions: DataFrame,
    model_path: str,
) -> DataFrame:
    """Train and save the price model, suggest prices for the submissions, and record its error."""
    prices.train_price_model(products, model_path)
    predictions = materialize(prices.suggest_price(product_submissions, model_path))
    _log_quality_metrics(
        warehouse,
        "prices",
        prices.price_errors(predictions, product_submissions, products),
    )
    return predictions


def learn_recommendations(
    warehouse: Warehouse, purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Recommend products based on purchases before the cutoff, and record hit counts on the held-out purchases."""
    predictions, baseline = recommendations.recommend_products(purchases, cutoff)
    predictions = materialize(predictions)
    _log_quality_metrics(
        warehouse,
        "recommendations",
        recommendations.count_hits(predictions, baseline, purchases, cutoff),
    )
    return predictions


def learn_repeat_purchases(
    warehouse: Warehouse, purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Predict repeat purchases in the 30 days from the cutoff, and record the area under the ROC curve."""
    predictions = materialize(
        repeat_purchase.predict_repeat_purchase(purchases, cutoff)
    )
    _log_quality_metrics(
        warehouse,
        "repeat_purchases",
        repeat_purchase.repeat_purchase_quality(predictions, purchases, cutoff),
    )
    return predictions


def learn_demand(
    warehouse: Warehouse,
    purchases: DataFrame,
    products: DataFrame,
    cutoff: date,
    days: int = 14,
) -> DataFrame:
    """Forecast daily unit sales per category from the cutoff, and record the error against actual sales."""
    daily_sales = materialize(demand.daily_units(purchases, products))
    forecast = demand.forecast_category_demand(daily_sales, cutoff, days)
    _log_quality_metrics(
        warehouse, "demand", demand.forecast_errors(forecast, daily_sales)
    )
    return forecast
