"""Forecast daily unit sales per category.

Most categories have too few sales to estimate their own trend or weekly seasonality. Both are fitted to the whole
marketplace, and a category deviates from that curve only as far as its own sales data supports.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    when,
)

from tradehall.analytics.sales import join_sales_with_category
from tradehall.functions import times

BASELINE_DAYS = 28

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 42

# Prior standard deviations of daily market growth and weekday effects, on the natural log scale.
DAILY_GROWTH_PRIOR_STD = 0.01
WEEKDAY_PRIOR_STD = 0.5

# Shrinkage pseudocount: a category's own weekday estimate gets 50% weight at this many units.
WEEKDAY_EVIDENCE = 2_000


def daily_units(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Count the ``units`` sold per ``category`` and ``day``, excluding unknown products."""
    sales = join_sales_with_category(purchases, products, "record_time", how="inner")
    return sales.groupBy("category", times.day("record_time").alias("day")).agg(
        count("*").alias("units")
    )


def fit_market_trend(
    units: np.ndarray, weights: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Fit trend times weekly seasonality to consecutive daily totals and extend the curve by ``horizon_days``.

    A single ridge regression handles any history length: the fewer units sold, the flatter the fitted curve.
    """
    days = np.arange(-len(units), horizon_days)
    design = np.column_stack([np.ones(len(days)), days, np.eye(7)[days % 7]])
    train_design = design[: len(units)]
    # The log of a count n has a variance of about 1 / n.
    weighted_design = (
        train_design.T * weights * (np.average(units, weights=weights) + 1)
    )
    prior_precision = np.diag(
        [0, DAILY_GROWTH_PRIOR_STD**-2, *[WEEKDAY_PRIOR_STD**-2] * 7]
    )
    return np.exp(
        design
        @ np.linalg.solve(
            weighted_design @ train_design + prior_precision,
            weighted_design @ np.log1p(units),
        )
    )


def forecast_category_demand(
    daily_sales: DataFrame, cutoff: date, days: int = 14
) -> DataFrame:
    """Forecast each category's next ``days`` from ``daily_units`` before ``cutoff``, with a trailing mean baseline."""
    history = daily_sales.filter(col("day") < cutoff).withColumn(
        "age", datediff(lit(cutoff), "day")
    )
    age, units = col("age"), col("units")

    units_by_age = dict(history.groupBy("age").agg(F.sum(units)).collect())
    ages = np.arange(max(units_by_age, default=1), 0, -1)
    weights = 0.5 ** (ages / HALF_LIFE_DAYS)
    curve = fit_market_trend(
        np.array([units_by_age.get(days_ago, 0) for days_ago in ages]), weights, days
    )
    weighted_curve = weights * curve[: len(ages)]
    market_forecast = curve[len(ages) :].tolist()
    expected = [
        float(weighted_curve[-ages % 7 == weekday].sum()) for weekday in range(7)
    ]

    # Weekday indices are relative to the cutoff, which is weekday 0.
    weighted_units = units * F.pow(0.5, age / HALF_LIFE_DAYS)
    units_by_weekday = [
        F.sum(when(pmod(-age, 7) == weekday, weighted_units).otherwise(0.0))
        for weekday in range(7)
    ]
    category_stats = history.groupBy("category").agg(
        array(*units_by_weekday).alias("sold"),
        (F.sum(weighted_units) / sum(expected)).alias("share"),
        (F.sum(when(age <= BASELINE_DAYS, units).otherwise(0)) / BASELINE_DAYS).alias(
            "baseline_units"
        ),
    )
    weekday = col("offset") % 7
    share = col("share")
    seasonal_factor = (col("sold")[weekday] + WEEKDAY_EVIDENCE) / (
        share * lit(expected)[weekday] + WEEKDAY_EVIDENCE
    )
    return category_stats.select(
        "*", posexplode(lit(market_forecast)).alias("offset", "market")
    ).select(
        "category",
        date_add(lit(cutoff), "offset").alias("forecast_date"),
        (share * col("market") * seasonal_factor).alias("forecast_units"),
        "baseline_units",
    )


def forecast_errors(forecast: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and its baseline against ``daily_units``."""
    actual_units = coalesce("units", lit(0))
    return forecast.join(
        daily_sales.withColumnRenamed("day", "forecast_date"),
        ["category", "forecast_date"],
        "left",
    ).agg(
        F.sum(F.abs(col("forecast_units") - actual_units)).alias("forecast_error"),
        F.sum(F.abs(col("baseline_units") - actual_units)).alias("baseline_error"),
    )
