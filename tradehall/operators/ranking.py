"""Per-key first-row, top-N and median operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tradehall.functions import ColumnOrName
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import total, with_running_aggregates


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``aggregates``. The remaining columns break ties.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    grouped = df.groupBy(*keys).agg(
        F.min(struct(*order, *other_cols)).alias("_first"), *aggregates
    )
    original_cols = [name if name in keys else f"_first.{name}" for name in df.columns]
    return grouped.select(*original_cols, *grouped.columns[len(keys) + 1 :])


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group never lands in one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def median_bounds_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's non-null count (``values``) and exact median bounds (``lower_middle``, ``upper_middle``).

    Uses cumulative counts because Spark's exact ``median`` holds all of a group's values in one task's memory.
    ``df`` must be materialized.
    """
    non_null = df.filter(isnotnull(value_col))
    value_counts = non_null.groupBy(key, value_col).agg(count("*").alias("_equal"))
    ranked = with_running_aggregates(
        value_counts, [key], [value_col], df, _below=total(col("_equal"))
    )
    group_sizes = non_null.groupBy(key).agg(count("*").alias("values"))
    twice_cumulative_count = 2 * (col("_below") + col("_equal"))
    return (
        lookup(ranked, group_sizes, key, skew=SkewHint(df, value_col))
        .groupBy(key, "values")
        .agg(
            F.min(when(twice_cumulative_count >= col("values"), col(value_col))).alias(
                "lower_middle"
            ),
            F.min(when(twice_cumulative_count > col("values"), col(value_col))).alias(
                "upper_middle"
            ),
        )
    )
