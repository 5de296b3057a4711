"""Skew-aware running aggregates, row numbers and previous-row lookups.

A window function sorts each group in a single task, which does not scale to hot keys. Their rows are
range-partitioned into evenly sized slices instead. The window runs within each slice, and only per-slice
aggregates are propagated to subsequent slices.

``order`` columns sort ascending and, together with ``keys``, must uniquely identify each distinct row. Hot keys
are detected in ``source``, the materialized upstream table, or in ``rows`` if no source is given.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tradehall.operators.skew import build_hot_key_predicate
from tradehall.sources.scratch import materialize

_SLICE = "_slice"
_PIECE = "_piece"


@dataclass(frozen=True)
class Fold:
    """An aggregate over ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Return a fold that computes the sum of ``value``, or 0 if there are no rows."""
    return Fold(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def max_fold(value: Column) -> Fold:
    """Return a fold that computes the maximum non-null ``value``, or null if there is none."""
    return Fold(value, F.max, greatest)


def lowest(value: Column) -> Fold:
    """Return a fold that computes the minimum non-null ``value``, or null if there is none."""
    return Fold(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    source: DataFrame | None = None,
    **folds: Fold
) -> DataFrame:
    """Add one column per fold, aggregated over the group's preceding rows and excluding the current row.

    If ``keys`` is empty, all rows form one group.
    """
    return with_chained_running_aggregates(rows, keys, order, [folds], source)


def with_chained_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Mapping[str, Fold]],
    source: DataFrame | None = None,
) -> DataFrame:
    """Like ``with_running_aggregates``, but folds may use earlier steps' columns. Only hot keys are reshuffled."""

    def apply_steps(df: DataFrame, apply_folds: Callable[..., DataFrame]) -> DataFrame:
        for folds in steps:
            df = apply_folds(df, keys, order, folds)
        return df

    if not keys:
        return apply_steps(rows, _fold_slices)
    is_hot = build_hot_key_predicate(rows if source is None else source, keys)
    if is_hot is None:
        return apply_steps(rows, _fold_groups)
    return apply_steps(rows.filter(~is_hot), _fold_groups).unionByName(
        apply_steps(rows.filter(is_hot), _fold_slices)
    )


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _fold_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    window = _preceding_window(keys, order)
    return rows.withColumns(
        {
            name: fold.combine(lit(None), fold.aggregate(fold.value).over(window))
            for name, fold in folds.items()
        }
    )


def _fold_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    # Break ties by input partition ID so that heavily duplicated rows do not all land in one slice.
    partitioned = rows.withColumn(_SLICE, spark_partition_id()).repartitionByRange(
        *keys, *order, _SLICE
    )
    # Range boundaries are sampled, so materialize the slices before anything depends on them.
    sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    num_slices = max(len(sliced.inputFiles()), 1)
    windowed = _fold_groups(
        sliced.repartitionById(num_slices, _SLICE), [_SLICE, *keys], order, folds
    )
    if num_slices == 1:
        return windowed.drop(_SLICE)

    slice_key = struct(_SLICE, *keys).alias(_PIECE)
    slice_aggs = sliced.groupBy(_SLICE, *keys).agg(
        *(f.aggregate(f.value).alias(name) for name, f in folds.items())
    )
    prefix_cols = [
        fold.aggregate(col(name)).over(_preceding_window(keys, [_SLICE])).alias(name)
        for name, fold in folds.items()
    ]
    # Safe to broadcast: one row per slice plus one per hot key, so never more than three per shuffle partition.
    prefix_aggs = broadcast(
        slice_aggs.select(slice_key, struct(*prefix_cols).alias("_carried"))
    )
    merged_cols = [
        fold.combine(col("_carried")[name], col(name)).alias(name)
        for name, fold in folds.items()
    ]
    return (
        windowed.select("*", slice_key)
        .join(prefix_aggs, _PIECE)
        .select(*rows.columns, *merged_cols)
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    first: int = 1,
    source: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group consecutively, starting at ``first``."""
    numbered = with_running_aggregates(
        rows, keys, order, source, **{output_col: total(lit(1))}
    )
    return numbered.withColumn(output_col, col(output_col) + first)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    among: Column | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` and ``carry`` columns of the preceding row, if any.

    If ``among`` is given, use the nearest preceding row that matches this predicate. On the union of two
    tables, this implements an as-of join without enumerating the pairs of an inequality join.
    """
    row = struct(*order, *carry)
    return with_running_aggregates(
        rows,
        keys,
        order,
        source,
        previous=max_fold(row if among is None else when(among, row)),
    )
