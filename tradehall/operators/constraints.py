"""Table-level checks for constraints that relational databases enforce but file-based tables do not."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from tradehall.operators.joins import SkewHint, lookup, prefilter_for_batch
from tradehall.session import is_broadcastable
from tradehall.sources.scratch import materialize
from tradehall.table import Table


@dataclass(frozen=True)
class TableConstraints:
    """A table's constraints. ``parents`` maps each foreign key column to the table it references."""

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    unique: Sequence[str] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)


def enforce_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` with checks that raise on evaluation if a non-nullable column of ``table`` contains a null."""
    return df.withColumns(
        {
            column.name: coalesce(
                column.name, raise_error(f"{table.name}.{column.name} must not be null")
            )
            for column in table.fields
            if not column.nullable
        }
    )


def _field_checks(constraints: TableConstraints) -> Iterator[tuple[str, str, Column]]:
    """Yield (column name, violation name, violation predicate) for each field-level constraint."""
    for name in constraints.not_null:
        yield name, "null", isnull(name)
    for name, limit in constraints.max_length.items():
        yield name, "too_long", char_length(name) > limit


def find_field_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return one row per field-level violation, adding ``column_name``, ``violation`` and ``value_length``."""
    violations = [
        struct(
            lit(name).alias("column_name"),
            when(is_invalid, violation).alias("violation"),
            when(is_invalid, char_length(col(name).cast("string"))).alias(
                "value_length"
            ),
        )
        for name, violation, is_invalid in _field_checks(constraints)
    ]
    return df.select("*", inline(array(*violations))).filter(isnotnull("violation"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated value of ``column`` with its total (``copies``) and distinct (``variants``) row counts."""
    if not is_broadcastable(df):
        # Count the values first so that full rows are shuffled only for duplicated values.
        duplicates = materialize(df.groupBy(column).count().filter(col("count") > 1))
        df = prefilter_for_batch(
            duplicates, df.filter(isnotnull(column)), column
        ).union(df.filter(isnull(column)))
    variants = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    value_counts = variants.groupBy(column).agg(
        F.sum("copies").alias("copies"), count("*").alias("variants")
    )
    return value_counts.filter(col("copies") > 1)


def validate_rows(
    df: DataFrame, constraints: TableConstraints, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Materialize the distinct rows with their count (``copies``) and first violation (``broken_rule``), if any.

    ``parent_dfs`` maps each foreign key column to its parent table. When otherwise valid rows conflict on a
    unique column, the row that sorts first by all columns stays valid.
    """
    validated = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    errors = [
        when(is_invalid, f"{name}: {violation}")
        for name, violation, is_invalid in _field_checks(constraints)
    ]
    for name in constraints.parents:
        parent_keys = parent_dfs[name].select(name, lit(True).alias(f"_known_{name}"))
        validated = lookup(
            validated, parent_keys, name, skew=SkewHint(df, df.columns[0])
        )
        errors.append(when(isnull(f"_known_{name}"), f"{name}: no_parent"))
    first_error = coalesce(*errors, lit(None).cast("string"))
    validated = materialize(
        validated.select(*df.columns, "copies", first_error.alias("broken_rule"))
    )
    for name in constraints.unique:
        validated = _resolve_unique_conflicts(validated, name, df.columns)
    return validated


def _resolve_unique_conflicts(
    validated: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Flag all but the first valid row per unique ``key``. If there are no conflicts, only that column is shuffled."""
    df = validated.withColumn("_row", struct(*columns))
    valid_by_key = df.filter(isnull("broken_rule")).groupBy(key)
    if valid_by_key.count().filter(col("count") > 1).isEmpty():
        return validated
    with_first = lookup(
        df,
        valid_by_key.agg(F.min("_row").alias("_first")),
        key,
        skew=SkewHint(df, "_row"),
    )
    first_error = coalesce(
        "broken_rule", when(col("_row") != col("_first"), f"{key}: not_unique")
    )
    return materialize(
        with_first.withColumn("broken_rule", first_error).select(*validated.columns)
    )
