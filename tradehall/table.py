"""Table definitions: schema, key, partitioning and storage format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    md5,
    regexp_replace,
    struct,
    substring,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tradehall.functions import times

# Partition values, given as a sequence or a single-column DataFrame.
Partitions = Sequence | DataFrame

_STEM_LENGTH = 40


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``key`` lists the columns used to identify duplicate rows.
    ``partition_by`` names a column; timestamps are partitioned by week, other types by value.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    format: str = "parquet"

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def weekly(self) -> bool:
        return (
            bool(self.partition_by)
            and self.schema[self.partition_by].dataType == TimestampNTZType()
        )

    @property
    def by_text(self) -> bool:
        return (
            bool(self.partition_by)
            and self.schema[self.partition_by].dataType == StringType()
        )

    @property
    def partition_column(self) -> str | None:
        """Name of the physical column that stores each row's ``partition_key``."""
        if self.by_text:
            return f"{self.partition_by}_key"
        return "week" if self.weekly else self.partition_by

    def plus(self, *fields: StructField, **overrides) -> Table:
        """Return a copy of this table with additional columns and optional attribute overrides."""
        return replace(self, fields=self.fields + fields, **overrides)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.fields
        ]
        return spark.range(0).select(*null_columns).limit(0)

    def of(self, spark: SparkSession, records: Sequence[tuple]) -> DataFrame:
        """Create a small DataFrame with this schema from literal records."""
        structs = [
            struct(*map(lit, record)).cast(self.schema.toNullable())
            for record in records
        ]
        return spark.range(1, numPartitions=1).select(inline(array(*structs)))

    def conform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Cast ``df`` to this schema, passing through the ``keep`` columns. Missing nullable columns become null."""
        input_columns = {name.lower() for name in df.columns}
        missing = [
            field.name
            for field in self.fields
            if not field.nullable and field.name not in input_columns
        ]
        if missing:
            raise ValueError(
                f"rows for table {self.name} lack the columns {', '.join(missing)}"
            )
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} "
                f"AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.fields
            ),
            *keep,
        )

    def partition_value(self) -> Column:
        """Return the expression for a row's partition value. Null timestamps map to the week of the epoch."""
        if self.partition_by is None:
            return lit(0)
        value = col(self.partition_by)
        return times.week(coalesce(value, times.epoch())) if self.weekly else value

    def partition_key(self, value: Column) -> Column:
        """Return the key used in the partition directory name for ``value``.

        Arbitrary strings are unsafe as directory names: they may be empty, too long, or differ only in case.
        They are encoded as a readable prefix plus a hash, and the original value is kept in the data files.
        """
        if not self.by_text:
            return value
        prefix = substring(regexp_replace(value, "[^A-Za-z0-9]+", "_"), 1, _STEM_LENGTH)
        return concat(prefix, lit("-"), md5(value))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values in ``df``.

        Dates have low cardinality and are collected to the driver; strings stay in a DataFrame.
        """
        values_df = df.select(self.partition_value()).distinct()
        return values_df if self.by_text else [row[0] for row in values_df.collect()]
