"""Warehouse storage, using ordinary Spark catalog tables that any job can read by name.

Spark cannot overwrite a file-based table while reading from it, and an interrupted overwrite loses rows. New data
is therefore written in full to a staging table, which is dropped once the target is updated. The next job that
writes to the table completes any interrupted overwrite.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
)
from pyspark.sql.types import StructType

from tradehall.operators.joins import lookup, prefilter_for_batch
from tradehall.session import estimate_input_bytes
from tradehall.sources.scratch import materialize
from tradehall.table import Partitions, Table

# Inputs up to this size can be written with one task per partition. Rows can be dozens of times larger than
# their compressed input, so larger inputs are rebalanced using the shuffle sizes that Spark measures at runtime.
SINGLE_TASK_MAX_BYTES = 4 * 2**20

# Optional column: within a partition, rows with the same value are written to the same file.
FILE_NUMBER = "_file_number"

# Property set on a fully written staging table. Its value is the overwrite scope: whole table or partitions.
_COMPLETE = "tradehall.replaces"
_WHOLE, _PARTS = "table", "partitions"
# Flags a staged marker row, which only identifies a partition to replace. That partition may end up empty.
_PARTITION_MARKER = "_names_partition"
_PARTITIONS_PER_STATEMENT = 500

Check = Callable[[DataFrame], None]


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class UnfinishedWriteError(RuntimeError):
    """Raised when an overwrite is in progress, or was interrupted and has not been recovered."""


class Warehouse:
    """Manages the tables in ``namespace``, creating it at ``location`` if needed. Assumes one writer per table at a time.

    ``append_new`` and ``upsert`` are idempotent, which jobs rely on for safe reruns.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark = spark
        self.namespace = namespace
        self.location = location

    def name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}"

    def exists(self, table: Table) -> bool:
        return (
            self.spark.catalog.tableExists(self.name(table))
            or self._staged(table) is not None
        )

    def require(self, *tables: Table) -> None:
        """Recover any interrupted overwrites and check that the tables exist before a job modifies them."""
        for table in tables:
            self._finish(table)
            if not self.exists(table):
                raise MissingTableError(f"table {self.name(table)} does not exist")

    def create(self, table: Table) -> None:
        """Create an empty table, or add missing nullable columns to an existing one while preserving its rows."""
        self._finish(table)
        if not self.exists(table):
            self._create(table, self._laid_out(table, table.empty(self.spark)).schema)
            return
        existing_columns = self.spark.table(self.name(table)).columns
        if missing_fields := [
            field
            for field in table.fields
            if field.nullable and field.name not in existing_columns
        ]:
            self._execute(
                f"ALTER TABLE {self.name(table)} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )

    def drop(self, table: Table) -> None:
        """Drop the table and its data, if it exists."""
        for name in (self._stage(table), self.name(table)):
            self._execute(f"DROP TABLE IF EXISTS {name}")

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``partitions``. The result reflects its contents at evaluation time."""
        if self._staged(table):
            raise UnfinishedWriteError(f"table {self.name(table)} is being overwritten")
        if not self.exists(table):
            raise MissingTableError(f"table {self.name(table)} does not exist")
        return self._scan(table, partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed."""
        df = self._laid_out(table, df)
        self.create(table)
        # Skip the shuffle for weekly tables: new rows span only a few weeks, so each task writes few files.
        self._insert(
            self.name(table), df if table.weekly else self._gathered(table, df)
        )

    def replace(
        self, table: Table, df: DataFrame, validate: Check | None = None
    ) -> None:
        """Create or replace the table from ``df``, which may be derived from the table itself.

        ``validate`` receives the staged rows and may raise to abort, leaving the table unchanged.
        """
        self._finish(table)
        df = self._laid_out(table, df)
        existed = self.exists(table)
        if existed and not self._stored(table).isEmpty():
            self._overwrite(
                table, df.withColumn(_PARTITION_MARKER, lit(False)), _WHOLE, validate
            )
            return
        # Skip staging because there is no existing data to lose.
        try:
            self._recreate(table, df)
        except Exception:
            if not existed:
                self.drop(table)
            raise

    def replace_partitions(
        self,
        table: Table,
        partitions: Partitions,
        df: DataFrame,
        validate: Check | None = None,
    ) -> None:
        """Overwrite only ``partitions`` with ``df``. Every row must belong to one of those partitions."""
        if isinstance(partitions, Sequence) and not partitions and df.isEmpty():
            return
        if table.partition_by is None:
            self.replace(table, df, validate)
            return
        self.create(table)
        markers = self._keys(table, partitions).withColumn(_PARTITION_MARKER, lit(True))
        staged = self._laid_out(table, df).withColumn(_PARTITION_MARKER, lit(False))
        self._overwrite(
            table,
            staged.unionByName(markers, allowMissingColumns=True),
            _PARTS,
            validate,
        )

    def matching(self, table: Table, df: DataFrame) -> DataFrame:
        """Return a materialized copy of the stored rows whose key appears in ``df``, which must have unique keys."""
        if not self.exists(table):
            return table.empty(self.spark)
        candidates = prefilter_for_batch(df, self._around(table, df), *table.key)
        return materialize(
            candidates.join(df.select(*table.key), list(table.key), "left_semi")
        )

    def absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not stored. A table far larger than ``df`` is scanned, not shuffled."""
        if not self.exists(table):
            return df
        stored_keys = prefilter_for_batch(
            df, self._around(table, df).select(*table.key), *table.key
        )
        return df.join(stored_keys, list(table.key), "left_anti")

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append the rows of ``df`` whose key is not already in the table."""
        self.append(table, self.absent(table, df))

    def upsert(
        self, table: Table, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows with matching keys.

        Only ``partitions`` are rewritten, so they must cover both old and new rows. The default assumes no row moves.
        """
        self.require(table)
        partitions = table.partitions_of(df) if partitions is None else partitions
        unchanged = self.read(table, partitions).join(
            df.select(*table.key), list(table.key), "left_anti"
        )
        self.replace_partitions(
            table, partitions, unchanged.unionByName(table.conform(df))
        )

    def _around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions of ``df`` if the key determines the partition."""
        return self.read(
            table, table.partitions_of(df) if table.partition_by in table.key else None
        )

    def _stored(self, table: Table) -> DataFrame:
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def _scan(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        df = self._stored(table)
        partition_column = table.partition_column
        # An externally created table may be partitioned differently but can still be read in full.
        if partition_column is None or (
            partitions is None and partition_column not in df.columns
        ):
            return table.conform(df)
        if isinstance(partitions, Sequence):
            return table.conform(
                df.filter(
                    col(partition_column).isin(self._listed_keys(table, partitions))
                )
            )
        # Without a partition filter, Spark would treat the table's size as unknown.
        df = df.filter(isnotnull(partition_column))
        if partitions is None:
            return table.conform(df)
        # Dynamic partition pruning only applies if the keys side of the join has a filter.
        keys = self._keys(table, partitions).filter(length(partition_column) > 0)
        return table.conform(lookup(df, keys, partition_column, "left_semi"))

    def _keys(self, table: Table, partitions: Partitions) -> DataFrame:
        """Return the partition column values for ``partitions``."""
        if isinstance(partitions, DataFrame):
            return partitions.select(
                table.partition_key(partitions[0]).alias(table.partition_column)
            )
        keys = explode(array(self._listed_keys(table, partitions))).alias(
            table.partition_column
        )
        return self.spark.range(1, numPartitions=1).select(keys)

    def _listed_keys(self, table: Table, partitions: Sequence) -> list[Column]:
        return [table.partition_key(lit(value)) for value in partitions]

    def _laid_out(self, table: Table, df: DataFrame) -> DataFrame:
        df = table.conform(df, keep=[FILE_NUMBER] if FILE_NUMBER in df.columns else [])
        if table.partition_by is None:
            return df
        return df.withColumn(
            table.partition_column, table.partition_key(table.partition_value())
        )

    def _gathered(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so small table partitions produce one file each and large ones are split across tasks."""
        partition_columns = [table.partition_column] if table.partition_by else []
        if FILE_NUMBER in df.columns:
            return df.repartition(*partition_columns, FILE_NUMBER)
        if not partition_columns:
            return df
        if estimate_input_bytes(df) <= SINGLE_TASK_MAX_BYTES:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_columns
            )
        return df.hint("rebalance", *partition_columns)

    def _overwrite(
        self, table: Table, df: DataFrame, scope: str, validate: Check | None
    ) -> None:
        staging_table = self._stage(table)
        self._execute(
            f"CREATE TABLE {staging_table} ({df.schema.toNullable().toDDL()}) USING {self._provider('parquet')}"
        )
        self._insert(staging_table, df)
        num_unexpected = num_empty = 0
        if scope == _PARTS:
            num_unexpected, num_empty = (
                self._marks(table)
                .agg(count_if(~col("named")), count_if("emptied"))
                .first()
            )
        if num_unexpected:
            raise ValueError(
                f"rows for table {table.name} lie outside the partitions that they are to replace"
            )
        if validate:
            validate(
                table.conform(
                    self.spark.table(staging_table).filter(~col(_PARTITION_MARKER))
                )
            )
        self._execute(
            f"ALTER TABLE {staging_table} SET TBLPROPERTIES ('{_COMPLETE}' = '{scope}')"
        )
        self._finish(table, may_empty=num_empty > 0)

    def _finish(self, table: Table, may_empty: bool = True) -> None:
        """Commit a complete staging table to its target, or drop an incomplete one. Each step is idempotent."""
        staging_table = self._stage(table)
        if not self.spark.catalog.tableExists(staging_table):
            return
        df = (
            self.spark.table(staging_table)
            .filter(~col(_PARTITION_MARKER))
            .drop(_PARTITION_MARKER)
        )
        scope = self._staged(table)
        if scope == _WHOLE:
            self._recreate(table, df)
        elif scope == _PARTS:
            self._overwrite_partitions(table, self._gathered(table, df))
            empty_partitions = (
                self._marks(table).filter("emptied").toLocalIterator()
                if may_empty
                else iter(())
            )
            while keys := [
                row[0] for row in islice(empty_partitions, _PARTITIONS_PER_STATEMENT)
            ]:
                self._drop_partitions(table, keys)
        self._execute(
            f"ALTER TABLE {staging_table} UNSET TBLPROPERTIES IF EXISTS ('{_COMPLETE}')"
        )
        self._execute(f"DROP TABLE {staging_table} PURGE")

    def _marks(self, table: Table) -> DataFrame:
        """Flag whether each staged partition is marked for replacement (``named``) and has no data (``emptied``)."""
        partitions = self.spark.table(self._stage(table)).groupBy(
            table.partition_column
        )
        return partitions.agg(
            bool_or(_PARTITION_MARKER).alias("named"),
            bool_and(_PARTITION_MARKER).alias("emptied"),
        )

    def _stage(self, table: Table) -> str:
        return f"{self.name(table)}__staged"

    def _staged(self, table: Table) -> str | None:
        """Return the pending overwrite scope, or None if there is no complete staging table."""
        if not self.spark.catalog.tableExists(self._stage(table)):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._stage(table)}").collect()
        ).get(_COMPLETE)

    def _recreate(self, table: Table, df: DataFrame) -> None:
        self._execute(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._create(table, df.drop(FILE_NUMBER).schema)
        self._insert(self.name(table), self._gathered(table, df))

    def _create(self, table: Table, schema: StructType) -> None:
        escaped = (self.location or "").replace("\\", "\\\\").replace("'", "\\'")
        self._execute(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}"
            + (escaped and f" LOCATION '{escaped}'")
        )
        partition_clause = (
            f" PARTITIONED BY ({table.partition_column})" if table.partition_by else ""
        )
        columns = schema.toNullable().toDDL()
        self._execute(
            f"CREATE TABLE {self.name(table)} ({columns}) USING {self._provider(table.format)}{partition_clause}"
        )

    def _provider(self, file_format: str) -> str:
        return file_format

    def _overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Dynamic mode is set per table, so other jobs are unaffected."""
        self._execute(
            f"ALTER TABLE {self.name(table)} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
        )
        self.spark.catalog.refreshTable(self.name(table))
        self._insert(self.name(table), df, overwrite=True)

    def _drop_partitions(self, table: Table, keys: Iterable) -> None:
        partition_specs = ", ".join(
            f"PARTITION ({table.partition_column} = '{key}')" for key in keys
        )
        self._execute(
            f"ALTER TABLE {self.name(table)} DROP IF EXISTS {partition_specs}"
        )

    def _insert(self, table_name: str, df: DataFrame, overwrite: bool = False) -> None:
        input_columns = df.columns
        select_exprs = [
            column if column in input_columns else "NULL"
            for column in self.spark.table(table_name).columns
        ]
        df.selectExpr(*select_exprs).write.insertInto(table_name, overwrite)

    def _execute(self, statement: str) -> None:
        self.spark.sql(statement)


class IcebergWarehouse(Warehouse):
    """A warehouse backed by an Iceberg catalog, with a ``namespace`` such as ``lake.db``."""

    def _provider(self, file_format: str) -> str:
        return "iceberg"

    def _overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        df.drop(FILE_NUMBER).writeTo(self.name(table)).overwritePartitions()

    def _drop_partitions(self, table: Table, keys: Iterable) -> None:
        partition_values = ", ".join(f"'{key}'" for key in keys)
        self._execute(
            f"DELETE FROM {self.name(table)} WHERE {table.partition_column} IN ({partition_values})"
        )
