"""Batch and streaming readers that apply declared schemas to input files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tradehall.sources.folder import Folder
from tradehall.table import Table

MAX_BATCH_BYTES = 64 * 2**30


class TableSource(Protocol):
    """Interface for reading a table's current rows from an extract, a database or a warehouse."""

    def read(self, table: Table) -> DataFrame: ...


def read_files(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory, failing the job on any row that does not match the schema."""
    return spark.read.load(path, file_format, table.schema, mode="FAILFAST").select(
        *table.columns
    )


def stream_files(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a directory or a single file as a stream, processing any backlog in size-limited micro-batches."""
    parent, _, name = path.rpartition("/")
    # The file source only accepts a directory or a glob, so match a single file with a glob.
    source_path = (
        path if Folder(spark, path).exists() else f"{parent or '.'}/{{{name}}}"
    )
    stream = spark.readStream.load(
        source_path,
        file_format,
        table.schema,
        mode="FAILFAST",
        maxBytesPerTrigger=max_batch_bytes,
    )
    return stream.select(*table.columns)


@dataclass(frozen=True)
class Extract:
    """A directory containing one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{str(self.folder).rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_files(self.spark, self.path(table), table)

    def stream(self, table: Table) -> DataFrame:
        return stream_files(self.spark, self.path(table), table)
