"""Compact the small files left by repeated appends to a file-based table."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tradehall.operators.joins import SkewHint, lookup
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import FILE_NUMBER, IcebergWarehouse, Warehouse
from tradehall.table import Table

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when a table cannot be compacted or the rewritten data does not match the original."""


def count_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` for each ``partition``."""
    partition = table.partition_value().alias("partition")
    files = (
        warehouse.read(table)
        .select(partition, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy("partition").agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite only the partitions that have more files than needed at ``target_bytes`` per file.

    The rewritten data is verified against the original checksum both before and after the overwrite.
    Returns the ``count_files`` statistics from before compaction.
    """
    if isinstance(warehouse, IcebergWarehouse):
        raise CompactionError("Iceberg has its own procedure for merging files")
    warehouse.require(table)
    file_stats = materialize(count_files(warehouse, table))
    fragmented = file_stats.withColumn(
        "wanted", ceil(col("bytes") / target_bytes)
    ).filter("files > wanted")
    if fragmented.isEmpty():
        return file_stats

    partitions = fragmented.select("partition")
    df = warehouse.read(table, partitions)
    keyed = df.select(
        "*",
        table.partition_value().alias("partition"),
        xxhash64(*df.columns).alias("_hash"),
    )
    with_targets = lookup(
        keyed,
        fragmented.select("partition", "wanted"),
        "partition",
        skew=SkewHint(keyed, "_hash"),
    )
    # Hashing the row id also spreads duplicate rows across files. The id is nondeterministic, but is
    # staged before any shuffle depends on it.
    with_file_numbers = with_targets.withColumn(
        FILE_NUMBER, pmod(xxhash64(monotonically_increasing_id()), "wanted")
    )
    expected_checksum = _compute_checksum(df)

    def verify_checksum(rewritten: DataFrame) -> None:
        if _compute_checksum(rewritten) != expected_checksum:
            raise CompactionError(f"compacting {table.name} changes its rows")

    warehouse.replace_partitions(table, partitions, with_file_numbers, verify_checksum)
    verify_checksum(warehouse.read(table, partitions))
    return file_stats


def _compute_checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
