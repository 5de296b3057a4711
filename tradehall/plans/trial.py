"""Sandboxed trial runs on an extract, for previewing a job's effect on real data.

An extract is a directory with one ``<table>.parquet`` per table. Each package's ``queries`` module exposes its
reports and jobs as functions of ``(spark, data_dir)``. Reports read the extract directly. Jobs run end to end in
a new namespace of the session catalog, backed by the shared scratch directory, so the extract and any live
warehouse are never modified. With Spark's default in-memory catalog, the namespace ends with the session.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradehall.plans.importing import import_tables
from tradehall.sources.extract import Extract
from tradehall.sources.scratch import scratch_path
from tradehall.sources.topic import Topic
from tradehall.sources.warehouse import Warehouse
from tradehall.streaming.runner import StreamRunner
from tradehall.table import Table

# Secret key for session tokens in trial runs. These tokens grant no access outside a trial.
TOKEN_SECRET = "trial"


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [Extract(spark, data_dir).read(table) for table in tables]


def stream(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [Extract(spark, data_dir).stream(table) for table in tables]


def create_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a warehouse seeded with the given tables from the extract."""
    warehouse = _create_namespace(spark)
    import_tables(warehouse, Extract(spark, data_dir), [table.name for table in tables])
    return warehouse


def create_topic(spark: SparkSession) -> Topic:
    return Topic(_create_namespace(spark))


def create_runner(spark: SparkSession) -> StreamRunner:
    """Create a runner that processes all available input from the start. State partitions need no growth headroom."""
    return StreamRunner(
        scratch_path(spark), state_partitions=spark.sparkContext.defaultParallelism
    )


def _create_namespace(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, f"trial_{uuid.uuid4().hex}", scratch_path(spark))
