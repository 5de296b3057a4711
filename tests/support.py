"""Test helpers for building small tables, injecting job failures and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tradehall.plans import statements
from tradehall.schemas import LOGS, STORED_TABLES
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table

ALL_TABLES = (*STORED_TABLES, *LOGS)
EXTRACT_KINDS = ("sample", "awkward", "empty")

START = datetime(2025, 3, 9)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START``, midnight on a Sunday with a DST change in the session time zone."""
    return START + timedelta(**offset)


def create_arrow_table(table: Table, records: Iterable[Sequence]) -> pa.Table:
    rows = [dict(zip(table.columns, record, strict=True)) for record in records]
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema.toNullable()))


def create_df(
    spark: SparkSession, table: Table, records: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table, records), table.schema.toNullable()
    )


def create_df_with_columns(
    spark: SparkSession, column_names: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the space-separated ``column_names``, inferring types from the records."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_names.split(), record, strict=True)) for record in records]
    )
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_extract(
    output_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write a Parquet extract with the given rows; all other tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def run_sql(
    data_dir: str, query: str, **file_patterns: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over an extract and the library's CTEs, returning column (name, type) pairs and rows.

    ``file_patterns`` maps table names to globs so that a table can be read from multiple files.
    """
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            pattern = file_patterns.get(table.name, table.name)
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{pattern}.parquet'"
            )
        result = connection.sql(statements.prepend_ctes(query))
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def select(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def get_duckdb_columns(schema: StructType) -> list[tuple[str, str]]:
    """Return (column name, DuckDB type name) pairs for a Spark schema."""
    empty_relation = duckdb.from_arrow(to_arrow_schema(schema).empty_table())
    return list(zip(empty_relation.columns, map(str, empty_relation.types)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 0,
) -> None:
    """Assert that rows match in any order, including duplicates.

    Floats may differ by ``tolerance``, either relative or absolute.
    """
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def planned_as_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small inputs: sample all rows for skew, disable auto-broadcast and AQE coalescing."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr("tradehall.operators.skew.SAMPLE_FRACTION", 1.0)
        yield


def configure_planner(spark: SparkSession, extract_kind: str) -> AbstractContextManager:
    """Use large-table planning for the "awkward" extract, since it contains skewed keys."""
    return planned_as_large(spark) if extract_kind == "awkward" else nullcontext()


class Stopped(Exception):
    """Simulates a job being killed between two writes."""


@contextmanager
def stopping(
    after_writes: int = 0, steps: Sequence[str] = ("_insert",)
) -> Iterator[None]:
    """Patch the ``Warehouse`` methods in ``steps`` to raise ``Stopped`` after ``after_writes`` calls in total."""
    allowed_calls = iter(range(after_writes))

    def inject_failure(method: Callable) -> Callable:
        def wrapper(*args: object, **kwargs: object) -> None:
            if next(allowed_calls, None) is None:
                raise Stopped
            method(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method_name in steps:
            patch.setattr(
                Warehouse, method_name, inject_failure(getattr(Warehouse, method_name))
            )
        yield


def run_with_interruptions(job: Callable[[], object]) -> None:
    """Interrupt and retry ``job`` at each write in turn, then rerun it after it succeeds to exercise idempotency."""
    for attempt in range(10):
        try:
            with stopping(after_writes=attempt):
                job()
        except Stopped:
            continue
        job()
        return
    pytest.fail("the job does not get any further when it is started again")


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle records written, according to Spark's stage metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
