"""Storage for intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tradehall.sources.folder import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope`` ends, or otherwise on Spark exit."""
    folder = _scope_folder.get()
    if folder is None:
        root = get_checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, root)
        folder = _application_folders[cache_key]
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running streams."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back with ``spark``, which defaults to the DataFrame's session.

    This truncates the lineage like ``checkpoint()``, but downstream steps can still prune columns, and Spark
    chooses join strategies from the actual size of the result rather than an estimate.
    """
    spark = spark or df.sparkSession
    return _stored(spark, df, scratch_path(spark))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and immediately delete its intermediate scratch data."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _stored(spark, compute(), path)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
