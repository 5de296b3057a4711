"""SparkSession creation and configuration helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE uses a shuffled hash join, avoiding the sort, when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming queries run the same plans every micro-batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Master and resources are left to ``spark-submit``.

    The defaults only affect performance; results are the same in any session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def build_local_config(cores: int) -> dict[str, str]:
    """Return Spark settings for running in local mode on the local filesystem."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Parquet has its own checksums, so skip Hadoop's .crc sidecar files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
        # Avoid having every short task zero a large memory page sized for the whole heap.
        "spark.buffer.pageSize": "4m",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Does not trigger a job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from plan statistics. Does not trigger a job."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Map ``job`` over a few independent ``arguments`` concurrently to keep executors busy."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), arg)
            for arg in arguments
        ]
    return [future.result() for future in futures]


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Configuration is session-wide, so a lock serializes these blocks across threads.
    """
    with _CONF_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
