"""Shared utilities for starting streaming queries and deduplicating streams."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradehall.functions import times
from tradehall.session import preferring
from tradehall.sources.scratch import materialize, scratch_scope
from tradehall.sources.warehouse import UnfinishedWriteError

# RocksDB keeps state on executor disks rather than on the heap, and each batch uploads only its changelog.
# Row count tracking is disabled because it adds a read to every write.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query that resumes from ``checkpoint``, a directory shared by all executors.

    If ``interval`` is set, the query triggers at that interval until stopped. Otherwise it processes all
    available data and terminates. The first run permanently fixes the number of state partitions: the session's
    shuffle partition count if set, otherwise ``state_partitions``. A batch that reads a table while another job
    is overwriting it is retried until the ``patience`` timeout expires.
    """

    checkpoint: str
    interval: timedelta | None = None
    state_partitions: int = 200
    patience: timedelta = timedelta(minutes=10)

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and its ID. The last batch may be replayed after a restart.

        Each batch is materialized first, so the source is read once however often the handler uses it. The handler's
        joins also run in the caller's session, where stateful streaming has not disabled adaptive query execution.
        """
        spark = stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                self._patiently(
                    partial(batch_handler, materialize(batch, spark), batch_id)
                )

        trigger = (
            {"processingTime": _format_interval(self.interval)}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with preferring(
            spark,
            _ROCKSDB_STATE_CONFIG
            | {"spark.sql.shuffle.partitions": str(self.state_partitions)},
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def _patiently(self, job: Callable[[], None]) -> None:
        deadline = time.monotonic() + self.patience.total_seconds()
        while True:
            try:
                return job()
            except UnfinishedWriteError:
                if time.monotonic() >= deadline:
                    raise
                time.sleep(1)


def deduplicate_stream(
    stream: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Keep the first row per ID and timestamp, adding ``time_column`` as a timezone-aware ``event_time`` for windowing.

    State is never evicted, so each row is counted exactly once however late it arrives.
    """
    events = _deduplicate_within_batches(stream, id_column).withColumn(
        "event_time", times.to_instant(time_column)
    )
    return events.dropDuplicates([id_column, "event_time"])


def _deduplicate_within_batches(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate each Arrow batch by ID without a shuffle.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine, so every copy of a heavily
    duplicated row would otherwise be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def _format_interval(interval: timedelta) -> str:
    return f"{interval // times.MILLISECOND} milliseconds"
