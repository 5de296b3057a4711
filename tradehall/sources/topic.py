"""The purchases topic, backed by Kafka or emulated by a JSON Lines table."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, encode, struct

from tradehall.functions import times
from tradehall.functions.documents import to_json_document
from tradehall.schemas import DATE, MESSAGE_FIELDS
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table, required

TOPIC_NAME = "purchases"
MAX_BATCH_RECORDS = 200_000_000


def to_kafka_records(sales: DataFrame) -> DataFrame:
    """Serialize sales as UTF-8 JSON Kafka records, keyed by ``sell_id`` to distribute them evenly across partitions."""
    message = to_json_document(struct(*(field.name for field in MESSAGE_FIELDS)))
    return sales.select(
        encode("sell_id", "UTF-8").alias("key"), encode(message, "UTF-8").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``purchase_messages`` schema."""
    return records.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        times.from_instant("timestamp").alias("record_time"),
        col("value").cast("string").alias("payload"),
    )


class Topic:
    """Publishes each sale once as a JSON line to a warehouse table and, if ``brokers`` is set, to Kafka.

    The table tracks what was sent. Kafka is written first, so delivery is at least once: a job interrupted between
    the two writes resends those sales with the same ``sell_id``, which consumers use to deduplicate.
    """

    def __init__(
        self, warehouse: Warehouse, brokers: str | None = None, name: str = TOPIC_NAME
    ):
        self.spark = warehouse.spark
        self.brokers = brokers
        self.name = name
        self.store = warehouse
        week_field = required("week", DATE)
        self.messages = Table(
            name, (*MESSAGE_FIELDS, week_field), ("sell_id", "week"), "week", "json"
        )

    def send(self, sales: DataFrame, again: bool = False) -> None:
        """Publish the unsent rows of ``sales``, which must contain the message fields and ``received_at``.

        Set ``again`` to republish all of ``sales`` to Kafka when the brokers are known to have lost them.
        """
        unsent = self.store.absent(
            self.messages, sales.withColumn("week", times.week("received_at"))
        )
        if self.brokers:
            unsent = materialize(unsent)
            self._produce(to_kafka_records(sales if again else unsent))
        self.store.append(self.messages, unsent)

    def sent(self) -> DataFrame:
        """Return the ``payload`` of every message sent so far."""
        self.store.create(self.messages)
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.store.name(self.messages)} AS JSON"
        ).first()[0]
        lines = self.spark.read.text(json.loads(metadata_json)["location"])
        return lines.select(col("value").alias("payload"))

    def subscribe(self) -> DataFrame:
        """Stream the Kafka topic from the earliest offsets as ``purchase_messages`` rows."""
        records = self.spark.readStream.option(
            "kafka.bootstrap.servers", self.brokers
        ).load(
            format="kafka",
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=MAX_BATCH_RECORDS,
        )
        return from_kafka_records(records)

    def _produce(self, records: DataFrame) -> None:
        records.write.option("kafka.bootstrap.servers", self.brokers).save(
            format="kafka", topic=self.name
        )
