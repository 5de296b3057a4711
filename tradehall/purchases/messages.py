"""Decode, validate and monitor raw records from the purchases topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tradehall.functions import money, times
from tradehall.functions.documents import parse_json_object
from tradehall.operators.ordered import max_fold, with_running_aggregates
from tradehall.schemas import DOUBLE, LONG, MESSAGE_FIELDS, PURCHASE_MESSAGES, TEXT
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import required

REJECTED_MESSAGES = PURCHASE_MESSAGES.plus(
    required("reason", TEXT), name="rejected_messages"
)

_TYPE_DESCRIPTIONS = {
    TEXT: "a string",
    LONG: "a 64-bit integer",
    DOUBLE: "a finite number",
}

# Spark's JSON reader rejects strings in numeric fields but coerces numbers to strings, so parse text as variant.
_PARSE_TYPES = {TEXT: "variant", LONG: "long", DOUBLE: "double"}


def _strict_cast(value: Column, field: StructField) -> Column:
    """Return a parsed value as the field's type, or null if it has the wrong type or is not finite."""
    if field.dataType == TEXT:
        return when(schema_of_variant(value) == "STRING", value.cast(TEXT))
    return when(money.is_finite(value), value) if field.dataType == DOUBLE else value


def decode_messages(
    purchase_messages: DataFrame, keep_repeats: bool = False
) -> DataFrame:
    """Deduplicate records and parse the five message fields. Invalid records get a ``reason`` instead.

    The producer always writes the same types, so a quoted number is invalid here, unlike in product documents.
    Callers that deduplicate by sale downstream can set ``keep_repeats`` to avoid shuffling every payload.
    """
    records = purchase_messages.select(*PURCHASE_MESSAGES.columns)
    if not keep_repeats:
        records = records.distinct()
    parsed = parse_json_object(
        records,
        "payload",
        {f.name: _PARSE_TYPES[f.dataType] for f in MESSAGE_FIELDS},
        "body",
    )
    body = col("body")
    reason = when(body.isNull(), "payload is not a JSON object")
    for field in MESSAGE_FIELDS:
        reason = reason.when(
            isnull(field.name),
            f"{field.name} is not {_TYPE_DESCRIPTIONS[field.dataType]}",
        )
    typed = parsed.withColumns(
        {field.name: _strict_cast(body[field.name], field) for field in MESSAGE_FIELDS}
    )
    return typed.withColumn("reason", reason).select(
        *PURCHASE_MESSAGES.columns,
        *(
            when(isnull("reason"), col(field.name)).alias(field.name)
            for field in MESSAGE_FIELDS
        ),
        "reason",
    )


def sort_out_messages(warehouse: Warehouse, purchase_messages: DataFrame) -> DataFrame:
    """Decode topic records into typed rows and store invalid ones with their payload and rejection reason."""
    is_invalid = isnotnull("reason")
    decoded = decode_messages(purchase_messages).withColumn(
        "payload", when(is_invalid, col("payload"))
    )
    decoded = materialize(decoded)
    warehouse.append_new(REJECTED_MESSAGES, decoded.filter(is_invalid))
    return decoded.select(
        "topic_partition",
        "topic_offset",
        (~is_invalid).alias("is_valid"),
        "sell_id",
        "customer_id",
        "product_id",
        "price",
        "seller_id",
        "record_time",
    )


def topic_delivery_health(purchase_messages: DataFrame) -> DataFrame:
    """Report missing, duplicate and out-of-order records per topic partition.

    A record's delay is how far its timestamp lags the maximum timestamp at any lower offset.
    """
    records = purchase_messages.groupBy(*PURCHASE_MESSAGES.key).agg(
        count("*").alias("copies")
    )
    with_running_max = with_running_aggregates(
        records,
        ["topic_partition"],
        ["topic_offset"],
        source=purchase_messages,
        offset_before=max_fold(col("topic_offset")),
        latest_before=max_fold(col("record_time")),
    )
    offset_gap = zeroifnull(col("topic_offset") - col("offset_before") - 1)
    delay_ms = times.elapsed("record_time", "latest_before", times.MILLISECOND)
    return with_running_max.groupBy("topic_partition").agg(
        count("*").alias("records"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.sum(offset_gap).alias("missing_offsets"),
        count_if(offset_gap > 0).alias("gaps"),
        count_if(col("latest_before") > col("record_time")).alias("late_records"),
        greatest(F.max(delay_ms), lit(0)).alias("max_delay_ms"),
    )
