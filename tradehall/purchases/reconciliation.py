"""Reconcile sales against the purchases topic and resend missing messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tradehall.functions import times
from tradehall.operators.joins import lookup
from tradehall.operators.ordered import max_fold, total, with_chained_running_aggregates
from tradehall.operators.ranking import first_per_key
from tradehall.purchases.checkout import (
    SALES,
    build_responses,
    is_accepted,
    read_stored_responses,
)
from tradehall.purchases.messages import decode_messages
from tradehall.sources.scratch import materialize
from tradehall.sources.topic import Topic
from tradehall.sources.warehouse import Warehouse

CLOCK_SKEW = timedelta(seconds=60)
DELIVERY_GRACE_PERIOD = timedelta(hours=1)

_MATCH_KEYS = ["customer_id", "product_id"]


def find_unpublished_sales(
    sales: DataFrame, purchase_messages: DataFrame, clock_skew: timedelta = CLOCK_SKEW
) -> DataFrame:
    """Return the ``sales`` that have no valid message on the topic.

    Messages are matched on ``sell_id`` first. Other producers generate that id randomly, so each remaining
    message is matched to one sale with the same customer and product: the latest unmatched sale requested
    before it, allowing the broker's clock to lag by ``clock_skew``. There is no upper bound on message
    delay, because treating a delivered sale as lost would charge the customer twice.
    """
    valid_messages = decode_messages(purchase_messages, keep_repeats=True).filter(
        isnull("reason")
    )
    id_matches, unmatched_messages = _match_by_id(sales, valid_messages)
    unmatched_messages = unmatched_messages.withColumn(
        "record_time", col("record_time") + lit(clock_skew)
    )

    keys = [*_MATCH_KEYS, "sell_id"]
    packed = sales.select(
        *keys,
        struct(*(name for name in sales.columns if name not in keys)).alias("sale"),
    )
    unmatched_sales = lookup(packed, id_matches, "sell_id").filter(
        "delivered IS NOT TRUE"
    )
    stored_keys = sales.select(*_MATCH_KEYS).union(
        unmatched_messages.select(*_MATCH_KEYS)
    )
    flagged = _with_settled_flag(unmatched_sales, unmatched_messages, stored_keys)

    # Rows sharing a sell_id are settled together, so keep a settled row if its id is duplicated.
    is_settled = col("settled") & isnotnull("sell_id")
    candidates = materialize(
        flagged.filter(~is_settled | isnotnull("delivered")).select(
            *packed.columns, "settled"
        )
    )
    unpublished = candidates.join(
        candidates.filter(is_settled).select("sell_id"), "sell_id", "left_anti"
    )
    return unpublished.select(*keys, "sale.*").select(*sales.columns)


def _match_by_id(sales: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``delivered`` or duplicated sale ids, and the earliest message for each id that matches no sale."""
    sent = messages.select(
        "sell_id", "record_time", *_MATCH_KEYS, lit(False).alias("is_sale")
    )
    combined = sent.unionByName(
        sales.select("sell_id", lit(True).alias("is_sale")), allowMissingColumns=True
    )
    first_per_id = first_per_key(
        combined,
        ["sell_id"],
        ["is_sale", "record_time"],
        count_if("is_sale").alias("sales"),
    )
    is_delivered = ~col("is_sale")
    is_unmatched = col("sales") == 0
    classified = materialize(
        first_per_id.filter(is_delivered | (col("sales") > 1)).select(
            when(
                ~is_unmatched, struct("sell_id", is_delivered.alias("delivered"))
            ).alias("sale"),
            when(is_unmatched, struct("record_time", *_MATCH_KEYS)).alias("spare"),
        )
    )
    id_matches, unmatched_messages = (
        classified.filter(isnotnull(name)).select(f"{name}.*")
        for name in classified.columns
    )
    return materialize(id_matches), unmatched_messages


def _with_settled_flag(
    sales: DataFrame, messages: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Flag each sale as ``settled`` if a later message matches it, pairing them in LIFO order.

    In reverse time order, each sale increments a running count and each message decrements it. A sale is
    unmatched if and only if it raises the count to a new maximum.
    """

    def to_events(df: DataFrame, time_column: str, step: int) -> DataFrame:
        return df.withColumns(
            {"age": -times.epoch_micros(time_column), "step": lit(step)}
        )

    message_events = to_events(messages, "record_time", -1).drop("record_time")
    events = to_events(sales, "sale.received_at", 1).unionByName(
        message_events, allowMissingColumns=True
    )
    running_count = col("before") + col("step")
    stages = [{"before": total(col("step"))}, {"high": max_fold(running_count)}]
    with_counts = with_chained_running_aggregates(
        events, _MATCH_KEYS, ["age", "step", "sell_id"], stages, stored_keys
    )
    is_settled = running_count <= greatest("high", lit(0))
    return with_counts.filter(col("step") == 1).select(
        *sales.columns, is_settled.alias("settled")
    )


def resend_unpublished_purchases(
    warehouse: Warehouse,
    topic: Topic,
    purchase_requests: DataFrame,
    purchase_messages: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    patience: timedelta = DELIVERY_GRACE_PERIOD,
) -> DataFrame:
    """Return accepted requests with no message in the topic records, and resend the ``checkable`` ones.

    Stored responses take precedence; only requests without one are evaluated against the current tables. A
    request is checkable if the records span its arrival time plus the ``patience`` grace period. A resent
    sale keeps its ``sell_id``, so the archive deduplicates it if the original message arrives late.
    """
    existing_sales, processed_ids = read_stored_responses(warehouse, purchase_requests)
    responses = build_responses(
        purchase_requests, sessions, users, products, skip=processed_ids
    )
    sales = materialize(
        SALES.conform(responses.filter(is_accepted())).unionByName(existing_sales)
    )

    span = purchase_messages.agg(
        struct(F.min("record_time").alias("first"), F.max("record_time").alias("last"))
    )
    time_bounds = materialize(span.toDF("span")).scalar()
    is_checkable = col("received_at").between(
        time_bounds["first"], time_bounds["last"] - lit(patience)
    )
    unpublished = find_unpublished_sales(sales, purchase_messages).withColumn(
        "checkable", coalesce(is_checkable, lit(False))
    )
    unpublished = materialize(unpublished)
    # Store the sale before sending it so a later run cannot resolve its request differently.
    warehouse.append_new(SALES, unpublished.filter("checkable"))
    topic.send(unpublished.filter("checkable"), again=True)
    return unpublished
