"""Sessionize visits into spells: runs of a user's visits separated by no more than an inactivity gap.

Spark's session windows need a watermark to emit output and would send all visits for a skewed key, such as
a crawler, to one task. Instead, spells are stored as intervals, and each micro-batch is merged into those
within the gap of its visits.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tradehall.functions import times
from tradehall.operators.joins import prefilter_for_batch
from tradehall.schemas import DATE, LONG, TIME
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.streaming.runner import StreamRunner, deduplicate_stream
from tradehall.table import Table, required

MAX_GAP = timedelta(minutes=30)

SPELL_COLUMNS = ("user_id", "spell_start", "spell_end", "visit_count")

VISIT_SPELLS = Table(
    "visit_spells",
    (
        required("user_id", LONG),
        required("spell_start", TIME),
        required("spell_end", TIME),
        required("visit_count", LONG),
        required("last_batch", LONG),
        required("end_week", DATE),
    ),
    partition_by="end_week",
)


def _aggregate_intervals(grouped_intervals: GroupedData) -> DataFrame:
    return grouped_intervals.agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("visit_count").alias("visit_count"),
        F.max("last_batch").alias("last_batch"),
    ).select(*SPELL_COLUMNS, "last_batch")


def merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's intervals that are at most ``gap`` apart.

    Intervals that start in the same fixed time bucket of width ``gap`` always merge, so they are
    pre-aggregated. This limits the window function to a few dozen rows per user per day.
    """
    bucketed = _aggregate_intervals(
        intervals.groupBy("user_id", times.floor("spell_start", gap))
    )
    user_window = Window.partitionBy("user_id").orderBy("spell_start")
    merge_cutoff = F.max("spell_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    with_spell_ids = bucketed.withColumn(
        "apart", col("spell_start") > merge_cutoff
    ).withColumn("spell", count_if("apart").over(user_window))
    return _aggregate_intervals(with_spell_ids.groupBy("user_id", "spell"))


def add_visits(
    warehouse: Warehouse, visits: DataFrame, batch: int, gap: timedelta = MAX_GAP
) -> None:
    """Merge new visits into the stored spells, unless the batch with ID ``batch`` was already applied.

    Only spells of users in the batch are re-merged, and only the affected weekly partitions are rewritten.
    """
    first_week = visits.agg(times.week(F.min("visit_time") - lit(gap))).first()[0]
    if first_week is None:
        return
    user_bounds = visits.groupBy("user_id").agg(
        (F.min("visit_time") - lit(gap)).alias("earliest"),
        (F.max("visit_time") + lit(gap)).alias("latest"),
    )
    stored = prefilter_for_batch(
        visits,
        warehouse.read(VISIT_SPELLS).filter(col("end_week") >= first_week),
        "user_id",
    )
    overlaps_bounds = (col("spell_end") >= col("earliest")) & (
        col("spell_start") <= col("latest")
    )
    candidates = materialize(
        stored.join(user_bounds, "user_id")
        .filter(overlaps_bounds)
        .select(*VISIT_SPELLS.columns)
    )
    if not candidates.filter(col("last_batch") == batch).isEmpty():
        return

    new_intervals = visits.select(
        "user_id", "visit_time", "visit_time", lit(1), lit(batch)
    )
    merged = merge_intervals(candidates.drop("end_week").union(new_intervals), gap)
    merged = materialize(merged.withColumn("end_week", times.week("spell_end")))
    changed = merged.filter(col("last_batch") == batch)
    join_keys = ["user_id", "spell_start"]
    superseded = candidates.join(
        merged.filter(col("last_batch") != batch), join_keys, "left_anti"
    )
    affected_weeks = VISIT_SPELLS.partitions_of(changed.unionByName(superseded))
    unchanged = warehouse.read(VISIT_SPELLS, affected_weeks).join(
        superseded, join_keys, "left_anti"
    )
    warehouse.replace_partitions(
        VISIT_SPELLS, affected_weeks, unchanged.unionByName(changed)
    )


def stream_visit_spells(
    runner: StreamRunner,
    warehouse: Warehouse,
    visits: DataFrame,
    gap: timedelta = MAX_GAP,
) -> StreamingQuery:
    """Sessionize the visit stream into spells per user. A late-arriving visit may extend a spell or merge two."""
    warehouse.create(VISIT_SPELLS)
    deduplicated = deduplicate_stream(
        visits.filter(isnotnull("visit_time")), "visit_id", "visit_time"
    )
    return runner.start(
        deduplicated,
        lambda batch_df, batch_id: add_visits(warehouse, batch_df, batch_id, gap),
    )
