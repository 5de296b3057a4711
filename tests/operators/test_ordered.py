import random
import statistics

import pytest
from pyspark.sql.functions import col, count, desc, isnotnull, spark_partition_id

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df_with_columns,
    settings,
)
from tradehall.operators.ordered import (
    max_fold,
    lowest,
    total,
    with_row_number,
    with_running_aggregates,
    with_previous_row,
)
from tradehall.operators.ranking import (
    first_per_key,
    median_bounds_per_key,
    top_n_per_key,
)

_rng = random.Random(3)

# (key, step, value) rows ordered by step. About 40% share one hot key and 20% have a null key.
RECORDS = [
    (
        _rng.choice(["hot", "hot", None, f"key{step % 9}", f"key{step % 40}"]),
        step,
        _rng.choice([None, *range(-5, 9)]),
    )
    for step in range(600)
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df_with_columns(
        spark, "key step value", _rng.sample(RECORDS, len(RECORDS))
    )


def get_preceding_values(key: str | None, step: int) -> list[tuple]:
    """Return (step, value) for each preceding row with the same key and a non-null value."""
    return [
        (row_step, value)
        for row_key, row_step, value in RECORDS[:step]
        if row_key == key and value is not None
    ]


def test_running_aggregates_cover_exactly_the_preceding_rows_per_key(either_size, rows):
    value = col("value")
    aggregated_df = with_running_aggregates(
        rows,
        ["key"],
        ["step"],
        total=total(value),
        high=max_fold(value),
        low=lowest(value),
    )
    expected = []
    for key, step, current_value in RECORDS:
        values = [value for _, value in get_preceding_values(key, step)]
        expected.append(
            (
                key,
                step,
                current_value,
                sum(values),
                max(values, default=None),
                min(values, default=None),
            )
        )
    assert_same_rows(aggregated_df, expected)


def test_previous_row_is_nearest_preceding_row_matching_condition(either_size, rows):
    result_rows = with_previous_row(
        rows, ["key"], ["step"], carry=["value"], among=isnotnull("value")
    ).collect()
    assert len(result_rows) == len(RECORDS)
    for row in result_rows:
        assert row.previous == max(
            get_preceding_values(row.key, row.step), default=None
        )


def test_row_numbers_are_contiguous(either_size, rows):
    numbered_df = with_row_number(rows, [], ["step"], "number", first=2**40)
    assert_same_rows(
        numbered_df.select("step", "number"),
        [(step, 2**40 + step) for _, step, _ in RECORDS],
    )


def test_row_number_splits_hot_key_across_partitions(spark, as_if_large, rows):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = with_row_number(rows, ["key"], ["step"], "number").withColumn(
            "task", spark_partition_id()
        )
        partition_ids = [row.task for row in numbered_df.collect() if row.key == "hot"]
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 2


def test_first_per_key_breaks_ties_by_remaining_columns_nulls_first(spark):
    records = [
        ("a", "z", 2),
        ("a", "y", 1),
        ("a", None, 1),
        ("b", "😀", 5),
        ("b", "￮", 5),
    ]
    first_rows_df = first_per_key(
        create_df_with_columns(spark, "key text step", records),
        ["key"],
        ["step"],
        count("*").alias("rows"),
    )
    assert_same_rows(first_rows_df, [("a", None, 1, 3), ("b", "￮", 5, 2)])


def test_top_n_applies_limit_before_shuffle(rows):
    top_df = top_n_per_key(rows, ["key"], [desc("step")], 2)
    descending_steps = [step for key, step, _ in reversed(RECORDS) if key == "hot"]
    assert_same_rows(
        top_df.filter("key = 'hot'").select("place", "step"),
        enumerate(descending_steps[:2], start=1),
    )
    assert "2, Partial" in get_executed_plan(top_df)


def test_median_bounds_are_exact(either_size, rows):
    keys = {key for key, _, value in RECORDS if key and value is not None}
    values_by_key = {
        key: [value for _, value in get_preceding_values(key, len(RECORDS))]
        for key in keys
    }
    assert_same_rows(
        median_bounds_per_key(rows.filter(isnotnull("key")), "key", "value"),
        [
            (key, len(v), statistics.median_low(v), statistics.median_high(v))
            for key, v in values_by_key.items()
        ],
    )


def test_row_number_splits_identical_rows_across_partitions(spark, as_if_large):
    df = spark.range(8_000, numPartitions=8).selectExpr(
        "id div 8000 AS key", "id div 8000 AS time"
    )
    numbered_df = with_row_number(df, ["key"], ["time"], "number").selectExpr(
        "number", "spark_partition_id()"
    )
    row_numbers, partition_ids = zip(*numbered_df.collect())
    assert sorted(row_numbers) == list(range(1, 8_001))
    assert max(map(partition_ids.count, set(partition_ids))) <= 4_000
