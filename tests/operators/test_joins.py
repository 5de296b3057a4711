from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, md5, sha2, spark_partition_id, when

from tests.support import assert_same_rows, get_executed_plan, collect_rows, settings
from tradehall.operators.joins import (
    SkewHint,
    lookup,
    prefilter_for_batch,
    apply_bloom_filter,
)
from tradehall.operators.skew import (
    SALT_BUCKETS_PER_PARTITION,
    build_hot_key_predicate,
    parts_per_key,
)
from tradehall.sources.scratch import materialize

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where 50% of the rows have key 0 and 20% have a null key."""
    skewed_key = when(col("id") % 2 == 0, 0).when(col("id") % 10 > 3, col("id") % 1_000)
    return materialize(spark.range(NUM_ROWS).withColumn("key", skewed_key))


@pytest.fixture(scope="module")
def details(spark):
    return materialize(
        spark.range(800).select(col("id").alias("key"), (col("id") * 2).alias("detail"))
    )


def test_detects_hot_keys_by_frequency(as_if_large, rows):
    assert_same_rows(
        rows.filter(build_hot_key_predicate(rows, ["key"])).select("key").distinct(),
        [(0,), (None,)],
    )
    assert build_hot_key_predicate(rows, ["id"]) is None


def test_small_table_has_no_hot_keys(rows):
    assert build_hot_key_predicate(rows, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, rows, details, how):
    assert_same_rows(
        lookup(rows, details, "key", how, SkewHint(rows, "id")),
        collect_rows(rows.join(details, "key", how)),
    )


def test_salted_lookup_splits_hot_key_across_partitions(as_if_large, rows, details):
    joined_df = lookup(rows, details, "key", skew=SkewHint(rows, "id")).select(
        "detail", spark_partition_id().alias("task")
    )
    assert (
        max(row["count"] for row in joined_df.groupBy("task").count().collect())
        < 0.4 * NUM_ROWS
    )


def test_lookup_table_is_broadcast_only_below_threshold(spark, rows, details):
    assert "BroadcastHashJoin" in get_executed_plan(lookup(rows, details, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(lookup(rows, details, "key"))


def test_rejects_mismatched_join_key_types(rows, details):
    with pytest.raises(TypeError, match="key"):
        lookup(rows, details.withColumn("key", col("key").cast("int")), "key")


def test_small_batch_prefilters_large_table(spark, rows):
    batch_df = spark.range(5, 8).toDF("key")
    assert prefilter_for_batch(batch_df, rows, "key") is rows
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(
            prefilter_for_batch(batch_df, rows, "key"),
            collect_rows(rows.filter("key IN (5, 6, 7)")),
        )
        assert prefilter_for_batch(rows, rows, "key") is rows


def test_prefilter_uses_bloom_filter_when_batch_is_too_large_to_broadcast(
    spark, as_if_large
):
    df = materialize(
        spark.range(200_000).select(md5(col("id").cast("string")).alias("key"), "id")
    )
    filtered_df = prefilter_for_batch(materialize(df.filter("id % 40 = 0")), df, "key")
    assert (
        filtered_df.filter("id % 40 = 0").count() == 5_000
        and filtered_df.count() < 5_050
    )


def test_total_salt_buckets_are_bounded_by_partition_count(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tradehall.operators.skew.shuffle_partitions", lambda _: 2_000)
    words_df = spark.range(90_000).select(
        when(col("id") % 3 > 0, col("id") % 1_000).alias("word")
    )
    bucket_counts = dict(
        words_df.distinct().select("word", *parts_per_key(words_df, ["word"])).collect()
    )
    assert bucket_counts[None] >= 2_000 / 3 and min(bucket_counts.values()) > 1
    assert sum(bucket_counts.values()) <= 2 * SALT_BUCKETS_PER_PARTITION * 2_000


def test_detects_hot_keys_per_key_column(as_if_large, rows):
    rows = rows.withColumn(
        "other", when(col("id") % 3 == 0, 7).otherwise(col("id") - 1)
    )
    *bucket_counts, id_bucket_count = parts_per_key(rows, ["key"], ["other"], ["id"])
    hot_keys = [
        set(collect_rows(rows.filter(count > 1).select(key)))
        for key, count in zip(("key", "other"), bucket_counts)
    ]
    assert hot_keys == [{(0,), (None,)}, {(7,)}] and id_bucket_count is None


def test_skew_hint_samples_once_for_multiple_lookups(
    as_if_large, rows, details, monkeypatch
):
    sampling_spy = Mock(wraps=parts_per_key)
    monkeypatch.setattr("tradehall.operators.joins.parts_per_key", sampling_spy)
    skew_hint = SkewHint(rows, "id", key_columns=("key", "id"))
    first_join_df = lookup(rows, details, "key", "left_semi", skew_hint)
    second_join_df = lookup(
        first_join_df, details.toDF("id", "detail"), "id", "left_semi", skew_hint
    )
    assert_same_rows(
        second_join_df.select("id", "key"),
        collect_rows(rows.filter("id < 800 AND key < 800")),
    )
    assert sampling_spy.call_count == 1


def test_bloom_filter_computes_derived_key_once(spark, rows):
    digest = sha2(col("id").cast("string"), 256).alias("digest")
    filtered_df = apply_bloom_filter(
        rows.select(digest, "id"), materialize(spark.range(3).select(digest))
    )
    assert get_executed_plan(filtered_df).count("sha2(") == 1
    assert {row.id for row in filtered_df.collect()} == {0, 1, 2}
