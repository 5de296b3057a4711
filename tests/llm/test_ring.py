import re
import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, shiftrightunsigned, when, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_corpus_df,
    write_table,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tradehall.llm import queries
from tradehall.llm.corpus import DOCUMENTS
from tradehall.llm.ring import HashRing, assign_shards, write_shards


def compute_reference_placements(
    positions: list[tuple[int, int]], ring: HashRing
) -> list[tuple[int, int, int]]:
    capacities = ring.capacities(len(positions))
    loads = Counter()
    placements = []

    def try_assign(key: int, point_index: int) -> bool:
        shard = ring.points[point_index % len(ring.points)][1]
        if loads[shard] == capacities[shard]:
            return False
        placements.append((key, shard, loads[shard]))
        loads[shard] += 1
        return True

    start_points = sorted(
        (bisect_left(ring.points, (position, 0)) % len(ring.points), position, key)
        for key, position in positions
    )
    overflow = [
        (start_index, key)
        for start_index, _, key in start_points
        if not try_assign(key, start_index)
    ]
    for point_index, key in overflow:
        while not try_assign(key, point_index):
            point_index += 1
    return placements


def assert_contiguous_and_balanced(
    placements: list[tuple[int, int]], num_shards: int
) -> None:
    loads = Counter(shard for shard, _ in placements)
    assert sorted(placements) == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1


@pytest.mark.parametrize(
    "ring",
    [HashRing(7, 3), HashRing(7, 3, slack=0.2), HashRing(1, 1)],
    ids=["tight", "slack", "single"],
)
def test_shard_assignment_matches_reference(spark, ring):
    keys_df = spark.range(1_000).toDF("doc_id")
    positions = collect_rows(
        keys_df.withColumn("position", shiftrightunsigned(xxhash64("doc_id"), 1))
    )
    assert_same_rows(
        assign_shards(keys_df.repartition(3), ring),
        compute_reference_placements(positions, ring),
    )


@pytest.mark.parametrize(("slack", "most"), [(0.0, 0.08), (0.2, 0.03)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most):
    keys_df = spark.range(40_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(keys_df, HashRing(num_shards, slack=slack)).drop("slot")
        for num_shards in (40, 41)
    )
    assert 0.02 < after_df.exceptAll(before_df).count() / 40_000 < most


def test_hot_key_overflow_keeps_shards_balanced(spark, as_if_large):
    skewed_key = when(col("id") % 3 > 0, col("id")).alias("doc_id")
    sharded_df = assign_shards(
        add_conflicting_columns(spark.range(3_001).select(skewed_key)), HashRing(10, 8)
    )
    assert_contiguous_and_balanced(collect_rows(sharded_df.select("shard", "slot")), 10)
    assert sharded_df.filter("position != 'extra' OR `a.b` != 'extra'").isEmpty()


def test_edge_case_rows_are_sized_and_sharded_without_python_udfs(spark, tmp_path):
    sharded_df = queries.ring_shards(
        spark, write_table(tmp_path, DOCUMENTS, EDGE_CASE_ROWS)
    )
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(payload) + 16, zlib.crc32(payload), "rows", None)
        for doc_id, payload in encoded_rows
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)
    assert_contiguous_and_balanced(
        collect_rows(sharded_df.select("shard", "slot")), queries.NUM_SHARDS
    )
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop", get_executed_plan(sharded_df)
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_corpus_df(spark, EDGE_CASE_ROWS), HashRing(2)),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(7))


@pytest.mark.parametrize("arguments", [(0,), (2, 0), (2, 2, -0.1), (10**6,)])
def test_rejects_invalid_ring_parameters(arguments):
    with pytest.raises(ValueError, match="ring"):
        HashRing(*arguments)
