import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, create_df_with_columns
from tradehall.operators import overlap
from tradehall.operators.itemsets import find_frequent_itemsets
from tradehall.operators.overlap import OverlapThresholds, find_overlapping_pairs
from tradehall.sources.scratch import materialize


def create_membership_df(spark, groups: list[list[int]]):
    return create_df_with_columns(
        spark,
        "item group",
        [(item, group_id) for group_id, items in enumerate(groups) for item in items],
    )


def brute_force_overlap_pairs(
    groups: list[list[int]], thresholds: OverlapThresholds
) -> list[tuple]:
    groups_by_item = defaultdict(set)
    for group_id, items in enumerate(groups):
        for item in items:
            groups_by_item[item].add(group_id)
    return [
        (item, other_item, len(a & b), len(a), len(b))
        for (item, a), (other_item, b) in combinations(
            sorted(groups_by_item.items()), 2
        )
        if len(a & b) >= max(thresholds.shared, thresholds.similarity * len(a | b))
        and min(len(a), len(b)) >= thresholds.groups
    ]


@pytest.mark.parametrize(
    "least",
    [
        OverlapThresholds(1),
        OverlapThresholds(3),
        OverlapThresholds(2, Fraction(1, 5)),
        OverlapThresholds(similarity=Fraction(3, 10), groups=3),
    ],
    ids=str,
)
def test_pruning_items_from_large_groups_preserves_all_pairs(
    spark, as_if_large, monkeypatch, least
):
    monkeypatch.setattr(overlap, "SMALL_GROUP", 4)
    monkeypatch.setattr(overlap, "TILE_SIDE", 7)
    rng = random.Random(5)
    groups = [
        rng.sample(range(70), size)
        for size in [70, 45, 45, 20, 9, 9, 5, 5, 5, *[4, 3, 2, 1] * 15]
    ]
    expected = brute_force_overlap_pairs(groups, least)
    assert expected
    assert_same_rows(
        find_overlapping_pairs(create_membership_df(spark, groups), least), expected
    )


def test_skips_pair_generation_for_group_containing_all_items(spark):
    # Enumerating this group's five billion pairs would take too long for the test to finish.
    large_group_df = spark.range(100_000).select(
        col("id").alias("item"), lit(-1).cast("long").alias("group")
    )
    membership_df = materialize(
        large_group_df.union(create_membership_df(spark, [[1, 2], [1, 2, 3], [4]]))
    )
    assert_same_rows(
        find_overlapping_pairs(membership_df, OverlapThresholds(2)),
        [(1, 2, 3, 3, 3), (1, 3, 2, 3, 2), (2, 3, 2, 3, 2)],
    )


def test_finds_frequent_itemsets_of_all_sizes(spark, either_size):
    rng = random.Random(8)
    groups = [rng.sample(range(14), rng.randint(1, 6)) for _ in range(60)] + [
        [1, 3, 5, 7, 9, 11]
    ] * 3
    support_counts = Counter(
        itemset
        for items in groups
        for size in range(2, 7)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (list(items), count) for items, count in support_counts.items() if count >= 3
    ]
    assert_same_rows(
        find_frequent_itemsets(create_membership_df(spark, groups), 3), expected
    )
