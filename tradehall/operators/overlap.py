"""Exact set-similarity join for items with groups in common, such as products that share baskets or buyers.

A self-join on group would be quadratic in the size of the largest group. Prefix filtering (Chaudhuri, Ganti
and Kaushik, ICDE 2006) avoids this without false negatives: two items that share n groups must also co-occur
outside the n - 1 largest groups of either. Each item's largest groups (its suffix) are therefore skipped
during candidate generation and probed only to verify the resulting candidates.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tradehall.operators.joins import SkewHint, lookup
from tradehall.session import shuffle_partitions
from tradehall.sources.scratch import materialize

# Groups up to this size produce so few pairs that prefix filtering costs more than it saves.
SMALL_GROUP = 64

# After prefix filtering, large groups are self-joined in square tiles of about this many items per side.
TILE_SIDE = 256


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum thresholds for a pair of items to qualify.

    ``shared`` applies to the number of common groups, ``similarity`` to the Jaccard similarity of the items'
    group sets, and ``groups`` to each item's group count.
    """

    shared: int = 1
    similarity: Fraction = Fraction(0)
    groups: int = 1

    def is_reached_by(self, shared: Column) -> Column:
        """Return a predicate for whether item structs ``a`` and ``b`` qualify with ``shared`` groups in common."""
        numerator, denominator = self.similarity.as_integer_ratio()
        union_size = col("a.groups") + col("b.groups") - shared
        return (shared >= self.shared) & (
            shared * denominator >= union_size * numerator
        )

    def needed_by(self, groups: Column) -> Column:
        """Return the minimum overlap that an item with a group count of ``groups`` needs in any qualifying pair."""
        numerator, denominator = self.similarity.as_integer_ratio()
        overlap_with_smallest = (
            (groups + self.groups) * numerator / (numerator + denominator)
        )
        return greatest(
            lit(self.shared),
            ceil(groups * numerator / denominator),
            ceil(overlap_with_smallest),
        )


def find_overlapping_pairs(
    members: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return qualifying pairs (``item`` < ``other``) with ``shared``, ``item_groups`` and ``other_groups`` counts.

    ``members`` must be a materialized table of distinct (``item``, ``group``) pairs.
    """
    items = members.groupBy("item").agg(count("*").alias("groups"))
    items = items.filter(col("groups") >= max(thresholds.groups, thresholds.shared))
    large_groups = materialize(
        members.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > SMALL_GROUP)
    )
    if large_groups.isEmpty():
        eligible_members = lookup(
            members, items, "item", "inner", SkewHint(members, "group")
        )
        entries = eligible_members.select("group", struct(*items.columns).alias("side"))
        pair_counts = _count_cooccurrences(
            _find_cooccurrences(entries, entries, ["group"]), thresholds
        )
    else:
        pair_counts = _count_with_large_groups(members, items, large_groups, thresholds)
    return pair_counts.filter(thresholds.is_reached_by(col("shared"))).select(
        "a.item",
        col("b.item").alias("other"),
        "shared",
        col("a.groups").alias("item_groups"),
        col("b.groups").alias("other_groups"),
    )


def find_connecting_pairs(
    members: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return qualifying (``item``, ``other``) pairs with the same connected components as ``find_overlapping_pairs``.

    Items are equivalent if they have the same group count and differ only in singleton groups. Equivalent items
    have the same matches, so if they also match each other, the smallest represents the whole clique.
    """
    group_flags = members.groupBy("group").agg((count("*") > 1).alias("in_company"))
    flagged = lookup(members, group_flags, "group", skew=SkewHint(members, "item"))
    # Identify each set of non-singleton groups by a 128-bit digest.
    digest = (
        bit_xor(when(col("in_company"), xxhash64(lit(seed), "group")))
        for seed in range(2)
    )
    counts = count("*").alias("groups"), count_if("in_company").alias("shared")
    signature = struct(*counts, array(*digest).alias("set"))
    signatures = (
        flagged.groupBy("item").agg(signature.alias("a")).withColumn("b", col("a"))
    )
    qualifies = thresholds.is_reached_by(col("a.shared")) & (
        col("a.groups") >= thresholds.groups
    )
    candidates = materialize(
        signatures.filter(qualifies).select("item", col("a").alias("kind"))
    )

    representatives = candidates.groupBy("kind").agg(F.min("item").alias("other"))
    duplicates = lookup(
        candidates, representatives, "kind", skew=SkewHint(candidates, "item")
    ).filter(col("item") != col("other"))
    duplicates = materialize(duplicates.select("item", "other"))
    deduplicated = materialize(
        lookup(members, duplicates, "item", "left_anti", SkewHint(members, "group"))
    )
    return (
        find_overlapping_pairs(deduplicated, thresholds)
        .select("item", "other")
        .union(duplicates)
    )


def _find_cooccurrences(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Pair up items that share a join key. Each key identifies a small group or a tile, so fan-out is bounded."""
    pairs = left.select(*keys, col("side").alias("a")).join(
        right.select(*keys, col("side").alias("b")), keys
    )
    return pairs.filter(col("a.item") < col("b.item")).select("a", "b")


def _count_cooccurrences(
    cooccurrences: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Count co-occurrences per pair, pruning pairs whose group counts differ too much to qualify."""
    candidates = cooccurrences.filter(
        thresholds.is_reached_by(least("a.groups", "b.groups"))
    )
    return candidates.groupBy("a", "b").agg(count("*").alias("shared"))


def _count_with_large_groups(
    members: DataFrame,
    items: DataFrame,
    large_groups: DataFrame,
    thresholds: OverlapThresholds,
) -> DataFrame:
    """Compute exact ``shared`` counts for a superset of the qualifying pairs, using prefix filtering."""
    salt_by_item = SkewHint(members, "item")
    salt_by_group = SkewHint(members, "group")
    large_group_members = materialize(
        lookup(members, large_groups, "group", "inner", salt_by_item)
    )
    items = materialize(_with_size_limits(items, large_group_members, thresholds))

    def with_item_stats(memberships: DataFrame) -> DataFrame:
        return lookup(memberships, items, "item", "inner", salt_by_group).withColumn(
            "side", struct(*items.columns)
        )

    small_entries = with_item_stats(
        lookup(members, large_groups, "group", "left_anti", salt_by_item)
    )
    large_entries = with_item_stats(large_group_members)
    in_prefix = col("size") <= col("limit")
    pairs = _find_cooccurrences(small_entries, small_entries, ["group"]).union(
        _find_tiled_cooccurrences(large_entries.filter(in_prefix))
    )

    # A pair's count is complete for group sizes up to the lower of its two limits. Any remaining shared
    # group is in the suffix of the item with that limit.
    a_has_lower_limit = col("a.limit") <= col("b.limit")
    probe_item = when(a_has_lower_limit, col("a")).otherwise(col("b"))
    other_item = when(a_has_lower_limit, col("b")).otherwise(col("a"))
    candidates = materialize(
        _count_cooccurrences(pairs, thresholds).filter(
            thresholds.is_reached_by(col("shared") + probe_item.skipped)
        )
    )
    probe_pairs = candidates.select(
        "a", "b", probe_item["item"].alias("item"), other_item["item"].alias("partner")
    )
    suffixes = large_entries.filter(~in_prefix).select("item", "group")
    probes = lookup(
        probe_pairs, suffixes, "item", "inner", SkewHint(probe_pairs, "partner")
    )
    matches = lookup(
        probes,
        large_group_members.select(col("item").alias("partner"), "group"),
        ["partner", "group"],
        "left_semi",
    )
    return (
        candidates.union(matches.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )


def _with_size_limits(
    items: DataFrame, large_group_members: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Add each item's maximum prefix group size (``limit``) and its number of groups above that size (``skipped``).

    The window covers an item's distinct group sizes, of which there are at most sqrt(2 N) for N memberships.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("item").orderBy(desc("size"))
    )
    in_suffix = col("this_large") < thresholds.needed_by(col("groups"))
    return (
        items.join(large_group_members.groupBy("item", "size").count(), "item", "left")
        .withColumn("this_large", cumulative_count)
        .groupBy("item", "groups")
        .agg(
            F.max(when(~in_suffix, col("size")).otherwise(SMALL_GROUP)).alias("limit"),
            F.sum(when(in_suffix, col("count")).otherwise(0)).alias("skipped"),
        )
    )


def _find_tiled_cooccurrences(entries: DataFrame) -> DataFrame:
    """Find co-occurrences in large groups, distributing each self-join across tasks as a square grid of tiles."""
    entries = materialize(entries.select("group", "side"))
    tile_counts = entries.groupBy("group").agg(
        ceil(count("*") / TILE_SIDE).alias("tiles")
    )
    with_tiles = lookup(
        entries, tile_counts, "group", "inner", SkewHint(entries, "side")
    )
    tile_index = pmod(xxhash64("side.item"), "tiles")
    all_indices = explode(sequence(lit(0), col("tiles") - 1))
    keys = ["group", "row", "column"]
    left = with_tiles.select(
        "group", "side", tile_index.alias("row"), all_indices.alias("column")
    )
    right = with_tiles.select(
        "group", "side", all_indices.alias("row"), tile_index.alias("column")
    )
    # Tiles are small but expensive to join, so Spark must not coalesce their partitions by size.
    num_partitions = shuffle_partitions(entries.sparkSession)
    return _find_cooccurrences(
        left.repartition(num_partitions, *keys),
        right.repartition(num_partitions, *keys),
        keys,
    )
