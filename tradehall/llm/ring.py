"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a hash ring. A key's primary shard owns the first node clockwise from the
key's hash. Keys are first assigned to their primary shard, in ring order and up to its capacity. Overflow keys
then move clockwise to the first node whose shard has spare capacity.

Keys on the same arc (between two adjacent nodes) share a probe sequence, so overflow can be computed from per-arc
counts alone. A key's rank within its arc then determines its shard and slot. Rows are processed without UDFs.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tradehall.llm.corpus import flatten_documents
from tradehall.operators.ordered import with_row_number

# Bounds the collected and broadcast data, which is a few small rows per virtual node.
MAX_VIRTUAL_NODES = 2**19

_RING_BITS = 63


class _ArcSegment(NamedTuple):
    """Maps the hashes from ``low`` to ``high``, within one of the ring's equal-width cells, to an arc."""

    cell: int
    low: int
    high: int
    arc: int


class _ShardAllocation(NamedTuple):
    """Assigns an arc's keys ranked ``first`` to ``last`` to a shard, starting at ``first_slot``."""

    arc: int
    first: int
    last: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with ``slack`` as its fraction of spare capacity.

    With no slack, shard loads differ by at most one row. With some, fewer rows are reassigned.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack that is not negative"
            )
        if self.shards * self.virtual_nodes > MAX_VIRTUAL_NODES:
            raise ValueError(
                f"a ring has at most {MAX_VIRTUAL_NODES} points; use fewer virtual nodes"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """The position and shard of every virtual node, in clockwise order. Arc i ends at point i."""
        nodes = (
            (shard, node)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        return sorted(
            (_hash_to_position(f"{shard}/{node}"), shard) for shard, node in nodes
        )

    def capacities(self, num_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            num_rows + ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered contiguously from 0.

    The result is independent of input order and partitioning. Null is treated as an ordinary key. Rows with
    duplicate keys each get a slot, with ties broken by a full-row hash, and may overflow into different shards,
    so loads stay bounded under key skew. Other columns pass through unchanged, except existing ``shard`` or
    ``slot`` columns. Empty input gives empty output.
    """
    spark = df.sparkSession
    cell_shift = _RING_BITS - len(ring.points).bit_length()
    position = shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)
    hashed = df.select(struct("*").alias("doc"), position.alias("position"))
    with_arc = (
        hashed.withColumn("cell", shiftright("position", cell_shift))
        .join(
            _build_lookup_table(
                spark, _ArcSegment, list(_split_arcs(ring, cell_shift))
            ),
            "cell",
        )
        .filter(col("position").between(col("low"), col("high")))
        .select("doc", "position", "arc")
    )
    arc_sizes = dict(with_arc.groupBy("arc").count().collect())

    with_tiebreaker = with_arc.withColumn("tie", xxhash64(col("doc").cast("string")))
    allocated = (
        with_row_number(with_tiebreaker, ["arc"], ["position", "tie"], "rank", first=0)
        .join(
            _build_lookup_table(
                spark, _ShardAllocation, _allocate_arcs(ring, arc_sizes)
            ),
            "arc",
        )
        .filter(col("rank").between(col("first"), col("last")))
    )
    slot = col("first_slot") + col("rank") - col("first")
    return flatten_documents(allocated, shard=col("shard").cast("int"), slot=slot)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory. Each shard's files, sorted by name, are in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _hash_to_position(name: str) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) >> (
        64 - _RING_BITS
    )


def _split_arcs(ring: HashRing, cell_shift: int) -> Iterator[_ArcSegment]:
    """Split arcs at the boundaries of equal-width cells so a key's arc can be looked up with an equi-join."""
    positions = [position for position, _ in ring.points]
    cell_ends = range((1 << cell_shift) - 1, 1 << _RING_BITS, 1 << cell_shift)
    low = 0
    for high in sorted({*positions, *cell_ends}):
        yield _ArcSegment(
            high >> cell_shift, low, high, bisect_left(positions, high) % len(positions)
        )
        low = high + 1


def _allocate_arcs(
    ring: HashRing, arc_sizes: Mapping[int, int]
) -> list[_ShardAllocation]:
    """Allocate each arc's keys to shards.

    Every allocation exhausts an arc or fills a shard, so there are at most ``len(ring.points) + ring.shards``.
    """
    capacities = ring.capacities(sum(arc_sizes.values()))
    loads = [0] * ring.shards
    allocated = dict.fromkeys(sorted(arc_sizes), 0)
    allocations = []

    def allocate(arc: int, point: int) -> None:
        _, shard = ring.points[point % len(ring.points)]
        count = min(arc_sizes[arc] - allocated[arc], capacities[shard] - loads[shard])
        if count:
            allocations.append(
                _ShardAllocation(
                    arc, allocated[arc], allocated[arc] + count - 1, shard, loads[shard]
                )
            )
            allocated[arc] += count
            loads[shard] += count

    for arc in allocated:
        allocate(arc, arc)
    # Nodes skipped for one arc are still full for the next, so probing never needs to backtrack.
    point = 0
    for arc in allocated:
        point = max(point, arc)
        allocate(arc, point)
        while allocated[arc] < arc_sizes[arc]:
            point += 1
            allocate(arc, point)
    return allocations


def _build_lookup_table(
    spark: SparkSession, record_type: type[NamedTuple], records: Sequence[tuple]
) -> DataFrame:
    """Build a broadcast table from integer ``records``, passed as a single JSON literal to keep the plan small."""
    encoded = spark.sql("VALUES (?) AS constant(records)", [json.dumps(records)])
    table = encoded.select(
        explode(from_json("records", "array<array<long>>")).alias("record")
    )
    return broadcast(
        table.select(
            *(
                col("record")[i].alias(name)
                for i, name in enumerate(record_type._fields)
            )
        )
    )
