"""Graph algorithms on edge tables. Progress is checkpointed, so a lost executor costs a few iterations at most."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tradehall.operators.joins import SkewHint, lookup
from tradehall.sources.scratch import materialize

# Target shard size when splitting a node's outgoing edges.
EDGES_PER_SHARD = 1_000
CHECKPOINT_INTERVAL = 4

_BASE_ID = -1


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. ``edges`` has ``source`` and ``target``.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until every node points
    directly to its root. Each iteration halves long chains, and the number of edges never grows.
    """
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("lower"),
    )
    links = materialize(links.filter(col("node") != col("lower")))
    while not _is_star_forest(links):
        links = materialize(_contract_stars(links))
    return nodes.join(links, "node", "left").select(
        "node", coalesce("lower", "node").alias("component")
    )


def _contract_stars(links: DataFrame) -> DataFrame:
    """Advance each link's lower endpoint to its smallest neighbour, then link both endpoints to the node's minimum."""
    next_hops = links.groupBy(col("node").alias("lower")).agg(
        F.min("lower").alias("next")
    )
    shortcuts = lookup(links, next_hops, "lower", skew=SkewHint(links, "node"))
    shortcuts = shortcuts.select(
        "node", "lower", coalesce("next", "lower").alias("next")
    )

    min_neighbours = shortcuts.groupBy("node").agg(F.min("next").alias("lowest"))
    child = when(col("next") == col("lowest"), col("node")).otherwise(col("next"))
    joined = lookup(shortcuts, min_neighbours, "node", skew=SkewHint(links, "lower"))
    return joined.select(child.alias("node"), col("lowest").alias("lower")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every non-root node appears in exactly one link."""
    endpoints = links.select(
        stack(lit(2), "node", lit(True), "lower", lit(False)).alias("node", "points")
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("inner")
    )
    return node_flags.filter(col("inner")).isEmpty()


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct (``source``, ``target``) edges with a ``weight``.

    Dangling nodes distribute their score across all nodes, so each score is the node's inflow plus a shared
    base score: (1 - total inflow) / node count. The base score is modelled as a virtual node substituted for
    either endpoint of every edge. Each iteration is then a join and a sum, with no global total to collect in
    between. Edges are partitioned once, and only scores, keyed by integer ID, are shuffled.
    """
    edges = materialize(edges)
    out_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(count("*") / EDGES_PER_SHARD).alias("shards"),
    )
    nodes = materialize(
        nodes.join(out_stats, "node", "left").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    base = struct(
        lit(_BASE_ID).alias("id"),
        lit(ceil(num_nodes / EDGES_PER_SHARD)).alias("shards"),
    )
    is_base = col("id") == _BASE_ID
    value = (
        when(is_base, (1 - col("inflow")) / num_nodes)
        .otherwise(col("inflow"))
        .alias("value")
    )
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    inflow = (damping * F.sum(col("value") * col("share"))).alias("inflow")

    inflows = nodes.sparkSession.range(1, numPartitions=1).select(
        inline(array(base)), lit(0.0).alias("inflow")
    )
    transitions = _build_sharded_transitions(nodes, edges, base).persist()
    try:
        for iteration in range(1, iterations + 1):
            contributions = transitions.join(
                inflows.select("id", all_shards, value), ["id", "shard"]
            )
            inflows = contributions.groupBy("to.id", "to.shards").agg(inflow)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                inflows = materialize(inflows)
    finally:
        transitions.unpersist()
    total_inflow = inflows.filter(is_base).select("inflow").scalar()
    score = zeroifnull("inflow") + (1 - zeroifnull(total_inflow)) / num_nodes
    return nodes.join(inflows, "id", "left").select("node", score.alias("score"))


def _build_sharded_transitions(
    nodes: DataFrame, edges: DataFrame, base: Column
) -> DataFrame:
    """Build the transition weights (``share``) from ``id`` to ``to`` per ``shard``, including the virtual base node."""
    node_ref = struct("id", "shards")
    sources = nodes.select(
        col("node").alias("source"), node_ref.alias("from"), "out_weight"
    )
    targets = nodes.select(col("node").alias("target"), node_ref.alias("to"))
    edges_with_source = lookup(
        edges, sources, "source", "inner", SkewHint(edges, "target")
    )
    return (
        lookup(edges_with_source, targets, "target", "inner", SkewHint(edges, "source"))
        .withColumn("from", explode(array("from", base)))
        .withColumn("to", explode(array("to", base)))
        .groupBy("from", "to")
        .agg(F.sum(col("weight") / col("out_weight")).alias("share"))
        .select(
            "from.id", pmod(xxhash64("to"), "from.shards").alias("shard"), "to", "share"
        )
        .repartition(max(len(edges.inputFiles()), 1), "id", "shard")
        .sortWithinPartitions("id", "shard")
    )
