"""Approximate nearest neighbour search by Euclidean distance, merging results from one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors cannot cause skew.
The index is a regular table with one row per node, so it can be persisted, reloaded and searched repeatedly.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tradehall.llm.batches import sizes_to_offsets, concat_ranges
from tradehall.llm.hnsw import NO_NODE, HnswGraph
from tradehall.operators.ranking import top_n_per_key
from tradehall.sources.scratch import materialize

# Approximate maximum number of queries a task runs against one shard.
QUERIES_PER_BLOCK = 10_000

_INDEX_SCHEMA = "dimensions int, shard long, node int, level int, neighbours array<int>, vector array<double>, ids array<long>"
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HnswConfig:
    """HNSW settings. ``links`` is M and ``build_beam`` is efConstruction. A task holds one shard in memory."""

    links: int = 16
    build_beam: int = 100
    shard_size: int = 10_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.links < 2 or min(self.build_beam, self.shard_size) < 1:
            raise ValueError(
                "a graph needs at least two links per node, a beam and room for a vector"
            )


def build_index(embeddings: DataFrame, config: HnswConfig = HnswConfig()) -> DataFrame:
    """Build a sharded HNSW index from ``vec_id`` and ``embedding``. Identical vectors in a shard share one node.

    Rows are excluded if their id or vector is null, or the vector is empty, all zeros, or has a null or non-finite
    component. Vectors of different dimensions are indexed in separate graphs. Duplicate rows are indexed once, extra
    columns are ignored, and empty input produces an empty index that returns no results.
    """
    num_shards = max(ceil(embeddings.count() / config.shard_size), 1)

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, config)

    sharded = _filter_valid_embeddings(embeddings).withColumn(
        "shard", _hash_bucket(num_shards)
    )
    return materialize(
        sharded.groupBy("dimensions", "shard").applyInArrow(build, _INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 128
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact double-precision distance, with ties broken by the smaller id. A query matches only
    vectors of the same dimension and never its own id. Queries that ``build_index`` would exclude return no rows.
    Duplicate ids, in the queries or the index, are deduplicated by keeping the smallest distance.
    """
    valid_queries = materialize(_filter_valid_embeddings(queries))
    num_blocks = max(ceil(valid_queries.count() / QUERIES_PER_BLOCK), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(nodes, query_block, k, max(beam, k + 1))

    keys = "dimensions", "shard", "block"
    index_groups = index.withColumn("block", _explode_buckets(num_blocks)).groupBy(
        *keys
    )
    query_groups = (
        valid_queries.withColumn("block", _hash_bucket(num_blocks))
        .withColumn("shard", _explode_buckets(num_shards))
        .groupBy(*keys)
    )
    hits = index_groups.cogroup(query_groups).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_key(hits, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: isnotnull(x) & (F.abs(x) < float("inf")))
    is_valid = isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    return vectors.filter(is_valid).distinct().withColumn("dimensions", size("vector"))


def _hash_bucket(groups: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(groups))


def _explode_buckets(groups: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(groups - 1)))


def _flatten_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _build_shard(shard: pa.Table, config: HnswConfig) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, inverse = np.unique(
        _flatten_to_numpy(shard, "vector").reshape(shard.num_rows, -1),
        axis=0,
        return_inverse=True,
    )
    rng = np.random.default_rng(config.seed)
    insertion_order = rng.permutation(len(vectors))
    graph = HnswGraph.build(
        vectors[insertion_order], config.links, config.build_beam, rng
    )

    nodes = np.argsort(insertion_order)[inverse]
    ids = shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
    num_nodes, dimensions = vectors.shape
    return pa.table(
        {
            "dimensions": shard["dimensions"][:num_nodes],
            "shard": shard["shard"][:num_nodes],
            "node": np.arange(num_nodes, dtype=np.int32),
            "level": graph.levels.astype(np.int32),
            "neighbours": pa.ListArray.from_arrays(
                graph.first_rows * 2 * config.links, graph.neighbours.ravel()
            ),
            "vector": pa.ListArray.from_arrays(
                np.arange(num_nodes + 1) * dimensions, graph.vectors.ravel()
            ),
            "ids": pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(nodes)), ids),
        }
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    if nodes.num_rows == 0 or queries.num_rows == 0:
        return _HITS_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    levels = nodes["level"].to_numpy()
    vectors = _flatten_to_numpy(nodes, "vector").reshape(nodes.num_rows, -1)
    graph = HnswGraph(
        vectors,
        levels,
        _flatten_to_numpy(nodes, "neighbours").reshape(np.sum(levels + 1), -1),
    )
    ids = _flatten_to_numpy(nodes, "ids")
    id_counts = nodes["ids"].combine_chunks().value_lengths().to_numpy()
    # Only a node's k lowest ids can be in the top k. Keep one extra in case the query's own id is among them.
    id_offsets = sizes_to_offsets(id_counts)
    id_counts = np.minimum(id_counts, k + 1)

    query_vectors = _flatten_to_numpy(queries, "vector").reshape(queries.num_rows, -1)
    nearest: dict[int, list[tuple[float, int]]] = {}
    for query_id, query, node_ids in zip(
        queries["vec_id"].to_pylist(), query_vectors, graph.search(query_vectors, beam)
    ):
        node_ids = node_ids[node_ids != NO_NODE]
        scores = np.repeat(
            np.sqrt(np.square(vectors[node_ids] - query).sum(axis=1)),
            id_counts[node_ids],
        )
        candidates = zip(
            scores.tolist(),
            ids[concat_ranges(id_offsets[node_ids], id_counts[node_ids])].tolist(),
        )
        nearest[query_id] = _top_k_neighbours(
            [*nearest.get(query_id, ()), *candidates], query_id, k
        )
    hits = [
        (query_id, vec_id, score)
        for query_id, top_k in nearest.items()
        for score, vec_id in top_k
    ]
    return pa.Table.from_struct_array(pa.array(hits, pa.struct(_HITS_SCHEMA)))


def _top_k_neighbours(
    candidates: list[tuple[float, int]], query_id: int, k: int
) -> list[tuple[float, int]]:
    """Return the ``k`` lowest-scoring candidates, deduplicated by id and excluding ``query_id``."""
    best_scores: dict[int, float] = {}
    for score, vec_id in sorted(candidates):
        if len(best_scores) == k:
            break
        if vec_id != query_id:
            best_scores.setdefault(vec_id, score)
    return [(score, vec_id) for vec_id, score in best_scores.items()]
