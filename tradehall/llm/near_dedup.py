"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are separated out first. The remaining texts get signatures from consistent weighted sampling, and
texts that match on a band share an LSH bucket. Two texts in a bucket are linked by an edge if their exact weighted
Jaccard similarity meets the threshold, and each connected component forms a cluster.

The more near duplicates a text has, the lower its shingles' TF-IDF weights are relative to each duplicate's edits,
so TF-IDF alone would split large clusters. Texts are therefore also hashed and compared by raw shingle counts, which
are independent of the corpus. Count similarity also creates an edge, unless both texts have too much TF-IDF weight
outside their intersection, as with pages that share only boilerplate.

No candidate is discarded, but a bucket's pairs are never fully enumerated. Texts are compared in tiles of bounded
size, and pairs are skipped if they are already connected or their weights rule out a match.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tradehall.llm.batches import (
    sizes_to_offsets,
    pack_runs,
    concat_ranges,
    splitmix64_finalize,
    unpack_runs,
)
from tradehall.llm.corpus import content_hash, identity, text_or_empty
from tradehall.llm.shingles import WeightedBlock, map_weighted_blocks
from tradehall.llm.weighted_minhash import band_keys, weighted_samples
from tradehall.operators.graphs import connected_components
from tradehall.operators.joins import SkewHint, lookup
from tradehall.session import preferring
from tradehall.sources.scratch import materialize_and_clean_up, materialize

# Buckets are split into chunks of about CHUNK_TEXTS texts, or fewer if a chunk would exceed CHUNK_SHINGLES shingles.
CHUNK_TEXTS = 256
CHUNK_SHINGLES = 500_000

# Maximum number of duplicate ids to broadcast (about 50 MB in memory). Above this, the join shuffles the texts.
MAX_BROADCAST_IDS = 1_000_000

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PROFILE_SCHEMA = (
    "doc_id long, shared double, private double, shared_count double, private_count double, size long, "
    "buckets array<long>, shingles binary, weights binary, counts binary"
)
# Weights are 32-bit floats. This tolerance keeps rounding error from rejecting a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. The defaults miss 1 in 20,000 pairs at the threshold, and fewer at higher similarity."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    seed: int = 0

    def reached(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        return intersection >= union * (self.threshold - _ROUNDING_TOLERANCE)

    def links(
        self,
        intersection: np.ndarray,
        left_totals: np.ndarray,
        right_totals: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the text pairs that match. Each argument has one row of weights and one of counts."""
        is_similar = self.reached(
            intersection, left_totals + right_totals - intersection
        ).any(axis=0)
        return is_similar & self.reached(
            intersection[0], np.minimum(left_totals[0], right_totals[0])
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of ``docs`` that have the lowest id in their cluster or a null id, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    duplicate_ids = clusters.filter(col("doc_id") != col("class_id")).select(
        col("doc_id").alias("dropped")
    )
    if duplicate_ids.count() <= MAX_BROADCAST_IDS:
        duplicate_ids = broadcast(duplicate_ids)
    deduplicated = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["dropped"], "left_anti"
    )
    ids_are_unique = docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with the lowest id in its cluster as ``class_id``.

    The similarity threshold is inclusive. Long texts are not truncated. Texts with no words cluster only with their
    exact duplicates, treating null as empty. An id with multiple texts is linked through each of them, and rows
    with a null id are excluded. Extra columns are ignored, and empty input produces empty output.
    """
    valid_docs = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long").alias("doc_id"), "text"
    )
    with preferring(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_clean_up(
            docs.sparkSession, lambda: _compute_clusters(valid_docs, similarity)
        )


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    summary = _summarize_exact_duplicates(docs)
    profile_fn = partial(_build_profiles, similarity)
    profiles = materialize(
        map_weighted_blocks(
            docs, summary, similarity.shingle_words, profile_fn, _PROFILE_SCHEMA
        )
    )
    exact_edges = summary.select(
        col("identity.doc_id").alias("source"), col("original").alias("target")
    )
    edges = _find_similarity_edges(profiles, similarity).unionByName(exact_edges)
    clusters = connected_components(
        exact_edges.select(col("source").alias("node")).distinct(), edges
    )
    return clusters.select(
        col("node").alias("doc_id"), col("component").alias("class_id")
    )


def _summarize_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``bytes``, ``rows``, ``original`` (lowest id with the same text) and ``is_copy`` per ``identity``."""
    hashed = docs.select(
        identity(),
        content_hash().alias("address"),
        octet_length(text_or_empty()).alias("bytes"),
    )
    doc_stats = materialize(
        hashed.groupBy(hashed.columns).agg(count("*").alias("rows"))
    )
    canonical_ids = doc_stats.groupBy("address").agg(
        F.min("identity.doc_id").alias("original")
    )
    joined = lookup(
        doc_stats, canonical_ids, "address", skew=SkewHint(doc_stats, "identity")
    )
    is_copy = col("identity.doc_id") != col("original")
    return materialize(
        joined.select("identity", "bytes", "rows", "original", is_copy.alias("is_copy"))
    )


def _build_profiles(similarity: SimilarityConfig, block: WeightedBlock) -> pa.Table:
    """Compute weights, counts and LSH buckets for texts that overlap the rest of the corpus enough to match.

    Shingles unique to one text contribute only to the union, so they are collapsed into a single placeholder
    element weighted by their ``private`` total, which leaves all similarities unchanged.
    """
    doc_indices = block.shingles.owners
    num_docs = len(block.doc_ids)
    measures = block.weights, block.shingles.counts.astype(np.float32)
    shared = np.array(
        [
            np.bincount(doc_indices, measure * block.shared, num_docs)
            for measure in measures
        ],
        np.float64,
    )
    private = np.array(
        [
            np.bincount(doc_indices, measure * ~block.shared, num_docs)
            for measure in measures
        ],
        np.float64,
    )
    can_match = (shared > 0) & similarity.reached(shared, shared + private)
    doc_mask = can_match.any(axis=0)

    shingle_mask = block.shared & doc_mask[doc_indices]
    shingles = block.shingles.distinct[block.shingles.ids[shingle_mask]]
    weights = [measure[shingle_mask] for measure in measures]
    sizes = np.bincount(doc_indices[shingle_mask], minlength=num_docs)[doc_mask]
    offsets = sizes_to_offsets(sizes)
    doc_ids = block.doc_ids[doc_mask]
    shared = shared[:, doc_mask]
    private = private[:, doc_mask]
    placeholders = splitmix64_finalize(doc_ids.astype(np.uint64))

    buckets = [set() for _ in doc_ids]
    for measure, i in np.argwhere(can_match[:, doc_mask]):
        doc_slice = slice(offsets[i], offsets[i + 1])
        elements = np.append(shingles[doc_slice], placeholders[i])
        buckets[i] |= _compute_lsh_buckets(
            elements,
            np.append(weights[measure][doc_slice], private[measure, i]),
            similarity,
        )
    return pa.table(
        {
            "doc_id": doc_ids,
            "shared": shared[0],
            "private": private[0],
            "shared_count": shared[1],
            "private_count": private[1],
            "size": sizes,
            "buckets": pa.array(map(sorted, buckets), pa.list_(pa.int64())),
            "shingles": pack_runs(shingles, offsets),
            "weights": pack_runs(weights[0], offsets),
            "counts": pack_runs(weights[1], offsets),
        }
    )


def _compute_lsh_buckets(
    elements: np.ndarray, weights: np.ndarray, similarity: SimilarityConfig
) -> set[int]:
    num_samples = similarity.bands * similarity.samples_per_band
    signature = weighted_samples(
        elements[weights > 0], weights[weights > 0], num_samples, similarity.seed
    )
    return set(band_keys(signature, similarity.bands).tolist())


def _find_similarity_edges(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough edges to connect every pair of matching texts that share a bucket.

    The first pass compares texts within each chunk of a bucket. The bucket's most representative text (the leader)
    is replicated to every chunk, which connects the chunks of a large cluster. The second pass compares only the
    texts still disconnected from the leader against the bucket's other chunks.
    """
    members = materialize(_get_bucket_members(profiles, similarity))
    chunk = _chunk_id("chunks")
    is_leader = col("doc_id") == col("leader")
    assignments = members.select(
        "bucket",
        explode(
            when(is_leader, _all_chunk_ids("chunks")).otherwise(array(chunk))
        ).alias("tile"),
        "doc_id",
        col("doc_id").alias("component"),
        lit(True).alias("probes"),
    )
    edges = materialize(_verify_candidates(assignments, profiles, similarity))

    multi_chunk = members.filter(col("chunks") > 1)
    if multi_chunk.isEmpty():
        return edges
    components = connected_components(
        multi_chunk.select(col("doc_id").alias("node")).distinct(), edges
    )
    multi_chunk = materialize(
        multi_chunk.join(components.withColumnRenamed("node", "doc_id"), "doc_id")
    )
    return edges.unionByName(
        _verify_candidates(_assign_cross_chunk_tiles(multi_chunk), profiles, similarity)
    )


def _get_bucket_members(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each bucket's texts, ``leader`` and number of ``chunks``, deduplicating buckets with the same texts."""
    total_columns = "shared", "private", "shared_count", "private_count"
    exploded = profiles.select(
        "doc_id", *total_columns, "size", explode("buckets").alias("bucket")
    )
    total_weight = col("shared") + col("private")
    buckets = (
        exploded.groupBy("bucket")
        .agg(
            count("*").alias("texts"),
            bit_xor(xxhash64("doc_id")).alias("roster"),
            min_by("doc_id", col("private") / total_weight).alias("leader"),
            F.min(total_weight).alias("lightest"),
            F.min(col("shared_count") + col("private_count")).alias("shortest"),
            _num_chunks(count("*"), F.sum("size")).alias("chunks"),
        )
        .filter(col("texts") > 1)
        .dropDuplicates(["texts", "roster", "lightest"])
    )
    members = lookup(
        exploded, materialize(buckets), "bucket", "inner", SkewHint(exploded, "doc_id")
    )
    # Jaccard upper bound: intersection <= shared weight, and union >= private weight + the other text's total weight.
    can_match = similarity.reached(col("shared"), col("lightest") + col("private"))
    can_match |= similarity.reached(
        col("shared_count"), col("shortest") + col("private_count")
    )
    return members.filter(can_match | (col("doc_id") == col("leader"))).select(
        "bucket", "doc_id", "size", "leader", "chunks"
    )


def _assign_cross_chunk_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles pairing each chunk of texts outside the leader's component with every chunk of the bucket."""
    skew = SkewHint(members, "doc_id")
    leaders = members.filter(col("doc_id") == col("leader")).select(
        "bucket", col("component").alias("main")
    )
    flagged = lookup(members, leaders.distinct(), "bucket", "inner", skew)
    flagged = flagged.withColumn("stray", col("component") != col("main"))
    num_probe_chunks = _num_chunks(count("*"), F.sum("size")).alias("stray_chunks")
    unresolved_buckets = (
        flagged.filter(col("stray")).groupBy("bucket").agg(num_probe_chunks)
    )
    candidates = lookup(flagged, unresolved_buckets, "bucket", "inner", skew)

    probe_side = candidates.filter(col("stray")).withColumns(
        {
            "row": _chunk_id("stray_chunks"),
            "column": explode(_all_chunk_ids("chunks")),
            "probes": lit(True),
        }
    )
    target_side = candidates.withColumns(
        {
            "row": explode(_all_chunk_ids("stray_chunks")),
            "column": _chunk_id("chunks"),
            "probes": lit(False),
        }
    )
    tile = col("row") * col("chunks") + col("column")
    return probe_side.unionByName(target_side).select(
        "bucket", tile.alias("tile"), "doc_id", "component", "probes"
    )


def _num_chunks(num_texts: Column, shingles: Column) -> Column:
    return least(
        num_texts, ceil(greatest(num_texts / CHUNK_TEXTS, shingles / CHUNK_SHINGLES))
    )


def _chunk_id(num_chunks_col: str) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), col(num_chunks_col))


def _all_chunk_ids(num_chunks_col: str) -> Column:
    return sequence(lit(0), col(num_chunks_col) - 1)


def _verify_candidates(
    assignments: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    tiles = assignments.join(profiles.drop("buckets"), "doc_id").groupBy(
        "bucket", "tile"
    )
    return tiles.applyInArrow(find_edges, "source long, target long")


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's probe texts with its other texts and emit one edge for each merge of two components."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    shared = np.stack([tile["shared"].to_numpy(), tile["shared_count"].to_numpy()])
    private = np.stack([tile["private"].to_numpy(), tile["private_count"].to_numpy()])
    components = tile["component"].to_numpy().copy()
    totals = shared + private
    weights, offsets = unpack_runs(tile["weights"], np.float32)
    counts, _ = unpack_runs(tile["counts"], np.float32)
    vocabulary, columns = np.unique(
        unpack_runs(tile["shingles"], np.uint64)[0], return_inverse=True
    )

    sources, targets = [], []
    unvisited = np.ones(len(doc_ids), bool)
    probe_vector = np.zeros(len(vocabulary))
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        unvisited[probe] = False
        can_match = similarity.links(
            np.minimum(shared, shared[:, [probe]]), totals, totals[:, [probe]]
        )
        candidates = np.flatnonzero(
            unvisited & can_match & (components != components[probe])
        )
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        entries = concat_ranges(offsets[candidates], sizes[candidates])
        entry_columns = columns[entries]
        starts = sizes_to_offsets(sizes[candidates])[:-1]
        intersections = []
        for values in (weights, counts):
            probe_vector[columns[probe_slice]] = values[probe_slice]
            intersections.append(
                np.add.reduceat(
                    np.minimum(probe_vector[entry_columns], values[entries]), starts
                )
            )
        probe_vector[columns[probe_slice]] = 0

        matches = candidates[
            similarity.links(
                np.stack(intersections), totals[:, candidates], totals[:, [probe]]
            )
        ]
        merged_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, merged_components)] = components[probe]
        sources += [doc_ids[probe]] * len(merged_components)
        targets += doc_ids[matches[first_indices]].tolist()
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )
