"""Incremental, reversible deduplication of lines shared by many documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The index tracks the exact document
frequency of each key by its 128-bit digest. Keys that reach the threshold are *common* and are also inserted into
their shard's cuckoo filter, costing a few bytes each. Lookups probe the filters first and verify only the hits
against the exact counts. Unlike a Bloom filter, a cuckoo filter supports deletion: when deleting documents takes a
key below the threshold, its fingerprint is removed and its lines are no longer dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType
from xxhash import xxh3_128_digest

from tradehall.llm.batches import apply_text_udf, split_lines
from tradehall.llm.corpus import identity, flatten_documents, join_decisions
from tradehall.llm.cuckoo import CuckooFilter, FilterFullError
from tradehall.operators.joins import SkewHint, lookup, prefilter_for_batch
from tradehall.session import shuffle_partitions
from tradehall.sources.extract import Extract
from tradehall.sources.scratch import materialize_and_clean_up, materialize
from tradehall.table import Table, optional, required

# Approximate maximum number of keys a task probes against one filter.
PROBES_PER_GROUP = 2_000_000

_SETTINGS = Table(
    "settings",
    (required("min_documents", IntegerType()), required("shards", IntegerType())),
)
_MEMBERS = Table(
    "members",
    (
        optional("doc_id", LongType()),
        required("content", LongType()),
        required("digests", ArrayType(BinaryType())),
    ),
)
_COUNTS = Table(
    "counts", (required("digest", BinaryType()), required("documents", LongType()))
)
_FILTERS = Table(
    "filters",
    (required("shard", IntegerType()), required("fingerprints", BinaryType())),
)
_STATE_TABLES = (_MEMBERS, _COUNTS, _FILTERS)


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove lines whose key appears in at least ``min_documents`` documents. See ``LineIndex.strip``."""

    def find_common_lines() -> DataFrame:
        index = LineIndex.empty(docs.sparkSession, min_documents).insert(docs)
        return index.common_lines(index.members)

    return _strip_common_lines(
        docs, materialize_and_clean_up(docs.sparkSession, find_common_lines)
    )


@dataclass(frozen=True)
class LineIndex:
    """Immutable index snapshot. Updates return a new snapshot, so a failed job leaves the previous one intact.

    ``members`` stores each document's per-line keys, so a document can be deleted without its text. ``counts`` is
    an append-only table of deltas that sum to each key's document frequency; saving compacts it. An update scans
    both, but shuffles only the affected documents and keys, and updates filters only for keys crossing the threshold.
    """

    min_documents: int
    shards: int
    members: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int = 10, shards: int | None = None
    ) -> LineIndex:
        """Create an empty index, with one shard per shuffle partition by default."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = (table.empty(spark) for table in _STATE_TABLES)
        return cls(min_documents, shards or shuffle_partitions(spark), *tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        extract = Extract(spark, folder)
        return cls(*extract.read(_SETTINGS).first(), *map(extract.read, _STATE_TABLES))

    def save(self, folder: str) -> None:
        """Write this snapshot to a new folder. Settings are written last, so a partial write cannot be loaded."""
        spark = self.members.sparkSession
        settings = _SETTINGS.of(spark, [(self.min_documents, self.shards)])
        dataframes = self.members, self.reference_counts(), self.filters, settings
        for table, df in zip((*_STATE_TABLES, _SETTINGS), dataframes, strict=True):
            df.write.parquet(Extract(spark, folder).path(table))

    def reference_counts(self) -> DataFrame:
        """Return the ``digest`` of every indexed key and the number of ``documents`` that contain it."""
        return _sum_document_counts(self.counts).filter(col("documents") > 0)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index that includes ``docs``. Idempotent: each (id, text) pair is counted only once."""
        incoming = _to_index_members(docs).select(_member_key(), "digests")
        existing = prefilter_for_batch(
            incoming, self.members.select(_member_key()), "identity"
        )
        new_members = incoming.dropDuplicates(["identity"]).join(
            existing, "identity", "left_anti"
        )
        new_members = materialize(new_members.select("identity.*", "digests"))
        return self._recounted(
            self.members.unionByName(new_members), new_members, step=1
        )

    def delete(self, ids: DataFrame) -> LineIndex:
        """Return a new index as if no document with a ``doc_id`` in ``ids`` had been inserted."""
        # Wrap the id in a struct to make the join null-safe.
        join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("id")
        delete_ids = materialize(ids.select(join_key).distinct())
        members = self.members.select("*", join_key)
        deleted = prefilter_for_batch(delete_ids, members, "id").join(
            delete_ids, "id", "left_semi"
        )
        return self._recounted(
            members.join(delete_ids, "id", "left_anti").drop("id"), deleted, step=-1
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from every row of ``docs``, indexed or not, and add ``n_lines`` and ``n_dropped``.

        Every occurrence of a common line is removed, including the first, so no tie-breaking is needed. Blank lines
        are always kept. Null or empty text counts as one blank line and is returned empty, as is text with every
        line removed. Long texts are not truncated. Duplicate rows and null ids are processed normally, extra
        columns pass through unless they collide with an output column, and empty input produces empty output.
        """
        return _strip_common_lines(
            docs,
            materialize_and_clean_up(
                docs.sparkSession,
                lambda: self.common_lines(materialize(_to_index_members(docs))),
            ),
        )

    def common_lines(self, members: DataFrame) -> DataFrame:
        """Return the ``identity`` of each document with common lines and their zero-based indices as ``dropped``.

        ``members`` must be materialized and have the same columns as ``self.members``.
        """
        lines = members.select(
            _member_key(), posexplode("digests").alias("line", "digest")
        ).filter(isnotnull("digest"))
        lines_to_drop = lookup(
            lines,
            self._common_among(lines),
            "digest",
            "left_semi",
            SkewHint(lines, "identity"),
        )
        return lines_to_drop.groupBy("identity").agg(
            collect_set("line").alias("dropped")
        )

    def _recounted(
        self, members: DataFrame, changed: DataFrame, step: int
    ) -> LineIndex:
        """Adjust key counts by ``step`` per ``changed`` member and update filters for keys crossing the threshold."""
        # Cast to string: Spark deduplicates strings by hashing, but binary values by pairwise comparison.
        digests = changed.select(
            explode(array_distinct(col("digests").cast("array<string>"))).alias(
                "digest"
            )
        )
        references = digests.dropna().select(col("digest").cast("binary"))
        deltas = materialize(
            references.groupBy("digest").agg((count("*") * step).alias("documents"))
        )
        joined = deltas.join(
            self._counts_of(deltas).withColumnRenamed("documents", "before"),
            "digest",
            "left",
        )
        old_count = zeroifnull("before")
        was_common = old_count >= self.min_documents
        is_common = old_count + col("documents") >= self.min_documents
        filter_updates = joined.filter(was_common != is_common).select(
            *self._address(), is_common.alias("enters")
        )
        filters = _update_filters(self.filters, filter_updates)
        return replace(
            self,
            members=members,
            counts=self.counts.unionByName(deltas),
            filters=filters,
        )._regrown()

    def _regrown(self) -> LineIndex:
        """Return an index with each overflowed filter rebuilt from the counts, sized for twice its current keys."""
        overflowed = self.filters.filter(isnull("fingerprints")).select("shard")
        if overflowed.isEmpty():
            return self
        # Safe to broadcast: at most one integer per shard.
        counts = self.counts.select("*", *self._address()).join(
            broadcast(overflowed), "shard", "left_semi"
        )
        keys = self._common(_sum_document_counts(counts)).select(
            *self._address(), lit(True).alias("enters")
        )
        return replace(
            self,
            filters=_update_filters(
                self.filters.filter(isnotnull("fingerprints")), keys
            ),
        )

    def _counts_of(self, keys: DataFrame) -> DataFrame:
        """Return the ``documents`` count for each ``digest`` in ``keys`` that has rows in the counts table."""
        return _sum_document_counts(
            prefilter_for_batch(keys, self.counts, "digest").join(
                keys, "digest", "left_semi"
            )
        )

    def _common(self, totals: DataFrame) -> DataFrame:
        return totals.filter(col("documents") >= self.min_documents).select("digest")

    def _common_among(self, lines: DataFrame) -> DataFrame:
        """Return the common digests in ``lines``, probing each distinct digest only once."""
        num_groups = max(ceil(lines.count() / (self.shards * PROBES_PER_GROUP)), 1)
        group = pmod(F.hash("digest"), lit(num_groups)).alias("group")
        probe_keys = (
            lines.select("digest").distinct().select("digest", *self._address(), group)
        )
        filters = self.filters.withColumn(
            "group", explode(sequence(lit(0), lit(num_groups - 1)))
        )
        cogrouped = probe_keys.groupBy("shard", "group").cogroup(
            filters.groupBy("shard", "group")
        )
        hits = materialize(cogrouped.applyInArrow(_probe_filter, "digest binary"))
        return materialize(self._common(self._counts_of(hits)))

    def _address(self) -> tuple[Column, Column]:
        """Return columns for a digest's shard and its 64-bit key in that shard's filter."""
        key = xxhash64("digest")
        return pmod(key, lit(self.shards)).cast("int").alias("shard"), key.alias("key")


def _sum_document_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("digest").agg(F.sum("documents").alias("documents"))


def _strip_common_lines(docs: DataFrame, common_lines: DataFrame) -> DataFrame:
    join_key = identity().cast("struct<doc_id: long, content: long>").alias("identity")
    joined = join_decisions(docs, common_lines, join_key).select(
        "doc", "doc.text", "dropped"
    )
    stripped = apply_text_udf(
        _drop_lines, "text string, n_lines long, n_dropped long", col("dropped")
    )
    output_columns = {
        name: col("stripped")[name] for name in ("text", "n_lines", "n_dropped")
    }
    return flatten_documents(
        joined.select("doc", stripped.alias("stripped")), **output_columns
    )


def _to_index_members(docs: DataFrame) -> DataFrame:
    """Convert ``docs`` to the members schema, replacing text with per-line key digests (null for blank lines)."""
    digests = apply_text_udf(_hash_lines, "array<binary>").alias("digests")
    return _MEMBERS.conform(
        docs.select(identity(), digests).select("identity.*", "digests")
    )


def _member_key() -> Column:
    return struct("doc_id", "content").alias("identity")


def _hash_lines(texts: pa.Array) -> pa.Array:
    lines = split_lines(texts)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.distinct)).cast(
        pa.large_binary()
    )
    digests = pa.array(
        [xxh3_128_digest(key) if key else None for key in keys.to_pylist()], pa.binary()
    )
    return pa.ListArray.from_arrays(lines.offsets, digests.take(lines.ids))


def _update_filters(filters: DataFrame, keys: DataFrame) -> DataFrame:
    cogrouped = keys.groupBy("shard").cogroup(filters.groupBy("shard"))
    return materialize(
        cogrouped.applyInArrow(_update_shard_filter, _FILTERS.schema.toNullable())
    )


def _update_shard_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Insert keys flagged ``enters`` into a shard's filter and delete the rest. Fingerprints are null on overflow."""
    if keys.num_rows == 0:
        return stored
    hashes = keys["key"].to_numpy()
    is_insert = keys["enters"].to_numpy()
    if stored.num_rows == 0:
        fingerprints = CuckooFilter.holding(hashes[is_insert]).to_bytes()
    else:
        cuckoo_filter = CuckooFilter.from_bytes(stored["fingerprints"][0].as_py())
        cuckoo_filter.delete(hashes[~is_insert])
        try:
            cuckoo_filter.insert(hashes[is_insert])
            fingerprints = cuckoo_filter.to_bytes()
        except FilterFullError:
            fingerprints = None
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "fingerprints": pa.array([fingerprints], pa.binary()),
        }
    )


def _probe_filter(asked: pa.Table, stored: pa.Table) -> pa.Table:
    hit_mask = np.zeros(asked.num_rows, bool)
    if stored.num_rows:
        hit_mask = CuckooFilter.from_bytes(stored["fingerprints"][0].as_py()).may_hold(
            asked["key"].to_numpy()
        )
    return asked.select(["digest"]).filter(hit_mask)


def _drop_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    rows = []
    for text, line_indices in zip(texts.to_pylist(), dropped.to_pylist()):
        lines, drop_indices = text.split("\n"), set(line_indices or ())
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in drop_indices
        )
        rows.append((cleaned_text, len(lines), len(drop_indices)))
    return pa.array(
        rows,
        pa.struct(
            {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        ),
    )
