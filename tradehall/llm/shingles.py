"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many shingles as words, so they are never exploded into rows. Documents are partitioned into
blocks of bounded size, and the hash range into the same number of shards. Each block sends each shard one packed
request with its distinct shingles and their counts, and the shard responds with the global totals. A shingle
therefore costs one entry per block, however common it is. When there are so many shards that requests would be
tiny, they are routed through relays, each of which merges the requests of several blocks for a range of shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
    zeroifnull,
)

from tradehall.llm.batches import (
    hash_strings,
    sizes_to_offsets,
    pack_runs,
    concat_ranges,
    splitmix64_finalize,
    split_words,
    unpack_runs,
)
from tradehall.llm.corpus import identity, text_or_empty

BLOCK_BYTES = 6 * 2**20

# Maximum requests per block, so each request still carries dozens of shingles.
MAX_RECEIVERS = 2**14

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 32
# A shard holds about a million shingles at any corpus size, so this many hash bytes suffice to distinguish them.
_KEY_BYTES = 6
# Counts are exact up to 2^24 texts, and beyond that have the same precision as the weights.
_COUNT_DTYPE = np.dtype("<f4")
_REQUEST_SCHEMA = "sender long, receiver long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, receiver long, frequencies binary"


@dataclass(frozen=True)
class ShingleMatrix:
    """A sparse count matrix in coordinate (COO) format, sorted by text and then shingle.

    Text ``owners[i]`` contains shingle ``distinct[ids[i]]`` ``counts[i]`` times.
    """

    distinct: np.ndarray
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleMatrix:
        """Count case-insensitive shingles of ``width`` words. A shorter text yields one shingle of all its words."""
        words = split_words(texts)
        # Zero-pad after each text so shingles do not cross text boundaries.
        padded = np.zeros(len(words.ids) + width * len(texts), np.uint64)
        padded[np.arange(len(words.ids)) + width * words.owners] = hash_strings(
            pc.utf8_lower(words.distinct)
        )[words.ids]
        shingles_per_text = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(
            words.offsets[:-1] + width * np.arange(len(texts)), shingles_per_text
        )
        factors = splitmix64_finalize(np.arange(1, width + 1, dtype=np.uint64)) | 1
        shingles = splitmix64_finalize(
            sum(
                padded[starts + offset] * factor
                for offset, factor in enumerate(factors)
            )
        )

        distinct, ids = np.unique(shingles, return_inverse=True)
        coords, counts = np.unique(
            np.repeat(np.arange(len(texts)), shingles_per_text) << 32 | ids,
            return_counts=True,
        )
        return cls(distinct, coords & 0xFFFFFFFF, coords >> 32, counts)


@dataclass(frozen=True)
class WeightedBlock:
    """TF-IDF weights for the entries of ``shingles``. ``shared`` marks those also found in another corpus text."""

    doc_ids: np.ndarray
    shingles: ShingleMatrix
    weights: np.ndarray
    shared: np.ndarray


def map_weighted_blocks(
    docs: DataFrame,
    doc_stats: DataFrame,
    width: int,
    func: Callable[[WeightedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each TF-IDF weighted block of ``docs``. The texts are shuffled once.

    ``doc_stats`` has one row per document ``identity``, with its size ``bytes``, row count ``rows`` and duplicate
    flag ``is_copy``. Duplicates are excluded so they do not lower the original's weights. For N texts, a shingle
    with term frequency tf and document frequency df has weight tf * (1 + ln(N / df)).

    Identical rows hash to the same block. If they would overflow it, the input is deduplicated first, at the cost
    of one more shuffle.
    """
    duplicate_bytes = (col("rows") - 1) * (col("bytes") + _ROW_BYTES)
    total_bytes, num_texts, is_skewed = doc_stats.agg(
        zeroifnull(F.sum("bytes")),
        count_if(~col("is_copy")),
        bool_or(duplicate_bytes > BLOCK_BYTES),
    ).first()
    num_blocks = max(
        ceil(total_bytes / BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_receivers = min(num_blocks, MAX_RECEIVERS)

    # A null-text row is a tombstone that removes the document with its tag from the block, avoiding a join of all texts.
    texts = docs.select(identity(), make_valid_utf8(text_or_empty()).alias("text"))
    tombstones = doc_stats.where(col("is_copy")).select("identity")
    tag = xxhash64("identity")
    combined = (texts.distinct() if is_skewed else texts).unionByName(
        tombstones, allowMissingColumns=True
    )
    blocks = combined.select(
        pmod(tag, lit(num_blocks)).alias("block"),
        tag.alias("tag"),
        "identity.doc_id",
        "text",
    )

    def request_frequencies(block: pa.Table) -> pa.Table:
        _, shingles = _read_block(block, width)
        receiver_ids = (shingles.distinct >> 32) * num_receivers >> 32
        return _build_requests(
            block["block"][0].as_py(),
            receiver_ids,
            shingles.distinct,
            np.bincount(shingles.ids),
        )

    def weight_and_apply(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, shingles = _read_block(block, width)
        frequencies = _unpack_frequencies(responses)[shingles.ids]
        weights = shingles.counts * (1 + np.log(num_texts / frequencies))
        return func(
            WeightedBlock(
                doc_ids, shingles, weights.astype(np.float32), frequencies > 1
            )
        )

    responses = _resolve_frequency_requests(
        blocks.groupBy("block").applyInArrow(request_frequencies, _REQUEST_SCHEMA),
        relays=ceil(num_blocks / num_receivers),
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(weight_and_apply, schema)
    )


def _read_block(block: pa.Table, width: int) -> tuple[np.ndarray, ShingleMatrix]:
    tags = pd.Index(block["tag"].to_numpy())
    tombstones = tags[block["text"].is_null().to_numpy()]
    unique_docs = block.filter(~tags.isin(tombstones) & ~tags.duplicated())
    return unique_docs["doc_id"].to_numpy(), ShingleMatrix.of(
        unique_docs["text"].combine_chunks(), width
    )


def _resolve_frequency_requests(requests: DataFrame, relays: int) -> DataFrame:
    """Return the global document frequencies for each request.

    If ``relays`` is 1, each receiver is a single shard. Otherwise it is that many relays feeding that many shards.
    """
    if relays == 1:
        return requests.groupBy("receiver").applyInArrow(
            _sum_frequencies, _RESPONSE_SCHEMA
        )

    def forward_requests(asked: pa.Table) -> pa.Table:
        relay = asked["relay"][0].as_py()
        keys, ids = np.unique(_keys(asked), return_inverse=True)
        receiver_ids = (
            relay - relay % relays + ((keys >> (8 * _KEY_BYTES - 32)) * relays >> 32)
        )
        return _build_requests(
            relay,
            receiver_ids,
            keys,
            np.bincount(ids, unpack_runs(asked["counts"], _COUNT_DTYPE)[0]),
        )

    def forward_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            asked,
            _unpack_frequencies(responses)[
                np.unique(_keys(asked), return_inverse=True)[1]
            ],
        )

    routed = requests.withColumn(
        "relay", col("receiver") * relays + col("sender") % relays
    )
    totals = _resolve_frequency_requests(
        routed.groupBy("relay").applyInArrow(forward_requests, _REQUEST_SCHEMA),
        relays=1,
    )
    return (
        routed.groupBy("relay")
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(forward_responses, _RESPONSE_SCHEMA)
    )


def _sum_frequencies(asked: pa.Table) -> pa.Table:
    ids = pd.factorize(_keys(asked))[0]
    return _build_responses(
        asked, np.bincount(ids, unpack_runs(asked["counts"], _COUNT_DTYPE)[0])[ids]
    )


def _build_requests(
    sender: int, receiver_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one request per receiver, with the low bytes of its ``keys`` and their ``counts``.

    ``receiver_ids`` must be sorted in ascending order.
    """
    receivers, sizes = np.unique(receiver_ids, return_counts=True)
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    return pa.table(
        {
            "sender": np.full(len(receivers), sender, np.int64),
            "receiver": receivers.astype(np.int64),
            "keys": pack_runs(np.ascontiguousarray(low_bytes), sizes_to_offsets(sizes)),
            "counts": pack_runs(counts.astype(_COUNT_DTYPE), sizes_to_offsets(sizes)),
        }
    )


def _keys(asked: pa.Table) -> np.ndarray:
    low_bytes = unpack_runs(asked["keys"], np.uint8)[0].reshape(-1, _KEY_BYTES)
    return np.pad(low_bytes, [(0, 0), (0, 8 - _KEY_BYTES)]).view("<u8").ravel()


def _build_responses(asked: pa.Table, frequencies: np.ndarray) -> pa.Table:
    """Split the ``frequencies`` of all requested keys into one response per request in ``asked``."""
    _, offsets = unpack_runs(asked["counts"], _COUNT_DTYPE)
    packed = pack_runs(frequencies.astype(_COUNT_DTYPE), offsets)
    return asked.select(["sender", "receiver"]).append_column("frequencies", packed)


def _unpack_frequencies(responses: pa.Table) -> np.ndarray:
    """Return the frequencies of one sender's keys, in ascending key order."""
    return unpack_runs(responses.sort_by("receiver")["frequencies"], _COUNT_DTYPE)[0]
