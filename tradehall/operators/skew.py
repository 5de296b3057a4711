"""Detection of hot keys, which have too many rows for a single task."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tradehall.session import is_broadcastable, shuffle_partitions

SAMPLE_FRACTION = 0.01

# Minimum number of salt buckets a hot key gets for each partition's worth of its rows.
SALT_BUCKETS_PER_PARTITION = 8


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that fill at least half an average shuffle partition, or None if none do."""
    [fractions] = _estimate_hot_key_fractions(rows, [keys])
    return xxhash64(*keys).isin(list(fractions)) if fractions else None


def parts_per_key(rows: DataFrame, *key_sets: Sequence[str]) -> list[Column | None]:
    """Return a salt bucket count expression for each set of key columns, or None for sets without hot keys.

    Hot keys get buckets in proportion to their fraction of ``rows``, which is scanned once for all sets. Other
    keys get one bucket. Counts are rounded up to powers of two, so a set's hot keys use a total of at most
    2 * ``SALT_BUCKETS_PER_PARTITION`` buckets per partition.
    """
    total_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return [
        _salt_bucket_count(keys, fractions, total_buckets)
        for keys, fractions in zip(
            key_sets, _estimate_hot_key_fractions(rows, key_sets)
        )
    ]


def _salt_bucket_count(
    keys: Sequence[str], fractions: Mapping[int, float], total_buckets: int
) -> Column | None:
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, fraction in fractions.items():
        hashes_by_bucket_count[2 ** ceil(log2(fraction * total_buckets))].append(
            key_hash
        )
    cases = [
        when(xxhash64(*keys).isin(hashes), count)
        for count, hashes in hashes_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _estimate_hot_key_fractions(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, float]]:
    """For each set of key columns, map each hot key's hash to its estimated fraction of the rows.

    Sampling is safe because hot keys only affect partitioning, never results. Each set has at most twice as
    many hot keys as there are shuffle partitions. Broadcastable tables need no skew handling and are skipped.
    """
    fractions = [{} for _ in key_sets]
    if is_broadcastable(rows):
        return fractions
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    sample = rows.select(*dict.fromkeys(chain(*key_sets))).sample(
        SAMPLE_FRACTION, seed=0
    )
    hashes = sample.select(posexplode(array([xxhash64(*keys) for keys in key_sets])))
    repeated_keys = (
        hashes.select(struct("*").alias("key"))
        .rollup("key")
        .count()
        .filter(col("count") > 1)
    )
    counts = dict(
        repeated_keys.orderBy(desc("count")).take(max_hot_keys * len(key_sets) + 1)
    )
    sample_size = counts.pop(None, 0) // len(key_sets)
    for (set_index, key_hash), count in counts.items():
        if count * max_hot_keys >= sample_size:
            fractions[set_index][key_hash] = count / sample_size
    return fractions
