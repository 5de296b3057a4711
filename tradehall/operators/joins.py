"""Skew-aware many-to-one joins, used for all lookups by token, login, account or product."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tradehall.operators.skew import parts_per_key
from tradehall.session import estimate_input_bytes, is_broadcastable
from tradehall.sources.scratch import materialize

# Prefiltering pays off when the batch's input size in bytes is at most this fraction of the table's.
PREFILTER_THRESHOLD = 0.25

# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets within a single word.
BLOOM_FILTER_WORDS = 2**21
BLOOM_BITS_PER_KEY = 4

_SALT, _HASH = "_salt", "_key_hash"


class SkewHint:
    """Salting configuration for the hot keys of one or more lookups.

    Hot keys are detected in ``source``, the materialized upstream table, to avoid recomputing intermediate
    transformations. Their rows are salted by hashing the ``spread_by`` column, which, unlike a random salt,
    assigns a row to the same partition when a task is retried.

    For successive lookups on several ``key_columns``, the hot keys of all columns are detected in one pass.
    """

    def __init__(
        self, source: DataFrame, spread_by: str, key_columns: Sequence[str] = ()
    ):
        self.source = source
        self.spread_by = spread_by
        self.key_columns = key_columns
        self._salts: dict[tuple[str, ...], Column | None] = {}

    def salts(self, *keys: str) -> Column | None:
        """Return an expression for each key's salt bucket count, or None if there are no hot keys."""
        if keys not in self._salts:
            uncached = sorted(
                {keys, *((name,) for name in self.key_columns)} - self._salts.keys()
            )
            self._salts.update(zip(uncached, parts_per_key(self.source, *uncached)))
        return self._salts[keys]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skew: SkewHint | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` only if it is estimated to be small. Otherwise, skew is handled in two ways:

    * With ``skew``, each hot key is salted in proportion to its row count, and only its lookup rows are replicated.
    * Adaptive query execution splits any partition that is still too large. This requires that both sides come
      directly from a shuffle and that no downstream step, such as an aggregation on the same key, relies on the
      join's partitioning. The salt is therefore always a join key, which gives the join its own shuffles.

    ``how`` must be inner or one of the left join types. Join keys must have the same type on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            df.schema[key].dataType.simpleString()
            != lookup_df.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"the two sides of a look-up differ in the type of {key}")
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, keys, how)

    row_salt = lookup_salt = xxhash64(*keys)
    num_buckets = skew.salts(*keys) if skew else None
    if num_buckets is not None:
        row_salt = pmod(xxhash64(skew.spread_by), num_buckets).cast("int")
        lookup_salt = explode(sequence(lit(0), num_buckets - 1))
    salted = df.withColumn(_SALT, row_salt)
    return salted.join(
        lookup_df.withColumn(_SALT, lookup_salt), [*keys, _SALT], how
    ).drop(_SALT)


def prefilter_for_batch(batch: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Return a superset of the rows in ``table`` whose join keys appear in ``batch``.

    Spark cannot broadcast the preserved side of an outer or anti join, so even a tiny batch would shuffle all
    of ``table``. Instead, filter the table in one scan without a shuffle: by a semi join if the batch's keys are
    small enough to broadcast, or by a Bloom filter otherwise.
    """
    if is_broadcastable(table):
        return table
    if is_broadcastable(batch):
        return materialize(
            table.join(batch.select(*keys).distinct(), list(keys), "left_semi").select(
                *table.columns
            )
        )
    if estimate_input_bytes(batch) > PREFILTER_THRESHOLD * estimate_input_bytes(table):
        return table
    return materialize(
        apply_bloom_filter(
            table,
            batch.select(*(col(key).cast(table.schema[key].dataType) for key in keys)),
        )
    )


def apply_bloom_filter(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``table`` to the keys in ``keys_df`` without shuffling it. The result may include false positives.

    Uses a blocked Bloom filter of at most ``BLOOM_FILTER_WORDS`` words. The columns of ``keys_df`` must have
    the same names and types in ``table``.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = shiftrightunsigned(_HASH, 6 * BLOOM_BITS_PER_KEY) % BLOOM_FILTER_WORDS
    bit_offsets = (
        shiftright(_HASH, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = (
        keys_df.select(key_hash.alias(_HASH))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    # Without the generator, Spark would recompute a derived key for each use of its hash in the join condition.
    hashed = table.withColumn(_HASH, explode_outer(array(key_hash)))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return hashed.join(broadcast(words), might_contain, "left_semi").drop(_HASH)
