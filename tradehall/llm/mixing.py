"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is its source's target divided by its source's size. These values are
accumulated into a running sum per source and shifted by one random offset. A document is emitted once for each
integer that its interval of the sum crosses, so its copy count is always its expectation rounded up or down.
Documents are sorted by size, which keeps the sampled word count within one document of the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tradehall.llm.batches import apply_text_udf, word_lists
from tradehall.llm.corpus import identity, flatten_documents, join_decisions
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import total, with_row_number, with_running_aggregates
from tradehall.sources.scratch import materialize

# Expected copies use fixed-point units of 1 / COPY_SCALE, so results do not depend on summation order.
COPY_SCALE = 2**24


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``total_share`` times the corpus word count, with each source capped at ``max_epochs``.

    ``weight`` is an expression over ``source`` (name), ``source_size`` (word count) or ``source_rank``
    (zero-based, in code point order with nulls last). Null or negative weights are treated as 0.
    """

    weight: Column
    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin by ``source_rank``."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("source_rank") % len(weights)).cast("int"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from ``plan_mix``."""
    # Duplicate rows of a document share the same ``copies``, and ``extra`` of them get one additional copy.
    min_copies = F.min("copies")
    extra = F.sum("copies") - min_copies * count("*")
    counts = materialize(
        _sample(docs, config)
        .groupBy("identity")
        .agg(min_copies.alias("copies"), extra.alias("extra"))
    )
    explode_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    mixed = (
        join_decisions(docs, counts, identity("source"))
        .select("doc", explode_copies)
        .select("doc")
    )
    remainders = counts.filter(col("extra") > 0)
    return flatten_documents(
        mixed
        if remainders.isEmpty()
        else mixed.union(_select_extra_copies(docs, materialize(remainders)))
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` and ``copies`` for each row.

    Null is treated as a regular source, and a source with no words gets target 0 and no copies. Ties on size are
    broken by a seeded hash. Duplicate rows are sampled as separate documents. Texts are not truncated, and null
    text is treated as empty. Null ids are sampled normally, extra columns are ignored, and empty input produces
    empty output.
    """
    return _sample(docs, config).select(
        "identity.doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count proportional to each source's weight, redistributing any excess over its cap."""
    ranked = with_row_number(
        sources.withColumn("last", isnull("source")),
        [],
        ["last", "source"],
        "source_rank",
        0,
    )
    weighted = materialize(
        ranked.withColumn("weight", greatest(config.weight.cast("double"), lit(0.0)))
    )
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")

    # Water-filling: the rate (words per unit of weight) never decreases, and converges once no new source is capped.
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * rate >= cap
        total_words, capped_words, uncapped_weight, num_capped = weighted.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, col("source_size")))),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return weighted.select(
                *sources.columns, least(weight * rate, cap).alias("target")
            )
        rate = max(
            rate,
            (total_words * config.total_share - capped_words * config.max_epochs)
            / uncapped_weight,
        )
        prev_num_capped = num_capped


def _sample(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's ``identity`` and ``copies``. A materialized row id distributes and orders duplicate rows."""
    size = apply_text_udf(_count_words, "long").alias("size")
    word_counts = docs.select(identity("source"), struct("source").alias("key"), size)
    doc_sizes = materialize(
        word_counts.withColumn("row", monotonically_increasing_id())
    )
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(sources.select("*", "key.source"), config).drop(
        "source"
    )

    expected_copies = zeroifnull(
        F.round(COPY_SCALE * try_divide("target", "source_size"))
    ).cast("long")
    joined = lookup(doc_sizes, targets, "key", skew=SkewHint(doc_sizes, "row"))
    joined = joined.withColumns(
        {"expected": expected_copies, "lot": xxhash64(lit(config.seed), "identity")}
    )
    cumulative = with_running_aggregates(
        joined,
        ["key"],
        ["size", "lot", "row"],
        doc_sizes,
        before=total(col("expected")),
    )

    start = (
        col("before") + pmod(xxhash64(lit(config.seed), "key"), lit(COPY_SCALE))
    ) % COPY_SCALE
    return cumulative.withColumn(
        "copies", floor((start + col("expected")) / COPY_SCALE)
    )


def _select_extra_copies(docs: DataFrame, remainders: DataFrame) -> DataFrame:
    """Select the first ``extra`` rows of each ``identity`` in ``remainders``, ordered by a hash of all columns."""
    duplicates = join_decisions(docs, remainders, identity("source")).filter(
        isnotnull("extra")
    )
    hashed = materialize(
        duplicates.withColumn("tie", xxhash64(col("doc").cast("string")))
    )
    ranked = with_row_number(hashed, ["identity"], ["tie"], "number")
    return ranked.filter(col("number") <= col("extra")).select("doc")


def _count_words(texts: pa.Array) -> pa.Array:
    return word_lists(texts).value_lengths().fill_null(0).cast(pa.int64())
