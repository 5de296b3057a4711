"""Pack tokenized documents into as few training sequences as possible, splitting only those that cannot fit.

``tokenize_and_chunk`` tokenizes, ``pack_chunks`` assigns each chunk a sequence and offset, and ``build_sequences``
concatenates the token ids. Chunks are hash-partitioned into groups of bounded size, so each group has the corpus's
length distribution. Groups are packed independently, which wastes about half a sequence per group of thousands.
"""

from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType

from tradehall.llm.batches import apply_text_udf, pack_runs, unpack_runs
from tradehall.llm.bin_packing import pack_sizes
from tradehall.llm.corpus import flatten_documents
from tradehall.llm.tokens import TOKEN_DTYPE, encoder_for
from tradehall.operators.skew import build_hot_key_predicate
from tradehall.sources.scratch import materialize

# Target tokens per group. Groups get fewer tokens if they would otherwise exceed the target chunk count.
TOKENS_PER_GROUP = 2**24
GROUP_PIECES = 100_000

# Bytes of text per tokenizer batch. Larger batches have a higher share of repeated words.
TOKENIZED_BYTES = 16 * 2**20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of ``capacity`` tokens; only the last may be shorter.

    Each chunk has ``doc_id``, its index ``piece``, its ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text yields one chunk containing only ``end_id``. Rows
    with a null or duplicate id are chunked normally, extra columns are ignored, and empty input gives empty output.
    ``tokenizer_path`` only needs to be readable on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder_for(tokenizer_json.value).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        bounds = np.concatenate(
            [
                *map(np.arange, offsets[:-1], offsets[1:], [capacity] * len(texts)),
                offsets[-1:],
            ]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(bounds, offsets), pack_runs(terminated_ids, bounds)
        )

    chunk_array = apply_text_udf(
        chunk_texts, "array<binary>", slice_bytes=TOKENIZED_BYTES
    )
    chunks = docs.select("doc_id", posexplode_outer(chunk_array).alias("piece", "ids"))
    length = (octet_length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("length")
    return chunks.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        length,
        "ids",
    )


def pack_chunks(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` in that sequence, preserving other columns.

    Every row gets its own position, including duplicates. Chunks of equal length are placed in ``doc_id`` and
    ``piece`` order. Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``.
    """
    nested = pieces.select(struct("*").alias("doc"), "doc_id", "piece", "length")
    materialized = materialize(nested.withColumn("row", monotonically_increasing_id()))
    is_valid = col("length").between(1, capacity)
    num_chunks, num_valid, num_tokens = materialized.agg(
        count("*"), count_if(is_valid), zeroifnull(F.sum("length"))
    ).first()
    if num_valid < num_chunks:
        raise ValueError(
            f"{num_chunks - num_valid} pieces are not from 1 to {capacity} tokens long"
        )
    num_groups = max(
        ceil(num_tokens / TOKENS_PER_GROUP), ceil(num_chunks / GROUP_PIECES), 1
    )

    # Salt hot doc ids with the materialized row id to avoid skew. All other chunks are grouped deterministically.
    is_hot = build_hot_key_predicate(materialized, ["doc_id"])
    salt = lit(None) if is_hot is None else when(is_hot, col("row"))
    bucketed = materialized.withColumn(
        "group", pmod(xxhash64("doc_id", "piece", salt), lit(num_groups))
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, num_groups, capacity)

    schema = (
        StructType([materialized.schema["doc"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed = bucketed.groupBy("group").applyInArrow(pack, schema)
    return flatten_documents(
        packed, sequence_id=col("sequence_id"), offset=col("offset")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``tokens``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        arrow_udf(_concat_token_ids, "array<int>")("parts.ids").alias("tokens"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_group(group: pa.Table, groups: int, capacity: int) -> pa.Table:
    group = group.sort_by([(name, "descending") for name in ("doc_id", "piece", "row")])
    lengths = group["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for bin_id, sizes in enumerate(pack_sizes(lengths, capacity)):
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            bin_ids[row], offsets[row] = bin_id, offset
            offset += size
    sequence_ids = bin_ids * groups + group["group"][0].as_py()
    return pa.table(
        {"doc": group["doc"], "sequence_id": sequence_ids, "offset": offsets}
    )


def _concat_token_ids(pieces: pa.Array) -> pa.Array:
    ids, offsets = unpack_runs(pieces.flatten(), TOKEN_DTYPE)
    ends = np.cumsum(pieces.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(offsets[np.append(0, ends)], ids.astype(np.int32))
