"""Corpus table schemas and helpers for joining per-document decisions back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex, xxhash64
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType

from tradehall.operators.joins import lookup
from tradehall.table import Table, optional, required

DOCUMENTS = Table(
    "documents",
    (
        required("doc_id", LongType()),
        optional("text", StringType()),
        optional("lang", StringType()),
        optional("source", StringType()),
        optional("n_chars", LongType()),
    ),
)
LABELS = Table(
    "labels",
    (
        required("doc_id", LongType()),
        optional("quality", IntegerType()),
        optional("toxic", IntegerType()),
    ),
)
EMBEDDINGS = Table(
    "embeddings",
    (required("vec_id", LongType()), optional("embedding", ArrayType(FloatType()))),
)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def content_hash() -> Column:
    """Return the 32-byte SHA-256 digest of a document's text."""
    return unhex(sha2(text_or_empty(), 256))


def identity(*extra_cols: str) -> Column:
    """Build a composite key of the ID and a hash of the text and ``extra_cols``, as IDs may be null or duplicated."""
    return struct(
        "doc_id", xxhash64(text_or_empty(), *extra_cols).alias("content")
    ).alias("identity")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, join_key: Column
) -> DataFrame:
    """Join each document to its one decision on ``join_key``, nesting it in ``doc`` to avoid column name collisions."""
    return lookup(
        docs.select(struct("*").alias("doc"), join_key), decisions, "identity"
    )


def flatten_documents(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing fields with same-named ``result_cols`` and appending the rest."""
    remaining_cols = dict(result_cols)
    field_names = df.schema["doc"].dataType.names
    doc_cols = [
        remaining_cols.pop(name.lower(), col("doc")[name]).alias(name)
        for name in field_names
    ]
    return df.select(
        *doc_cols, *(column.alias(name) for name, column in remaining_cols.items())
    )
