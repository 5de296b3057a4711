"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. Each result is written to Parquet and read back, so losing an executor requires
recomputing at most part of one stage.

Stages drop extra columns and return empty output for empty input. See each stage's operator for how it handles
nulls, long texts, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tradehall.llm.corpus import DOCUMENTS, LABELS
from tradehall.llm.cotraining import cotrain
from tradehall.llm.line_dedup import drop_common_lines
from tradehall.llm.mixing import mix_sources
from tradehall.llm.near_dedup import drop_near_duplicates
from tradehall.llm.queries import build_packing_layout, production_mix
from tradehall.sources.extract import Extract
from tradehall.sources.scratch import materialize_and_clean_up


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and the extract's labels."""
    return cotrain(docs, Extract(spark, sf_dir).read(LABELS)).filter(
        DOCUMENTS.conform(docs)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and recompute ``n_chars``. Documents left empty are kept."""
    cleaned_df = drop_common_lines(DOCUMENTS.conform(docs))
    return DOCUMENTS.conform(cleaned_df.withColumn("n_chars", length("text")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each document zero to two times with its original id."""
    return mix_sources(DOCUMENTS.conform(docs), production_mix())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences. Duplicate documents are packed once per occurrence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = Extract(spark, sf_dir).read(DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
