"""Queries that run each corpus operator with production settings on the full tables of an extract."""

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from tradehall.llm import (
    cotraining,
    host_rules,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    pseudonyms,
)
from tradehall.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, text_or_empty
from tradehall.llm.ring import HashRing, assign_shards
from tradehall.llm.secret_scan import BASE_RULES, BlobLedger
from tradehall.sources.extract import Extract
from tradehall.sources.scratch import scratch_path

NUM_SHARDS = 40
QUERY_SAMPLE_INTERVAL = 100
SEQUENCE_LENGTH = 4096
EOD_TOKEN_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

PSEUDONYM_KEY_ENV_VAR = "TRADEHALL_PSEUDONYM_KEY"


def production_mix() -> mixing.MixConfig:
    return mixing.MixConfig(
        mixing.cycled_weights((5, 2, 1)), total_share=1.5, max_epochs=2
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = packing.tokenize_and_chunk(
        docs, str(tokenizer_path), EOD_TOKEN_ID, SEQUENCE_LENGTH
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def host_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality rule signals and verdict, using its source as the host."""
    return host_rules.evaluate_documents(Extract(spark, sf_dir).read(DOCUMENTS))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of the remaining text."""
    cleaned = line_dedup.drop_common_lines(
        Extract(spark, sf_dir).read(DOCUMENTS).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the lowest id in its cluster of exact and near duplicates."""
    return near_dedup.cluster_near_duplicates(Extract(spark, sf_dir).read(DOCUMENTS))


def ring_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot. Shard row counts differ by at most one."""
    size = octet_length(text_or_empty()).cast("long") + 16
    checksum = crc32(text_or_empty().cast("binary"))
    docs = (
        Extract(spark, sf_dir)
        .read(DOCUMENTS)
        .select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, HashRing(NUM_SHARDS))
    return sharded.select(
        *docs.columns, lit("rows").alias("law"), "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = mixing.plan_mix(Extract(spark, sf_dir).read(DOCUMENTS), production_mix())
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's per-view and combined probability of being high quality, and whether it is kept."""
    docs, labels = map(Extract(spark, sf_dir).read, (DOCUMENTS, LABELS))
    scored = cotraining.cotrain(docs, labels).score(docs)
    return scored.select("doc_id", "score", "kept", "content_score", "metadata_score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, searching all embeddings."""
    embeddings = Extract(spark, sf_dir).read(EMBEDDINGS)
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of every document chunk in the training sequences."""
    return build_packing_layout(Extract(spark, sf_dir).read(DOCUMENTS))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms.

    Unless the environment variable named by ``PSEUDONYM_KEY_ENV_VAR`` holds a secret, this is a test run with a
    predictable key, and its output must not be released.
    """
    key = sha256(os.environ.get(PSEUDONYM_KEY_ENV_VAR, "").encode()).digest()
    pseudonymized = pseudonyms.pseudonymize(
        Extract(spark, sf_dir).read(DOCUMENTS).select("doc_id", "text"), key
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("spans").cast("long").alias("n_replaced"), "spans"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""
    docs = Extract(spark, sf_dir).read(DOCUMENTS).select("doc_id", "text")
    kinds = [rule.kind for rule in BASE_RULES]
    counts = (
        F.size(_filter_findings(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    )
    digest = sha2(_format_findings(_filter_findings(*kinds)), 256).alias("base_sha256")
    scanned = BlobLedger(spark, scratch_path(spark)).scan(docs)
    return scanned.select(
        "doc_id", *counts, digest, _format_findings(col("findings")).alias("spans")
    )


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )
