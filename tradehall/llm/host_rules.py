"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its passing documents are rejected too. Raw failure rates are
noisy for small hosts, so each rate is shrunk towards a beta prior estimated from all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    var_samp,
)

from tradehall.llm.batches import (
    TokenizedTexts,
    apply_text_udf,
    split_lines,
    split_words,
)
from tradehall.operators.joins import SkewHint, lookup
from tradehall.sources.scratch import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Bounds on the prior strength, as a pseudo-count of documents, regardless of the variance between hosts.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document thresholds, and the failure rate above which all of a host's documents are rejected."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    min_mean_word_length: float = 2.0
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeated_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words = col("n_words")
        valid_word_length = col("word_chars").between(
            self.min_mean_word_length * n_words, self.max_mean_word_length * n_words
        )
        return (
            self.base_failed()
            | ~valid_word_length
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
        )


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterized by its mean and strength (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the ``doc_id``, ``SIGNALS``, host-level result and ``kept`` flag for each row of ``docs``.

    ``host_col`` contains URLs or host names. A document is kept if it passes every rule and its domain is not
    rejected. Documents without a host are subject to the document rules only, and null or empty text fails.
    Duplicate rows and rows with null IDs are all counted, and a value equal to its threshold passes. The text is
    scanned once, in full, and never shuffled. Other columns are ignored. Empty input produces empty output.
    """
    signals = apply_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    signals_df = docs.select(
        "doc_id",
        signals.alias("signals"),
        extract_domain(col(host_col)).alias("domain"),
    )
    failure_cols = {
        "base_failed": thresholds.base_failed(),
        "failed": thresholds.any_failed(),
    }
    evaluated_df = materialize(
        signals_df.select("doc_id", "signals.*", "domain").withColumns(failure_cols)
    )

    hosts_df = evaluate_hosts(evaluated_df, thresholds).select(
        "domain", "host_rate", "host_rejected"
    )
    host_rejected = coalesce("host_rejected", lit(False))
    return lookup(
        evaluated_df, hosts_df, "domain", skew=SkewHint(evaluated_df, "doc_id")
    ).select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~col("failed") & ~host_rejected).alias("kept"),
        "failed",
        "domain",
        "host_rate",
        host_rejected.alias("host_rejected"),
    )


def evaluate_hosts(
    evaluated_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute ``documents``, ``failures``, the smoothed ``host_rate`` and ``host_rejected`` for each ``domain``."""
    counts = count("*").alias("documents"), count_if("failed").alias("failures")
    hosts_df = materialize(
        evaluated_df.where(isnotnull("domain")).groupBy("domain").agg(*counts)
    )
    rate = fit_prior(hosts_df).shrink(col("failures"), col("documents"))
    return hosts_df.withColumns(
        {"host_rate": rate, "host_rejected": rate > thresholds.max_host_failure_rate}
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial prior by the method of moments. Hosts are weighted equally so a large one cannot dominate."""
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = hosts_df.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if not variance or sampling_noise >= 1:
        return BetaPrior(mean or 0.0, STRONGEST_PRIOR)
    # The between-host share of the variance after removing sampling noise.
    overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / overdispersion - 1 if overdispersion > 0 else STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def extract_domain(url: Column) -> Column:
    """Extract the lowercase host from a URL or host name, without port or ``www.``. Return null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return nullif(regexp_extract(lower(trim(url)), pattern, 1), lit(""))


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    columns = (
        words.counts,
        words.totals(pc.utf8_length(words.distinct).to_numpy()[words.ids]),
        pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        _count_duplicate_lines(split_lines(texts)),
        _count_repeated_words(words),
    )
    return pa.StructArray.from_arrays(columns, SIGNALS)


def _count_duplicate_lines(lines: TokenizedTexts) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    is_duplicate = pd.Index(lines.owners * len(lines.distinct) + lines.ids).duplicated()
    return lines.totals(is_duplicate & has_word[lines.ids])


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    last_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    # Factorize before adding each word so the n-gram IDs stay collision-free within 64 bits.
    ngram_ids = words.owners[starts]
    for offset in range(WINDOW_WORDS):
        ngram_ids = (
            pd.factorize(ngram_ids)[0] * len(words.distinct)
            + words.ids[starts + offset]
        )
    repeated_starts = starts[pd.Index(ngram_ids).duplicated(keep=False)]
    covered = np.zeros(len(words.ids), bool)
    covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return words.totals(covered)
