from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    add_conflicting_columns,
    create_corpus_df,
    make_document_rows,
    prose,
    read_rows,
)
from tests.support import assert_same_rows, create_df_with_columns
from tradehall.llm import host_rules, queries
from tradehall.llm.corpus import DOCUMENTS


def compute_reference_signals(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def select_signals(evaluated_df):
    return evaluated_df.select("doc_id", *host_rules.SIGNALS, "base_failed")


def test_edge_case_signals_match_reference(spark, as_if_large):
    extra_texts = [
        "a a a a",
        "a b",
        "a b c\n\n \na b c\n a b c\n\n",
        "#*$ <x> 5% |&",
        "b c a",
        "a b c",
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(extra_texts, first_id=100)
    evaluated_df = host_rules.evaluate_documents(
        add_conflicting_columns(create_corpus_df(spark, rows))
    )
    assert_same_rows(
        select_signals(evaluated_df),
        [(row[0], *compute_reference_signals(row[1])) for row in rows],
    )
    assert_same_rows(
        evaluated_df.filter("domain IS NULL").select("doc_id", "kept"),
        [(None, True), *[(2**40, True)] * 2],
    )


def test_sample_signals_match_reference(spark, sample_dir):
    evaluated_df = queries.host_quality_rules(spark, sample_dir)
    assert_same_rows(
        select_signals(evaluated_df),
        [
            (row[0], *compute_reference_signals(row[1]))
            for row in read_rows(sample_dir, DOCUMENTS)
        ],
    )
    assert evaluated_df.filter("kept AND base_failed").isEmpty()


def test_host_rule_drops_passing_documents_only_with_sufficient_evidence(spark):
    host_counts = {f"http://blog{i}.example": (18, 2) for i in range(12)}
    host_counts |= {
        "https://www.Spam.example/a?b": (2, 20),
        "spam.example:80": (2, 20),
        "tiny.example": (1, 2),
    }
    host_texts = [
        (host, text)
        for host, (passes, failures) in host_counts.items()
        for text in [prose(0)] * passes + ["buy"] * failures
    ]
    rows = [
        (doc_id, text, "en", host, 0) for doc_id, (host, text) in enumerate(host_texts)
    ]
    passing_df = host_rules.evaluate_documents(create_corpus_df(spark, rows)).filter(
        "NOT failed AND domain NOT LIKE 'blog%'"
    )
    assert_same_rows(
        passing_df.select("domain", "kept"),
        [*[("spam.example", False)] * 4, ("tiny.example", True)],
    )


def test_host_failure_rate_at_threshold_passes(spark):
    evaluated_df = host_rules.evaluate_documents(
        create_corpus_df(spark, make_document_rows([prose(0), "buy"]))
    )
    assert_same_rows(
        evaluated_df.select("host_rate", "kept"), [(0.5, True), (0.5, False)]
    )


def test_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = np.append(rng.integers(1, 60, 5_000), 10**6)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    prior = host_rules.fit_prior(
        create_df_with_columns(
            spark, "documents failures", zip(doc_counts.tolist(), failures.tolist())
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)
    assert spark.range(1).select(prior.shrink(lit(1), lit(1))).first()[
        0
    ] == pytest.approx(3 / 11, rel=0.1)
