"""Tests for the co-trained quality classifier. The spam texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_conflicting_values,
    add_conflicting_columns,
    create_corpus_df,
    make_document_rows,
    prose,
    read_rows,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tradehall.llm import cotraining
from tradehall.llm.corpus import DOCUMENTS, LABELS
from tradehall.llm.logistic import (
    SparseRows,
    fit_calibration,
    fit_logistic,
    probability,
)
from tradehall.sources.extract import Extract


def test_logistic_fit_and_calibration_recover_known_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    labels = rng.random(len(features)) < probability(features @ true_weights)
    assert fit_logistic(
        SparseRows.from_dense(features), labels, penalty=1
    ) == pytest.approx(true_weights, abs=0.08)
    assert fit_calibration(4 * features @ true_weights + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    labels = read_rows(large_sample_dir, LABELS)
    docs = Extract(spark, large_sample_dir).read(DOCUMENTS)
    config = cotraining.TrainingConfig(max_labelled=1_000)
    model = cotraining.cotrain(
        docs, create_df(spark, LABELS, labels[::2]), training=config
    )
    scores = dict(collect_rows(model.score(docs).select("doc_id", "score")))
    y_true, y_score = np.array(
        [(quality, scores[doc_id]) for doc_id, quality, _ in labels[1::2]]
    ).T
    assert len(scores) == docs.count()
    assert (
        np.mean(y_score[y_true == 1] >= 0.5) >= 0.98
        and np.mean((y_score >= 0.5) == y_true) >= 0.93
    )
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.03)


def test_cotraining_generalizes_to_unlabelled_topics_and_sites(spark):
    """Labels cover only topic 0 and site 0. Unlabelled documents link them to topic 1 and site 1."""
    rng = random.Random(0)

    def make_rows(
        topic: int, site: int, first_id: int, num_rows: int = 200
    ) -> list[tuple]:
        def make_text(label: int) -> str:
            return " ".join(
                "abcd"[2 * topic + label] + rng.choice("efghijklmnopqrst")
                for _ in range(60)
            )

        doc_ids = range(first_id, first_id + num_rows)
        return [
            (doc_id, make_text(doc_id % 2), "en", f"site-{site}-{doc_id % 2}", 0)
            for doc_id in doc_ids
        ]

    labelled_rows = make_rows(0, 0, 0)
    held_out_rows = make_rows(1, 1, 1_000)
    docs = create_corpus_df(
        spark, labelled_rows + make_rows(1, 0, 200) + make_rows(0, 1, 400)
    )
    labels_df = create_df(
        spark, LABELS, [(row[0], row[0] % 2, 0) for row in labelled_rows]
    )

    def compute_accuracies(exchanges: int) -> np.ndarray:
        model = cotraining.cotrain(
            docs,
            labels_df,
            training=cotraining.TrainingConfig(exchanges=exchanges, confidence=0.8),
        )
        scored_df = model.score(create_corpus_df(spark, held_out_rows)).select(
            "doc_id", "content_score", "metadata_score", "score"
        )
        return np.mean(
            [
                np.greater(scores, 0.5) == doc_id % 2
                for doc_id, *scores in collect_rows(scored_df)
            ],
            axis=0,
        )

    assert compute_accuracies(exchanges=0).max() < 0.7
    assert compute_accuracies(exchanges=2).min() > 0.95


def test_scores_every_row_with_edge_case_documents_and_labels(spark, as_if_large):
    training_rows = make_document_rows(
        [prose(n) if n % 2 else f"BUY{n}!!! " * 40 for n in range(60)], first_id=100
    )
    labels = [(doc_id, doc_id % 2, None) for doc_id, *_ in training_rows] * 2
    labels += [(None, 0, 0), (7, None, 0), (8, 0, 0), (8, 1, 0)]
    docs = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS + training_rows)
    )
    model = cotraining.cotrain(docs, create_df(spark, LABELS, labels))

    scored_rows = model.score(docs).collect()
    assert_same_rows([row[:5] for row in scored_rows], EDGE_CASE_ROWS + training_rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    kept_ids = {row.doc_id for row in scored_rows if row.kept}
    assert kept_ids >= {
        None,
        7,
        8,
        2**40,
        -1,
        *range(101, 160, 2),
    } and kept_ids.isdisjoint({0, 1, 2, *range(100, 160, 2)})
    assert_same_rows(
        model.filter(docs),
        [(*row[:5], *get_conflicting_values()) for row in scored_rows if row.kept],
    )


def test_keeps_all_non_empty_documents_without_negative_labels(spark):
    docs = create_corpus_df(spark, make_document_rows([prose(0), "$$$", ""]))
    scored_df = cotraining.cotrain(docs, create_df(spark, LABELS, [(0, 1, 0)])).score(
        docs
    )
    assert_same_rows(
        scored_df.select("doc_id", "score", "kept"),
        [(0, 0.5, True), (1, 0.5, True), (2, 0.5, False)],
    )
