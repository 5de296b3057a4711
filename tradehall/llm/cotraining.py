"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, COLT 1998).

One classifier uses content features and the other uses metadata features. In each round both score every unlabelled
document. When only one is confident, its prediction becomes a pseudo-label for the other.
Each view is calibrated on held-out labels, and their log odds are combined into the final score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    explode_outer,
    lit,
    octet_length,
    pmod,
    struct,
    tanh,
    when,
    xxhash64,
)

from tradehall.llm.batches import SLICE_BYTES, bounded_slices
from tradehall.llm.corpus import identity, flatten_documents, text_or_empty
from tradehall.llm.logistic import fit_calibration, fit_logistic
from tradehall.llm.views import VIEWS, NUM_FEATURES, build_feature_views, unpack_view
from tradehall.operators.joins import lookup
from tradehall.sources.scratch import materialize, scratch_scope

# Hold out every Nth labelled document for calibration.
HOLD_OUT_EVERY = 5

_SAMPLE_KEY_RANGE = 2**52
_LOG_ODDS_SCHEMA = "content double, metadata double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training samples up to ``max_labelled`` labelled rows, plus ``max_lessons`` pseudo-labelled rows per round.

    All other steps run on the full dataset. Each sample is capped at roughly ``max_sample_bytes``, regardless of
    document length.
    """

    max_labelled: int = 10_000
    max_lessons: int = 1_000
    max_sample_bytes: int = 2**25
    exchanges: int = 3
    confidence: float = 0.95
    penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ViewModel:
    """One view's calibrated model of the log odds of a good document. ``lessons`` counts pseudo-labels received."""

    weights: np.ndarray
    intercept: float
    lessons: int = 0


@dataclass(frozen=True)
class QualityModel:
    views: Mapping[str, ViewModel]
    prior_log_odds: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, the combined ``score`` and ``kept`` to ``docs`` without a shuffle.

        A document is kept if it contains a word and scores at least ``threshold``, so null and empty texts are
        rejected. Long texts are not truncated. A null ID, source or language is treated as a regular value, and
        duplicate rows get the same scores. Other columns pass through unless an output column has the same name.
        Empty input produces empty output.
        """
        scored_df = self._scored(docs, threshold)
        return flatten_documents(
            scored_df,
            **{name: col(name) for name in scored_df.columns if name != "doc"},
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that ``score`` marks as kept, unchanged."""
        return flatten_documents(self._scored(docs, threshold).filter(col("kept")))

    def _scored(self, docs: DataFrame, threshold: float) -> DataFrame:
        log_odds = build_feature_views(
            partial(_predict_log_odds, self.views), _LOG_ODDS_SCHEMA
        )
        df = docs.select(
            struct("*").alias("doc"),
            text_or_empty().rlike(r"\S").alias("worded"),
            _pushdown_barrier(log_odds),
        )
        # Both views' log odds include the prior. Assuming independent views, subtract it once to avoid double counting.
        score = _probability(
            col("odds.content") + col("odds.metadata") - self.prior_log_odds
        )
        view_scores = (
            _probability(col("odds")[view]).alias(f"{view}_score") for view in VIEWS
        )
        return df.select(
            "doc",
            *view_scores,
            score.alias("score"),
            (df.worded & (score >= threshold)).alias("kept"),
        )


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on ``docs``, which must include ``source`` and ``lang``, and ``labels`` (1 = good, 0 = bad).

    Documents with null, out-of-range or conflicting labels are treated as unlabelled. If the training set lacks
    either class, the returned model scores every document 0.5. The text is scanned once, and neither the text nor
    its feature views are shuffled.
    """
    with scratch_scope(docs.sparkSession):
        return _cotrain(docs, labels, label_col, training)


def _cotrain(
    docs: DataFrame, labels: DataFrame, label_col: str, training: TrainingConfig
) -> QualityModel:
    mean_labels_df = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )
    valid_labels_df = materialize(
        mean_labels_df.filter(col("label").isin(0, 1)).select(
            col("doc_id").cast("long"), "label"
        )
    )
    sample_key = pmod(
        xxhash64(lit(training.seed), identity()), lit(_SAMPLE_KEY_RANGE)
    ).alias("lot")
    views_df = docs.select(
        col("doc_id").cast("long"), sample_key, build_feature_views().alias("views")
    )
    features_df = materialize(
        views_df.select("doc_id", "lot", "views.*").withColumn(
            "bytes", sum(map(octet_length, VIEWS))
        )
    )

    labelled_df = lookup(features_df.drop(*VIEWS), valid_labels_df, "doc_id", "inner")
    labelled_sample = _sample(
        labelled_df, features_df, training.max_labelled, training.max_sample_bytes
    )
    is_holdout = (
        np.arange(labelled_sample.num_rows) % HOLD_OUT_EVERY == HOLD_OUT_EVERY - 1
    )
    train_set = labelled_sample.filter(~is_holdout)
    holdout_set = labelled_sample.filter(is_holdout)
    if len(train_set["label"].unique()) < 2:
        return QualityModel(
            dict.fromkeys(VIEWS, ViewModel(np.zeros(NUM_FEATURES, np.float32), 0.0)),
            0.0,
        )

    pseudo_labels = train_set.slice(0, 0).append_column(
        "pupil", pa.array([], pa.string())
    )
    models = {
        view: _fit_view(view, train_set, pseudo_labels, holdout_set, training)
        for view in VIEWS
    }
    for _ in range(training.exchanges):
        pool_df = features_df.filter(~col("lot").isin(pseudo_labels["lot"].to_pylist()))
        candidates_df = lookup(
            _generate_pseudo_labels(pool_df, models, training.confidence),
            valid_labels_df,
            "doc_id",
            "left_anti",
        )
        new_pseudo_labels = _sample(
            candidates_df, features_df, training.max_lessons, training.max_sample_bytes
        )
        if new_pseudo_labels.num_rows == 0:
            break
        pseudo_labels = pa.concat_tables(
            [pseudo_labels, new_pseudo_labels], promote_options="default"
        )
        for target_view in new_pseudo_labels["pupil"].unique().to_pylist():
            models[target_view] = _fit_view(
                target_view, train_set, pseudo_labels, holdout_set, training
            )

    positive_rate = pc.mean(labelled_sample["label"]).as_py()
    return QualityModel(models, log(positive_rate / (1 - positive_rate)))


def _predict_log_odds(
    models: Mapping[str, ViewModel], views: pa.StructArray
) -> pa.Array:
    log_odds = [
        unpack_view(views.field(view)).times(models[view].weights)
        + models[view].intercept
        for view in VIEWS
    ]
    return pa.StructArray.from_arrays(log_odds, VIEWS)


def _pushdown_barrier(log_odds: Column) -> Column:
    """Wrap ``log_odds`` in a generator to block predicate pushdown, which would evaluate it twice."""
    return explode_outer(array(log_odds)).alias("odds")


def _generate_pseudo_labels(
    features_df: DataFrame, models: Mapping[str, ViewModel], confidence: float
) -> DataFrame:
    """Return rows where exactly one view is confident: ``label`` is its prediction and ``pupil`` is the other view."""

    def score(views: pa.Array) -> pa.Array:
        slices = bounded_slices(
            pc.binary_length(views.field("content")).to_numpy(), SLICE_BYTES
        )
        return pa.concat_arrays(
            [_predict_log_odds(models, views[row_slice]) for row_slice in slices]
        )

    scored_df = features_df.select(
        "doc_id",
        "lot",
        "bytes",
        _pushdown_barrier(arrow_udf(score, _LOG_ODDS_SCHEMA)(struct(*VIEWS))),
    )
    content_confident, metadata_confident = (
        F.abs(f"odds.{view}") >= log(confidence / (1 - confidence)) for view in VIEWS
    )
    prediction = (
        when(content_confident, col("odds.content")).otherwise(col("odds.metadata")) > 0
    )
    target_view = when(content_confident, "metadata").otherwise("content")
    candidates_df = scored_df.filter(content_confident != metadata_confident)
    return candidates_df.withColumns(
        {"label": prediction.cast("double"), "pupil": target_view}
    ).drop("odds")


def _sample(
    candidates_df: DataFrame, features_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect the deduplicated candidates with the lowest sample keys (``lot``), joined to their feature views."""
    candidates_df = materialize(candidates_df.drop("doc_id").dropDuplicates(["lot"]))
    count, mean_bytes = candidates_df.agg(F.count("*"), avg("bytes")).first()
    sample_size = min(max_rows, int(max_bytes / mean_bytes)) if count else 0
    # Pre-filter to about twice the sample size to keep the sort small. The limit bounds the broadcast size.
    prefiltered_df = candidates_df.filter(
        col("lot") < min(2 * sample_size / max(count, 1), 1) * _SAMPLE_KEY_RANGE
    )
    sample_df = broadcast(
        prefiltered_df.drop("bytes").orderBy("lot").limit(sample_size)
    )
    return (
        features_df.select("lot", *VIEWS)
        .join(sample_df, "lot")
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )


def _fit_view(
    view: str,
    train_set: pa.Table,
    pseudo_labels: pa.Table,
    holdout_set: pa.Table,
    training: TrainingConfig,
) -> ViewModel:
    view_pseudo_labels = pseudo_labels.filter(pc.field("pupil") == view).select(
        train_set.column_names
    )
    augmented_set = pa.concat_tables(
        [train_set, view_pseudo_labels], promote_options="default"
    )
    weights = fit_logistic(
        unpack_view(augmented_set[view]),
        augmented_set["label"].to_numpy(),
        training.penalty,
    )
    slope, intercept = fit_calibration(
        unpack_view(holdout_set[view]).times(weights), holdout_set["label"].to_numpy()
    )
    return ViewModel(
        (slope * weights).astype(np.float32), intercept, view_pseudo_labels.num_rows
    )


def _probability(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
