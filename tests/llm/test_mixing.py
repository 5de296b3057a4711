import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    get_conflicting_values,
    add_conflicting_columns,
    create_corpus_df,
    make_document_rows,
    read_rows,
)
from tests.support import (
    assert_same_rows,
    planned_as_large,
    create_df_with_columns,
    collect_rows,
)
from tradehall.llm import mixing, queries
from tradehall.llm.corpus import DOCUMENTS


def compute_reference_targets(source_sizes: Counter) -> dict:
    """Allocate 150% of the word count using cycling weights of 5, 2 and 1, capping each source at twice its size."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets, remaining_budget = {}, 1.5 * source_sizes.total()
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_plan_meets_targets(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (row[0], row[3], len(WORD_PATTERN.findall(row[1] or ""))) for row in rows
    ]
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = compute_reference_targets(source_sizes)
    assert_same_rows(
        [row[:5] for row in plan],
        [(*row, source_sizes[row[1]], targets[row[1]]) for row in doc_sizes],
        1e-12,
    )
    for row in plan:
        rows_by_source[row.source].append(row)
    for source, group in rows_by_source.items():
        sampling_rate = targets[source] / max(source_sizes[source], 1)
        assert {row.copies for row in group} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(sum(row.copies for row in group) - sampling_rate * len(group)) < 1.001
        )
        assert abs(
            sum(row.copies * row.size for row in group) - targets[source]
        ) <= max(row.size for row in group)


def test_sample_mix_meets_targets_regardless_of_query_plan(spark, sample_dir):
    rows = read_rows(sample_dir, DOCUMENTS)
    with planned_as_large(spark):
        plan = mixing.plan_mix(
            create_corpus_df(spark, rows[::-1]), queries.production_mix()
        ).collect()
    assert_plan_meets_targets(plan, rows)
    actual_df = queries.source_mix(spark, sample_dir).select("doc_id", "taken")
    assert_same_rows(actual_df, [(row.doc_id, row.copies * row.size) for row in plan])


def test_output_matches_plan_with_edge_cases_and_skewed_source(spark, as_if_large):
    rng = random.Random(0)
    skewed_rows = make_document_rows(
        ["w " * rng.randrange(900) for _ in range(300)], "Hot", 100
    )
    rows = (
        EDGE_CASE_ROWS
        + skewed_rows
        + make_document_rows([None, " "], "wordless", 500)
        + make_document_rows(["a b"], "😀", 600)
    )
    docs = add_conflicting_columns(create_corpus_df(spark, rows))
    config = queries.production_mix()
    plan = mixing.plan_mix(docs, config).collect()
    assert_plan_meets_targets(plan, rows)

    mixed_rows = collect_rows(mixing.mix_sources(docs, config))
    assert set(mixed_rows) <= {(*row, *get_conflicting_values()) for row in rows}
    assert_same_rows(
        [row[:1] for row in mixed_rows],
        [row[:1] for row in plan for _ in range(row.copies)],
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sources_df = create_df_with_columns(
        spark, "source source_size", [("a", 10), ("b", 100), ("c", 890), (None, 1_000)]
    )
    weights = mixing.named_weights({"a": 6, "b": 2, "c": 2})

    def compute_targets(budget_ratio: float):
        return mixing.compute_source_targets(
            sources_df, mixing.MixConfig(weights, budget_ratio, max_epochs=2)
        ).drop("source_size")

    assert_same_rows(
        compute_targets(0.25),
        [("a", 20.0), ("b", 200.0), ("c", 280.0), (None, 0.0)],
        1e-12,
    )
    assert_same_rows(
        compute_targets(9),
        [("a", 20.0), ("b", 200.0), ("c", 1_780.0), (None, 0.0)],
        1e-12,
    )


def test_random_offset_makes_sampling_unbiased(spark):
    rows = [(doc_id, "word", "en", f"site{doc_id}", 4) for doc_id in range(2_000)]
    plans = [
        mixing.plan_mix(
            create_corpus_df(spark, rows), mixing.MixConfig(lit(1), 0.3, seed=seed)
        )
        for seed in (0, 1)
    ]
    first_ids, second_ids = (
        {row.doc_id for row in plan.collect() if row.copies} for plan in plans
    )
    assert len(first_ids) == pytest.approx(600, rel=0.1) and len(
        first_ids & second_ids
    ) == pytest.approx(180, rel=0.25)


def test_duplicate_rows_are_sampled_as_separate_documents(spark, as_if_large):
    unique_rows = [
        (doc_id, "w " * (doc_id % 40), "en", "ab"[doc_id % 2], 0)
        for doc_id in range(1, 1_200)
    ]
    rows = [(0, "w " * 30, "en", "a", 0)] * 600 + unique_rows
    docs = add_conflicting_columns(create_corpus_df(spark, rows))
    config = queries.production_mix()
    plan = mixing.plan_mix(docs, config).collect()
    assert_plan_meets_targets(plan, rows)

    rows_by_id = {row[0]: (*row, *get_conflicting_values()) for row in rows}
    assert_same_rows(
        mixing.mix_sources(docs, config),
        [rows_by_id[row.doc_id] for row in plan for _ in range(row.copies)],
    )
