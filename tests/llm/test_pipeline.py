"""End-to-end pipeline tests and checks shared by all corpus queries. The low-quality texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_document_rows,
    prose,
    write_table,
)
from tests.llm.test_packing import count_sequences, compute_reference_chunks
from tests.support import assert_same_rows, collect_rows
from tradehall.llm import queries
from tradehall.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS
from tradehall.sources.extract import Extract
from tradehall.sources.scratch import materialize

QUERIES = (
    queries.host_quality_rules,
    queries.common_line_removal,
    queries.near_duplicate_classes,
    queries.ring_shards,
    queries.source_mix,
    queries.quality_scores,
    queries.nearest_embeddings,
    queries.packed_sequences,
    queries.pseudonymized_documents,
    queries.secret_findings,
    corpus_pipeline.run,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "badefi of the lumane."
    good_rows = make_document_rows(
        [f"{prose(seed, 200)}\n{footer}" for seed in range(100, 140)], "site2", 100
    )
    spam_rows = make_document_rows(
        [f"BUY{i}!!! " * 50 for i in range(30)], "site2", 200
    )
    near_duplicate_rows = make_document_rows([f"{prose(100, 200)} more"], "site2", 300)
    write_table(
        tmp_path,
        LABELS,
        [(row[0], int(row in good_rows), 0) for row in good_rows[:30] + spam_rows[:20]],
    )
    corpus_dir = write_table(
        tmp_path,
        DOCUMENTS,
        EDGE_CASE_ROWS + good_rows + spam_rows + near_duplicate_rows,
    )

    docs_df = Extract(spark, corpus_dir).read(DOCUMENTS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == DOCUMENTS.empty(spark).dtypes
        docs_df = materialize(
            stage(spark, add_conflicting_columns(docs_df), corpus_dir)
        )
        stage_outputs.append(docs_df.collect())
    classified, stripped, deduplicated, mixed, packed = stage_outputs

    accepted_counts = Counter(row.doc_id for row in classified)
    assert accepted_counts.keys() >= {None, 7, 8, 300, *range(100, 140)}
    assert accepted_counts.keys().isdisjoint({0, 1, *range(200, 230)})
    expected_texts = [
        (row.doc_id, row.text.removesuffix(f"\n{footer}")) for row in classified
    ]
    assert_same_rows(
        [(*row[:2], row.n_chars) for row in stripped],
        [(*row, len(row[1])) for row in expected_texts],
    )
    assert_same_rows(
        deduplicated, [row for row in set(stripped) if row.doc_id not in (8, 300)]
    )
    assert set(mixed) <= set(deduplicated) and len(deduplicated) < len(
        mixed
    ) <= 2 * len(deduplicated)
    assert_same_rows(
        [row[:4] for row in packed],
        [
            (*chunk, len(token_ids))
            for *chunk, token_ids in compute_reference_chunks(mixed, 4096)
        ],
    )
    assert count_sequences(packed, 4096) < len(packed)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for table in (DOCUMENTS, LABELS, EMBEDDINGS):
        write_table(tmp_path, table, [])
    assert collect_rows(query(spark, str(tmp_path))) == []
