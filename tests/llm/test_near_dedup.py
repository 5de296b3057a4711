import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    get_conflicting_values,
    add_conflicting_columns,
    create_corpus_df,
    make_document_rows,
    prose,
    read_rows,
)
from tests.support import assert_same_rows
from tradehall.llm import near_dedup, queries, shingles
from tradehall.llm.corpus import DOCUMENTS
from tradehall.llm.weighted_minhash import weighted_samples


def compute_reference_clusters(
    rows: list[tuple], threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return the connected components of pairs that meet the similarity threshold, using exact comparison."""
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            ids_by_text[text or ""].append(doc_id)
    postings = defaultdict(dict)
    for text_index, text in enumerate(ids_by_text):
        words = WORD_PATTERN.findall(text.lower())
        starts = range(max(len(words) - 4, bool(words)))
        for shingle, count in Counter(
            tuple(words[start : start + 5]) for start in starts
        ).items():
            postings[shingle][text_index] = count
    weights = Counter()
    shared_weights = Counter()
    shingle_counts = Counter()
    shared_counts = Counter()
    for counts in postings.values():
        idf = 1 + math.log(len(ids_by_text) / len(counts))
        weights.update(
            {text_index: count * idf for text_index, count in counts.items()}
        )
        shared_weights.update(
            {
                (a, b): min(counts[a], counts[b]) * idf
                for a, b in combinations(counts, 2)
            }
        )
        shingle_counts.update(counts)
        shared_counts.update(
            {(a, b): min(counts[a], counts[b]) for a, b in combinations(counts, 2)}
        )

    def is_near_duplicate(a: int, b: int) -> bool:
        weighted_jaccard = shared_weights[a, b] / (
            weights[a] + weights[b] - shared_weights[a, b]
        )
        jaccard = shared_counts[a, b] / (
            shingle_counts[a] + shingle_counts[b] - shared_counts[a, b]
        )
        return (
            weighted_jaccard >= threshold
            or min(jaccard, shared_weights[a, b] / min(weights[a], weights[b]))
            >= threshold
        )

    exact_groups = list(ids_by_text.values())
    linked_groups = [
        exact_groups[a] + exact_groups[b]
        for a, b in shared_weights
        if is_near_duplicate(a, b)
    ]
    clusters = {doc_id: {doc_id} for group in exact_groups for doc_id in group}
    for group in exact_groups + linked_groups:
        merged = set().union(*(clusters[doc_id] for doc_id in group))
        clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(members)) for doc_id, members in clusters.items()]


def replace_random_words(
    text: str, num_edits: int, rng: random.Random, choices: int = 10**9
) -> str:
    """Replace random words in ``text``. With a small ``choices``, separate calls often make the same edit."""
    words = text.split(" ")
    for _ in range(num_edits):
        edit_id = rng.randrange(choices)
        words[edit_id * 7 % len(words)] = f"edit{edit_id}"
    return " ".join(words)


@pytest.mark.parametrize("size", [3, 200, 5_000])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size, np.uint64)
    weights_a = rng.lognormal(1, 1, size)
    weights_b = weights_a * rng.choice([0.3, 1, 1, 2.5], size)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    signatures = weighted_samples(elements, weights_a, 1_000), weighted_samples(
        elements[::-1], weights_b[::-1], 1_000
    )
    assert np.mean(np.equal(*signatures)) == pytest.approx(similarity, abs=0.05)


def test_sample_clusters_match_all_pairs_reference(spark, sample_dir):
    rows = read_rows(sample_dir, DOCUMENTS)
    expected = compute_reference_clusters(rows)
    assert len({cluster_id for _, cluster_id in expected}) < len(
        {row[1] for row in rows}
    )
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


@pytest.mark.parametrize("receivers", [100, 3], ids=["direct", "relayed"])
def test_weights_use_global_document_frequencies(spark, monkeypatch, receivers):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 300)
    monkeypatch.setattr(shingles, "MAX_RECEIVERS", receivers)
    rng = random.Random(0)
    texts = [[f"w{int(rng.paretovariate(0.5))}" for _ in range(20)] for _ in range(60)]
    doc_frequencies = Counter(word for words in texts for word in set(words))
    docs = create_corpus_df(spark, make_document_rows(map(" ".join, texts * 2)))

    def sum_weights(block: shingles.WeightedBlock) -> pa.Table:
        totals = np.bincount(block.shingles.owners, block.weights).astype(float)
        return pa.table({"doc_id": block.doc_ids, "weight": totals})

    weights_df = shingles.map_weighted_blocks(
        docs,
        near_dedup._summarize_exact_duplicates(docs),
        1,
        sum_weights,
        "doc_id long, weight double",
    )
    expected = [
        sum(1 + math.log(len(texts) / doc_frequencies[word]) for word in words)
        for words in texts
    ]
    assert_same_rows(weights_df, enumerate(expected), tolerance=1e-6)


def test_oversized_buckets_preserve_all_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK_TEXTS", 6)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    rng = random.Random(0)
    texts = [
        replace_random_words(prose(7, 200), rng.randrange(9), rng, choices=25)
        for _ in range(120)
    ]
    rows = make_document_rows([*texts, *map(prose, range(10, 200))])
    expected = compute_reference_clusters(rows)
    assert (
        5
        < len({cluster_id for doc_id, cluster_id in expected if doc_id < len(texts)})
        < 60
    )
    assert_same_rows(
        near_dedup.cluster_near_duplicates(create_corpus_df(spark, rows)), expected
    )


@pytest.mark.parametrize("copies", [1, 30, 600])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    rng = random.Random(0)
    original = " ".join(prose(7, 200).split())
    # Four edits change at most 20 of the 196 shingles, giving a Jaccard similarity of at least 0.81.
    cluster_texts = [
        original,
        *(replace_random_words(original, 4, rng) for _ in range(copies)),
    ]
    rows = make_document_rows(
        [
            *cluster_texts,
            replace_random_words(original, 20, rng),
            *map(prose, range(10, 60)),
        ]
    )
    expected = [
        (doc_id, 0 if doc_id < len(cluster_texts) else doc_id) for doc_id, *_ in rows
    ]
    assert_same_rows(
        near_dedup.cluster_near_duplicates(create_corpus_df(spark, rows)), expected
    )


def test_clusters_texts_that_differ_only_in_boilerplate(spark):
    footer = prose(0, 40)
    rows = make_document_rows(
        [prose(1, 100), *(f"{prose(seed, 100)} {footer}" for seed in range(1, 60))]
    )
    clusters_df = near_dedup.cluster_near_duplicates(create_corpus_df(spark, rows))
    assert_same_rows(clusters_df.filter("doc_id != class_id"), [(1, 0)])


def test_boilerplate_is_weighted_lower_than_unique_content(spark):
    boilerplate_texts = [f"{prose(0, 400)} {prose(seed, 30)}" for seed in range(1, 40)]
    original = prose(99, 430)
    rows = make_document_rows(
        [
            original,
            replace_random_words(original, 2, random.Random(0)),
            original.upper(),
            *boilerplate_texts,
        ]
    )
    clusters_df = near_dedup.cluster_near_duplicates(create_corpus_df(spark, rows))
    assert_same_rows(clusters_df.filter("doc_id != class_id"), [(1, 0), (2, 0)])


def test_similarity_threshold_is_inclusive(spark):
    rows = make_document_rows(["a " * 8, "a " * 9, "b " * 7, "b " * 8])
    assert_same_rows(
        near_dedup.cluster_near_duplicates(create_corpus_df(spark, rows)),
        [(0, 0), (1, 0), (2, 2), (3, 3)],
    )


def test_keeps_lowest_id_per_cluster_for_edge_case_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_IDS", 0)
    long_text = prose(1, 40_000)
    same_prefix_text = long_text[:100_000] + prose(8, 20_000)
    extra_texts = [
        replace_random_words(long_text, 50, random.Random(0)),
        same_prefix_text,
        "ONE ",
        prose(6),
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(extra_texts, first_id=100)
    duplicate_ids = {
        doc_id
        for doc_id, cluster_id in compute_reference_clusters(rows)
        if doc_id != cluster_id
    }
    assert duplicate_ids == {1, 8, 100, 102, 103}
    deduped_df = near_dedup.drop_near_duplicates(
        add_conflicting_columns(create_corpus_df(spark, rows))
    )
    assert_same_rows(
        deduped_df,
        [
            (*row, *get_conflicting_values())
            for row in set(rows)
            if row[0] not in duplicate_ids
        ],
    )


def test_heavily_duplicated_row_does_not_inflate_blocks_or_change_weights(
    spark, monkeypatch
):
    original_read_block = shingles._read_block

    def read_block_with_row_limit(block: pa.Table, width: int):
        if block.num_rows > 20:
            raise MemoryError(f"a block of {block.num_rows} rows")
        return original_read_block(block, width)

    def get_max_weight(block: shingles.WeightedBlock) -> pa.Table:
        return pa.table({"weight": [float(block.weights.max())]})

    monkeypatch.setattr(shingles, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(shingles, "_read_block", read_block_with_row_limit)
    rows = make_document_rows(f"word{i}" for i in range(10))
    docs = create_corpus_df(spark, rows + rows[:1] * 2_000)
    weights_df = shingles.map_weighted_blocks(
        docs,
        near_dedup._summarize_exact_duplicates(docs),
        1,
        get_max_weight,
        "weight double",
    )
    assert_same_rows(
        weights_df.distinct(), [(1 + math.log(len(rows)),)], tolerance=1e-6
    )
