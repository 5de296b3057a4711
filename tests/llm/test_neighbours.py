import math

import numpy as np
import pytest

from tests.llm.corpora import add_conflicting_columns, read_rows
from tests.support import assert_same_rows, create_df, collect_rows
from tradehall.llm import neighbours, queries
from tradehall.llm.corpus import EMBEDDINGS
from tradehall.llm.hnsw import NO_NODE, HnswGraph


def brute_force_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int = 10
) -> list[tuple]:
    results = []
    for query_id, query_vector in query_rows:
        candidates = sorted(
            (math.dist(query_vector, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(candidates[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("spread", [1.0, 0.01], ids=["scattered", "clustered"])
def test_hnsw_graph_has_high_recall_and_valid_layer_links(spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 32))[
        rng.integers(40, size=3_100)
    ] + spread * rng.normal(size=(3_100, 32))
    index_vectors = vectors[:3_000]
    query_vectors = vectors[3_000:]
    graph = HnswGraph.build(index_vectors, links=8, beam=64, random=rng)

    ground_truth = np.linalg.norm(
        query_vectors[:, None] - index_vectors, axis=2
    ).argsort(axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    ground_truth, graph.search(query_vectors, 64)[:, :10]
                )
            ]
        )
        >= 0.95
    )
    layers = np.concatenate([np.arange(level + 1) for level in graph.levels])
    assert graph.levels[0] >= 2 and graph.neighbours.shape == (len(layers), 16)
    assert (
        (graph.levels[graph.neighbours] >= layers[:, None])
        | (graph.neighbours == NO_NODE)
    ).all()


def test_sample_search_has_high_recall_and_exact_distances(spark, large_sample_dir):
    rows = read_rows(large_sample_dir, EMBEDDINGS)
    expected = brute_force_neighbours(rows, [row for row in rows if row[0] % 100 == 0])
    actual = sorted(collect_rows(queries.nearest_embeddings(spark, large_sample_dir)))
    vectors = dict(rows)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)
    distances = [
        math.dist(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-12)


def test_merges_shard_and_block_results_breaking_ties_by_lowest_id(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 8)
    grid_rows = [
        (vec_id, [float(vec_id % 20 + 1), float(vec_id // 20)]) for vec_id in range(200)
    ]
    rows = grid_rows + [(vec_id, [5.0, 5.0]) for vec_id in range(200, 300)]
    index_df = neighbours.build_index(
        create_df(spark, EMBEDDINGS, rows), neighbours.HnswConfig(shard_size=100)
    )
    index_df.write.parquet(str(tmp_path / "index"))
    assert sorted(
        vec_id for (ids,) in collect_rows(index_df.select("ids")) for vec_id in ids
    ) == list(range(300))

    reloaded_index_df = spark.read.parquet(str(tmp_path / "index"))
    neighbours_df = neighbours.find_nearest_neighbours(
        reloaded_index_df, create_df(spark, EMBEDDINGS, rows[::10])
    )
    assert_same_rows(
        neighbours_df, brute_force_neighbours(rows, rows[::10]), tolerance=1e-12
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 2.0**100]),
        (2, [-1.0, 0.5]),
        (2**40, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = add_conflicting_columns(create_df(spark, EMBEDDINGS, rows))
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings_df), embeddings_df
    )
    assert_same_rows(
        neighbours_df, brute_force_neighbours(valid_rows, valid_rows), tolerance=1e-12
    )


def test_deduplicates_id_with_multiple_vectors_by_minimum_distance(spark):
    embeddings_df = create_df(spark, EMBEDDINGS, [(1, [1.0]), (1, [7.0]), (2, [5.0])])
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings_df), embeddings_df
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 2.0), (2, 1, 1, 2.0)])
