import random
from collections import Counter
from itertools import pairwise

from tests.support import assert_same_rows, create_df_with_columns, select
from tradehall.analytics.queries import product_pagerank
from tradehall.operators import graphs


def compute_reference_pagerank(
    nodes: list, edges: list[tuple], iterations: int
) -> dict:
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def test_connected_components_handles_long_chains_stars_and_cycles(spark, either_size):
    chain_nodes = random.Random(2).sample(range(100), 100)
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    cycle_edges = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges_df = create_df_with_columns(
        spark, "source target", [*pairwise(chain_nodes), *star_edges, *cycle_edges]
    )
    components_df = graphs.connected_components(spark.range(205).toDF("node"), edges_df)
    assert_same_rows(
        components_df,
        [(node, node // 100 * 100 if node < 203 else node) for node in range(205)],
    )


def test_pagerank_handles_sharded_hub_and_dangling_and_isolated_nodes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 4)
    rng = random.Random(4)
    edges = {(0, leaf) for leaf in range(1, 25)}
    edges |= {(rng.randint(1, 15), rng.choice([0, 0, 3, 20])) for _ in range(30)}
    weighted_edges = [(*edge, rng.randint(1, 5)) for edge in sorted(edges)]
    scores_df = graphs.pagerank(
        spark.range(30).toDF("node"),
        create_df_with_columns(spark, "source target weight", weighted_edges),
        6,
    )
    assert_same_rows(
        scores_df,
        compute_reference_pagerank(list(range(30)), weighted_edges, 6).items(),
        tolerance=1e-12,
    )


def test_product_pagerank_matches_reference_on_purchase_transitions(spark, data_dir):
    nodes = [
        node
        for (node,) in select(data_dir, "SELECT DISTINCT product_id FROM purchases")
    ]
    expected = compute_reference_pagerank(
        nodes, select(data_dir, "SELECT * FROM purchase_steps"), 20
    )
    assert_same_rows(
        product_pagerank(spark, data_dir), expected.items(), tolerance=1e-12
    )
