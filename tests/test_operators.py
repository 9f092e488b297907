"""Tests comparing the generic operators with brute-force results on small random inputs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from cabstand.operators.components import connected_components
from cabstand.operators.dedupe import deduplicate_by_key
from cabstand.operators.insert_only import rows_to_insert
from cabstand.operators.kmeans import weighted_kmeans
from cabstand.operators.pagerank import pagerank
from cabstand.operators.ranks import exact_quantiles
from cabstand.operators.sampling import stratified_sample
from cabstand.operators.shortest_paths import shortest_paths
from cabstand.sources.literals import inline_table
from tests.support import brute_force
from tests.support.results import rows, values

EDGES_SCHEMA = "source bigint, target bigint, weight bigint"


def test_deduplicate_by_key_keeps_first_row_with_nulls_last(spark):
    rng = random.Random(3)
    data = [tuple(rng.choices([None, 1, 2, 3], k=4)) for _ in range(60)]
    df = inline_table(spark, data, "j int, k int, a int, b int").repartition(3)
    expected = {}
    for row in sorted(data, key=lambda row: [(value is None, value) for value in row]):
        expected.setdefault(row[:2], row)
    assert Counter(rows(deduplicate_by_key(df, ["j", "k"], ["a", "b"]))) == Counter(
        expected.values()
    )


def test_rows_to_insert_matches_sequential_batch_merges(spark):
    rng = random.Random(4)
    incoming = [(rng.randrange(40), rng.randrange(5)) for _ in range(120)]
    existing_keys = [0, 0, 1, 2, 99]
    seen, expected = set(existing_keys), []
    for batch_id in range(5):
        batch = [
            (key, arrival)
            for key, arrival in incoming
            if arrival == batch_id and key not in seen
        ]
        seen |= {key for key, _ in batch}
        expected += batch

    source_df = inline_table(spark, incoming, "key int, arrival int")
    target_df = inline_table(spark, zip(existing_keys), "key int")
    with rows_to_insert(source_df, target_df, "key", "arrival") as actual:
        assert rows(actual) == sorted(expected)


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(6) for _ in range(size)] for size in (1, 2, 3, 4, 10, 500)
    }
    df = inline_table(
        spark, [(k, v) for k in groups for v in groups[k]], "k int, v int"
    )
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    actual = exact_quantiles(
        df.selectExpr("*", "v AS total"), ["k"], "v", quantiles, ["total"]
    )
    assert rows(actual) == [
        (
            n,
            n,
            *(sorted(group)[math.ceil(q * n) - 1] for q in quantiles.values()),
            sum(group),
        )
        for n, group in groups.items()
    ]


@pytest.mark.parametrize(
    "chunk_links", [1_000_000, 100], ids=["one chunk", "several chunks"]
)
def test_connected_components_handles_long_chains_stars_and_cycles(spark, chunk_links):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    chain = random.Random(6).sample(range(100, 350), 250)
    edges = [
        *zip(chain, chain[1:]),
        *((9, leaf) for leaf in range(5, 9)),
        *[(1, 2), (2, 3), (3, 1), (1, 2), (50, 50)],
    ]
    actual = connected_components(
        inline_table(session, edges, "a int, b int"), chunk_links
    )
    members = {1: range(1, 4), 5: range(5, 10), 50: [50], 100: range(100, 350)}
    assert rows(actual) == [
        (node, min_node) for min_node in members for node in members[min_node]
    ]


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(7)
    weights = {tuple(rng.sample(range(15), 2)): rng.randint(1, 4) for _ in range(35)}
    weights |= {(node, node + 1): 1 for node in range(20, 39)} | {
        (20, 22): 2,
        (20, 39): 50,
    }
    edges = [(*pair, weight) for pair, weight in weights.items()]
    actual = shortest_paths(inline_table(spark, edges, EDGES_SCHEMA))
    assert rows(actual) == brute_force.shortest_paths(edges)


def test_pagerank_matches_reference_with_self_loops_and_dangling_nodes(spark):
    edges = [
        (1, 2, 5),
        (2, 1, 1),
        (2, 3, 3),
        (3, 3, 2),
        (3, 1, 1),
        (3, 4, 1),
        (-7, 1, 1),
    ]
    actual = pagerank(inline_table(spark, edges, EDGES_SCHEMA))
    assert dict(rows(actual)) == pytest.approx(brute_force.pagerank(edges), abs=1e-8)


@pytest.mark.parametrize("operator", [pagerank, shortest_paths])
def test_empty_graph_returns_no_rows(spark, operator):
    assert operator(inline_table(spark, [], EDGES_SCHEMA)).isEmpty()


def test_stratified_sample_meets_quotas_regardless_of_row_order(spark):
    sizes = {"one": 1, "few": 30, "many": 5000}
    data = [(name, n) for name in sizes for n in range(sizes[name])]

    def sample(input_rows: list, seed: int = 0) -> list[tuple]:
        df = inline_table(spark, input_rows, "name string, n int")
        return rows(stratified_sample(df, [col("name")], ["name", "n"], 0.1, seed))

    sampled_rows = sample(data)
    assert Counter(name for name, _ in sampled_rows) == {
        "one": 1,
        "few": 3,
        "many": 500,
    }
    assert 200 < sum(n < 2500 for name, n in sampled_rows if name == "many") < 300
    assert sampled_rows == sample(data[::-1]) != sample(data, seed=1)


def test_kmeans_centroids_are_weighted_means(spark):
    points = [([0.0, 0.0], 3), ([0.0, 4.0], 1), ([100.0, 0.0], 1), ([100.0, 2.0], 1)]
    df = inline_table(spark, points, "point array<double>, weight int")
    actual = weighted_kmeans(df, "point", "weight", clusters=2)
    assert rows(actual, "cluster_id", "centre_distance") == [
        (0, 1.0),
        (0, 3.0),
        (1, 1.0),
        (1, 1.0),
    ]


def test_kmeans_caps_cluster_count_at_distinct_point_count(spark):
    df = inline_table(
        spark, [([1.0], 1), ([1.0], 2), ([5.0], 1)], "p array<double>, w int"
    )
    assert values(weighted_kmeans(df, "p", "w", clusters=4), "cluster_id") == [0, 0, 1]
