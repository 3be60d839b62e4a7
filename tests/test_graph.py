"""Test graph operators on worst-case topologies: long chains, cycles and stars."""

import numpy as np
import pyarrow as pa
import pytest

from ontime.operators.graph import (
    find_best_shortest_paths,
    find_connected_components,
    page_rank,
    find_roots,
)
from tests.support.datasets import assert_same_rows, select_columns


def table(spark, rows, *names):
    return spark.createDataFrame(pa.table(dict(zip(names, zip(*rows)))))


def exact_page_rank(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = (
        [(node, node + 1) for node in range(30)]
        + [(1000, 1001 + leaf) for leaf in range(50)]
        + [(-1, -1)]
    )
    components = {}
    for node, component_id in find_connected_components(
        table(spark, edges, "source", "target")
    ).collect():
        components.setdefault(component_id, set()).add(node)
    assert sorted(components.values(), key=min) == [
        {-1},
        set(range(31)),
        set(range(1000, 1051)),
    ]


def test_connected_components_converge_on_long_chain(spark):
    chain_df = spark.range(20_000).selectExpr("id AS source", "id + 1 AS target")
    assert (
        find_connected_components(chain_df).groupBy("group").count().first()["count"]
        == 20_001
    )


def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(70)]
    cycle = [(100, 101), (101, 102), (102, 100), (103, 102), (104, 104)]
    expected = [{"node": node, "root": 0, "depth": node} for node, _ in chain]
    expected += [{"node": node, "root": None, "depth": None} for node, _ in cycle]
    assert_same_rows(
        find_roots(table(spark, chain + cycle, "node", "parent")), expected
    )


def test_page_rank_converges_on_slow_mixing_graph(spark):
    ring = [(node, (node + 1) % 12, 1) for node in range(12)]
    edges = [*ring, (20, 0, 3), (20, 21, 1), (30, 31, 5), (31, 30, 1), (32, 30, 1)]
    scores = dict(
        page_rank(table(spark, edges, "source", "target", "weight")).collect()
    )
    assert scores == pytest.approx(exact_page_rank(edges), abs=1e-9)


def test_airport_importance(dataset):
    routes = [
        (row["departure_airport_code"], row["arrival_airport_code"])
        for row in dataset.by_sql("finished_flights")
    ]
    edges = [
        (origin, target, 1)
        for origin, target in routes
        if None not in (origin, target) and origin != target
    ]
    exact_scores = exact_page_rank(edges)
    airports = dataset.answer("airport_importance")
    origins, targets, _ = zip(*edges)
    expected_traffic = [
        {
            "airport_code": code,
            "departures": origins.count(code),
            "arrivals": targets.count(code),
        }
        for code in exact_scores
    ]
    assert {
        airport["airport_code"]: airport["score"] for airport in airports
    } == pytest.approx(exact_scores, abs=1e-9)
    assert_same_rows(
        select_columns(airports, "airport_code", "departures", "arrivals"),
        expected_traffic,
    )


def test_shortest_paths_prefer_fewer_legs_over_higher_weight_product(spark):
    edges = [(node, node + 1, 0.9) for node in range(100)] + [
        (40, 42, 0.1),
        (60, 101, 1.0),
        (101, 62, 1.0),
    ]
    paths = find_best_shortest_paths(
        table(spark, edges, "source", "target", "weight")
    ).collect()
    paths_by_endpoints = {
        (path.source, path.target): (path.legs, path.weight) for path in paths
    }
    assert len(paths) == len(paths_by_endpoints) == 101 * 100 // 2 + 100
    assert paths_by_endpoints[0, 50] == (49, pytest.approx(0.1 * 0.9**48))
    assert paths_by_endpoints[41, 100] == (59, pytest.approx(0.9**57))
    assert paths_by_endpoints[0, 100] == (99, pytest.approx(0.1 * 0.9**96))
