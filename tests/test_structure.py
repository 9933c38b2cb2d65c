"""Tests for connected components, negative cycles, chain contraction and spanners on small edge-case graphs."""

import random
from itertools import pairwise

from collections import defaultdict

import pytest

from tests import brute_force
from tests.helpers import assert_rows_equal, edge_table, random_edges, collect_rows
from wayfold.operators import chains, components, signed, spanner
from wayfold.schema import INTEGER_EDGE_SCHEMA

SPARSE_EDGES = [*random_edges(seed=1, n_vertices=60, n_edges=75), (7, 7, 1)]
SIGNED_EDGES = [
    edge
    for seed in range(12)
    for edge in random_edges(seed, 7, 11, lengths=range(-2, 6))
]


def path(*vertices, length=1):
    return [(u, v, length) for u, v in pairwise(vertices)]


def test_weak_components_on_high_diameter_graph(spark):
    rows = SPARSE_EDGES + path(*range(100, 400))
    expected = brute_force.component_rows(rows + brute_force.reverse_edges(rows))
    assert_rows_equal(components.weak_components(edge_table(spark, rows)), expected)


def test_strong_components_on_chain_of_cycles(spark):
    rows = (
        SPARSE_EDGES
        + path(*range(100, 112))
        + [(vertex + 2, vertex, 1) for vertex in range(100, 112, 3)]
    )
    assert_rows_equal(
        components.strong_components(edge_table(spark, rows)),
        brute_force.component_rows(rows),
    )


def test_only_pairs_connected_via_negative_cycle_are_unbounded(spark, either_shape):
    assert_rows_equal(
        signed.apsp_signed(edge_table(spark, SIGNED_EDGES)),
        brute_force.signed_all_pairs(SIGNED_EDGES),
    )


def test_detects_long_negative_cycle_downstream_of_short_one(spark):
    long_cycle = [*path(*range(10, 30)), (29, 10, -20)]
    zero_cycle = [(3, 4, -1), (4, 3, 1)]
    rows = [(1, 1, -1), (1, 2, -50), (2, 10, 0), *long_cycle, (29, 3, 0), *zero_cycle]
    assert_rows_equal(
        signed.negative_cycle_vertices(edge_table(spark, rows)),
        [(1, 1), *((v, 10) for v in range(10, 30))],
    )


def test_reweighting_produces_non_negative_lengths(spark):
    reweighted_df = signed.reweight_edges(edge_table(spark, SIGNED_EDGES))
    assert_rows_equal(reweighted_df, brute_force.reweight_edges(SIGNED_EDGES))
    assert reweighted_df.where("new_length < 0").isEmpty()


def test_contracts_chains_cycles_and_chains_ending_in_cycles(spark):
    cycle_edges = [
        edge
        for size in range(2, 20)
        for edge in path(*range(100 * size + size, 100 * size, -1), 101 * size)
    ]
    rows = [
        *SPARSE_EDGES,
        *cycle_edges,
        *path(1, 2, 3, 4, 5, 3),
        (2, 2, 0),
        (1, 2, 9),
        *path(*range(10, 50), length=0),
    ]
    assert_rows_equal(
        chains.contract_chains(edge_table(spark, rows)),
        brute_force.contract_chains(rows),
    )


def make_ring_lattice(size, length_fn):
    """Build a ring lattice with random vertex IDs, linking each vertex to its four nearest neighbours on each side."""
    ids = random.Random(size).sample(range(2**40), size)
    return [
        (ids[i], ids[(i + offset) % size], length_fn(offset))
        for i in range(size)
        for offset in range(-4, 5)
        if offset
    ]


def test_spanner_size_is_close_to_greedy_for_large_graphs_and_tied_lengths(spark):
    graphs = {
        "large ring": make_ring_lattice(6000, abs),
        "large ring of ties": make_ring_lattice(3000, lambda _: 1),
        "dense with ties": random_edges(
            seed=5, n_vertices=46, n_edges=2500, lengths=range(1, 4)
        ),
        "dense with one length": random_edges(
            seed=6, n_vertices=60, n_edges=2500, lengths=[7]
        ),
        "zero lengths": random_edges(seed=7, n_vertices=10, n_edges=60),
        "huge lengths": path(1, 2, 3, 1, length=2**62),
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    spanner_rows = collect_rows(
        spanner.graph_spanner(
            edge_table(spark, rows, f"name string, {INTEGER_EDGE_SCHEMA}"), by=["name"]
        )
    )
    for name, edges in graphs.items():
        spanner_edges = [row[1:] for row in spanner_rows if row[0] == name]
        assert brute_force.is_spanner(spanner_edges, edges, 3)
        assert len(spanner_edges) <= 1.5 * len(
            list(brute_force.greedy_spanner(edges, 3))
        )


def unweighted_greedy_spanner(pairs, initial_pairs=()):
    """Return the pairs that a greedy stretch-3 spanner adds to ``initial_pairs``, assuming uniform edge lengths."""
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    spanner_pairs = []
    for i, (u, v) in enumerate([*initial_pairs, *pairs]):
        if i < len(initial_pairs) or all(
            successors[vertex].isdisjoint(predecessors[v] | {v})
            for vertex in successors[u] | {u}
        ):
            successors[u].add(v)
            predecessors[v].add(u)
            spanner_pairs.append((u, v))
    return spanner_pairs[len(initial_pairs) :]


def test_spanner_is_sparse_for_large_dense_graphs_with_uniform_lengths(spark):
    graphs = {
        size: random_edges(size, size, n_edges, lengths=[7])
        for size, n_edges in [(200, 30_000), (900, 90_000)]
    }
    rows = [(size, *edge) for size, edges in graphs.items() for edge in edges]
    spanner_rows = collect_rows(
        spanner.graph_spanner(
            edge_table(spark, rows, f"graph int, {INTEGER_EDGE_SCHEMA}"), by=["graph"]
        )
    )
    for size, edges in graphs.items():
        pairs = sorted({(u, v) for u, v, _ in edges if u != v})
        spanner_pairs = [row[1:3] for row in spanner_rows if row[0] == size]
        assert set(spanner_pairs) <= set(pairs) and not unweighted_greedy_spanner(
            pairs, spanner_pairs
        )
        assert len(spanner_pairs) <= 1.5 * len(unweighted_greedy_spanner(pairs))


@pytest.mark.parametrize(
    "operator",
    [
        components.weak_components,
        components.strong_components,
        signed.reweight_edges,
        chains.contract_chains,
        spanner.graph_spanner,
    ],
)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(edge_table(spark, [])).isEmpty()
