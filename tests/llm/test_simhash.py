import random
import re

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_rows_equal, run_duckdb_query, collect_rows, table
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from wayfold.llm import queries
from wayfold.llm.documents import store
from wayfold.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    sampling_plan,
    find_spanning_edges,
)
from wayfold.llm.vantage_tree import build_forest
from wayfold.plans.settings import ROWS_PER_TASK, override_settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(points, max_distance):
    return {
        (a, b)
        for a in points
        for b in points
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def components(points, pairs):
    group = {point: frozenset([point]) for point in points}
    for a, b in pairs:
        if b not in group[a]:
            group |= dict.fromkeys(group[a] | group[b], group[a] | group[b])
    return group


def brute_force_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    points = {point for _, point in fingerprints}
    group = components(points, close_pairs(points, 4))
    return [
        (
            doc_id,
            point,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in group[point] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, point in fingerprints
    ]


def clustered_points(seed):
    """Generate random fingerprints, chains of near-duplicates and one dense cluster."""
    rng = random.Random(seed)
    points = [rng.getrandbits(64) for _ in range(400)]
    for _ in range(700):
        points.append(
            rng.choice(points)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    points += [
        points[0] ^ sum(1 << bit for bit in rng.sample(range(0, 64, 4), 5))
        for _ in range(500)
    ]
    return np.array(sorted(set(points)), np.uint64)


def random_points(count):
    return np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)


def leaves_visited(forest, points):
    """Return the leaves each point visits, as a set of (tree index, leaf, is home leaf) tuples per point."""
    visited = [set() for _ in points]
    for tree_idx, tree in enumerate(forest):
        for visits in tree.leaves_near(points, np.ones(len(points), bool)):
            for point_idx, leaf, _, is_home in zip(
                *(column.tolist() for column in visits)
            ):
                visited[point_idx].add((tree_idx, leaf, is_home))
    return visited


@pytest.mark.parametrize(
    ("leaf_size", "reach"), [(2000, 4), (4, 4), (1, 4), (4, 0), (4, 1), (32, 3), (4, 6)]
)
def test_forest_finds_all_pairs_within_hamming_distance(leaf_size, reach):
    points, actual = clustered_points(reach), set()
    for tree in build_forest(points, reach, leaf_size):
        for left, right in tree.pairs(
            points, points, np.ones(len(points), bool), reach
        ):
            pairs = zip(points[left].tolist(), points[right].tolist())
            actual |= {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    assert actual == close_pairs(points.tolist(), reach)


def test_triangle_inequality_prunes_most_leaves():
    points = random_points(100_000)
    forest = list(build_forest(points, 4))
    assert (
        max(map(len, leaves_visited(forest, points[::1000])))
        < 0.01 * forest[0].n_leaves
    )


def test_sharding_for_50_billion_fingerprints_bounds_replication_and_colocates_close_pairs():
    stride, leaf_size = sampling_plan(5 * 10**10, shard_rows=250_000, cores=8000)
    forest = list(build_forest(random_points(5 * 10**10 // stride), 4, leaf_size))
    assert all(tree.n_leaves >= 200_000 for tree in forest)

    rng = random.Random(0)
    points = random_points(2000)
    neighbours = points ^ np.array(
        [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in points], np.uint64
    )
    visited = leaves_visited(forest, points)
    assert np.mean(list(map(len, visited))) < 25 and max(map(len, visited)) <= 50
    for left, right in zip(visited, leaves_visited(forest, neighbours)):
        assert any(
            (*shard, True) in right or is_home and (*shard, False) in right
            for *shard, is_home in left
        )


def test_spanning_edges_preserve_components_across_shards_with_fewer_pairs(spark):
    points = clustered_points(7).view(np.int64).tolist()
    fingerprints = store(
        table(spark, [(point,) for point in points], "fingerprint bigint")
    )
    edges = collect_rows(find_spanning_edges(fingerprints, 4, shard_rows=60))
    pairs = close_pairs(points, 4)
    assert components(points, edges) == components(points, pairs)
    assert len(edges) < len(pairs) / 2


def make_near_duplicates():
    original = make_prose("original", 900)
    return [
        (doc_id, f"{original} {make_prose(doc_id, doc_id)}") for doc_id in range(30)
    ] + [(40, original.upper())]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rows = make_near_duplicates() + edge_case_documents()
    groups_df = near_duplicate_groups(make_documents_df(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows_equal(
        groups_df,
        [
            (doc_id, point - (point >> 63 << 64), component_id)
            for doc_id, point, component_id in brute_force_duplicate_groups(rows)
        ],
    )


def test_skewed_group_is_split_across_tasks(spark, no_broadcasts):
    original = make_prose("original", 400)
    rows = [(doc_id, f"{original} {doc_id % 2 * doc_id}") for doc_id in range(1200)]
    with override_settings(spark, {ROWS_PER_TASK: "100"}):
        groups_df = near_duplicate_groups(make_documents_df(spark, rows))
    duplicates_per_file_df = (
        groups_df.where("doc_id % 2 = 0").groupBy("_metadata.file_name").count()
    )
    assert (
        groups_df.where("component_id = 0").count() > 1150
        and max(row[1] for row in collect_rows(duplicates_per_file_df)) < 400
    )


def test_dedup_keeps_one_unmodified_row_per_group(spark, either_shape):
    first = make_prose(1, 100)
    second = make_prose(2, 100)
    docs_df = make_documents_df(
        spark,
        [
            (5, first),
            (5, first),
            (7, first.upper()),
            (None, first),
            (5, second),
            (None, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(5, first), (5, second), (None, None)]
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_duplicate_groups(
        run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")[1]
    )
    assert_rows_equal(
        queries.simhash_near_dedup(spark, data_dir),
        [(i, f"{point:016x}", c) for i, point, c in expected],
    )
