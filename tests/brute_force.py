"""Brute-force, single-machine reference implementations of the operators. Edges are ``(source, target, length)`` tuples."""

import heapq
import math
from collections import Counter, defaultdict


def build_adjacency(edges):
    """Build an adjacency map where ``graph[u][v]`` is the minimum edge length from u to v. Every vertex is a key."""
    graph = {vertex: {} for edge in edges for vertex in edge[:2]}
    for source, target, length in edges:
        graph[source][target] = min(length, graph[source].get(target, math.inf))
    return graph


def reverse_edges(edges):
    return [(target, source, length) for source, target, length in edges]


def deduplicate_edges(edges):
    return [
        (u, v, length)
        for u, targets in build_adjacency(edges).items()
        for v, length in targets.items()
    ]


def dijkstra(graph, source, zero_to_self=True, limit=math.inf, without_first=None):
    """Return distances from ``source`` in ascending order, optionally excluding its direct edge to ``without_first``."""
    distances = {}
    queue = (
        [(0, source)]
        if zero_to_self
        else sorted((w, v) for v, w in graph.get(source, {}).items())
    )
    while queue:
        length, vertex = heapq.heappop(queue)
        if vertex not in distances and length <= limit:
            distances[vertex] = length
            for target, weight in graph.get(vertex, {}).items():
                if target not in distances and (vertex, target) != (
                    source,
                    without_first,
                ):
                    heapq.heappush(queue, (length + weight, target))
    return distances


def all_pairs_distances(edges):
    graph = build_adjacency(edges)
    return [
        (u, v, length)
        for u in graph
        for v, length in dijkstra(graph, u, zero_to_self=False).items()
    ]


def shortest_routes(edges, source):
    """Return shortest routes as ``{target: (length, route)}``, breaking ties by fewest edges, then smallest ids."""
    graph, routes = build_adjacency(edges), {}
    queue = sorted(
        (weight, 2, [source, target])
        for target, weight in graph.get(source, {}).items()
    )
    while queue:
        length, n_vertices, route = heapq.heappop(queue)
        if route[-1] not in routes:
            routes[route[-1]] = length, route
            for target, weight in graph[route[-1]].items():
                heapq.heappush(
                    queue, (length + weight, n_vertices + 1, [*route, target])
                )
    return routes


def iter_distances_by_hops(edges):
    """Yield ``({pair: length}, n_improved)`` for walks of at most 1, 2, ... edges until convergence."""
    graph, distances = build_adjacency(edges), {}
    improved = {(u, v): length for u, v, length in deduplicate_edges(edges)}
    while improved:
        distances = distances | improved
        yield distances, len(improved)
        frontier, improved = improved, {}
        for (u, via), length in frontier.items():
            for v, weight in graph[via].items():
                if length + weight < improved.get(
                    (u, v), distances.get((u, v), math.inf)
                ):
                    improved[u, v] = length + weight


def hop_counts(graph, source):
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for target in graph[vertex]:
            if target not in hops:
                hops[target] = hops[vertex] + 1
                queue.append(target)
    return hops


def strong_components(edges):
    """Return the strongly connected component of each vertex as ``{vertex: members}``."""
    forward = build_adjacency(edges)
    backward = build_adjacency(reverse_edges(edges))
    components = {}
    for vertex in forward:
        if vertex not in components:
            members = (
                hop_counts(forward, vertex).keys() & hop_counts(backward, vertex).keys()
            )
            components.update(dict.fromkeys(members, frozenset(members)))
    return components


def component_rows(edges):
    components = strong_components(edges)
    component_ids = {members: min(members) for members in set(components.values())}
    return [
        (vertex, component_ids[members], len(members))
        for vertex, members in components.items()
    ]


def _bellman_ford(graph, distances):
    """Run Bellman-Ford from the given initial distances. The graph must have no negative cycles."""
    queue = list(distances)
    for vertex in queue:
        for target, weight in graph.get(vertex, {}).items():
            if distances[vertex] + weight < distances.get(target, math.inf):
                distances[target] = distances[vertex] + weight
                queue.append(target)
    return distances


def negative_cycle_vertices(edges):
    """Return ``{vertex: component}`` for the strongly connected components where Bellman-Ford does not converge."""
    components = strong_components(edges)
    edges_by_component = defaultdict(list)
    cycle_vertices = {}
    for u, v, length in edges:
        if v in components[u]:
            edges_by_component[components[u]].append((u, v, length))
    for members, component_edges in edges_by_component.items():
        distances = dict.fromkeys(members, 0)
        for _ in members:
            for u, v, length in component_edges:
                distances[v] = min(distances[v], distances[u] + length)
        if any(
            distances[u] + length < distances[v] for u, v, length in component_edges
        ):
            cycle_vertices.update(dict.fromkeys(members, min(members)))
    return cycle_vertices


def signed_all_pairs(edges):
    cycle_vertices = negative_cycle_vertices(edges)
    graph = build_adjacency(edges)
    subgraph = build_adjacency(
        [
            (u, v, length)
            for u, v, length in edges
            if u not in cycle_vertices and v not in cycle_vertices
        ]
    )
    reachable = {vertex: hop_counts(graph, vertex).keys() for vertex in graph}
    for source in graph:
        unbounded = set().union(
            *(
                reachable[root]
                for root in {
                    cycle_vertices[v] for v in reachable[source] if v in cycle_vertices
                }
            )
        )
        distances = (
            {}
            if source in cycle_vertices
            else _bellman_ford(subgraph, dict(subgraph.get(source, {})))
        )
        yield from ((source, v, None, True) for v in unbounded)
        yield from (
            (source, v, length, False)
            for v, length in distances.items()
            if v not in unbounded
        )


def reweight_edges(edges):
    cycle_vertices = negative_cycle_vertices(edges)
    remaining = [
        (u, v, length)
        for u, v, length in deduplicate_edges(edges)
        if u not in cycle_vertices and v not in cycle_vertices
    ]
    graph = build_adjacency(remaining)
    potential = _bellman_ford(graph, dict.fromkeys(graph, 0))
    return [
        (u, v, w, potential[u], potential[v], w + potential[u] - potential[v])
        for u, v, w in remaining
    ]


def k_shortest_lengths(edges, sources, k):
    graph = build_adjacency(edges)
    for source in set(sources):
        lengths = defaultdict(list)
        queue = sorted(
            (weight, target) for target, weight in graph.get(source, {}).items()
        )
        while queue:
            length, vertex = heapq.heappop(queue)
            if len(lengths[vertex]) < k and length not in lengths[vertex]:
                lengths[vertex].append(length)
                yield source, vertex, len(lengths[vertex]), length
                for target, weight in graph[vertex].items():
                    heapq.heappush(queue, (length + weight, target))


def edge_failure_detours(edges):
    graph = build_adjacency(edges)
    return [
        (u, v, w, dijkstra(graph, u, without_first=v).get(v))
        for u, v, w in deduplicate_edges(edges)
        if u != v
    ]


def nearest_vertices(edges, k):
    graph = build_adjacency(edges)
    limit = k * max(length for *_, length in edges)
    for source in graph:
        candidates = sorted(
            (length, v)
            for v, length in dijkstra(graph, source, limit=limit).items()
            if v != source
        )
        yield from (
            (source, rank, v, length)
            for rank, (length, v) in enumerate(candidates[:k], 1)
        )


def place_centers(edges, count):
    graph, min_distances = build_adjacency(edges), {}
    centers = {min(graph, key=lambda vertex: (-len(graph[vertex]), vertex)): None}
    while len(centers) < count:
        for vertex, length in dijkstra(graph, list(centers)[-1]).items():
            min_distances[vertex] = min(length, min_distances.get(vertex, math.inf))
        if min_distances.keys() == centers.keys():
            break
        farthest = min(
            min_distances.keys() - centers.keys(),
            key=lambda vertex: (-min_distances[vertex], vertex),
        )
        centers[farthest] = min_distances[farthest]
    return [
        (rank, vertex, distance)
        for rank, (vertex, distance) in enumerate(centers.items(), 1)
    ]


def betweenness(edges):
    graph = build_adjacency(edges)
    scores = dict.fromkeys(graph, 0.0)
    for source in graph:
        distances = dijkstra(graph, source)
        tight_edges = [
            (u, v)
            for u in distances
            for v, weight in graph[u].items()
            if distances[u] + weight == distances[v]
        ]
        path_counts = Counter({source: 1})
        dependency = defaultdict(float)
        for u, v in tight_edges:
            path_counts[v] += path_counts[u]
        for u, v in reversed(tight_edges):
            dependency[u] += path_counts[u] / path_counts[v] * (1 + dependency[v])
        for vertex in dependency.keys() - {source}:
            scores[vertex] += dependency[vertex]
    return scores


def hub_labels(edges):
    """Yield hub labels by definition: keep a label unless a higher-ranked vertex lies on some shortest walk."""
    graphs = {
        "in": build_adjacency(edges),
        "out": build_adjacency(reverse_edges(edges)),
    }
    rank = {
        v: (-sum(len(graph[v].keys() - {v}) for graph in graphs.values()), v)
        for v in graphs["in"]
    }
    for direction, graph in graphs.items():
        for hub in graph:
            distances = dijkstra(graph, hub)
            queue = [vertex for vertex in distances if rank[vertex] < rank[hub]]
            covered = set(queue)
            for u in queue:
                for v, weight in graph[u].items():
                    if v not in covered and distances[u] + weight == distances[v]:
                        covered.add(v)
                        queue.append(v)
            yield from (
                (vertex, direction, hub, distances[vertex])
                for vertex in distances.keys() - covered
            )


def contract_chains(edges):
    edges = [(u, v, length) for u, v, length in edges if u != v]
    forward = build_adjacency(edges)
    backward = build_adjacency(reverse_edges(edges))
    junctions = {v for v in forward if len(forward[v]) != 1 or len(backward[v]) != 1}
    cyclic_components = (
        members
        for members in set(strong_components(edges).values())
        if len(members) > 1
    )
    junctions |= {
        min(members) for members in cyclic_components if not members & junctions
    }
    for start in junctions:
        for first_hop, length in forward[start].items():
            end, hops = first_hop, 1
            while end not in junctions:
                ((end, weight),) = forward[end].items()
                length, hops = length + weight, hops + 1
            yield start, first_hop, end, length, hops


def greedy_spanner(edges, stretch):
    spanner = defaultdict(dict)
    for length, u, v in sorted(
        (length, u, v) for u, v, length in deduplicate_edges(edges)
    ):
        if v not in dijkstra(spanner, u, limit=stretch * length):
            spanner[u][v] = length
            yield u, v, length


def distances_as_of(edges, changes, journeys):
    """Yield the shortest distance for each journey as of its timestamp.

    ``changes`` are ``(time, id, source, target, length or None)``; ``journeys`` are ``(id, time, source, target)``.
    """
    graph = defaultdict(dict, build_adjacency(edges))
    pending = sorted(set(changes), reverse=True)
    yield from ((journey[0], None) for journey in journeys if None in journey)
    for journey_id, timestamp, source, target in sorted(
        (j for j in journeys if None not in j), key=lambda j: j[1]
    ):
        while pending and pending[-1][0] <= timestamp:
            _, _, u, v, length = pending.pop()
            graph[u][v] = length
            if length is None:
                del graph[u][v]
        yield journey_id, dijkstra(graph, source, zero_to_self=False).get(target)


def is_spanner(spanner_edges, edges, stretch):
    graph = build_adjacency(spanner_edges)
    all_edges = {(u, v, length) for u, v, length in deduplicate_edges(edges) if u != v}
    omitted = all_edges - set(spanner_edges)
    return set(spanner_edges) <= all_edges and all(
        v in dijkstra(graph, u, limit=stretch * length) for u, v, length in omitted
    )


def is_route(route, source, target, length, edge_lengths):
    """Return whether ``route`` is a simple path from ``source`` to ``target`` with the given total length."""
    if route is None or length is None:
        return route is length
    is_simple_path = (route[0], route[-1], len(set(route))) == (
        source,
        target,
        len(route),
    )
    return (
        is_simple_path
        and sum(edge_lengths[edge] for edge in zip(route, route[1:])) == length
    )
