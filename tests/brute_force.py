"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (a, b)
    )
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def bfs_distances(start: Hashable, adjacency: dict) -> dict:
    """Return the hop count from `start` to each reachable node using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def components(nodes: Iterable[Hashable], edges: list[tuple]) -> list[set]:
    adjacency = build_adjacency(edges + [edge[::-1] for edge in edges])
    connected_components = []
    visited = set()
    for node in nodes:
        if node not in visited:
            connected_components.append(set(bfs_distances(node, adjacency)))
            visited |= connected_components[-1]
    return connected_components


def page_rank(edges: list[tuple]) -> dict:
    """Compute PageRank by solving the dense linear system for the stationary distribution."""
    nodes = sorted({node for edge in edges for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[nodes.index(source), nodes.index(target)] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def douglas_peucker(
    points: list[tuple[int, float, float]], tolerance: float
) -> list[tuple[int, float, float]]:
    """Simplify a trajectory of (time, latitude, longitude) points and return the retained points."""
    if len(points) <= 2:
        return points
    (start, lat_0, lon_0), (end, lat_1, lon_1) = points[0], points[-1]

    def compute_error(index: int) -> float:
        time, lat, lon = points[index]
        fraction = (time - start) / (end - start)
        d_lat = lat - (lat_0 + (lat_1 - lat_0) * fraction)
        d_lon = lon - (lon_0 + (lon_1 - lon_0) * fraction)
        return math.sqrt(d_lat * d_lat + d_lon * d_lon)

    split_index = max(range(1, len(points) - 1), key=compute_error)
    if compute_error(split_index) <= tolerance:
        return [points[0], points[-1]]
    return douglas_peucker(points[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        points[split_index:], tolerance
    )
