"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise, product


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def dbscan(positions: dict, radius: float, min_neighbours: int) -> tuple[dict, set]:
    """Return cluster labels by point name, excluding noise, and the set of core point names."""
    neighbours = {
        name: {
            other
            for other, other_point in positions.items()
            if math.dist(point, other_point) <= radius
        }
        for name, point in positions.items()
    }
    cores = {name for name in positions if len(neighbours[name]) >= min_neighbours}
    core_labels = connected_components(
        cores, ((a, b) for a in cores for b in neighbours[a] & cores)
    )
    candidate_labels = {
        name: [core_labels[core] for core in neighbours[name] & cores]
        for name in positions
    }
    return {
        name: min(labels) for name, labels in candidate_labels.items() if labels
    }, cores


def shortest_path_lengths(cells: Iterable[tuple], hub: tuple) -> dict:
    """Return the shortest distance from ``hub`` to each reachable cell on an 8-connected grid."""
    cells = set(cells)
    distances = {hub: 0.0}
    queue = [hub]
    for x, y in queue:
        for dx, dy in product((-1, 0, 1), repeat=2):
            neighbour = (x + dx, y + dy)
            distance = distances[x, y] + math.hypot(dx, dy)
            if neighbour in cells and distance < distances.get(neighbour, math.inf):
                distances[neighbour] = distance
                queue.append(neighbour)
    return distances


def page_rank(edges: list[tuple], iterations: int) -> dict:
    """Return each node's PageRank score, given one ``(source, target)`` edge per transition."""
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def hull_measures(positions: Iterable[tuple]) -> tuple[float, float]:
    """Return the convex hull's area and perimeter, using gift wrapping in exact arithmetic."""

    def cross_product(a, b, c) -> Fraction:
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def l1_distance(a, b) -> Fraction:
        return abs(b[0] - a[0]) + abs(b[1] - a[1])

    points = sorted({(Fraction(x), Fraction(y)) for x, y in positions})
    hull = [points[0]]
    while len(hull) == 1 or hull[-1] != hull[0]:
        vertex = next_vertex = hull[-1]
        for point in points:
            orientation = cross_product(vertex, next_vertex, point)
            if orientation < 0 or (
                orientation == 0
                and l1_distance(vertex, point) > l1_distance(vertex, next_vertex)
            ):
                next_vertex = point
        hull.append(next_vertex)
    area = sum(cross_product(hull[0], a, b) for a, b in pairwise(hull)) / 2
    return float(area), sum(math.dist(a, b) for a, b in pairwise(hull))


def suppressed_boxes(boxes: list[dict | None]) -> Iterator[tuple[int, int, float]]:
    """Yield ``(index, kept_index, iou)`` for each box dropped by non-maximum suppression.

    Boxes are processed in list order. ``kept_index`` is the first kept box with IoU >= 0.5.
    """

    def area(left, top, right, bottom) -> int:
        return max(right - left, 0) * max(bottom - top, 0)

    kept_boxes = {}
    for index, box in enumerate(boxes):
        if box is None or None in box.values() or not area(*box.values()):
            continue
        corners = tuple(box.values())
        for kept_index, kept_corners in kept_boxes.items():
            intersection = area(
                *map(max, corners[:2], kept_corners[:2]),
                *map(min, corners[2:], kept_corners[2:]),
            )
            iou = intersection / (area(*corners) + area(*kept_corners) - intersection)
            if iou >= 0.5:
                yield index, kept_index, iou
                break
        else:
            kept_boxes[index] = corners
