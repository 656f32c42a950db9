"""Brute-force reference implementations used to verify the library's algorithms."""

from collections import defaultdict
from itertools import pairwise

import numpy as np


def voronoi_cell(site, sites, bounds):
    """Return the vertices of a site's Voronoi cell by clipping the bounding box against each other site's bisector."""
    x0, y0, x1, y1 = bounds
    vertices = list(np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1)], float) - site)
    offsets = np.asarray(sites, float) - site
    for offset in offsets[np.argsort(np.hypot(*offsets.T))][1:]:
        if not vertices or np.hypot(*offset) > 2 * max(
            np.hypot(*vertex) for vertex in vertices
        ):
            break
        clipped = []
        for a, b in zip(vertices, vertices[1:] + vertices[:1]):
            side_a = a @ offset - offset @ offset / 2
            side_b = b @ offset - offset @ offset / 2
            if side_a <= 0:
                clipped.append(a)
            if side_a * side_b < 0:
                clipped.append(a + (b - a) * side_a / (side_a - side_b))
        vertices = clipped
    return [vertex + site for vertex in vertices]


def shoelace_area(vertices):
    if not len(vertices):
        return 0.0
    x, y = (np.asarray(vertices) - vertices[0]).T
    return (x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2


def distances(points, centres):
    return np.stack(
        [np.linalg.norm(points - centre, axis=1) for centre in centres], axis=1
    )


def distance_to_segments(point, starts, ends):
    directions = ends - starts
    fractions = np.clip(
        ((point - starts) * directions).sum(axis=1) / (directions**2).sum(axis=1), 0, 1
    )
    return np.linalg.norm(
        starts + fractions[:, None] * directions - point, axis=1
    ).min()


def lloyd_kmeans(points, centroids):
    """Run Lloyd's k-means and return each point's zero-based cluster label and distance to its centroid."""
    centroids = np.array(centroids)
    previous_labels = None
    while not np.array_equal(
        labels := distances(points, centroids).argmin(axis=1), previous_labels
    ):
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        previous_labels = labels
    return labels, distances(points, centroids).min(axis=1)


def great_circle_metres(lon0, lat0, lon1, lat1):
    lon0, lat0, lon1, lat1 = map(np.radians, (lon0, lat0, lon1, lat1))
    haversine = (
        np.sin((lat1 - lat0) / 2) ** 2
        + np.cos(lat0) * np.cos(lat1) * np.sin((lon1 - lon0) / 2) ** 2
    )
    return 2 * 6371008.8 * np.arcsin(np.sqrt(haversine))


def merge_segments(segments):
    """Merge ``(kind, a, b)`` segments into lines, extending both ends through nodes of degree 2 within each kind."""
    adjacency = defaultdict(list)
    visited = set()
    merged = []
    for kind, a, b in segments:
        adjacency[kind, a].append(b)
        adjacency[kind, b].append(a)
    for kind, *line in segments:
        if (kind, frozenset(line)) in visited:
            continue
        for _ in range(2):
            while len(adjacency[kind, line[-1]]) == 2 and line[0] != line[-1]:
                line += set(adjacency[kind, line[-1]]) - {line[-2]}
            line.reverse()
        visited |= {(kind, frozenset(pair)) for pair in pairwise(line)}
        if len(adjacency[kind, line[0]]) == 2:
            line = line[line.index(min(line)) : -1] + line[: line.index(min(line)) + 1]
        merged.append((kind, min(line, line[::-1])))
    return sorted(merged)
