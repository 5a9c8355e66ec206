"""Outline of the ground that at least one of several polygons covers, from their directed edges.

Edges run with the inside on their left. They are cut wherever they meet, pieces between the same
two points are added up, and the number of polygons on either side of each piece is counted. A
piece belongs to the outline if there are polygons on one side only.

All steps compare an edge only with those in the same stretch of x or y, found by sorting.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

# Points closer than this, in metres, are one point; a point this close to an edge lies on it.
NEAR = 1e-3


class _Points:
    """Known points; a new one within ``NEAR`` of a known one becomes that one."""

    def __init__(self, points: np.ndarray):
        self.cells: dict[tuple[int, int], tuple[float, float]] = {}
        for x, y in points.tolist():
            self.cells.setdefault((math.floor(x / NEAR), math.floor(y / NEAR)), (x, y))

    def known(self, x: float, y: float) -> tuple[float, float]:
        i, j = math.floor(x / NEAR), math.floor(y / NEAR)
        for cell in ((i + a, j + b) for a in (0, -1, 1) for b in (0, -1, 1)):
            if cell in self.cells and math.dist(self.cells[cell], (x, y)) <= NEAR:
                return self.cells[cell]
        self.cells[i, j] = (x, y)
        return x, y


def _meeting_points(ends: np.ndarray) -> list[list[tuple[float, float]]]:
    """For each edge, the points strictly inside it where a vertex lies on it or another edge crosses it."""
    vertices = np.unique(np.concatenate([ends[:, :2], ends[:, 2:]]), axis=0)
    points = _Points(vertices)
    found: list[list[tuple[float, float]]] = [[] for _ in ends]
    left, right = np.minimum(ends[:, 0], ends[:, 2]), np.maximum(ends[:, 0], ends[:, 2])
    low, high = np.minimum(ends[:, 1], ends[:, 3]), np.maximum(ends[:, 1], ends[:, 3])
    first = np.searchsorted(vertices[:, 0], left - NEAR)
    last = np.searchsorted(vertices[:, 0], right + NEAR, "right")
    order = np.argsort(left, kind="stable")
    until = np.searchsorted(left[order], right[order], "right")
    for place, i in enumerate(order.tolist()):
        ax, ay, bx, by = ends[i]
        dx, dy = bx - ax, by - ay
        length = math.hypot(dx, dy)
        near = vertices[first[i]:last[i]]
        x, y = near[:, 0] - ax, near[:, 1] - ay
        along = x * dx + y * dy
        on = (along > 0) & (along < length * length) & (np.abs(x * dy - y * dx) <= NEAR * length)
        found[i].extend(map(tuple, near[on].tolist()))
        # Edges that start further right, while this one lasts.
        others = order[place + 1:until[place]]
        others = others[(low[others] <= high[i]) & (high[others] >= low[i])]
        if not len(others):
            continue
        px, py = ends[others, 0] - ax, ends[others, 1] - ay
        ex, ey = ends[others, 2] - ends[others, 0], ends[others, 3] - ends[others, 1]
        across = dx * ey - dy * ex
        # Where one edge stays as close to the other as ``NEAR``, its ends have cut the other already.
        slanted = np.abs(across) > NEAR * np.maximum(length, np.hypot(ex, ey))
        others, px, py, ex, ey, across = (v[slanted] for v in (others, px, py, ex, ey, across))
        here, there = (px * ey - py * ex) / across, (px * dy - py * dx) / across
        for j, t in zip(*(v[(here > 0) & (here < 1) & (there > 0) & (there < 1)] for v in (others, here))):
            point = points.known(ax + t * dx, ay + t * dy)
            for k in (i, j):
                if point != tuple(ends[k, :2]) and point != tuple(ends[k, 2:]):
                    found[k].append(point)
    return found


def _pieces(ends: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges cut where they meet, each once, with how often it runs that way more than the other."""
    cover: dict[tuple, int] = defaultdict(int)
    for (ax, ay, bx, by), inside, n in zip(ends.tolist(), _meeting_points(ends), times.tolist()):
        inside = sorted(set(inside), key=lambda p: (p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay))
        path = [(ax, ay), *inside, (bx, by)]
        for a, b in zip(path, path[1:]):
            if a < b:
                cover[a, b] += n
            elif a > b:
                cover[b, a] -= n
    left = [(*a, *b, n) if n > 0 else (*b, *a, -n) for (a, b), n in cover.items() if n]
    table = np.array(left, dtype=np.float64).reshape(-1, 5)
    return table[:, :4], table[:, 4].astype(np.int64)


def _polygons_beyond(pieces: np.ndarray, times: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each piece asked for, the number of polygons just beside its middle, towards greater x.

    A ray from there to the right is crossed upwards where it leaves a polygon.
    """
    middle = (pieces[asked, :2] + pieces[asked, 2:]) / 2
    order = np.argsort(middle[:, 1], kind="stable")
    asked, x, y = asked[order], middle[order, 0], middle[order, 1]
    low, high = np.minimum(pieces[:, 1], pieces[:, 3]), np.maximum(pieces[:, 1], pieces[:, 3])
    first, last = np.searchsorted(y, low, "left"), np.searchsorted(y, high, "left")
    count = np.zeros(len(asked), dtype=np.int64)
    for i in np.flatnonzero(last > first).tolist():
        rows = slice(first[i], last[i])
        ax, ay, bx, by = pieces[i]
        crossed = (ax + (y[rows] - ay) * (bx - ax) / (by - ay) > x[rows]) & (asked[rows] != i)
        count[rows] += crossed * (times[i] if by > ay else -times[i])
    back = np.empty_like(count)
    back[order] = count
    return back


def outline(ends: np.ndarray, times: np.ndarray) -> list[tuple[tuple[float, float], tuple[float, float]]]:
    """Directed edges around the ground that any polygon covers, with that ground on their left.

    ``ends`` has a row (ax, ay, bx, by) for each edge, ``times`` how often it occurs. Edges of a
    polygon run counter-clockwise around it and clockwise around its holes.
    """
    pieces, times = _pieces(ends, times)
    flat = np.abs(pieces[:, 3] - pieces[:, 1]) < np.abs(pieces[:, 2] - pieces[:, 0])
    # Flat pieces are looked at with the plane turned by a quarter, so that no ray runs along its own piece.
    turned = np.stack([pieces[:, 1], -pieces[:, 0], pieces[:, 3], -pieces[:, 2]], axis=1)
    right = np.empty(len(pieces), dtype=np.int64)
    for plane, asked in ((pieces, np.flatnonzero(~flat)), (turned, np.flatnonzero(flat))):
        upwards = plane[asked, 3] > plane[asked, 1]
        right[asked] = _polygons_beyond(plane, times, asked) - np.where(upwards, 0, times[asked])
    kept = pieces[(right <= 0) & (right + times > 0)].tolist()
    return [((ax, ay), (bx, by)) for ax, ay, bx, by in kept]
