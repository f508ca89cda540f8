"""Union of polygons: one outline without inner borders.

Corners lie on a fine grid of whole numbers. Edges are cut wherever they meet
or touch another edge's corner, until they share nothing but corners. An edge
belongs to the outline when exactly one of its sides is covered. Such edges
join to rings with the covered ground on their left.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from math import atan2, ceil, log10, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Decimal digits of the grid steps across the shapes; products of two lengths then fit 64 bits.
STEPS = 9
# Edges that are compared with all others at once.
BLOCK = 256


def _edges(shapes: list[list[list[list[list[float]]]]], origin: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges of all rings as grid ends (x1, y1, x2, y2), and the number of the shape of each."""
    edges, owner = [], []
    for number, polygons in enumerate(shapes):
        for ring in (ring for polygon in polygons for ring in polygon):
            points = np.rint((np.array([p[:2] for p in ring]) - origin) / step).astype(np.int64)
            edges.append(np.hstack((points, np.roll(points, -1, 0))))
            owner += [number] * len(points)
    edges, owner = np.concatenate(edges), np.array(owner)
    real = (edges[:, :2] != edges[:, 2:]).any(axis=1)
    return edges[real], owner[real]


def _crossings(edges: np.ndarray) -> np.ndarray:
    """Grid points next to where two edges cross inside both."""
    found = [np.zeros((0, 2), np.int64)]
    x1, y1, x2, y2 = edges.T
    for start in range(0, len(edges), BLOCK):
        a1, b1, a2, b2 = (c[start : start + BLOCK, None] for c in (x1, y1, x2, y2))
        d1, d2 = ((x - a1) * (b2 - b1) - (y - b1) * (a2 - a1) for x, y in ((x1, y1), (x2, y2)))
        e1, e2 = ((a - x1) * (y2 - y1) - (b - y1) * (x2 - x1) for a, b in ((a1, b1), (a2, b2)))
        i, j = np.nonzero((np.sign(d1) * np.sign(d2) < 0) & (np.sign(e1) * np.sign(e2) < 0))
        part = d1[i, j] / (d1[i, j].astype(float) - d2[i, j])
        found.append(np.rint(np.stack((x1[j] + part * (x2 - x1)[j], y1[j] + part * (y2 - y1)[j]), 1)).astype(np.int64))
    return np.concatenate(found)


def _cut(edges: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges cut at every corner and crossing that lies on them, give or take one grid step."""
    while True:
        crossings = _crossings(edges)
        corners = np.unique(np.concatenate((edges[:, :2], edges[:, 2:], crossings)), axis=0)
        pieces, owners = [], []
        for start in range(0, len(edges), BLOCK):
            part = edges[start : start + BLOCK]
            run = (part[:, 2:] - part[:, :2])[:, None]
            away = corners[None] - part[:, None, :2]
            along = (away * run).sum(axis=2)
            off = np.abs(away[..., 0] * run[..., 1] - away[..., 1] * run[..., 0])
            on = (off <= np.abs(run).max(axis=2)) & (along > 0) & (along < (run * run).sum(axis=2))
            on &= (corners[None] != part[:, None, :2]).any(axis=2) & (corners[None] != part[:, None, 2:]).any(axis=2)
            i, j = np.nonzero(on)
            order = np.lexsort((along[i, j], i))
            i, j = i[order], j[order]
            for number, own in enumerate(np.split(j, np.searchsorted(i, np.arange(1, len(part))))):
                stops = np.vstack((part[number, :2], corners[own], part[number, 2:]))
                pieces.append(np.hstack((stops[:-1], stops[1:])))
                owners += [owner[start + number]] * (len(stops) - 1)
        cut = np.concatenate(pieces)
        if len(cut) == len(edges):
            return edges, owner
        edges, owner = cut, np.array(owners)


def _outline(edges: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Edges with covered ground on the left only, directed."""
    swap = (edges[:, 0] > edges[:, 2]) | ((edges[:, 0] == edges[:, 2]) & (edges[:, 1] > edges[:, 3]))
    keyed = np.column_stack((owner, np.where(swap[:, None], edges[:, [2, 3, 0, 1]], edges)))
    keyed, counts = np.unique(keyed, axis=0, return_counts=True)
    keyed = keyed[counts % 2 == 1]
    if not len(keyed):
        return np.zeros((0, 4), np.int64)
    owner, edges = keyed[:, 0], keyed[:, 1:]
    firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    unique, edge_of = np.unique(edges, axis=0, return_inverse=True)
    own = np.zeros((len(unique), len(firsts)), bool)
    own[edge_of.ravel(), np.searchsorted(owner[firsts], owner)] = True
    below = np.zeros_like(own)
    upright = unique[:, 0] == unique[:, 2]
    for flat in (True, False):
        # Look down from the middle of an edge, or to the right from that of an upright one.
        x, y, sign = (0, 1, 1) if flat else (1, 0, -1)
        ends = np.where((edges[:, x] > edges[:, x + 2])[:, None], edges[:, [2, 3, 0, 1]], edges)
        for rows in np.array_split(np.flatnonzero(upright != flat), len(unique) // BLOCK + 1):
            middle = unique[rows, :2] + unique[rows, 2:]
            across, level = middle[:, x, None], middle[:, y, None]
            under = (2 * ends[:, x] <= across) & (across < 2 * ends[:, x + 2])
            height = ((level - 2 * ends[:, y]) * (ends[:, x + 2] - ends[:, x])
                      - (across - 2 * ends[:, x]) * (ends[:, y + 2] - ends[:, y]))
            same = (edges[None] == unique[rows, None]).all(axis=2)
            below[rows] = np.add.reduceat(under & (sign * height > 0) & ~same, firsts, axis=1) % 2 == 1
    right, left = below.any(axis=1), (below ^ own).any(axis=1)
    return np.concatenate((unique[left & ~right], unique[right & ~left][:, [2, 3, 0, 1]]))


def _rings(edges: np.ndarray) -> list[list[tuple[int, int]]]:
    """Closed rings of directed edges that visit no corner twice, without corners on a straight line."""
    leaving = defaultdict(list)
    for x1, y1, x2, y2 in edges.tolist():
        leaving[x1, y1].append((x2, y2))
    rings = []
    while leaving:
        start = next(iter(leaving))
        path, seen, at, back = [start], {start: 0}, start, 0.0
        while True:
            # The next edge clockwise from the one just walked bounds the same ground.
            choices = leaving[at]
            after = min(choices, key=lambda p: (back - atan2(p[1] - at[1], p[0] - at[0])) % (2 * pi) or 2 * pi)
            choices.remove(after)
            if not choices:
                del leaving[at]
            back, at = atan2(at[1] - after[1], at[0] - after[0]), after
            if at in seen:
                ring = path[seen[at]:]
                del path[seen[at] + 1:]
                for corner in ring[1:]:
                    del seen[corner]
                rings.append(ring)
                if len(path) == 1:
                    break
            else:
                seen[at] = len(path)
                path.append(at)
    return [straight for ring in rings if len(straight := _without_straight_corners(ring)) > 2]


def _without_straight_corners(ring: list[tuple[int, int]]) -> list[tuple[int, int]]:
    around = zip(ring[-1:] + ring[:-1], ring, ring[1:] + ring[:1])
    return [b for a, b, c in around if (b[0] - a[0]) * (c[1] - b[1]) != (b[1] - a[1]) * (c[0] - b[0])]


def _double_area(ring: list[tuple[int, int]]) -> int:
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))


def _holds(ring: list[tuple[int, int]], hole: list[tuple[int, int]]) -> bool:
    """Whether the middle of the hole's first edge lies inside the ring."""
    x, y = hole[0][0] + hole[1][0], hole[0][1] + hole[1][1]
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (2 * y1 > y) != (2 * y2 > y):
            side = (x - 2 * x1) * (y2 - y1) - (y - 2 * y1) * (x2 - x1)
            inside ^= (side < 0) == (y2 > y1)
    return inside


def union(shapes: list[list[list[list[list[float]]]]]) -> tuple[float, list[list[list[list[float]]]]]:
    """Area and polygons of the ground that any of the shapes covers.

    Each shape is a list of polygons, a polygon a list of rings (outer ring,
    then holes) and a ring a list of points. Gaps and overlaps of up to about a
    billionth of the extent close. No ground gives no polygons.
    """
    points = np.array([p[:2] for polygons in shapes for polygon in polygons for ring in polygon for p in ring])
    if not len(points):
        return 0.0, []
    origin, extent = points.min(axis=0), float((points.max(axis=0) - points.min(axis=0)).max())
    if not extent:
        return 0.0, []
    digits = STEPS - ceil(log10(extent))
    step = 10.0 ** -digits
    rings = _rings(_outline(*_cut(*_edges(shapes, origin, step))))
    shells = sorted((r for r in rings if _double_area(r) > 0), key=_double_area)
    polygons = [[shell] for shell in shells]
    for hole in (r for r in rings if _double_area(r) < 0):
        next(p for p in polygons if _holds(p[0], hole)).append(hole)
    # Corners go back to the decimals that they came from.
    exact, unit = [Decimal(repr(float(v))) for v in origin], Decimal(1).scaleb(-digits)
    area = sum(_double_area(ring) for ring in rings) / 2 / (10.0 ** digits) ** 2
    return area, [[[[float(exact[0] + x * unit), float(exact[1] + y * unit)] for x, y in ring + ring[:1]] for ring in polygon]
                  for polygon in polygons]


def _wkt(polygons: list[list[list[list[float]]]]) -> str | None:
    """WKT of the polygons; None if there are none."""
    bodies = ["(" + ", ".join("(" + ", ".join(f"{Decimal(repr(x)):f} {Decimal(repr(y)):f}" for x, y in ring) + ")"
                              for ring in polygon) + ")" for polygon in polygons]
    if len(bodies) < 2:
        return f"POLYGON {bodies[0]}" if bodies else None
    return f"MULTIPOLYGON ({', '.join(bodies)})"


@F.arrow_udf(StructType([StructField("area", DoubleType()), StructField("geometry", StringType())]))
def merged_outline(shapes: pa.Array) -> pa.Array:
    """Area and WKT of the ground that a row's shapes cover; both NULL without any ground.

    A row holds an array of shapes, each as ``parse_wkt`` gives them.
    """
    found = [union(row or []) for row in shapes.to_pylist()]
    return pa.array([{"area": area if polygons else None, "geometry": _wkt(polygons)} for area, polygons in found],
                    pa.struct([("area", pa.float64()), ("geometry", pa.string())]))
