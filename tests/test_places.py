"""Shared ground, wards and votes on current precincts, on shapes worked out by hand."""

from __future__ import annotations

import random
import re

import pytest

from wardline.functions.outlines import union
from wardline.plans import results

STORED = "valid_from_year int, precinct_id string, geometry string"
OLD = [
    (1, "square", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"),
    (1, "hole", "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"),
    (1, "empty", None), (1, "point", "POINT (1 1)"),
]
NEW = [
    (2, "triangle", "POLYGON ((5 1, 1 5, 1 1, 5 1))"),
    (2, "concave", "POLYGON ((0 0, 4 0, 4 1, 1 1, 1 4, 0 4, 0 0))"),
    (2, "neighbour", "POLYGON ((4 0, 8 0, 8 4, 4 4, 4 0))"),
    (2, "parts", "MULTIPOLYGON (((3 3, 6 3, 6 6, 3 6, 3 3)), ((-1 -1, 1 -1, 1 1, -1 1, -1 -1)))"),
]
SHARED = {("square", "triangle"): 7, ("square", "concave"): 7, ("square", "parts"): 2,
          ("hole", "triangle"): 3, ("hole", "concave"): 7, ("hole", "parts"): 2}
AREA = {"square": 16, "hole": 12, "triangle": 8, "concave": 7, "parts": 13}


def box(x, y, w=1, h=1):
    return [[[[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]]]


def covers(polygons, x, y):
    """How many polygons hold the point."""
    found = 0
    for polygon in polygons:
        inside = False
        for ring in polygon:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                inside ^= (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
        found += inside
    return found


def test_union_of_boxes_covers_the_same_cells():
    draw = random.Random(2)
    for _ in range(150):
        boxes = [(draw.randint(0, 8), draw.randint(0, 8), draw.randint(1, 5), draw.randint(1, 5)) for _ in range(draw.randint(1, 12))]
        cells = {(i, j) for x, y, w, h in boxes for i in range(x, x + w) for j in range(y, y + h)}
        area, polygons = union([box(*b) for b in boxes])
        assert area == pytest.approx(len(cells))
        assert all(covers(polygons, i + 0.5, j + 0.5) == ((i, j) in cells) for i in range(14) for j in range(14))


def test_union_of_triangles_covers_the_same_points():
    draw = random.Random(3)
    for _ in range(40):
        corners = [[[draw.random(), draw.random()] for _ in range(3)] for _ in range(draw.randint(2, 15))]
        shapes = [[[c + c[:1]]] for c in corners]
        _, polygons = union(shapes)
        for _ in range(200):
            x, y = draw.random(), draw.random()
            assert covers(polygons, x, y) == any(covers(shape, x, y) for shape in shapes)
