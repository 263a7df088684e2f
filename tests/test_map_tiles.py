"""Map tiles against splitting them one by one; the places are made up."""

import random

from requestflow.operators.map_tiles import map_tiles


def split(points, zoom, x, y, most, deepest):
    if not points:
        return []
    if len(points) <= most or zoom == deepest:
        return [(zoom, x, y, len(points))]
    tiles, width, height = [], 360 / 2 ** (zoom + 1), 180 / 2 ** (zoom + 1)
    middle = ((2 * x + 1) * width - 180, (2 * y + 1) * height - 90)
    for east in (0, 1):
        for north in (0, 1):
            inside = [p for p in points if (p[1] >= middle[0]) == east and (p[0] >= middle[1]) == north]
            tiles += split(inside, zoom + 1, 2 * x + east, 2 * y + north, most, deepest)
    return tiles


def test_tiles_equal_repeated_splitting(spark):
    choose = random.Random(4)
    spread = [(choose.uniform(-90, 90), choose.uniform(-180, 180)) for _ in range(300)]
    city = [(40.7 + choose.gauss(0, 0.05), -73.9 + choose.gauss(0, 0.05)) for _ in range(800)]
    edges = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-1e-17, -1e-17), (45.0, -90.0), (-5e-324, 5e-324)] * 3
    points = spread + city + edges + [(40.75, -73.95)] * 200
    odd = [(None, 1.0), (1.0, None), (90.1, 0.0), (0.0, -180.5), (float("nan"), 0.0)]
    requests = spark.createDataFrame(points + odd, "latitude double, longitude double").repartition(4)
    for most, deepest in ((10, 20), (100, 12), (10**6, 20), (1, 3)):
        found = sorted(tuple(r) for r in map_tiles(requests, most, deepest).collect())
        assert found == sorted(split(points, 0, 0, 0, most, deepest))
        assert sum(n for *_, n in found) == len(points)
