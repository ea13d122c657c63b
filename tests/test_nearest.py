"""Nearest places against brute force on random points, the poles and the date line included."""

import math
import random

from geoenrich.operators.nearest import nearest_places


def km(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_nearest_places_equal_brute_force(spark):
    r = random.Random(4)
    town = [(r.gauss(-83, .05), r.gauss(42, .05)) for _ in range(400)]
    far = [(r.uniform(-180, 180), math.degrees(math.asin(r.uniform(-1, 1)))) for _ in range(60)]
    spots = town + far + [(179.999, 10.0), (-179.999, 10.0), (0.0, 90.0), (120.0, -90.0)]
    places = [(i, r.choice("ab") if i % 50 else "c", *p) for i, p in enumerate(spots + town[:20])] + [(900, "a", None, 1.0), (901, "d", 5.0, None)]
    points = [(f"p{i}", *p) for i, p in enumerate(far + town[::10] + spots[-4:] + [(r.uniform(-84, -82), 43.0) for _ in range(30)])] + [("none", None, None)]
    got = nearest_places(spark.createDataFrame(points, "point string, lon double, lat double"),
                         spark.createDataFrame(places, "place long, kind string, lon double, lat double"), "point", "place", "kind").collect()
    found = {(g.point, g.kind): g for g in got}
    assert len(found) == len(got) == 3 * (len(points) - 1)
    spot = {i: (lon, lat) for i, _, lon, lat in places}
    for name, lon, lat in points[:-1]:
        for kind in "abc":
            best = min(km((lon, lat), spot[i]) for i, k, x, y in places if k == kind and x is not None and y is not None)
            g = found[name, kind]
            assert abs(g.km - best) < 1e-6 and abs(km((lon, lat), spot[g.place]) - best) < 1e-6


def test_no_places(spark):
    empty = spark.createDataFrame([], "place long, kind string, lon double, lat double")
    points = spark.createDataFrame([("p", 1.0, 2.0)], "point string, lon double, lat double")
    assert nearest_places(points, empty, "point", "place", "kind").collect() == []
