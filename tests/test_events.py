"""Fire events and links between feeds against plain comparisons of all rows."""

import datetime as dt
import math
import random

import pytest

from brasa.operators.nearest import nearest_within

SCHEMA = "fire_id long, latitude double, longitude double, acq_date date, nivel_risco string, frp double"


def union_of_links(rows):
    """Events by comparing all pairs of detections."""
    group = {r[0]: r[0] for r in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    cell = {r[0]: (math.floor(r[1] * 64), math.floor(r[2] * 64), r[3].toordinal()) for r in rows}
    for a in cell:
        for b in cell:
            if a < b and all(abs(p - q) <= 1 for p, q in zip(cell[a], cell[b])):
                group[max(top(a), top(b))] = min(top(a), top(b))
    events = {}
    for r in rows:
        events.setdefault(top(r[0]), []).append(r)
    return {k: (min(r[3] for r in m), max(r[3] for r in m), len(m), sum(r[4] == "Alto" for r in m), max((r[5] for r in m if r[5] is not None), default=None),
                pytest.approx(sum(r[1] for r in m) / len(m)), pytest.approx(sum(r[2] for r in m) / len(m))) for k, m in events.items()}


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


def test_nearest_equals_comparing_all(spark):
    """Around cell edges, high latitudes, the poles and the 180th meridian, with several targets at one place."""
    rng = random.Random(9)
    centres = [(0, 0), (-10.013, -50.02), (84.9, 20), (-89.2, 0), (89.97, 100), (12, 180), (-70, -179.99)]

    def near(centre):
        lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-0.12, 0.12)))
        lon = centre[1] + rng.uniform(-0.12, 0.12) / max(0.001, math.cos(math.radians(lat)))
        return round(lat, 4), round((lon + 180) % 360 - 180, 4)

    targets = [(i, *near(rng.choice(centres)), rng.randint(1, 2)) for i in rng.sample(range(9999), 700)]
    targets += [(i + 10_000, *t[1:]) for i, t in enumerate(targets[:100])]
    points = [(*near(rng.choice(centres)), rng.randint(1, 2)) for _ in range(500)] + [(t[1], t[2], t[3]) for t in targets[:50]]
    want = {}
    for lat, lon, day in points:
        found = [(km((lat, lon), (a, b)), key) for key, a, b, d in targets if d == day]
        distance, key = min(found)
        if distance <= 5:
            want[lat, lon, day] = (key, pytest.approx(distance, abs=1e-6))
    got = nearest_within(spark.createDataFrame(points, "latitude double, longitude double, day int"),
                         spark.createDataFrame(targets, "fire_id long, latitude double, longitude double, day int"), 5, ["day"], "fire_id")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want and len(want) > 100
