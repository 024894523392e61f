"""Bases, surges and revised risk against plain Python on small made-up rows."""

import datetime as dt
import math
import random
import statistics

from brasa.plans.response import choose_sites, revised_risk, surges


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_each_site_reaches_the_most_new_fires(spark):
    rng = random.Random(5)
    around = lambda lat, lon, n, far: [(lat + rng.uniform(-far, far), (lon + rng.uniform(-far, far) + 180) % 360 - 180) for _ in range(n)]
    fires = around(-9, -50, 60, 2) + around(0, 180, 30, 1) + around(85, 20, 20, 3) + [(-9.1, -50.2)] * 7 + [(40.0, 0.0)]  # the last is out of reach
    sites = [(math.floor(a * 2) / 2, math.floor(b * 2) / 2) for a, b in fires[:-1]]
    left, want = list(fires), []
    for rank in range(1, 13):
        gains = sorted((-sum(km(s, f) <= 100 for f in left), s) for s in set(sites))
        if gains[0][0] == 0:
            break
        site = gains[0][1]
        left = [f for f in left if km(site, f) > 100]
        want.append((rank, *site, -gains[0][0], sum(km(site, f) <= 100 for f in fires), round(100 * (1 - len(left) / len(fires)), 9)))
    table = lambda rows: spark.createDataFrame(rows, "latitude double, longitude double")
    got = choose_sites(table(fires), table(sites), 12, 100.0, lambda df: df).collect()
    assert [(*r[:5], round(r.pct_covered, 9)) for r in got] == want and len(want) > 4
    assert choose_sites(table([]), table(sites), 12, 100.0, lambda df: df).count() == 0


def test_surges_equal_a_recount(spark):
    rng, start = random.Random(3), dt.date(2024, 1, 20)
    rows = [(s, start + dt.timedelta(days=d), rng.choice([1, 2, 3, 3, 14])) for s in (1, 2) for d in range(90) if rng.random() < 0.6]
    # Seven of 28 days had 4 and the others none: the mean is 1 and the deviation the root of 3, so 6 is no surge and 7 is one.
    rows += [(s, start + dt.timedelta(days=d), 4) for s in (3, 4) for d in range(7)] + [(3, start + dt.timedelta(days=28), 6), (4, start + dt.timedelta(days=28), 7)]
    # One each day: no deviation, and equality is no surge.
    rows += [(5, start + dt.timedelta(days=d), 1) for d in range(30)]
    counts = {(s, d): n for s, d, n in rows}
    want = set()
    for (s, d), n in counts.items():
        before = [counts.get((s, d - dt.timedelta(days=k)), 0) for k in range(1, 29)]
        if d >= start + dt.timedelta(days=28) and n > statistics.fmean(before) + 3 * statistics.pstdev(before) + 1e-9:
            want.add((s, d, round(statistics.fmean(before), 9)))
    daily = spark.createDataFrame(rows, "state_id long, acq_date date, n long")
    got = surges(daily, (start - dt.date(1970, 1, 1)).days)
    assert {(r.state_id, r.acq_date, round(r.baseline_mean, 9)) for r in got.collect()} == want
    assert {s for s, *_ in want} >= {1, 4} and not {s for s, *_ in want} & {3, 5}


def test_first_and_last_level_of_a_detection(spark):
    at = lambda day: dt.datetime(2024, 9, day)
    rows = [(1, "6.1NRT", at(2), 380.0), (1, "6.1NRT", at(1), 330.0), (1, "6.1NRT", at(1), 345.0), (1, "61.03", at(3), 300.0), (1, "61.03", at(4), 370.0),
            (2, "6.1NRT", at(1), 350.0), (2, "61.03", at(3), 350.0), (2, "61.03", at(9), None), (3, "6.1NRT", at(1), 390.0), (4, "61.03", at(1), 390.0)]
    table = spark.createDataFrame(rows + rows[:3], "fire_id long, version string, ingested_at timestamp, brightness double")
    got = {(r.early_risk, r.final_risk): tuple(r)[2:] for r in revised_risk(table).collect()}
    assert len(got) == 9 and sum(n for n, *_ in got.values()) == 2
    assert got["Médio", "Alto"] == (1, 50.0, 345.0, 370.0) and got["Médio", "Médio"] == (1, 50.0, 350.0, 350.0)
    assert got["Alto", "Baixo"] == (0, 0.0, None, None)
