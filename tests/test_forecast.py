"""Forecasts are better than chance and know nothing of the week they forecast, or of later ones."""

import datetime as dt
import random

from brasa.plans.forecast import forecast_cells, split_weeks

SCHEMA = "latitude double, longitude double, acq_date date, nivel_risco string, frp double"
MONDAY = dt.date(2024, 1, 1)


def made_up(weeks, seed):
    """Cells that burn often and cells that rarely do."""
    rng, rows = random.Random(seed), []
    for cell in range(40):
        for week in weeks:
            for _ in range(rng.randint(0, 3)):
                risk = "Alto" if rng.random() < (0.6 if cell % 4 == 0 else 0.03) else "Baixo"
                rows.append((-10 + cell // 8 * 0.5 + 0.1, -50 + cell % 8 * 0.5 + 0.2, MONDAY + dt.timedelta(7 * week + rng.randint(0, 6)), risk, rng.random() * 50))
    return rows


def test_later_rows_change_no_forecast(spark, tmp_path):
    past = made_up(range(21), 1)
    tables = [spark.createDataFrame([*past, *made_up(range(21, 25), seed), (0.0, 0.0, None, "Alto", 1.0)], SCHEMA) for seed in (2, 3)]
    a, b = ({tuple(r)[:3]: (r.had_alto, r.probability) for r in forecast_cells(t, str(tmp_path / str(i))).collect()} for i, t in enumerate(tables))
    first = MONDAY + dt.timedelta(7 * 20)
    assert a.keys() == b.keys() and {k[0] for k in a} == {first + dt.timedelta(7 * i) for i in range(5)} and len(a) == 5 * 40
    # Weeks 20 and 21 are forecast from the common past; from week 22 on, the weeks before differ.
    same = [k for k in a if k[0] <= first + dt.timedelta(7)]
    assert all(a[k][1] == b[k][1] for k in same) and any(a[k][0] != b[k][0] for k in same)
    mean = lambda had: sum(p for h, p in a.values() if h == had) / sum(h == had for h, _ in a.values())
    assert mean(True) > mean(False) + 0.2 and all(0 <= p <= 1 for _, p in a.values())


def test_nothing_to_learn(spark, tmp_path):
    quiet = spark.createDataFrame([r[:3] + ("Baixo", None) for r in made_up(range(6), 4)], SCHEMA)
    assert {r.probability for r in forecast_cells(quiet, str(tmp_path / "quiet")).collect()} == {0.0}
    assert forecast_cells(quiet.limit(0), str(tmp_path / "none")).count() == 0
    assert forecast_cells(quiet.where("acq_date < '2024-01-08'"), str(tmp_path / "one")).count() == 0
    assert split_weeks([1, 2, 3, 4, 5, 6]) == ([1, 2, 3, 4], [5, 6])
