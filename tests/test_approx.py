"""Sketch-based queries stay within their stated error against brute force."""

import os

import numpy as np

from brasa.plans import exploration, partner
from brasa.plans.preparation import DetectionStore


def _acceptable(values: np.ndarray, q: float, v: float) -> bool:
    n = len(values)
    below = int((values < v).sum())
    at_or_below = int((values <= v).sum())
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_approx_frp_quantiles(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    frp = np.array([r[0] for r in DetectionStore(spark, sf).clean().select("frp").dropna().collect()])
    rows = exploration.approx_frp_quantiles(spark, sf).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.25, 0.33, 0.5, 0.66, 0.75, 0.97]
    assert all(r["n"] == len(frp) for r in rows)
    assert all(_acceptable(frp, r["q"], r["frp"]) for r in rows)
    assert [r["frp"] for r in rows] == sorted(r["frp"] for r in rows)


def test_approx_distinct_pixels_within_five_percent(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    clean = DetectionStore(spark, sf).clean().where("mes IS NOT NULL")
    exact = {r["mes"]: r["n"] for r in
             clean.select("mes", "latitude", "longitude").distinct().groupBy("mes").count()
             .withColumnRenamed("count", "n").collect()}
    for r in exploration.approx_distinct_pixels_by_month(spark, sf).collect():
        assert abs(r["n_pixels"] - exact[r["mes"]]) <= 0.05 * exact[r["mes"]]


def test_approx_partner_cuts(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = partner.approx_risk_by_frp_quantile(spark, sf).collect()
    frp = np.array([r["frp"] for r in rows if r["frp"] is not None])
    lo, hi = rows[0]["cut_low"], rows[0]["cut_high"]
    assert lo <= hi and _acceptable(frp, 0.33, lo) and _acceptable(frp, 0.66, hi)
