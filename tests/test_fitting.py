"""Fitted values and centroids against plain Python."""

import random
from collections import Counter

import pytest

from brasa.operators.clustering import assign, best_centers, center_totals, fit_kmeans, lloyd
from brasa.operators.imputation import most_frequent
from brasa.operators.scaling import apply_ranges
from brasa.operators.stats import box_stats


def test_zero_range_scales_to_zero(spark):
    rows = spark.createDataFrame([(7.0,), (9.0,), (None,)], "frp double")
    got = [r.frp_norm for r in apply_ranges(rows, {"frp": (7.0, 7.0)}, ["frp"]).collect()]
    assert got == [0.0, 0.0, None]


def test_most_frequent_text(spark):
    rows = [("b", None), ("a", None), ("b", "x"), ("a", None), (None, None), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "p string, q string")
    assert most_frequent(df, ["p", "q"]) == {"p": "a", "q": "x"}
    assert most_frequent(df.limit(0), ["p"]) == {}


def nearest_of(point, centers):
    return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in centers)


def test_many_centroids(spark):
    rng = random.Random(1)
    points = [(i, rng.random(), rng.random()) for i in range(200)]
    models = {m: [(i, [rng.random(), rng.random()]) for i in range(n)] for m, n in (("few", 3), ("many", 12_000))}
    df = spark.createDataFrame(points, "i int, x double, y double")
    got = assign(df, models, ["x", "y"]).collect()
    assert len(got) == 400
    for r in got:
        d2, cluster = nearest_of((r.x, r.y), models[r.model_id])
        assert (r.d2, r.cluster_id) == (pytest.approx(d2), cluster)


def test_lloyd_equals_plain_iterations(spark):
    rng = random.Random(2)
    points = [(rng.gauss(c, 1), rng.gauss(-c, 1)) for c in (0, 4, 9) for _ in range(60)]
    centers, before = [(0, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [2.0, 2.0])], None
    got, _ = lloyd(spark.createDataFrame(points, "x double, y double"), centers, ["x", "y"])
    while True:
        now = [nearest_of(p, centers)[1] for p in points]
        if now == before:
            break
        before = now
        members = {i: [p for p, j in zip(points, now) if i == j] for i, _ in centers}
        centers = [(i, [sum(v) / len(members[i]) for v in zip(*members[i])] if members[i] else c) for i, c in centers]
    assert [(i, n) for i, _, n in got] == [(i, Counter(now)[i]) for i, _ in centers]
    assert [x for _, c, _ in got for x in c] == pytest.approx([x for _, c in centers for x in c])


def test_one_pass_gives_all_totals(spark):
    points = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (9.0,)], "x double")
    got = center_totals(points, [[[0.0], [8.0]], [[5.0]]], [[[0.0], [16.0]], [[5.0]]])
    assert {at: (r.n, r.moved, r.d2, r.x0) for at, r in got.items()} == {
        (0, 0): (2, 0, 1, 1), (0, 1): (2, 1, 10, 14), (1, 0): (4, 0, 57, 15)}


def test_all_fits_share_each_pass(spark):
    rng = random.Random(3)
    points = [(rng.gauss(c, 1), rng.gauss(-c, 1)) for c in (0, 20, 50) for _ in range(40)]
    df = spark.createDataFrame(points, "x double, y double")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("sweep", "k-means for several k")
    try:
        best = best_centers(df, [1, 2, 3], ["x", "y"], starts=10)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(tracker.getJobIdsForGroup("sweep")) < 60  # 30 fits of their own need several jobs each
    for centers, inertia in best.values():
        near = [nearest_of(p, list(enumerate(centers))) for p in points]
        assert inertia == pytest.approx(sum(d2 for d2, _ in near))
        for i, c in enumerate(centers):
            own = [p for p, (_, j) in zip(points, near) if i == j]
            assert c == pytest.approx([sum(v) / len(own) for v in zip(*own)])
    assert sorted(round(c[0], -1) for c in best[3][0]) == [0, 20, 50]
    model, inertia = fit_kmeans(df, 3, ["x", "y"])
    assert sorted(map(list, model.clusterCenters())) == sorted(best[3][0]) and inertia == pytest.approx(best[3][1])


def test_outliers_lie_beyond_whiskers(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 4, 5, 6, 50, -40, 9)] + [("b", 1.0), ("b", None)]
    got = {r.g: r for r in box_stats(spark.createDataFrame(rows, "g string, v double"), "v", "g").collect()}
    assert (got["a"].lower_whisker, got["a"].upper_whisker, got["a"].n_outliers) == (1.0, 9.0, 2)
    assert (got["b"].n, got["b"].n_outliers) == (1, 0)
