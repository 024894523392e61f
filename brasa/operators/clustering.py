"""Clustering on numeric feature columns: assignment, cost, silhouette, training.

Each model's centroids travel as one array in a one-row table, so the plan has the
same size for any number of them, and assigning a point is one projection.  A round of k-means is one pass over
the cached points, in which every start of every k moves on together; tasks work on Arrow batches with NumPy, and only
totals for each centroid leave them.  The silhouette needs all
pairwise distances within a bounded sample; it runs in Arrow batches
(``mapInPandas``) with the sample broadcast to every task, never as a join
that materialises the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from brasa.session import ship_package

CLUSTER_FEATURES = ["latitude", "longitude", "brightness", "frp"]


def centroid_sets(centroids: DataFrame, features: list[str] | None = None
                  ) -> dict[str, list[tuple[int, list[float]]]]:
    """Read a (model_id, cluster_id, features...) table as {model: [(id, vector)]}."""
    features = features or CLUSTER_FEATURES
    rows = centroids.select("model_id", "cluster_id", *features).distinct().collect()
    out: dict[str, list[tuple[int, list[float]]]] = {}
    for r in rows:
        out.setdefault(r["model_id"], []).append((int(r["cluster_id"]), [float(r[f]) for f in features]))
    for v in out.values():
        v.sort()
    return out


CENTERS_TYPE = "array<struct<cluster_id: int, at: array<double>>>"


def nearest(features: list[str], centers: str) -> Column:
    """Struct (d2, cluster_id) of the nearest centre in the array column ``centers``; the smallest id wins a tie."""
    def distance(center: Column) -> Column:
        terms = [(F.col(f) - center["at"][i]) * (F.col(f) - center["at"][i]) for i, f in enumerate(features)]
        return F.struct(sum(terms[1:], terms[0]).alias("d2"), center["cluster_id"].alias("cluster_id"))

    return F.array_min(F.transform(centers, distance))


def assign(points: DataFrame, centers: dict[str, list[tuple[int, list[float]]]],
           features: list[str] | None = None) -> DataFrame:
    """One row per (point, model): model_id, cluster_id, squared distance ``d2``."""
    features = features or CLUSTER_FEATURES
    models = points.sparkSession.createDataFrame(sorted(centers.items()), f"model_id string, _centers {CENTERS_TYPE}")
    return (points.crossJoin(F.broadcast(models)).withColumn("_best", nearest(features, "_centers"))
            .withColumns({"cluster_id": F.col("_best.cluster_id"), "d2": F.col("_best.d2")}).drop("_centers", "_best"))


Centers = list[list[float]]


def _nearest_center(x: list[np.ndarray], centers: Centers) -> tuple[np.ndarray, np.ndarray]:
    """Position of each point's nearest centre, the first on a tie, and its squared distance; ``x`` has one array for each coordinate."""
    at, best = np.zeros(len(x[0]), dtype=np.int64), np.full(len(x[0]), np.inf)
    for i, center in enumerate(centers):
        d2 = sum(np.square(v - c) for v, c in zip(x, center))
        closer = d2 < best
        np.copyto(at, i, where=closer)
        np.minimum(best, d2, out=best)
    return at, best


def _coordinates(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: [float(r[i]) for r in rows] for i, name in enumerate(names)})


def center_totals(points: DataFrame, models: list[Centers], before: list[Centers] | None = None) -> dict[tuple[int, int], Row]:
    """For each (model, centre) with points: their number ``n``, squared distances ``d2`` and sums ``x0``, ``x1``, ...; in one pass.

    ``points`` has only coordinates.  ``moved`` counts the points that had another centre under ``before``.
    """
    ship_package(points.sparkSession)
    totals = ["n", "moved", "d2", *[f"x{i}" for i in range(len(points.columns))]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(centers), len(totals))) for centers in models]
        for batch in batches:
            x = _coordinates(batch)
            for m, centers in enumerate(models):
                at, d2 = _nearest_center(x, centers)
                sums[m][:, 0] += np.bincount(at, minlength=len(centers))
                if before:
                    sums[m][:, 1] += np.bincount(at, at != _nearest_center(x, before[m])[0], len(centers))
                for i, value in enumerate([d2, *x], 2):
                    sums[m][:, i] += np.bincount(at, value, len(centers))
        yield _batch(["model", "center", *totals], [(m, c, *row) for m, s in enumerate(sums) for c, row in enumerate(s) if row[0]])

    schema = ", ".join(f"{name} double" for name in ["model", "center", *totals])
    rows = points.mapInArrow(add_up, schema).groupBy("model", "center").agg(*[F.sum(t).alias(t) for t in totals]).collect()
    return {(int(r["model"]), int(r["center"])): r for r in rows}


def _means(centers: Centers, model: int, totals: dict[tuple[int, int], Row]) -> Centers:
    """Each centre moved to the mean of its points; one without points stays."""
    found = [totals.get((model, i)) for i in range(len(centers))]
    return [[r[f"x{j}"] / r["n"] for j in range(len(c))] if r else c for c, r in zip(centers, found)]


def lloyd(points: DataFrame, start: list[tuple[int, list[float]]], features: list[str] | None = None,
          max_rounds: int = 300) -> tuple[list[tuple[int, list[float], int]], int]:
    """Lloyd iterations from ``start`` until a round changes no assignment.

    Each round is one pass that assigns every row under the current
    centres, compares with the assignment under the previous centres, and
    sums coordinates per cluster.  A centre left without rows stays put.
    Returns ([(cluster_id, centre, n)], rounds).
    """
    start = sorted(start)  # the smallest id wins a tie
    now, before = [list(c) for _, c in start], None
    totals: dict[tuple[int, int], Row] = {}
    rounds = 0
    cached = _only(points, features).persist()
    try:
        while rounds < max_rounds:
            rounds += 1
            totals = center_totals(cached, [now], [before] if before else None)
            settled = before is not None and not any(r["moved"] for r in totals.values())
            before, now = now, _means(now, 0, totals)
            if settled:
                break
    finally:
        cached.unpersist()
    sizes = [int(totals[0, i]["n"]) if (0, i) in totals else 0 for i in range(len(now))]
    return [(cid, c, n) for (cid, _), c, n in zip(start, now, sizes)], rounds


def _only(points: DataFrame, features: list[str] | None) -> DataFrame:
    return points.select(*[F.col(f).cast("double").alias(f) for f in features or CLUSTER_FEATURES])


def silhouette_by_group(sample: DataFrame, group: str, cluster: str, features: list[str]) -> DataFrame:
    """Mean Euclidean silhouette per ``group`` over the rows of ``sample``.

    ``sample`` is a bounded sample (its size is the caller's cap); it is
    broadcast to every task and each task handles a slice of the points,
    computing distances in blocks with NumPy.  A point alone in its cluster
    scores 0; a group with one cluster gets no score.
    """
    spark = sample.sparkSession
    ship_package(spark)
    local = sample.select(group, cluster, *features).toPandas()
    shared = spark.sparkContext.broadcast(local)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ref = shared.value
        for pdf in batches:
            out = []
            for g, part in pdf.groupby(group, sort=False):
                others = ref[ref[group] == g]
                labels = others[cluster].to_numpy()
                pts = others[features].to_numpy(dtype=float)
                uniq = np.unique(labels)
                sizes = np.array([(labels == u).sum() for u in uniq])
                x = part[features].to_numpy(dtype=float)
                own = part[cluster].to_numpy()
                for start in range(0, len(x), 512):
                    xb = x[start:start + 512]
                    d = np.sqrt(((xb[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
                    sums = np.stack([d[:, labels == u].sum(axis=1) for u in uniq], axis=1)
                    ob = own[start:start + 512]
                    idx = np.searchsorted(uniq, ob)
                    own_size = sizes[idx]
                    a = np.where(own_size > 1, sums[np.arange(len(xb)), idx] / np.maximum(own_size - 1, 1), 0.0)
                    means = sums / sizes[None, :]
                    means[np.arange(len(xb)), idx] = np.inf
                    b = means.min(axis=1) if len(uniq) > 1 else np.full(len(xb), np.nan)
                    s = np.where(own_size > 1, (b - a) / np.maximum(a, b), 0.0)
                    out.append(pd.DataFrame({group: g, "s": s}))
            if out:
                yield pd.concat(out, ignore_index=True)

    schema = f"{group} string, s double"
    n_clusters = sample.groupBy(group).agg(F.countDistinct(cluster).alias("k"))
    slices = max(1, spark.sparkContext.defaultParallelism)
    per_point = sample.select(group, cluster, *features).repartition(slices) \
        .mapInPandas(scores, schema)
    return per_point.groupBy(group).agg(F.count(F.lit(1)).alias("n_sample"), F.avg("s").alias("silhouette")) \
        .join(n_clusters, group).select(
            group, F.col("n_sample").cast("bigint").alias("n_sample"),
            F.when(F.col("k") > 1, F.col("silhouette")).alias("silhouette"))


def _spread_starts(points: DataFrame, k: int, starts: int, seed: int) -> list[Centers]:
    """``starts`` lists of ``k`` points by k-means++: each next one is drawn by its squared distance from those before it.

    A pass draws the next point of every list: the row whose exponential variate over its squared distance is least.
    A list ends early when no other point is left.
    """
    ship_package(points.sparkSession)
    names = ["start", "key", *[f"x{i}" for i in range(len(points.columns))]]
    chosen: list[Centers] = [[] for _ in range(starts)]
    for step in range(k):
        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            chance = [np.random.default_rng([seed + i, step, part]) for i in range(starts)]
            first: dict[int, tuple] = {}
            for batch in batches:
                x = _coordinates(batch)
                if not len(x[0]):
                    continue
                for i, centers in enumerate(chosen):
                    key = chance[i].exponential(size=len(x[0]))
                    if centers:
                        d2 = _nearest_center(x, centers)[1]
                        key = np.divide(key, d2, out=np.full(len(key), np.inf), where=d2 > 0)
                    at = int(key.argmin())
                    if key[at] < first.get(i, (i, np.inf))[1]:
                        first[i] = (i, key[at], *[v[at] for v in x])
            yield _batch(names, list(first.values()))

        drawn = points.mapInArrow(draw, ", ".join(f"{name} double" for name in names))
        for r in drawn.groupBy("start").agg(F.min(F.struct(*names[1:])).alias("least")).collect():
            chosen[int(r["start"])].append(list(r["least"])[1:])
    return chosen


def best_centers(points: DataFrame, ks: list[int], features: list[str] | None = None, starts: int = 10, seed: int = 42,
                 max_iter: int = 300, tol: float = 1e-4) -> dict[int, tuple[Centers, float]]:
    """For each k, the centres of the best of ``starts`` k-means fits and their inertia.

    Start ``i`` uses seed ``seed + i``.  A fit ends when no centre moves by more than ``tol``.  All fits share each pass over
    the one cached input, so their number adds no jobs.
    """
    cached = _only(points, features).persist()
    try:
        spread = _spread_starts(cached, max(ks), starts, seed)
        fits = {(k, i): centers[:k] for k in ks for i, centers in enumerate(spread)}
        moving = list(fits)
        for _ in range(max_iter):
            if not moving:
                break
            totals = center_totals(cached, [fits[f] for f in moving])
            still = []
            for m, fit in enumerate(moving):
                new = _means(fits[fit], m, totals)
                if any(sum((a - b) ** 2 for a, b in zip(p, q)) > tol ** 2 for p, q in zip(new, fits[fit])):
                    still.append(fit)
                fits[fit] = new
            moving = still
        order = list(fits)
        cost = dict.fromkeys(order, 0.0)
        for (m, _), r in center_totals(cached, [fits[f] for f in order]).items():
            cost[order[m]] += r["d2"]
    finally:
        cached.unpersist()
    best = {k: min((f for f in order if f[0] == k), key=lambda f: (cost[f], f)) for k in ks}
    return {k: (fits[f], cost[f]) for k, f in best.items()}


def fit_kmeans(points: DataFrame, k: int, features: list[str] | None = None, starts: int = 10,
               seed: int = 42, max_iter: int = 300) -> tuple[KMeansModel, float]:
    """The best of ``starts`` k-means fits as a model that can be saved, and its inertia."""
    features = features or CLUSTER_FEATURES
    centers, cost = best_centers(points, [k], features, starts, seed, max_iter)[k]
    # Fitted to its own centres, a model has exactly these.
    table = points.sparkSession.createDataFrame([tuple(c) for c in centers], ", ".join(f"`{f}` double" for f in features))
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(table)
    model = KMeans(k=k, initMode="random", maxIter=1, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model, cost
