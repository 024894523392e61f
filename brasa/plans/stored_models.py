"""Reports over stored model outputs: earlier risk scores and stored centroids.

These queries evaluate models that were trained elsewhere.  Risk scores are
compared with the brightness-based risk level of the clean detections;
stored k-means centroids are applied to the clean cluster rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators import clustering, metrics
from brasa.operators.cleaning import drop_incomplete
from brasa.operators.sampling import sample_rows
from brasa.plans.preparation import DetectionStore
from brasa.sources.detections import read_centroids, read_risk_scores

KM_REFINE_MODEL = "km-2024-a"


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, fire_id, actual, predicted) for scores of existing clean detections.

    Exact repeats count once; for one (model, detection) the latest score
    wins, the greatest predicted level on a tie.  The reduction is an
    aggregation (combined map-side), so a repeated scoring batch or a hot
    detection never piles up in one task.
    """
    store = DetectionStore(spark, data_dir)
    scores = read_risk_scores(spark, store.ws.input("risk_scores"))
    latest = scores.groupBy("model_id", "fire_id").agg(
        F.max(F.struct("scored_at", "predicted_risk")).alias("s")) \
        .select("model_id", "fire_id", F.col("s.predicted_risk").alias("predicted"))
    clean = store.clean().select("fire_id", F.col("nivel_risco").alias("actual"))
    return latest.join(clean, "fire_id")


def classification_metrics_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall, F1 of each stored scoring run."""
    conf = metrics.confusion(scored_pairs(spark, data_dir), ["model_id"])
    return metrics.summary(conf, ["model_id"])


def confusion_matrix_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of each stored scoring run, zero cells included."""
    return metrics.confusion(scored_pairs(spark, data_dir), ["model_id"])


def classification_report_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and summary rows of each stored scoring run."""
    conf = metrics.confusion(scored_pairs(spark, data_dir), ["model_id"])
    return metrics.report(conf, ["model_id"])


def cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled latitude, longitude, brightness and frp of complete clean rows."""
    clean = DetectionStore(spark, data_dir).clean()
    return drop_incomplete(clean.select("fire_id", *clustering.CLUSTER_FEATURES),
                           clustering.CLUSTER_FEATURES)


def _stored_centers(spark: SparkSession, data_dir: str):
    store = DetectionStore(spark, data_dir)
    return clustering.centroid_sets(read_centroids(spark, store.ws.input("kmeans_centroids")))


def assign_clusters_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centroid of every model for every cluster row, with the distance."""
    centers = _stored_centers(spark, data_dir)
    a = clustering.assign(cluster_rows(spark, data_dir), centers)
    return a.select("model_id", "fire_id", "cluster_id", F.sqrt("d2").alias("distance"),
                    "latitude", "longitude")


def inertia_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squared distances to the nearest stored centroid, per model."""
    centers = _stored_centers(spark, data_dir)
    ks = spark.createDataFrame([(m, len(c)) for m, c in centers.items()], "model_id string, k int")
    a = clustering.assign(cluster_rows(spark, data_dir), centers)
    sums = a.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.sum("d2").alias("inertia"))
    return ks.join(sums, "model_id", "left").select(
        "model_id", "k", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("inertia", F.lit(0.0)).alias("inertia"))


def cluster_distribution_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of every non-empty stored cluster."""
    a = assign_clusters_given(spark, data_dir)
    counts = a.groupBy("model_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("model_id").agg(F.sum("n").alias("_t"))
    return counts.join(totals, "model_id").select(
        "model_id", "cluster_id", F.col("n").cast("bigint").alias("n"),
        (F.lit(100.0) * F.col("n") / F.col("_t")).alias("pct"))


def silhouette_given(spark: SparkSession, data_dir: str, cap: int = 10_000,
                     seed: int = 42) -> DataFrame:
    """Sampled Euclidean silhouette of every stored model's assignment."""
    centers = _stored_centers(spark, data_dir)
    sample = sample_rows(cluster_rows(spark, data_dir), "fire_id", cap, seed, salt="silhouette")
    a = clustering.assign(sample, centers)
    return clustering.silhouette_by_group(a, "model_id", "cluster_id", clustering.CLUSTER_FEATURES)


def refine_kmeans_from_given(spark: SparkSession, data_dir: str,
                             model_id: str = KM_REFINE_MODEL) -> DataFrame:
    """Lloyd iterations from a stored model's centroids until assignments settle."""
    centers = _stored_centers(spark, data_dir)[model_id]
    final, rounds = clustering.lloyd(cluster_rows(spark, data_dir), centers)
    rows = [(cid, *c, n, rounds) for cid, c, n in final]
    return spark.createDataFrame(
        rows, "cluster_id int, latitude double, longitude double, brightness double, frp double, "
              "n bigint, rounds int")
