"""Modelling and evaluation stages: the risk classifier and the intensity clusters.

Training reads the written clean table, caches its feature rows and fits
once; models are saved under the workspace together with what scoring new
data needs (class names, fill values, label dictionary, ranges, inertia).
Evaluation loads the saved models and rebuilds the same holdout from the
seed, so its figures repeat the training stage's exactly.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.domains import CLUSTER_NAMES
from brasa.operators import classification as clf
from brasa.operators import clustering, metrics
from brasa.operators.sampling import sample_rows, stratified_split
from brasa.plans.preparation import DetectionStore
from brasa.plans.stored_models import cluster_rows

N_CLUSTERS = 3
ELBOW_KS = list(range(2, 9))
STARTS = 10
SEED = 42
# Names of the saved models in the workspace.
CLASSIFIER = "models/risk_classifier"
CLUSTERS = "models/intensity_clusters"


class ModelStore:
    """Saved models and their side tables for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.det = DetectionStore(spark, data_dir)
        self.ws = self.det.ws

    # ------------------------------------------------------------ classifier
    def classifier_rows(self) -> DataFrame:
        """Feature rows with ``label`` and ``split``, written once."""
        return self.ws.ensure("classifier_rows", self.split_clean_rows)

    def split_clean_rows(self) -> DataFrame:
        """The feature rows and their split, made anew from the clean table."""
        table, _ = clf.feature_table(self.det.clean())
        return stratified_split(table, "fire_id", clf.TARGET, 0.2, SEED, salt="split")

    def features(self) -> list[str]:
        rows = self.classifier_rows()
        return [f for f in clf.CLASSIFIER_FEATURES if f in rows.columns]

    def classes(self) -> list[str]:
        rows = self.classifier_rows()
        return [r[0] for r in rows.select(clf.TARGET, "label").distinct().orderBy("label").collect()]

    def classifier_path(self) -> str:
        """Folder of the saved classifier, trained first if there is none for this input."""
        if self.ws.latest(CLASSIFIER) is None:
            self.train_classifier()
        return self.ws.latest(CLASSIFIER)

    def train_classifier(self) -> DataFrame:
        """Fit the forest on the train split, save it and its side tables; return the summary."""
        rows = self.classifier_rows()
        features, classes = self.features(), self.classes()
        train = rows.where(F.col("split") == "train").persist()
        try:
            model = clf.train_forest(train, features, SEED)
        finally:
            train.unpersist()
        path = self.ws.new_version(CLASSIFIER)
        model.write().save(f"{path}/forest")
        side = {
            "classes": self.spark.createDataFrame(list(enumerate(classes)), "label int, class string"),
            "features": self.spark.createDataFrame(list(enumerate(features)), "position int, feature string"),
            "fill_values": self.det.fills(),
            "encoding_dictionary": self.det.dictionary(),
            "normalization_ranges": self.det.ranges(),
        }
        for name, df in side.items():
            df.write.parquet(f"{path}/{name}")
        test = self._scored(model, features, classes).where(F.col("split") == "test")
        acc = test.agg(F.avg((F.col("actual_risk") == F.col("predicted_risk")).cast("double"))).first()[0]
        counts = rows.groupBy("split").count().collect()
        n = {r["split"]: int(r["count"]) for r in counts}
        summary = self.spark.createDataFrame(
            [(n.get("train", 0), n.get("test", 0), len(features), clf.N_TREES, clf.MAX_DEPTH,
              float(acc) if acc is not None else None)],
            "n_train bigint, n_test bigint, n_features int, n_trees int, max_depth int, "
            "test_accuracy double")
        summary.write.parquet(f"{path}/summary")
        imp = self.spark.createDataFrame(clf.importances(model, features), "feature string, importance double")
        imp.write.parquet(f"{path}/importances")
        self.ws.publish(path)
        return self.spark.read.parquet(f"{path}/summary")

    def load_classifier(self) -> tuple[RandomForestClassificationModel, list[str], list[str]]:
        path = self.classifier_path()
        model = RandomForestClassificationModel.load(f"{path}/forest")
        classes = [r["class"] for r in self.spark.read.parquet(f"{path}/classes").orderBy("label").collect()]
        features = [r["feature"] for r in
                    self.spark.read.parquet(f"{path}/features").orderBy("position").collect()]
        return model, features, classes

    def _scored(self, model, features, classes) -> DataFrame:
        rows = self.classifier_rows()
        return clf.predict(model, rows, features, classes).select(
            "fire_id", "split", F.col(clf.TARGET).alias("actual_risk"), "predicted_risk")

    def predictions(self) -> DataFrame:
        """Every classifier row scored by the saved model."""
        model, features, classes = self.load_classifier()
        return self._scored(model, features, classes)

    def test_pairs(self) -> DataFrame:
        return self.predictions().where(F.col("split") == "test") \
            .select(F.col("actual_risk").alias("actual"), F.col("predicted_risk").alias("predicted"))

    # -------------------------------------------------------------- clusters
    def cluster_path(self) -> str:
        """Folder of the saved clusters, fitted first if there are none for this input."""
        if self.ws.latest(CLUSTERS) is None:
            self.fit_clusters()
        return self.ws.latest(CLUSTERS)

    def train_clusters(self) -> DataFrame:
        """Fit and save the clusters; return their centroids and sizes."""
        self.fit_clusters()
        return self.cluster_table()

    def fit_clusters(self) -> None:
        """Best of ten k-means starts for k = 3, renumbered by descending centroid frp."""
        points = cluster_rows(self.spark, self.data_dir)
        self._save_clusters(*clustering.fit_kmeans(points, N_CLUSTERS, starts=STARTS, seed=SEED))

    def _save_clusters(self, model: KMeansModel, cost: float) -> None:
        path = self.ws.new_version(CLUSTERS)
        model.write().save(f"{path}/kmeans")
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        order = sorted(range(len(centers)), key=lambda i: (-centers[i][3], i))
        rows = []
        for new_id, old in enumerate(order):
            name = CLUSTER_NAMES[new_id] if new_id < len(CLUSTER_NAMES) else f"Cluster {new_id}"
            rows.append((new_id, old, name, *centers[old]))
        self.spark.createDataFrame(
            rows, "cluster_id int, model_index int, cluster_name string, latitude double, "
                  "longitude double, brightness double, frp double") \
            .write.parquet(f"{path}/clusters")
        self.spark.createDataFrame([(cost,)], "inertia double").write.parquet(f"{path}/inertia")
        self.ws.publish(path)

    def load_clusters(self) -> tuple[list[tuple[int, list[float]]], dict[int, str], float]:
        """Renumbered centres, names and training inertia of the saved model."""
        path = self.cluster_path()
        model = KMeansModel.load(f"{path}/kmeans")
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        table = self.spark.read.parquet(f"{path}/clusters").collect()
        renum = [(r["cluster_id"], centers[r["model_index"]]) for r in table]
        names = {r["cluster_id"]: r["cluster_name"] for r in table}
        inertia = float(self.spark.read.parquet(f"{path}/inertia").first()[0])
        return sorted(renum), names, inertia

    def cluster_table(self) -> DataFrame:
        """Centroids of the saved model with their assigned row counts."""
        centers, names, _ = self.load_clusters()
        a = clustering.assign(cluster_rows(self.spark, self.data_dir), {"m": centers})
        counts = a.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
        cent = self.spark.createDataFrame(
            [(cid, names[cid], *c) for cid, c in centers],
            "cluster_id int, cluster_name string, latitude double, longitude double, "
            "brightness double, frp double")
        return cent.join(counts, "cluster_id", "left").select(
            "cluster_id", "cluster_name", "latitude", "longitude", "brightness", "frp",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))

    def cluster_report(self, cap: int = 10_000) -> DataFrame:
        """Size, share, inertia and sampled silhouette of the saved model."""
        centers, names, _ = self.load_clusters()
        points = cluster_rows(self.spark, self.data_dir)
        a = clustering.assign(points, {"m": centers})
        agg = a.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum("d2").alias("d2"))
        tot = agg.agg(F.sum("n").alias("t"), F.sum("d2").alias("inertia")).first()
        sample = sample_rows(points, "fire_id", cap, SEED, salt="silhouette")
        sil = clustering.silhouette_by_group(clustering.assign(sample, {"m": centers}), "model_id",
                                             "cluster_id", clustering.CLUSTER_FEATURES).first()
        sil_value = sil["silhouette"] if sil else None
        name_df = self.spark.createDataFrame(list(names.items()), "cluster_id int, cluster_name string")
        return agg.join(F.broadcast(name_df), "cluster_id").select(
            "cluster_id", "cluster_name", F.col("n").cast("bigint").alias("n"),
            (F.lit(100.0) * F.col("n") / F.lit(tot["t"])).alias("pct"),
            F.lit(tot["inertia"]).cast("double").alias("inertia"),
            F.lit(sil_value).cast("double").alias("silhouette"))

    def elbow(self) -> DataFrame:
        """Best-of-ten inertia for each k of the sweep, whose fits share every pass over one cached input."""
        best = clustering.best_centers(cluster_rows(self.spark, self.data_dir), ELBOW_KS, starts=STARTS, seed=SEED)
        rows = [(k, inertia) for k, (_, inertia) in best.items()]
        return self.ws.write(self.spark.createDataFrame(rows, "k int, inertia double"), "elbow_curve")


# ---------------------------------------------------------------- queries

def classifier_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's eleven features, the risk level and its integer label."""
    rows = ModelStore(spark, data_dir).classifier_rows()
    return rows.select("fire_id", *clf.CLASSIFIER_FEATURES, clf.TARGET, "label")


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the classifier rows that keeps class proportions."""
    return ModelStore(spark, data_dir).classifier_rows().select("fire_id", clf.TARGET, "split")


def train_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest, save it in place of an earlier one, and return the training summary."""
    return ModelStore(spark, data_dir).train_classifier()


def predict_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted risk level of every classifier row by the saved model."""
    return ModelStore(spark, data_dir).predictions()


def holdout_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall, F1 on the test split."""
    return _holdout_summary(ModelStore(spark, data_dir).test_pairs())


def _holdout_summary(pairs: DataFrame) -> DataFrame:
    s = metrics.summary(metrics.confusion(pairs, []), [])
    return s.select(F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1_score")


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts on the test split, zero cells included."""
    return metrics.confusion(ModelStore(spark, data_dir).test_pairs(), [])


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and summary rows on the test split."""
    return metrics.report(metrics.confusion(ModelStore(spark, data_dir).test_pairs(), []), [])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the saved forest, named by the real input columns."""
    store = ModelStore(spark, data_dir)
    store.load_classifier()
    return spark.read.parquet(f"{store.classifier_path()}/importances")


def reevaluate_saved_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved forest, rebuild the holdout from the seed and score it again."""
    store = ModelStore(spark, data_dir)
    model, features, classes = store.load_classifier()
    test = store.split_clean_rows().where(F.col("split") == "test")
    return _holdout_summary(clf.predict(model, test, features, classes).select(
        F.col(clf.TARGET).alias("actual"), F.col("predicted_risk").alias("predicted")))


def cluster_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled clustering features of complete clean rows."""
    return cluster_rows(spark, data_dir)


def train_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three clusters, save them in place of an earlier model, and return centroids, names and sizes."""
    return ModelStore(spark, data_dir).train_clusters()


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-of-ten k-means inertia for k from 2 to 8."""
    store = ModelStore(spark, data_dir)
    stored = store.ws.read("elbow_curve")
    return stored if stored is not None else store.elbow()


def trained_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, inertia and sampled silhouette of the saved cluster model."""
    return ModelStore(spark, data_dir).cluster_report()


def trained_cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cluster row with its place and its named cluster in the saved model."""
    centers, names, _ = ModelStore(spark, data_dir).load_clusters()
    named = spark.createDataFrame(sorted(names.items()), "cluster_id int, cluster_name string")
    placed = clustering.assign(cluster_rows(spark, data_dir), {"saved": centers})
    return placed.join(F.broadcast(named), "cluster_id").select(
        "fire_id", "latitude", "longitude", "cluster_id", "cluster_name")
