"""Random-forest risk classifier on MLlib.

The feature table is assembled from clean detections; the target is the
risk level encoded by sorted order of the levels present.  Note that the
risk level is a threshold on brightness, which is also a feature, so the
classifier relearns that rule: its accuracy measures the pipeline, not a
forecast.  Callers may pass other feature lists.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSIFIER_FEATURES = ["brightness", "frp", "bright_t31", "confidence", "scan", "track", "mes",
                       "hora", "estacao_enc", "periodo_dia_enc", "daynight_enc"]
TARGET = "nivel_risco"
N_TREES = 100
MAX_DEPTH = 12
# A node splits only when both children keep at least this many rows, so
# every split node holds at least twice as many.
MIN_ROWS_PER_CHILD = 5
MAX_BINS = 256


def feature_table(clean: DataFrame, features: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Complete rows with the features, ``nivel_risco`` and the integer ``label``.

    Returns the table and the class names in label order.
    """
    features = [f for f in (features or CLASSIFIER_FEATURES) if f in clean.columns]
    rows = clean.select("fire_id", *features, TARGET).dropna(subset=[*features, TARGET])
    classes = sorted(r[0] for r in rows.select(TARGET).distinct().collect())
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(TARGET)) - 1
    return rows.withColumn("label", label.cast("int")), classes


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def train_forest(train: DataFrame, features: list[str], seed: int = 42
                 ) -> RandomForestClassificationModel:
    """Fit 100 Gini trees of depth <= 12 on bootstrap samples, floor(sqrt(p)) features per split."""
    per_split = str(max(1, math.isqrt(len(features))))
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=N_TREES, maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS, minInstancesPerNode=MIN_ROWS_PER_CHILD, impurity="gini",
        bootstrap=True, subsamplingRate=1.0, featureSubsetStrategy=per_split, seed=seed)
    return rf.fit(assembler(features).transform(train))


def predict(model: RandomForestClassificationModel, rows: DataFrame, features: list[str],
            classes: list[str]) -> DataFrame:
    """Add ``predicted_risk``: the predicted class name (never a class unseen in training)."""
    scored = model.transform(assembler(features).transform(rows))
    names = F.array(*[F.lit(c) for c in classes])
    return scored.withColumn("predicted_risk",
                             F.element_at(names, F.col("prediction").cast("int") + 1)) \
        .drop("features", "rawPrediction", "probability", "prediction")


def importances(model: RandomForestClassificationModel, features: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) named by the real input columns, summing to 1."""
    imp = model.featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]
