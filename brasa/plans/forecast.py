"""Forecast of the map cells that will see high-risk fire in a week, from earlier weeks only.

The table to learn from has a row for each cell and week, with what the cell saw in the weeks before.  It has no more rows than the
map has cells times weeks, however many detections there are.  The last fifth of the weeks is held out, and nothing of it reaches the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.plans.preparation import DetectionStore

SEED = 42
MODEL = "models/cell_forecast"
CELL = ["cell_lat", "cell_lon"]
#: Weeks of the recent past, each summed up in features of its own.
RECENT = [1, 2, 4, 8]
FEATURES = [*CELL, "season_sin", "season_cos", "n_ever", "alto_ever", *(f"{kind}_{weeks}w" for kind in ("n", "alto", "frp") for weeks in RECENT)]
_RESULT = "week_start date, cell_lat double, cell_lon double, had_alto boolean, probability double"


def split_weeks(weeks: list[dt.date]) -> tuple[list[dt.date], list[dt.date]]:
    """Training weeks and test weeks: the last fifth, rounded up."""
    n_test = -(-len(weeks) // 5)
    return weeks[:len(weeks) - n_test], weeks[len(weeks) - n_test:]


def cell_weeks(detections: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """A row for each cell known from training weeks and each week, with ``had_alto`` and ``FEATURES``; and the test weeks.

    A row's features hold detections of earlier weeks, the cell's place and the season only.
    """
    half = lambda c: (F.floor(F.col(c) / 0.5) * 0.5).cast("double")
    seen = detections.where("acq_date is not null").select(
        half("latitude").alias("cell_lat"), half("longitude").alias("cell_lon"), F.date_sub("acq_date", F.weekday("acq_date")).alias("week_start"),
        "nivel_risco", "frp").groupBy("week_start", *CELL).agg(
        F.count("*").alias("n"), F.count_if(F.col("nivel_risco") == "Alto").alias("alto"), F.coalesce(F.sum("frp"), F.lit(0.0)).alias("frp"))
    weeks = sorted(r[0] for r in seen.select("week_start").distinct().collect())  # one for each week
    training, test = split_weeks(weeks)
    known = seen.where(F.col("week_start").isin(training)) if training else seen.limit(0)
    every = F.explode(F.array(*[F.lit(w) for w in weeks])) if weeks else F.lit(None).cast("date")
    rows = known.select(*CELL).distinct().withColumn("week_start", every).join(seen, ["week_start", *CELL], "left").fillna(0, ["n", "alto", "frp"])

    rows = rows.withColumn("day", F.unix_date("week_start"))
    by_day = Window.partitionBy(*CELL).orderBy("day")
    before = lambda c, first: F.coalesce(F.sum(c).over(by_day.rangeBetween(first, -1)), F.lit(0)).cast("double")
    angle = F.dayofyear("week_start") * (2 * 3.141592653589793 / 365.25)
    features = {"season_sin": F.sin(angle), "season_cos": F.cos(angle), "n_ever": before("n", Window.unboundedPreceding),
                "alto_ever": before("alto", Window.unboundedPreceding)}
    features |= {f"{kind}_{weeks}w": before(kind, -7 * weeks) for kind in ("n", "alto", "frp") for weeks in RECENT}
    return rows.withColumns(features).select("week_start", (F.col("alto") > 0).alias("had_alto"), *FEATURES), test


def forecast_cells(detections: DataFrame, save_to: str) -> DataFrame:
    """``probability`` of high-risk fire for each test week and known cell, and whether there was any.

    The model is saved under ``save_to``.  If training weeks hold no cell with, or none without, high-risk
    fire, there is nothing to learn: the probability is then 0 or 1 throughout, and no model is saved.
    """
    spark = detections.sparkSession
    rows, test = cell_weeks(detections)
    if not test:
        return spark.createDataFrame([], _RESULT)
    rows = rows.persist()
    try:
        held_out = F.col("week_start").isin(test)
        training = rows.where(~held_out).withColumn("label", F.col("had_alto").cast("double"))
        kinds = [r[0] for r in training.select("label").distinct().collect()]
        if len(kinds) < 2:
            found = rows.where(held_out).withColumn("probability", F.lit(kinds[0] if kinds else None).cast("double"))
        else:
            forest = RandomForestClassifier(numTrees=60, maxDepth=7, minInstancesPerNode=5, seed=SEED)
            # Sorted, so that the trees' samples don't depend on how rows fall into partitions.
            ordered = training.repartitionByRange(8, "week_start", *CELL).sortWithinPartitions("week_start", *CELL)
            model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(ordered)
            model.write().overwrite().save(save_to)
            found = model.transform(rows.where(held_out)).withColumn("probability", vector_to_array("probability")[1])
        found = found.select("week_start", *CELL, "had_alto", "probability")
        found.write.parquet(f"{save_to}-forecast")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{save_to}-forecast")


def forecast_high_risk_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast over the clean detections; its model takes the place of an earlier one."""
    store = DetectionStore(spark, data_dir)
    version = store.ws.new_version(MODEL)
    found = forecast_cells(store.clean(), f"{version}/model")
    store.ws.publish(version)
    return found
