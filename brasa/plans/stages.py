"""All stages in one call: from raw detections to saved models and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from brasa.plans import exploration as ex
from brasa.plans import modelling as mo
from brasa.plans import reports
from brasa.plans.modelling import ModelStore
from brasa.plans.preparation import prepare_detections

log = logging.getLogger(__name__)

#: Tables of each stage, in the order in which they are reported.
TABLES = {
    1: ["prepare_clean_detections"],
    2: ["describe_core_measures", "count_by_month", "brightness_histogram", "brightness_density_curve", "correlation_matrix",
        "frp_box_stats", "count_by_season", "monthly_series", "map_points_sample"],
    3: ["model_summary", "holdout_confusion_matrix", "feature_importance", "elbow_curve", "trained_cluster_points"],
    4: ["evaluation_report", "trained_cluster_report", "insights_summary", "risk_dashboard"],
}


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, explore, model and evaluate the detections of ``data_dir``; one row for each table written.

    Every table and model replaces the one of an earlier run.  Each stage reads what the one before wrote: both models are trained once,
    in the third, and the fourth only loads them.  Returns ``stage``, ``table_name`` and ``n_rows``.
    """
    prepare_detections(spark, data_dir)
    store = ModelStore(spark, data_dir)
    for name in TABLES[2]:
        store.ws.write(getattr(ex, name)(spark, data_dir), name)
    store.ws.write(store.split_clean_rows(), "classifier_rows")  # of the new clean table
    # These write the other tables of their stage themselves.
    store.ws.write(reports.model_summary(spark, data_dir), "model_summary")
    store.ws.write(mo.trained_cluster_points(spark, data_dir), "trained_cluster_points")
    store.ws.write(reports.evaluate_saved_models(spark, data_dir), "evaluation_report")
    rows = [(stage, name, store.ws.read(name).count()) for stage, names in TABLES.items() for name in names]
    log.info("%d tables written under %s", len(rows), store.ws.base)
    return spark.createDataFrame(rows, "stage int, table_name string, n_rows bigint")
