import os

from pyspark.sql import functions as F

from brasa.plans import modelling


def test_points_agree_with_the_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    points = modelling.trained_cluster_points(spark, folder)
    report = {r.cluster_name: r.n for r in modelling.trained_cluster_report(spark, folder).collect()}
    assert {r.cluster_name: r["count"] for r in points.groupBy("cluster_name").count().collect()} == report
    assert points.count() == modelling.cluster_feature_table(spark, folder).count()
    assert points.select(F.countDistinct("fire_id")).first()[0] == points.count()
