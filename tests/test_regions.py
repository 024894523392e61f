"""Detections by state."""

from pyspark.sql import functions as F

from brasa.plans.regions import state_risk


def test_each_point_is_placed_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def level(text):
        read.add(1)
        return text

    square = lambda x: [[(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]]
    states = spark.createDataFrame([(1, "one", square(0.0)), (2, "two", square(5.0))],
                                   "state_id bigint, state_name string, rings array<array<struct<longitude: double, latitude: double>>>")
    points = spark.createDataFrame([(0.5, 0.5, "Alto"), (0.2, 0.7, "Baixo"), (3.0, 0.5, "Alto")],
                                   "longitude double, latitude double, nivel_risco string")
    got = state_risk(points.withColumn("nivel_risco", level("nivel_risco")), states).collect()
    assert {tuple(r) for r in got} == {(1, "one", 2, 1, 50.0), (2, "two", 0, 0, 0.0), (None, None, 1, 1, 100.0)}
    assert len(got) == 3 and read.value == 3
