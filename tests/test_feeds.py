"""Links between the satellite and the partner feed."""

import datetime as dt

from brasa.plans.feeds import combined, with_same_fire

DAY = dt.date(2024, 8, 1)
NOON = dt.datetime(2024, 8, 1, 12, tzinfo=dt.timezone.utc)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_feed_is_sent_whole_to_every_task_for_links(spark):
    records = spark.createDataFrame([("a", -10.0, -50.0, NOON), ("b", 5.0, -60.0, NOON)],
                                    "record_ref string, latitude double, longitude double, datetime timestamp")
    detections = spark.createDataFrame([(1, -10.01, -50.0, DAY), (2, -10.02, -50.0, DAY)],
                                       "fire_id long, latitude double, longitude double, acq_date date")
    linked = with_same_fire(records, detections)
    assert {r.record_ref: r.fire_id for r in linked.collect()} == {"a": 1, "b": None}
    assert "Broadcast" not in plan(linked)


def test_no_feed_is_sent_whole_to_every_task_for_the_combined_table(spark):
    rest = "latitude double, longitude double, acq_date date, frp double, confidence double, nivel_risco string"
    values = (-10.0, -50.0, DAY, 9.0, 80.0, "Alto")
    detections = spark.createDataFrame([(1, *values), (2, *values)], f"fire_id long, {rest}")
    linked = spark.createDataFrame([("a", 1, *values), ("b", 1, *values), ("c", None, *values)], f"record_ref string, fire_id long, {rest}")
    both = combined(detections, linked)
    assert sorted((r.source, r.fire_id or 0, r.record_ref or "", r.n_partner) for r in both.collect()) == [
        ("modis", 1, "", 2), ("modis", 2, "", 0), ("partner", 0, "c", 1)]
    assert "Broadcast" not in plan(both)
