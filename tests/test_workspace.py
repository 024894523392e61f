"""Stored tables last, follow their input, and are replaced without disturbing readers."""

from brasa.sources.store import Workspace


def test_tables_last_and_follow_the_input(spark, tmp_path):
    source = f"{tmp_path}/modis_detections.parquet"
    spark.range(3).write.parquet(source)
    first = Workspace(spark, str(tmp_path))
    assert first.ensure("rows", lambda: spark.read.parquet(source)).count() == 3
    later = Workspace(spark, str(tmp_path))  # as another application would make it
    assert later.ensure("rows", lambda: 1 / 0).count() == 3
    assert str(spark.sparkContext.applicationId) not in later.base

    spark.range(2).write.mode("append").parquet(source)
    changed = Workspace(spark, str(tmp_path))
    assert changed.latest("rows") is None
    assert changed.ensure("rows", lambda: spark.read.parquet(source)).count() == 5


def test_only_complete_versions_count(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    old = ws.write(spark.range(4), "rows")
    spark.range(9).write.parquet(ws.new_version("rows"))  # stopped before it was published
    assert ws.read("rows").count() == 4

    again = Workspace(spark, str(tmp_path), renew=True)
    assert again.ensure("rows", lambda: spark.range(6)).count() == 6
    assert again.ensure("rows", lambda: spark.range(7)).count() == 6  # anew once in a run
    assert old.count() == 4  # readers of the earlier version go on
