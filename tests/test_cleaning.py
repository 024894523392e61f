"""Aggregations of wide rows run in small parts, not in the tasks that read large files."""

import pytest

from brasa.operators.cleaning import current_versions, drop_duplicate_rows


@pytest.mark.parametrize("reduce, left", [(current_versions, {(1, "b"), (2, "a")}), (drop_duplicate_rows, {(1, "a"), (1, "b"), (2, "a")})])
def test_tasks_that_read_files_do_not_aggregate(spark, tmp_path, reduce, left):
    spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a")], "fire_id int, version string").write.parquet(f"{tmp_path}/rows")
    found = reduce(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted(map(tuple, found.collect())) == sorted(left)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # From the result down to the files: partial results meet in the upper exchange, the lower one deals the rows.
    assert plan.count("Exchange") >= 2 and plan.rindex("Exchange") > plan.rindex("Aggregate")
