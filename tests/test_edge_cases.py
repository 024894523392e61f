"""Boundaries, ties and nulls of each step, on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from brasa.functions import features as fx
from brasa.functions.dates import parse_iso_date, parse_utc_datetime
from brasa.operators import clustering, stats
from brasa.operators.cleaning import current_versions, drop_duplicate_rows, null_profile
from brasa.operators.encoding import apply_dictionary, fit_dictionary
from brasa.operators.imputation import apply_fill_values, fill_values_dict, fit_fill_values
from brasa.operators.scaling import apply_ranges, fit_ranges, ranges_dict
from brasa.operators.sampling import stratified_quotas
from brasa.operators.risk import frp_cuts


def test_duplicate_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.0), (None, 2.0)], "a string, b double")
    assert drop_duplicate_rows(df).count() == 2


def test_median_fill_and_all_null_column(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (10, None), (None, None)],
                               "x int, y double")
    fills = fit_fill_values(df)
    got = {r["column_name"]: r for r in fills.collect()}
    assert got["x"]["numeric_value"] == 2.5 and got["x"]["kind"] == "median"
    assert got["y"]["numeric_value"] is None
    out = apply_fill_values(df, fill_values_dict(fills), ["x"]).collect()
    assert [r["x"] for r in out].count(2.5) == 1
    assert all(r["y"] is None for r in out)


def test_mode_fill_picks_smallest_on_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "v string")
    fills = fill_values_dict(fit_fill_values(df))
    assert fills == {"v": "a"}


def test_parse_iso_date(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("x",), (" 2024-01-01",),
                                ("11/09/2024",)], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    assert str(got[0]) == "2024-02-29" and got[1:] == [None] * 4


def test_parse_utc_datetime(spark):
    df = spark.createDataFrame([("2024-09-11 10:16:02",), ("2024-09-11T10:16:02Z",), ("2024-09-03",),
                                ("06/09/2024 14:15",), ("2024-09-11 25:00:00",)], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_utc_datetime(F.col("s")))).collect()]
    assert got[0] == got[1] == 1726049762
    assert got[2] == 1725321600
    assert got[3] is None and got[4] is None


def test_weekday_season_hour_period_risk(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-07",)], "s string")
    assert [r[0] for r in df.select(fx.weekday(parse_iso_date(F.col("s")))).collect()] == [0, 6]
    m = spark.createDataFrame([(12,), (2,), (3,), (6,), (9,), (None,)], "m int")
    assert [r[0] for r in m.select(fx.season(F.col("m"))).collect()] == \
        ["Verão", "Verão", "Outono", "Inverno", "Primavera", "Primavera"]
    t = spark.createDataFrame([(5.0,), (130.0,), (930.0,), (2359.0,)], "t double")
    assert [r[0] for r in t.select(fx.hour_from_hhmm(F.col("t"))).collect()] == [0, 1, 9, 23]
    h = spark.createDataFrame([(5,), (6,), (12,), (18,), (23,), (24,)], "h int")
    assert [r[0] for r in h.select(fx.day_period(F.col("h"))).collect()] == \
        ["Madrugada", "Manhã", "Tarde", "Noite", "Noite", "Madrugada"]
    b = spark.createDataFrame([(339.9,), (340.0,), (369.9,), (370.0,), (None,), (float("nan"),)], "b double")
    assert [r[0] for r in b.select(fx.risk_by_brightness(F.col("b"))).collect()] == \
        ["Baixo", "Médio", "Médio", "Alto", "Baixo", "Baixo"]


def test_frp_quantile_cuts(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "frp double")
    lo, hi = frp_cuts(df)
    assert lo == pytest.approx(1.99) and hi == pytest.approx(2.98)


def test_label_codes_follow_sorted_values_present(spark):
    df = spark.createDataFrame([("Médio",), ("Alto",), (None,)], "nivel_risco string")
    d = fit_dictionary(df, ["nivel_risco"])
    codes = {r["value"]: r["code"] for r in d.collect()}
    assert codes == {"Alto": 0, "Médio": 1, "nan": 2}
    out = apply_dictionary(df, d, ["nivel_risco"]).collect()
    assert sorted(r["nivel_risco_enc"] for r in out) == [0, 1, 2]
    unseen = spark.createDataFrame([("Baixo",)], "nivel_risco string")
    assert apply_dictionary(unseen, d, ["nivel_risco"]).first()["nivel_risco_enc"] == -1


def test_minmax_and_constant_column(spark):
    df = spark.createDataFrame([(2.0, 7.0), (4.0, 7.0), (10.0, 7.0), (None, 7.0)], "frp double, latitude double")
    out = apply_ranges(df, ranges_dict(fit_ranges(df, ["frp", "latitude"])), ["frp", "latitude"]).collect()
    assert [r["frp_norm"] for r in out] == [0.0, 0.25, 1.0, None]
    assert [r["latitude_norm"] for r in out] == [0.0] * 4


def test_describe_and_quantile(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "frp double")
    r = stats.describe(df, ["frp"]).first()
    assert (r["mean"], r["std"], r["q25"], r["median"], r["q75"]) == (22.0, 43.62, 2.0, 3.0, 4.0)
    q = stats.exact_quantiles(df, "frp", [0.97]).first()["q"][0]
    assert q == pytest.approx(88.48)


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    rows = stats.histogram(df, "x", 2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 3]
    assert [r["density"] for r in rows] == pytest.approx([0.2, 0.3])


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "brightness double, frp double")
    r = stats.correlation_pairs(df, ["brightness", "frp"]).first()
    assert r["r"] is None


def test_box_stats(spark):
    df = spark.createDataFrame([("A", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    r = stats.box_stats(df, "v", "g").first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == \
        (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_stratified_quotas():
    assert stratified_quotas({"a": 50, "b": 30, "c": 20}) == {"a": 10, "b": 6, "c": 4}
    q = stratified_quotas({"a": 1, "b": 1, "c": 1})
    assert sum(q.values()) == 1 and q["a"] == 1


def test_inertia_and_silhouette_of_1d_clusters(spark):
    pts = spark.createDataFrame([(i, float(v), 0.0, 0.0, 0.0) for i, v in enumerate([0, 1, 10, 11, 30])],
                                "fire_id long, latitude double, longitude double, brightness double, frp double")
    centers = {"m": [(0, [0.5, 0.0, 0.0, 0.0]), (1, [10.5, 0.0, 0.0, 0.0]), (2, [30.0, 0.0, 0.0, 0.0])]}
    a = clustering.assign(pts, centers)
    assert a.agg(F.sum("d2")).first()[0] == pytest.approx(1.0)
    s = clustering.silhouette_by_group(a, "model_id", "cluster_id", clustering.CLUSTER_FEATURES).first()
    assert s["silhouette"] == pytest.approx(0.719799, abs=1e-6)


def test_current_version_is_order_free(spark):
    rows = [(1, "2024-01-01", "6.1NRT", "f1", 300.0), (1, "2024-03-01", "61.03", "f2", 360.0),
            (1, "2024-03-01", "61.03", "f2", 360.0), (2, "2024-01-01", "6.1NRT", "f1", None),
            (2, "2024-01-01", "6.1NRT", "f1", 310.0)]
    df = spark.createDataFrame(rows, "fire_id long, ingested_at string, version string, file_name string, b double")
    got = {r["fire_id"]: r["b"] for r in current_versions(df).collect()}
    shuffled = {r["fire_id"]: r["b"] for r in current_versions(df.repartition(3).orderBy(F.rand(7))).collect()}
    assert got == shuffled == {1: 360.0, 2: 310.0}


def test_null_profile_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "x int, y string")
    rows = null_profile(df).collect()
    assert [(r["column_name"], r["n_null"], r["pct_null"]) for r in rows] == [("y", 1, 50.0)]
    assert math.isfinite(rows[0]["pct_null"])
