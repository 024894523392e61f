"""Exploration stage: summaries and the data behind every chart.

All queries read the stored clean table and return small DataFrames; none
brings detection rows to the driver.  Chart drawing is left to the caller:
each function returns the table a chart displays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions import features as fx
from brasa.functions.domains import DAY_PERIODS, RISK_LEVELS, SEASONS
from brasa.operators import stats
from brasa.operators.sampling import sample_rows, stride_rows
from brasa.plans.preparation import DetectionStore

FRP_QUANTILE_LEVELS = [0.25, 0.33, 0.5, 0.66, 0.75, 0.97]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return DetectionStore(spark, data_dir).clean()


def describe_core_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the core measures."""
    return stats.describe(_clean(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`describe_core_measures`, with sketch-based quartiles for very large tables."""
    return stats.describe(_clean(spark, data_dir), approx=True)


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per calendar month (years pooled) with the short month name."""
    c = _clean(spark, data_dir).where(F.col("mes").isNotNull())
    return c.groupBy("mes").agg(F.count(F.lit(1)).alias("n")) \
        .select("mes", fx.month_short_name(F.col("mes")).alias("mes_nome"), "n")


def count_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per season, all four listed in report order."""
    return stats.counts_over_domain(_clean(spark, data_dir), "estacao", SEASONS)


def count_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per risk level in the order low, medium, high."""
    return stats.counts_over_domain(_clean(spark, data_dir), "nivel_risco", RISK_LEVELS)


def count_by_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per period of the day, in time order."""
    return stats.counts_over_domain(_clean(spark, data_dir), "periodo_dia", DAY_PERIODS)


def present_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the season and risk domains that occur in the data."""
    c = _clean(spark, data_dir)
    parts = []
    for col, domain in (("estacao", SEASONS), ("nivel_risco", RISK_LEVELS)):
        counts = stats.counts_over_domain(c, col, domain)
        parts.append(counts.where(F.col("n") > 0).select(
            F.lit(col).alias("column_name"), F.col("ordem").cast("int").alias("ordem"),
            F.col(col).alias("value")))
    return parts[0].unionByName(parts[1])


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per year-month, keyed by the month's first day; gaps not filled."""
    c = _clean(spark, data_dir).where(F.col("acq_date").isNotNull())
    return c.groupBy(F.trunc("acq_date", "month").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("n"))


def high_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, high-risk count and its percentage (0 for an empty table)."""
    c = _clean(spark, data_dir)
    return c.agg(F.count(F.lit(1)).alias("n_total"),
                 F.count_if(F.col("nivel_risco") == "Alto").alias("n_alto")).select(
        "n_total", "n_alto",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("n_alto"), F.col("n_total")),
                   F.lit(0.0)).alias("pct_alto"))


def frp_outlier_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.97 quantile of frp, the cap of the frp box plot."""
    q = stats.exact_quantiles(_clean(spark, data_dir), "frp", [0.97])
    return q.select(F.col("n").cast("bigint").alias("n"), F.col("q")[0].alias("frp_p97"))


def monthly_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per (calendar month, risk level); unknown month kept as its own group."""
    c = _clean(spark, data_dir)
    return c.groupBy("mes", "nivel_risco").agg(F.count(F.lit(1)).alias("n"))


def approx_frp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based frp quantiles at six levels, with the exact value count."""
    q = stats.approx_quantiles(_clean(spark, data_dir), "frp", FRP_QUANTILE_LEVELS)
    return stats.quantile_rows(q, FRP_QUANTILE_LEVELS, "frp")


def approx_distinct_pixels_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: exact detection count and estimated distinct (lat, lon) pixels."""
    c = _clean(spark, data_dir).where(F.col("mes").isNotNull())
    return c.groupBy("mes").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(F.struct("latitude", "longitude"), 0.01).alias("n_pixels"))


def brightness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-bin density histogram of brightness."""
    return stats.histogram(_clean(spark, data_dir), "brightness", 80)


def stride_sample_brightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 50th non-null brightness in ascending fire_id order, from the first."""
    det = DetectionStore(spark, data_dir)
    c = det.clean().where(F.col("brightness").isNotNull()).select("fire_id", "brightness")
    return stride_rows(c, "fire_id", lambda df: det.ws.write(df, "brightness_in_order"), 50).select("position", "fire_id", "brightness")


def brightness_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian KDE of the every-50th brightness sample at 300 points over the full range."""
    c = _clean(spark, data_dir)
    rng = c.agg(F.min("brightness").alias("lo"), F.max("brightness").alias("hi")).first()
    sample = stride_sample_brightness(spark, data_dir)
    return stats.gaussian_kde(sample, "brightness", rng["lo"], rng["hi"], 300)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the six measures, strict lower triangle."""
    return stats.correlation_pairs(_clean(spark, data_dir))


def frp_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of frp per risk level."""
    return stats.box_stats(_clean(spark, data_dir), "frp", "nivel_risco")


def frp_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections whose frp lies beyond the whiskers of their risk level."""
    c = _clean(spark, data_dir)
    box = stats.box_stats(c, "frp", "nivel_risco").select("nivel_risco", "lower_whisker", "upper_whisker")
    rows = c.where(F.col("frp").isNotNull()).join(F.broadcast(box), "nivel_risco")
    side = F.when(F.col("frp") < F.col("lower_whisker"), "low") \
        .when(F.col("frp") > F.col("upper_whisker"), "high")
    return rows.select("fire_id", "nivel_risco", "frp", side.alias("side")) \
        .where(F.col("side").isNotNull())


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month with the most detections (smallest month on a tie), full name."""
    m = count_by_month(spark, data_dir)
    return stats.top_one(m, "n", ["mes"]).select(
        "mes", fx.month_full_name(F.col("mes")).alias("mes_nome"), "n")


def peak_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-month with the most detections, earliest on a tie."""
    return stats.top_one(monthly_series(spark, data_dir), "n", ["month_start"])


def peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season with the most detections, first in code-point order on a tie."""
    c = _clean(spark, data_dir)
    counts = c.groupBy("estacao").agg(F.count(F.lit(1)).alias("n"))
    return stats.top_one(counts, "n", ["estacao"])


def daily_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition day: detections, high-risk ones, total frp, mean brightness."""
    c = _clean(spark, data_dir).where(F.col("acq_date").isNotNull())
    return c.groupBy("acq_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("nivel_risco") == "Alto").alias("n_alto"),
        F.sum("frp").alias("frp_total"), F.avg("brightness").alias("brightness_mean"))


def high_risk_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk detections with place, time and intensity, for response teams."""
    c = _clean(spark, data_dir)
    return c.where(F.col("nivel_risco") == "Alto").select(
        "fire_id", "acq_date", "hora", "latitude", "longitude", "brightness", "frp",
        "confidence", "satellite")


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per half-degree cell (south-west corner), high-risk count, mean frp."""
    c = _clean(spark, data_dir)
    cell_lat = F.floor(F.col("latitude") / 0.5) * 0.5
    cell_lon = F.floor(F.col("longitude") / 0.5) * 0.5
    return c.groupBy(cell_lat.cast("double").alias("cell_lat"), cell_lon.cast("double").alias("cell_lon")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("nivel_risco") == "Alto").alias("n_alto"),
             F.avg("frp").alias("frp_mean"))


def sample_detections(spark: SparkSession, data_dir: str, cap: int = 100_000,
                      seed: int = 42) -> DataFrame:
    """Exactly min(cap, N) clean detections drawn uniformly without replacement."""
    c = _clean(spark, data_dir).select("fire_id", "latitude", "longitude", "brightness", "frp")
    return sample_rows(c, "fire_id", cap, seed, salt="sample")


def map_points_sample(spark: SparkSession, data_dir: str, cap: int = 30_000,
                      seed: int = 42) -> DataFrame:
    """Longitude, latitude and brightness of a 30,000-row uniform sample for the map."""
    c = _clean(spark, data_dir).select("fire_id", "longitude", "latitude", "brightness")
    return sample_rows(c, "fire_id", cap, seed, salt="map")
