"""Answers for response teams: where to stand, which states need help now, and how far early alerts can be trusted."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions import features as fx
from brasa.functions.domains import RISK_LEVELS
from brasa.operators.nearest import with_reach
from brasa.plans.exploration import map_grid_counts
from brasa.plans.preparation import DetectionStore
from brasa.plans.regions import with_states

BASES = 10
REACH_KM = 100.0
#: Days before a date that it is compared with, and the standard deviations above their mean that make a surge.
BASELINE_DAYS = 28
SURGE_DEVIATIONS = 3

_BASES = "site_rank int, site_lat double, site_lon double, n_new long, n_in_reach long, pct_covered double"


def choose_sites(fires: DataFrame, sites: DataFrame, most: int, km: float, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Up to ``most`` of ``sites``, each reaching the most ``fires`` that those before it don't reach.

    On a tie the site with the least latitude, then longitude, is taken.  Fires that the same sites reach are counted together,
    so a round reads a table that grows with the map and not with the fires; one row of it goes to the driver.
    """
    groups = store(with_reach(fires.select("latitude", "longitude"), sites, km).groupBy("reached_by").agg(F.count("*").alias("n")))
    total = groups.agg(F.sum("n")).first()[0]
    chosen: list[tuple] = []
    covered = 0
    while len(chosen) < most:
        is_chosen = lambda s: reduce(or_, [(s.latitude == c[1]) & (s.longitude == c[2]) for c in chosen], F.lit(False))
        open_n = F.when(F.exists("reached_by", is_chosen), 0).otherwise(F.col("n"))
        best = (groups.select(F.explode("reached_by").alias("site"), "n", open_n.alias("open_n")).groupBy("site")
                .agg(F.sum("open_n").alias("n_new"), F.sum("n").alias("n_in_reach")).where("n_new > 0")
                .orderBy(F.desc("n_new"), "site.latitude", "site.longitude").first())
        if best is None:
            break
        covered += best.n_new
        chosen.append((len(chosen) + 1, *best.site, best.n_new, best.n_in_reach, 100.0 * covered / total))
    return fires.sparkSession.createDataFrame(chosen, _BASES)


def place_response_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten corners of the map grid from which teams reach the most high-risk fires."""
    store = DetectionStore(spark, data_dir)
    sites = map_grid_counts(spark, data_dir).select(F.col("cell_lat").alias("latitude"), F.col("cell_lon").alias("longitude"))
    fires = store.clean().where(F.col("nivel_risco") == "Alto")
    return choose_sites(fires, sites, BASES, REACH_KM, lambda df: store.ws.write(df, "response_bases/reach"))


def surges(daily: DataFrame, first_day: int) -> DataFrame:
    """Rows of ``daily`` (``state_id``, ``acq_date``, ``n``) that surpass the state's days before, with ``baseline_mean``.

    Days without a row count as 0.  ``first_day`` is the first day of all data, from 1970; days without a whole baseline are no surge.
    """
    day = F.unix_date("acq_date")
    before = Window.partitionBy("state_id").orderBy(day).rangeBetween(-BASELINE_DAYS, -1)
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,0)")
    n, total, squares = F.col("n").cast("decimal(18,0)"), F.col("total"), F.col("squares")
    # n > mean + k * deviation, multiplied by the number of days and squared, so that equality is exact.
    above = F.lit(BASELINE_DAYS) * n - total
    surge = (above > 0) & (above * above > SURGE_DEVIATIONS ** 2 * (BASELINE_DAYS * squares - total * total))
    return (daily.withColumn("total", whole(F.sum("n").over(before))).withColumn("squares", whole(F.sum(n * n).over(before)))
            .where(surge & (day >= first_day + BASELINE_DAYS))
            .withColumn("baseline_mean", total.cast("double") / BASELINE_DAYS).drop("total", "squares"))


def detect_state_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a state has far more detections than in the four weeks before."""
    store = DetectionStore(spark, data_dir)
    states = spark.read.parquet(store.ws.input("state_boundaries"))
    dated = store.clean().where("acq_date is not null").select("longitude", "latitude", "acq_date", "nivel_risco")
    daily = with_states(dated, states).where("state_id is not null").groupBy("state_id", "acq_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("nivel_risco") == "Alto").alias("n_alto"))
    first_day = dated.agg(F.min(F.unix_date("acq_date"))).first()[0] or 0
    return surges(daily, first_day).join(states.select("state_id", "state_name"), "state_id").select(
        "state_id", "state_name", "acq_date", "n", "n_alto", "baseline_mean")


def revised_risk(raw: DataFrame) -> DataFrame:
    """How the risk level changes from the first near-real-time row of a detection to its last reprocessed one.

    All pairs of levels are listed.  Of rows that arrived together the hottest counts; those without brightness don't.
    """
    arrived = lambda version, value: F.when(F.col("version") == version, value)
    ends = raw.where("brightness is not null").groupBy("fire_id").agg(
        F.min(arrived("6.1NRT", F.struct("ingested_at", (-F.col("brightness")).alias("less")))).alias("early"),
        F.max(arrived("61.03", F.struct("ingested_at", "brightness"))).alias("final")).where("early is not null and final is not null")
    ends = ends.select((-F.col("early.less")).alias("early"), F.col("final.brightness").alias("final"))
    pairs = ends.groupBy(fx.risk_by_brightness(F.col("early")).alias("early_risk"), fx.risk_by_brightness(F.col("final")).alias("final_risk")).agg(
        F.count("*").alias("n"), F.avg("early").alias("early_brightness"), F.avg("final").alias("final_brightness"))
    levels = raw.sparkSession.createDataFrame([(a, b) for a in RISK_LEVELS for b in RISK_LEVELS], "early_risk string, final_risk string")
    listed = levels.join(pairs, ["early_risk", "final_risk"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    share = F.coalesce(F.try_divide(100.0 * F.col("n"), F.sum("n").over(Window.partitionBy("early_risk"))), F.lit(0.0))
    return listed.select("early_risk", "final_risk", "n", share.alias("pct"), "early_brightness", "final_brightness")


def compare_revised_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often reprocessing changes the risk level that was first reported."""
    return revised_risk(DetectionStore(spark, data_dir).raw())
