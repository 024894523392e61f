"""Satellite and partner detections together: which records saw the same fire, and one table of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.nearest import nearest_within
from brasa.plans.landing import MICROS_PER_DAY
from brasa.plans.partner import clean_partner
from brasa.plans.preparation import DetectionStore

#: Records of one fire lie at most this far apart.
SAME_FIRE_KM = 5.0


def utc_date(stamp: Column) -> Column:
    """The date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(stamp) / MICROS_PER_DAY).cast("int"))


def with_same_fire(records: DataFrame, detections: DataFrame, km: float = SAME_FIRE_KM) -> DataFrame:
    """``records`` with ``acq_date`` (UTC date of ``datetime``) and ``fire_id`` and ``distance_km`` of the nearest detection of that date.

    Both are null where none lies within ``km``.  Records stay as they are, also repeated ones.
    """
    dated = records.withColumn("acq_date", utc_date(F.col("datetime")))
    place = ["latitude", "longitude", "acq_date"]
    found = nearest_within(dated.where("acq_date is not null"), detections.where("acq_date is not null"), km, ["acq_date"], "fire_id")
    return dated.join(found.hint("merge"), place, "left").select(*records.columns, "acq_date", "fire_id", "distance_km")


def _linked(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_same_fire(clean_partner(spark, data_dir), DetectionStore(spark, data_dir).clean())


def link_partner_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner record with the satellite detection of the same fire, if there is one."""
    return _linked(spark, data_dir).select("record_ref", "latitude", "longitude", "fire_id", "distance_km")


def combined(detections: DataFrame, linked: DataFrame) -> DataFrame:
    """``detections`` with the number of ``linked`` partner records of each, and the partner records without a detection."""
    seen = linked.where("fire_id is not null").groupBy("fire_id").agg(F.count("*").alias("n_partner"))
    columns = ["latitude", "longitude", "acq_date", "frp", "confidence", "nivel_risco"]
    # Linked fires grow with the feed, so they are shuffled, never sent whole to every task.
    satellite = detections.join(seen.hint("merge"), "fire_id", "left").select(
        F.lit("modis").alias("source"), "fire_id", F.lit(None).cast("string").alias("record_ref"), *columns, F.coalesce("n_partner", F.lit(0)).alias("n_partner"))
    partner = linked.where("fire_id is null").select(
        F.lit("partner").alias("source"), "fire_id", "record_ref", *columns, F.lit(1).cast("long").alias("n_partner"))
    return satellite.unionAll(partner)


def combine_fire_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All satellite detections, with the number of partner records of each, and the partner records that only that feed has.

    The table is written beside the clean ones, in place of an earlier one.
    """
    ws = DetectionStore(spark, data_dir).ws
    linked = ws.write(_linked(spark, data_dir), "linked_partner_detections")
    return ws.write(combined(DetectionStore(spark, data_dir).clean(), linked), "combined_fires")
