"""Preparation of the partner export, which has no brightness and one datetime text.

Without brightness the risk level comes from frp against its 0.33 and 0.66
quantiles (the cuts are not thirds).  The exact job uses ``percentile``; the
``approx`` variant uses a bounded sketch for very large feeds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions import features as fx
from brasa.functions.dates import ISO_DATETIME_PATTERN, parse_iso_date, parse_utc_datetime
from brasa.operators.cleaning import drop_duplicate_rows, null_profile
from brasa.operators.encoding import apply_dictionary, fit_dictionary
from brasa.operators.imputation import apply_fill_values, fill_values_dict, fit_fill_values
from brasa.operators.risk import frp_cuts, label_by_frp
from brasa.operators.scaling import apply_ranges, fit_ranges, ranges_dict
from brasa.sources.detections import read_partner_raw
from brasa.sources.store import Workspace

log = logging.getLogger(__name__)

PARTNER_ENCODED = ["estacao", "nivel_risco", "daynight", "satellite"]
PARTNER_SCALED = ["frp", "confidence", "latitude", "longitude"]


def _distinct_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir, "partner_detections")
    return ws.ensure("partner_distinct",
                     lambda: drop_duplicate_rows(read_partner_raw(spark, ws.input("partner_detections"))))


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _distinct_partner(spark, data_dir)
    ws = Workspace(spark, data_dir, "partner_detections")
    fills = ws.ensure("partner_fill_values", lambda: fit_fill_values(rows))
    return apply_fill_values(rows, fill_values_dict(fills), ["confidence"])


def risk_by_frp_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner rows labelled by frp against its exact 0.33 and 0.66 quantiles."""
    rows = _filled(spark, data_dir)
    return label_by_frp(rows, frp_cuts(rows)).select("record_ref", "frp", "cut_low", "cut_high",
                                                     "nivel_risco")


def approx_risk_by_frp_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`risk_by_frp_quantile`, with sketch-based cuts for very large feeds."""
    rows = _filled(spark, data_dir)
    return label_by_frp(rows, frp_cuts(rows, approx=True)).select(
        "record_ref", "frp", "cut_low", "cut_high", "nivel_risco")


def prepare_partner_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation of the partner feed; writes and returns the clean partner table."""
    return clean_partner(spark, data_dir, renew=True)


def clean_partner(spark: SparkSession, data_dir: str, renew: bool = False) -> DataFrame:
    """The clean partner table, prepared if it is missing or with ``renew``."""
    ws = Workspace(spark, data_dir, "partner_detections", renew)

    def build() -> DataFrame:
        raw = read_partner_raw(spark, ws.input("partner_detections"))
        rows = _distinct_partner(spark, data_dir)
        n_raw, n_rows = raw.count(), rows.count()
        nulls = {r["column_name"]: r["n_null"] for r in null_profile(rows).collect()}
        log.info("partner rows %d, exact repeats removed %d, nulls %s", n_raw, n_raw - n_rows, nulls)
        filled = _filled(spark, data_dir)
        text = F.col("datetime")
        day = parse_iso_date(F.regexp_extract(text, ISO_DATETIME_PATTERN, 1))
        out = filled.withColumn("_day", F.when(parse_utc_datetime(text).isNotNull(), day)) \
            .withColumn("datetime", parse_utc_datetime(text))
        out = out.withColumns({"mes": F.month("_day"), "ano": F.year("_day"),
                               "dia_semana": fx.weekday(F.col("_day"))}).drop("_day")
        out = out.withColumn("estacao", fx.season(F.col("mes")))
        out = label_by_frp(out, frp_cuts(filled)).drop("cut_low", "cut_high")
        dictionary = ws.ensure("partner_encoding_dictionary",
                               lambda: fit_dictionary(out, PARTNER_ENCODED))
        out = apply_dictionary(out, dictionary, PARTNER_ENCODED)
        ranges = ws.ensure("partner_normalization_ranges", lambda: fit_ranges(filled, PARTNER_SCALED))
        out = apply_ranges(out, ranges_dict(ranges), PARTNER_SCALED)
        return out.select(
            "record_ref", "latitude", "longitude", "datetime", "satellite", "daynight", "scan",
            "track", "confidence", "frp", "mes", "ano", "dia_semana", "estacao", "nivel_risco",
            *[f"{c}_enc" for c in PARTNER_ENCODED], *[f"{c}_norm" for c in PARTNER_SCALED])

    return ws.ensure("partner_clean", build)
