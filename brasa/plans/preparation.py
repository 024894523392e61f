"""Preparation stage: raw deliveries to the clean detection table.

Steps, in order: read with the declared schema; keep the current version of
each detection; fit fill values on those rows and fill nulls; parse the
acquisition date; derive calendar, time-of-day and risk columns; fit and apply
the label dictionary; fit and apply min-max ranges; write the clean table.

The current-version table is written once and read by every later step, so
the one expensive shuffle of the stage (grouping by ``fire_id``) runs once.
Fill values, the dictionary and the ranges are stored beside the clean table
so that scoring new data reuses them without refitting.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions import features as fx
from brasa.functions.dates import parse_iso_date
from brasa.operators.cleaning import current_versions, drop_duplicate_rows, null_profile
from brasa.operators.encoding import ENCODED_COLUMNS, apply_dictionary, fit_dictionary
from brasa.operators.imputation import apply_fill_values, fill_values_dict, fit_fill_values
from brasa.operators.risk import frp_cuts, label_by_frp
from brasa.operators.scaling import SCALED_COLUMNS, apply_ranges, fit_ranges, ranges_dict
from brasa.sources.delimited import read_csv_deliveries
from brasa.sources.detections import read_raw_detections
from brasa.sources.store import Workspace

log = logging.getLogger(__name__)

# Integer columns widened to double by imputation, so a fractional median is kept.
WIDENED_COLUMNS = ["acq_time", "confidence", "type"]

DERIVED_COLUMNS = (["mes", "ano", "dia_semana", "estacao", "hora", "periodo_dia", "nivel_risco"]
                   + [f"{c}_enc" for c in ENCODED_COLUMNS]
                   + [f"{c}_norm" for c in SCALED_COLUMNS])


def add_date_features(df: DataFrame, text_col: str = "acq_date") -> DataFrame:
    """Parse ``text_col`` in place and add ``mes``, ``ano``, ``dia_semana``, ``estacao``."""
    d = parse_iso_date(F.col(text_col))
    out = df.withColumn(text_col, d)
    return out.withColumns({
        "mes": fx.month(F.col(text_col)),
        "ano": F.year(F.col(text_col)),
        "dia_semana": fx.weekday(F.col(text_col)),
    }).withColumn("estacao", fx.season(F.col("mes")))


def add_time_features(df: DataFrame) -> DataFrame:
    """Add ``hora`` and ``periodo_dia`` from the HHMM ``acq_time``."""
    return (df.withColumn("hora", fx.hour_from_hhmm(F.col("acq_time")))
            .withColumn("periodo_dia", fx.day_period(F.col("hora"))))


def add_risk(df: DataFrame) -> DataFrame:
    return df.withColumn("nivel_risco", fx.risk_by_brightness(F.col("brightness")))


#: Steps of the preparation and the column each one needs; risk comes from frp where brightness is absent.
STEPS = {"calendar features": "acq_date", "time of day": "acq_time", "risk by brightness": "brightness"}


def derive_features(imputed: DataFrame, cuts: tuple[float | None, float | None] = (None, None)) -> DataFrame:
    """Imputed rows plus the calendar, time-of-day and risk columns.

    Steps whose column was never delivered are skipped.  Without brightness, the risk level comes from frp and its ``cuts``.
    """
    out = imputed
    if "acq_date" in out.columns:
        out = add_date_features(out)
    if "acq_time" in out.columns:
        out = add_time_features(out)
    if "brightness" in out.columns:
        out = add_risk(out)
    elif "frp" in out.columns:
        out = label_by_frp(out, cuts).drop("cut_low", "cut_high")
    return out


class DetectionStore:
    """The stored tables of one preparation run over ``data_dir``.

    Each accessor builds its table on first use and reads the stored copy
    afterwards, so queries of later stages share one preparation.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str = "modis_detections",
                 raw: DataFrame | None = None, prefix: str = "", renew: bool = False):
        self.spark = spark
        self.ws = Workspace(spark, data_dir, name, renew)
        self.name = name
        self._raw = raw
        self.prefix = prefix

    def _p(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        return read_raw_detections(self.spark, self.ws.input(self.name))

    def current(self) -> DataFrame:
        return self.ws.ensure(self._p("current_versions"), lambda: current_versions(self.raw()))

    def fills(self) -> DataFrame:
        return self.ws.ensure(self._p("fill_values"), lambda: fit_fill_values(self.current()))

    def imputed(self) -> DataFrame:
        return apply_fill_values(self.current(), fill_values_dict(self.fills()), WIDENED_COLUMNS)

    def cuts(self) -> tuple[float | None, float | None]:
        """The frp at which medium and high risk begin, fitted if there is no brightness."""
        imputed = self.imputed()
        if "brightness" in imputed.columns or "frp" not in imputed.columns:
            return None, None
        build = lambda: self.spark.createDataFrame([frp_cuts(imputed)], "cut_low double, cut_high double")
        return tuple(self.ws.ensure(self._p("risk_cuts"), build).first())

    def featured(self) -> DataFrame:
        return derive_features(self.imputed(), self.cuts())

    def dictionary(self) -> DataFrame:
        return self.ws.ensure(self._p("encoding_dictionary"),
                              lambda: fit_dictionary(self.featured()))

    def ranges(self) -> DataFrame:
        return self.ws.ensure(self._p("normalization_ranges"),
                              lambda: fit_ranges(self.imputed()))

    def clean(self) -> DataFrame:
        return self.ws.ensure(self._p("prepare_clean_detections"), self._build_clean)

    def report(self) -> DataFrame:
        return self.ws.ensure(self._p("preparation_report"), self._build_report)

    def _build_clean(self) -> DataFrame:
        return apply_stored(self.current(), self.fills(), self.dictionary(), self.ranges(), self.cuts())

    def _build_report(self) -> DataFrame:
        raw = self.raw()
        n_raw = raw.count()
        n_distinct = drop_duplicate_rows(raw).count()
        n_current = self.current().count()
        nulls = {r["column_name"]: r["n_null"] for r in null_profile(self.current()).collect()}
        log.info("rows read %d, exact repeats removed %d, current versions %d, nulls %s",
                 n_raw, n_raw - n_distinct, n_current, nulls)
        rows = [("rows_read", n_raw), ("repeats_removed", n_raw - n_distinct),
                ("current_versions", n_current)]
        rows += [(f"nulls.{c}", int(n)) for c, n in nulls.items()]
        skipped = [step for step, column in STEPS.items() if column not in raw.columns]
        if skipped:
            log.info("steps skipped for want of their column: %s", ", ".join(skipped))
        rows += [(f"skipped.{step}", 1) for step in skipped]
        return self.spark.createDataFrame(rows, "item string, value bigint")


def apply_stored(rows: DataFrame, fills: DataFrame, dictionary: DataFrame,
                 ranges: DataFrame, cuts: tuple[float | None, float | None] = (None, None)) -> DataFrame:
    """Prepare current-version rows with stored fits: fill, derive, encode, scale.

    Nothing is refitted: a value missing from the stored dictionary gets code
    -1, and scaled values may fall outside 0 to 1.
    """
    imputed = apply_fill_values(rows, fill_values_dict(fills), WIDENED_COLUMNS)
    featured = derive_features(imputed, cuts)
    encoded = apply_dictionary(featured, dictionary)
    clean = apply_ranges(encoded, ranges_dict(ranges))
    ordered = [c for c in featured.columns if c not in DERIVED_COLUMNS]
    ordered += [c for c in DERIVED_COLUMNS if c in clean.columns]
    return clean.select(*ordered)


def prepare_detections(spark: SparkSession, data_dir: str, raw: DataFrame | None = None, prefix: str = "") -> DataFrame:
    """Run the whole preparation stage, replacing what an earlier run stored, and return the clean table.

    ``raw`` takes the place of the folder's detections; it may lack columns.  Its tables then need a ``prefix`` of their own.
    """
    store = DetectionStore(spark, data_dir, raw=raw, prefix=prefix, renew=True)
    store.report()
    return store.clean()


def prepare_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The whole preparation stage over a folder of headed CSV files."""
    store = DetectionStore(spark, folder, "", raw=read_csv_deliveries(spark, folder), renew=True)
    store.report()
    return store.clean()


# ---------------------------------------------------------------- queries

def read_raw_detections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw detections with the declared schema, tokens and NaN read as NULL; their number is logged."""
    raw = DetectionStore(spark, data_dir).raw()
    log.info("rows read %d", raw.count())
    return raw


def distinct_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with exact repeats removed."""
    return drop_duplicate_rows(DetectionStore(spark, data_dir).raw())


def current_detection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each detection (latest arrival wins)."""
    return DetectionStore(spark, data_dir).current()


def current_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the current versions, for the columns that have any."""
    return null_profile(DetectionStore(spark, data_dir).current())


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted fill value of each column with nulls."""
    return DetectionStore(spark, data_dir).fills()


def imputed_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions with every null filled by its column's fitted value."""
    return DetectionStore(spark, data_dir).imputed()


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed date text of each detection and the date it names, if any."""
    imp = DetectionStore(spark, data_dir).imputed()
    return imp.select("fire_id", F.col("acq_date").alias("acq_date_text"),
                      parse_iso_date(F.col("acq_date")).alias("acq_date"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, year, weekday and season of each detection."""
    imp = DetectionStore(spark, data_dir).imputed()
    return add_date_features(imp).select("fire_id", "mes", "ano", "dia_semana", "estacao")


def day_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour and period of day of each detection."""
    imp = DetectionStore(spark, data_dir).imputed()
    return add_time_features(imp).select("fire_id", "hora", "periodo_dia")


def brightness_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk level of each detection from its brightness temperature."""
    imp = DetectionStore(spark, data_dir).imputed()
    return add_risk(imp).select("fire_id", "brightness", "nivel_risco")


def encoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the five categorical columns of each clean detection."""
    clean = DetectionStore(spark, data_dir).clean()
    return clean.select("fire_id", *[f"{c}_enc" for c in ENCODED_COLUMNS])


def encoding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored label dictionary: column, code and value."""
    return DetectionStore(spark, data_dir).dictionary().select("column_name", "code", "value")


def normalized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The min-max scaled measures of each detection."""
    clean = DetectionStore(spark, data_dir).clean()
    return clean.select("fire_id", *[f"{c}_norm" for c in SCALED_COLUMNS])


def normalization_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored minimum and maximum of each scaled column."""
    return DetectionStore(spark, data_dir).ranges()


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation stage; returns the written clean table."""
    return prepare_detections(spark, data_dir)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the clean table."""
    clean = DetectionStore(spark, data_dir).clean()
    return clean.agg(F.count(F.lit(1)).alias("n_rows")) \
        .select("n_rows", F.lit(len(clean.columns)).cast("int").alias("n_columns"))


STORED_RUN_CUTOFF = "2024-10-01 00:00:00"


def _utc(text: str):
    return F.try_to_timestamp(F.lit(f"{text} +0000"), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def apply_stored_preparation(spark: SparkSession, data_dir: str,
                             cutoff: str = STORED_RUN_CUTOFF) -> DataFrame:
    """Prepare rows arriving after ``cutoff`` (UTC) with the fits of a run over earlier rows.

    The earlier run prepares only the rows that arrived before the cutoff and
    stores its fill values, dictionary and ranges; the current versions that
    arrived on or after it are then prepared from those stored tables.
    """
    full = DetectionStore(spark, data_dir)
    cut = _utc(cutoff)
    early = DetectionStore(spark, data_dir, raw=full.raw().where(F.col("ingested_at") < cut),
                           prefix=f"before_{re.sub(r'[^0-9]', '', cutoff)}_")
    early.clean()
    new = full.current().where(F.col("ingested_at") >= cut)
    out = apply_stored(new, early.fills(), early.dictionary(), early.ranges())
    return out.select("fire_id", "acq_date", "mes", "hora", "estacao", "periodo_dia", "nivel_risco",
                      *[f"{c}_enc" for c in ENCODED_COLUMNS], *[f"{c}_norm" for c in SCALED_COLUMNS])
