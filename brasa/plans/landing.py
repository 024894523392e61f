"""Landing-zone checks over raw deliveries: domain rules, per-file audit, arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.dates import is_iso_date, parse_iso_date
from brasa.operators.cleaning import drop_duplicate_rows
from brasa.plans.preparation import DetectionStore

MICROS_PER_DAY = 86_400_000_000

def rules() -> dict:
    """Domain rules of the MODIS active-fire format, in report order: name -> broken when."""
    return {
        "bad_date": ~is_iso_date(F.col("acq_date")),
        "bad_time": (F.col("acq_time").isNull() | (F.col("acq_time") < 0) | (F.col("acq_time") > 2359)
                     | (F.col("acq_time") % 100 > 59)),
        "bad_latitude": (F.col("latitude") < -90) | (F.col("latitude") > 90),
        "bad_longitude": (F.col("longitude") < -180) | (F.col("longitude") > 180),
        "bad_confidence": (F.col("confidence").isNull() | (F.col("confidence") < 0)
                           | (F.col("confidence") > 100)),
        "bad_daynight": ~F.coalesce(F.col("daynight").isin("D", "N"), F.lit(False)),
        "bad_satellite": ~F.coalesce(F.col("satellite").isin("Terra", "Aqua", "T", "A"), F.lit(False)),
        "bad_measure": (F.col("brightness").isNull() | (F.col("brightness") < 0)
                        | F.col("bright_t31").isNull() | (F.col("bright_t31") < 0)
                        | F.col("frp").isNull() | (F.col("frp") < 0)),
    }


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules, in rule order."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules().items()])
    return raw.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def quarantine(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows that break any rule and the per-rule counts; return both tables."""
    store = DetectionStore(spark, data_dir)
    flagged = with_reasons(store.raw()).where(F.size("reasons") > 0)
    rows = store.ws.write(flagged, "quarantine")
    counts = rows.select(F.explode("reasons").alias("rule")).groupBy("rule") \
        .agg(F.count(F.lit(1)).alias("n"))
    return rows, store.ws.write(counts, "quarantine_counts")


def validate_raw_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking at least one domain rule, with the reasons; written to quarantine."""
    rows, _ = quarantine(spark, data_dir)
    return rows


def delivery_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct rows, detections, acquisition and arrival spans."""
    raw = DetectionStore(spark, data_dir).raw()
    d = parse_iso_date(F.col("acq_date"))
    per_file = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("fire_id").alias("n_fire_ids"),
        F.min(d).alias("min_acq_date"), F.max(d).alias("max_acq_date"),
        F.count_if(d.isNull()).alias("n_bad_dates"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
    distinct = drop_duplicate_rows(raw).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return per_file.join(distinct, "file_name").select(
        "file_name", F.col("n_rows").cast("bigint"), F.col("n_distinct_rows").cast("bigint"),
        F.col("n_fire_ids").cast("bigint"), "min_acq_date", "max_acq_date",
        F.col("n_bad_dates").cast("bigint"), "first_ingested_at", "last_ingested_at")


def near_real_time_rows(raw: DataFrame) -> DataFrame:
    """Distinct near-real-time rows with a valid acquisition date, as ``acq_day``."""
    return drop_duplicate_rows(raw).where((F.col("version") == "6.1NRT") & is_iso_date(F.col("acq_date"))) \
        .withColumn("acq_day", parse_iso_date(F.col("acq_date")))


def lag_days(acq_day, ingested_at):
    """Whole days (rounded down) from midnight UTC of ``acq_day`` to ``ingested_at``."""
    micros = F.unix_micros(ingested_at) - F.unix_date(acq_day).cast("long") * MICROS_PER_DAY
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def detection_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and detections per whole day of arrival lag of near-real-time rows."""
    rows = near_real_time_rows(DetectionStore(spark, data_dir).raw())
    return rows.groupBy(lag_days(F.col("acq_day"), F.col("ingested_at")).alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("fire_id").alias("n_fire_ids"))
