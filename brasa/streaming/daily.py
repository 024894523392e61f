"""Daily counts of near-real-time detections that are final once their day is closed.

A row is late if it arrives at or after midnight UTC three days after the start of its acquisition day.  When the stream
has seen an arrival beyond that moment, the day closes and its on-time count is written, once.  The folder of the job holds:

- ``rows``: each distinct row's detection and arrival, split by ``late`` and day; ``late=true`` is the table of late rows
- ``closed``: the counts of closed days
- ``clock``: the latest arrival that each batch has seen
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brasa.functions.dates import is_iso_date, parse_iso_date
from brasa.plans.landing import MICROS_PER_DAY
from brasa.sources.schemas import RAW_COLUMNS
from brasa.streaming.common import read_landing
from brasa.streaming.landed import land_new_rows

LATE_AFTER_DAYS = 3
_ROWS = "fire_id long, ingested_at timestamp, file_name string, others long, batch long, late boolean, part long"
_CLOSED = "part long, n_on_time long, n_fire_ids long, batch long"


def _clock(spark: SparkSession, job_dir: str, before_batch: int | None = None) -> int:
    """The last day whose count is closed, as days from 1970; a very early one if none is."""
    seen = spark.read.schema("arrival long, batch long").parquet(f"{job_dir}/clock")
    seen = seen if before_batch is None else seen.where(F.col("batch") < before_batch)
    arrival = seen.agg(F.max("arrival")).first()[0]
    return -10**9 if arrival is None else arrival // MICROS_PER_DAY - LATE_AFTER_DAYS


def _on_time(rows: DataFrame) -> DataFrame:
    return rows.where("not late").groupBy("part").agg(F.count("*").alias("n_on_time"), F.countDistinct("fire_id").alias("n_fire_ids"))


def start_daily_counts(spark: SparkSession, landing_dir: str, job_dir: str, checkpoint_dir: str, available_now: bool = True,
                       files_per_batch: int = 200) -> StreamingQuery:
    """Keep the daily counts under ``job_dir`` while files arrive in ``landing_dir``.

    Should a file come so late that its on-time rows belong to a closed day, that day is counted anew and the newer count holds.
    """
    def count(delivery: DataFrame, batch_id: int) -> None:
        session = delivery.sparkSession
        closed_before = _clock(session, job_dir, batch_id) if batch_id > 0 else -10**9
        # Two rows are the same if all columns are; those not needed later are kept as a hash.
        rest = [c for c in RAW_COLUMNS if c not in ("fire_id", "ingested_at", "file_name")]
        rows = delivery.where((F.col("version") == "6.1NRT") & is_iso_date(F.col("acq_date"))).select(
            "fire_id", "ingested_at", "file_name", F.xxhash64(*rest, F.array(*[F.isnull(c) for c in rest])).alias("others"),
            F.unix_date(parse_iso_date(F.col("acq_date"))).cast("long").alias("part"))
        on_time = F.unix_micros("ingested_at") < (F.col("part") + LATE_AFTER_DAYS) * MICROS_PER_DAY
        land_new_rows(rows.withColumn("late", ~F.coalesce(on_time, F.lit(True))), batch_id, f"{job_dir}/rows", ["late", "part"])

        delivery.agg(F.max(F.unix_micros("ingested_at")).alias("arrival")).write.mode("overwrite").parquet(f"{job_dir}/clock/batch={batch_id}")
        closed_now = _clock(session, job_dir, batch_id + 1)
        landed = session.read.schema(_ROWS).parquet(f"{job_dir}/rows").where((F.col("batch") <= batch_id) & (F.col("part") <= closed_now))
        reopened = [r.part for r in landed.where((F.col("batch") == batch_id) & ~F.col("late") & (F.col("part") <= closed_before))
                    .select("part").distinct().collect()]
        closing = landed.where((F.col("part") > closed_before) | F.col("part").isin(reopened))
        _on_time(closing).coalesce(1).write.mode("overwrite").parquet(f"{job_dir}/closed/batch={batch_id}")

    writer = read_landing(spark, landing_dir, files_per_batch).writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def closed_days(spark: SparkSession, job_dir: str) -> DataFrame:
    """``part`` (the day), ``n_on_time`` and ``n_fire_ids`` of every closed day."""
    newest = F.max_by(F.struct("n_on_time", "n_fire_ids"), "batch").alias("counts")
    return spark.read.schema(_CLOSED).parquet(f"{job_dir}/closed").groupBy("part").agg(newest).select("part", "counts.*")


def daily_counts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Per acquisition day: on-time rows, late rows and distinct on-time detections; days not yet closed as they stand."""
    rows = spark.read.schema(_ROWS).parquet(f"{job_dir}/rows")
    still_open = _on_time(rows.where(F.col("part") > _clock(spark, job_dir)))
    late = rows.where("late").groupBy("part").agg(F.count("*").alias("n_late"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return closed_days(spark, job_dir).unionByName(still_open).join(late, "part", "full").select(
        F.date_from_unix_date(F.col("part").cast("int")).alias("acq_date"), count("n_on_time"), count("n_late"), count("n_fire_ids"))
