"""Incremental ingestion of delivered files into typed landing tables, each distinct row once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brasa.plans.landing import MICROS_PER_DAY
from brasa.sources.schemas import PARTNER_SCHEMA, RAW_DETECTION_SCHEMA
from brasa.streaming.common import read_landing, run_until_caught_up
from brasa.streaming.landed import land_new_rows, read_landed


def arrival_day() -> Column:
    """Days from 1970 to the arrival in UTC; -1 if that is unknown."""
    return F.coalesce(F.floor(F.unix_micros("ingested_at") / MICROS_PER_DAY), F.lit(-1)).cast("long")


def partner_month() -> Column:
    """Year and month, such as 202409, of a partner record's time; -1 for other forms and missing times."""
    month = F.regexp_extract("datetime", "^([0-9]{4}-[0-9]{2})-", 1)
    return F.coalesce(F.replace(month, F.lit("-"), F.lit("")).try_cast("long"), F.lit(-1))


def _start(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, schema: StructType, part: Column,
           available_now: bool, files_per_batch: int) -> StreamingQuery:
    rows = read_landing(spark, landing_dir, files_per_batch, schema).withColumn("part", part)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda delivery, batch_id: land_new_rows(delivery, batch_id, table_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                 files_per_batch: int = 200) -> StreamingQuery:
    """Land detection files.  A row that comes again has the same time of arrival, so it is looked for among that day's rows."""
    return _start(spark, landing_dir, table_dir, checkpoint_dir, RAW_DETECTION_SCHEMA, arrival_day(), available_now, files_per_batch)


def ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Land detection files until none is left, and return the landing table with each row's ``ingest_file``."""
    run_until_caught_up(start_ingest(spark, landing_dir, table_dir, checkpoint_dir))
    return read_landed(spark, table_dir, RAW_DETECTION_SCHEMA).select(*RAW_DETECTION_SCHEMA.names, F.col("file_name").alias("ingest_file"))


def start_partner_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                         files_per_batch: int = 200) -> StreamingQuery:
    """Land partner exports.  A row that comes again is looked for among the records of its month."""
    return _start(spark, landing_dir, table_dir, checkpoint_dir, PARTNER_SCHEMA, partner_month(), available_now, files_per_batch)


def partner_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 200) -> DataFrame:
    """Land partner exports until none is left, and return the landing table."""
    run_until_caught_up(start_partner_ingest(spark, landing_dir, table_dir, checkpoint_dir, files_per_batch=files_per_batch))
    return read_landed(spark, table_dir, PARTNER_SCHEMA).select(*PARTNER_SCHEMA.names)
