"""Declared schemas of the landing tables."""

from pyspark.sql import types as T

RAW_DETECTION_SCHEMA = T.StructType([
    T.StructField("fire_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("brightness", T.DoubleType()),
    T.StructField("scan", T.DoubleType()),
    T.StructField("track", T.DoubleType()),
    T.StructField("acq_date", T.StringType()),
    T.StructField("acq_time", T.IntegerType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("version", T.StringType()),
    T.StructField("bright_t31", T.DoubleType()),
    T.StructField("frp", T.DoubleType()),
    T.StructField("daynight", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_COLUMNS = [f.name for f in RAW_DETECTION_SCHEMA.fields]

PARTNER_SCHEMA = T.StructType([
    T.StructField("record_ref", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("daynight", T.StringType()),
    T.StructField("scan", T.DoubleType()),
    T.StructField("track", T.DoubleType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("frp", T.DoubleType()),
])

RISK_SCORE_SCHEMA = T.StructType([
    T.StructField("fire_id", T.LongType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("predicted_risk", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

CENTROID_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("brightness", T.DoubleType()),
    T.StructField("frp", T.DoubleType()),
])
