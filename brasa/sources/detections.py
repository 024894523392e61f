"""Read the landing tables with their declared schemas.

Raw deliveries are text-first exports: missing values arrive as tokens such as
``NA`` or ``nan`` and measures may hold NaN.  Every reader here enforces the
declared schema (a cast per column, so an unexpected physical type fails fast
or is coerced) and turns those tokens and NaN into SQL NULL, so that later
steps only ever deal with one notion of "missing".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.sources.schemas import (
    CENTROID_SCHEMA,
    PARTNER_SCHEMA,
    RAW_DETECTION_SCHEMA,
    RISK_SCORE_SCHEMA,
)

# Text values read as missing: the default missing-value markers of the
# common CSV readers, matched exactly (case-sensitive, no trimming).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def _clean_column(name: str, dtype: T.DataType) -> Column:
    col = F.col(name).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.when(~col.isin(MISSING_TOKENS), col).alias(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col).alias(name)
    return col.alias(name)


def conform(df: DataFrame, schema: T.StructType, add_absent: bool = True) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types, tokens and NaN as NULL.

    A column of the schema that the input lacks is added as a typed NULL, or left
    out without ``add_absent``, so that later steps can tell that it was never delivered.
    """
    present = set(df.columns)
    schema = schema if add_absent else T.StructType([f for f in schema.fields if f.name in present])
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_clean_column(field.name, field.dataType))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_raw_detections(spark: SparkSession, path: str) -> DataFrame:
    """Raw MODIS detections, one row per delivered row, repeats kept."""
    return conform(read_table(spark, path), RAW_DETECTION_SCHEMA)


def read_partner_raw(spark: SparkSession, path: str) -> DataFrame:
    """The partner export in its own layout, tokens and NaN as NULL."""
    return conform(read_table(spark, path), PARTNER_SCHEMA)


def read_risk_scores(spark: SparkSession, path: str) -> DataFrame:
    return conform(read_table(spark, path), RISK_SCORE_SCHEMA)


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    return conform(read_table(spark, path), CENTROID_SCHEMA)
