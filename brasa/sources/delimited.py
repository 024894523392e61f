"""Headed CSV deliveries, whose columns are matched by name."""

from __future__ import annotations

import csv
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.sources.detections import MISSING_TOKENS, conform
from brasa.sources.schemas import RAW_DETECTION_SCHEMA

log = logging.getLogger(__name__)

#: Quotes inside quoted text are doubled, so backslashes are plain text; white space belongs to the value.
CSV_FORM = {"quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _headers(spark: SparkSession, folder: str) -> tuple[dict[str, list[str]], int]:
    """The files of each header line, and the number of records: one pass over the text, and one row for each file to the driver."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    files = lines.groupBy("file").agg(F.min(F.struct("block", "at", "value")).alias("first"), F.count("*").alias("n"))
    found: dict[str, list[str]] = {}
    n_rows = 0
    for row in files.select("file", "first.value", "n").toLocalIterator():
        found.setdefault(row["value"].lstrip("﻿"), []).append(row["file"])
        n_rows += row["n"] - 1
    return found, n_rows


def _typed(name: str, kind: T.DataType) -> Column:
    """Text as a value of the declared type; missing-value tokens, and what doesn't fit the type, are NULL."""
    text = F.when(~F.col(name).isin(MISSING_TOKENS), F.col(name))
    if isinstance(kind, T.TimestampType):  # without an offset, it is UTC
        zoned = text.rlike(r"\d{2}:\d{2}.*([zZ]|[+-]\d{2}:?\d{2})$")
        return F.when(zoned, text).otherwise(F.concat(text, F.when(text.contains(":"), "Z").otherwise(" 00:00:00Z"))).try_cast(kind)
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType, add_absent: bool = True) -> DataFrame:
    """One row for each record of the CSV files under ``folder``, as ``conform`` gives them.

    Columns are matched by the header of each file, so their order may differ between files, and unknown ones are ignored.  Records
    end at line breaks, also in quotes, so that large files can be split.  The number of records is logged.
    """
    types = {f.name: f.dataType for f in schema.fields}
    headers, n_rows = _headers(spark, folder)
    log.info("rows read %d from %d CSV files", n_rows, sum(map(len, headers.values())))
    parts = []
    for header, files in headers.items():
        names = [n.strip() for n in next(csv.reader([header]))]
        text = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        rows = spark.read.schema(text).options(header="true", **CSV_FORM).csv(files)
        rows = rows.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names) if n in types])
        parts.append(conform(rows.select(*[_typed(n, types[n]).alias(n) for n in rows.columns]), schema, add_absent))
    out = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw detections from the headed CSV files under ``folder``."""
    return read_csv(spark, folder, RAW_DETECTION_SCHEMA, add_absent=False)
