"""Min-max scaling with ranges that are fitted once and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALED_COLUMNS = ["brightness", "frp", "bright_t31", "confidence", "latitude", "longitude"]
RANGE_SCHEMA = "column_name string, min_value double, max_value double"


def fit_ranges(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, min_value, max_value)`` of each present column, in one pass."""
    columns = [c for c in (columns or SCALED_COLUMNS) if c in df.columns]
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], RANGE_SCHEMA)
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return spark.createDataFrame([(c, row[f"{c}__min"], row[f"{c}__max"]) for c in columns],
                                 RANGE_SCHEMA)


def ranges_dict(ranges: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    return {r["column_name"]: (r["min_value"], r["max_value"]) for r in ranges.collect()}


def apply_ranges(df: DataFrame, ranges: dict[str, tuple[float | None, float | None]],
                 columns: list[str] | None = None) -> DataFrame:
    """Add ``<c>_norm = (c - min) / (max - min)``; a zero range gives 0, NULL stays NULL.

    With stored ranges, new data may fall outside 0 to 1; that is kept.
    """
    columns = [c for c in (columns or SCALED_COLUMNS) if c in df.columns and c in ranges]
    out = df
    for c in columns:
        lo, hi = ranges[c]
        x = F.col(c).cast("double")
        if lo is None or hi is None:
            norm = F.lit(None).cast("double")
        else:
            norm = (x - F.lit(lo)) / F.lit(hi - lo) if hi != lo else F.lit(0.0)
            norm = F.when(x.isNotNull(), norm)
        out = out.withColumn(f"{c}_norm", norm)
    return out
