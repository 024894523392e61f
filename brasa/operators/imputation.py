"""Fit and apply fill values: exact median for numbers, most frequent text for strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.operators.cleaning import null_counts

FILL_SCHEMA = "column_name string, kind string, numeric_value double, text_value string"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def fit_fill_values(df: DataFrame) -> DataFrame:
    """One row per column with at least one null, holding its fill value.

    Numeric columns get ``kind='median'`` and the exact median (mean of the two
    middle values for an even count); text columns get ``kind='mode'`` and the
    most frequent value, the smallest on a tie.  Only columns that hold nulls
    are aggregated: a first pass counts nulls, so no exact median is ever
    computed over a key-like column such as an id.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    nulls = null_counts(df)
    numeric = [c for c, n in nulls.items() if n > 0 and isinstance(types[c], _NUMERIC)]
    text = [c for c, n in nulls.items() if n > 0 and isinstance(types[c], T.StringType)]
    if not numeric and not text:
        return spark.createDataFrame([], FILL_SCHEMA)
    rows = []
    if numeric:
        row = df.agg(*[F.median(c).alias(c) for c in numeric]).first()
        rows += [(c, "median", None if row[c] is None else float(row[c]), None) for c in numeric]
    if text:
        modes = most_frequent(df, text)
        rows += [(c, "mode", None, modes.get(c)) for c in text]
    order = {c: i for i, c in enumerate(df.columns)}
    rows.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, FILL_SCHEMA)


def most_frequent(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Each text column's most frequent value, the smallest on a tie.

    Values are counted across the cluster, so that no task holds all those of a column.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value"))
                                           for c in columns])).alias("v")).select("v.*")
    counts = values.where(F.col("value").isNotNull()).groupBy("name", "value").agg((-F.count("*")).alias("less"))
    best = counts.groupBy("name").agg(F.min(F.struct("less", "value")).alias("best")).select("name", "best.value")
    return {r["name"]: r["value"] for r in best.collect()}


def fill_values_dict(fills: DataFrame) -> dict[str, object]:
    """Stored fill values as a small dict (one entry per filled column)."""
    out = {}
    for r in fills.collect():
        out[r["column_name"]] = r["numeric_value"] if r["kind"] == "median" else r["text_value"]
    return out


def apply_fill_values(df: DataFrame, fills: dict[str, object],
                      widen: list[str] | None = None) -> DataFrame:
    """Replace nulls with the fitted values; ``widen`` columns become double first.

    Integer columns are widened so that a median such as 1532.5 is kept
    exactly rather than truncated.  Fill values are literals, so the step is
    a single projection that stays inside whole-stage code generation.
    """
    widen = set(widen or [])
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in widen:
            c = c.cast("double")
        value = fills.get(f.name)
        if value is not None:
            c = F.coalesce(c, F.lit(value).cast(T.DoubleType() if f.name in widen else f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)
