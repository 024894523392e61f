"""Label encoding by sorted order of the values present.

The dictionary is a DataFrame of (column_name, code, value).  Codes are the
0-based position of each distinct value in code-point order; a NULL counts as
the text 'nan'.  The dictionary is fitted once, stored beside the models and
applied to new data through a join, so scoring never refits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENCODED_COLUMNS = ["estacao", "periodo_dia", "nivel_risco", "daynight", "satellite"]
NULL_TEXT = "nan"
UNSEEN_CODE = -1
# Largest dictionary shipped whole to every task; beyond it the join shuffles.
BROADCAST_ROWS = 100_000


def encode_key(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))


def fit_dictionary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, code, value)`` for every distinct value of each column.

    The distinct values are found with a distributed aggregation; only the
    ranking runs per column, over that column's distinct values.
    """
    columns = [c for c in (columns or ENCODED_COLUMNS) if c in df.columns]
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, code int, value string")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), encode_key(c).alias("value"))
                                for c in columns]))
    distinct = df.select(pairs.alias("p")).select("p.*").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", (F.row_number().over(w) - 1).cast("int").alias("code"),
                           "value")


def _maybe_broadcast(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small


def apply_dictionary(df: DataFrame, dictionary: DataFrame,
                     columns: list[str] | None = None, unseen: int | None = UNSEEN_CODE,
                     dictionary_rows: int | None = None) -> DataFrame:
    """Add ``<c>_enc`` for each column, looked up in ``dictionary``.

    A value missing from the dictionary gets ``unseen`` (-1 by default).  The
    dictionary is broadcast only after its row count is checked against
    ``BROADCAST_ROWS``; a larger one is joined with a shuffle instead.
    """
    columns = [c for c in (columns or ENCODED_COLUMNS) if c in df.columns]
    if dictionary_rows is None:
        dictionary_rows = dictionary.count()
    out = df
    for c in columns:
        d = (dictionary.where(F.col("column_name") == c)
             .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}_enc")))
        out = (out.withColumn(f"_k_{c}", encode_key(c))
               .join(_maybe_broadcast(d, dictionary_rows), F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left")
               .drop(f"_k_{c}", f"_v_{c}"))
        if unseen is not None:
            out = out.withColumn(f"{c}_enc", F.coalesce(F.col(f"{c}_enc"), F.lit(unseen)))
        out = out.withColumn(f"{c}_enc", F.col(f"{c}_enc").cast("int"))
    return out
