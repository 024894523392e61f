"""Row-level cleaning: exact repeats, current versions, null profiles, projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that decide which version of a detection is current, in priority
# order; the remaining columns in table order break any remaining tie.
VERSION_ORDER = ["ingested_at", "version", "file_name"]


def in_small_parts(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt anew, ready for an aggregation by ``keys``.

    A task that aggregates wide rows straight from a large input file holds or
    spills them all.  Here tasks only pass rows on, and the parts that are
    aggregated stay small.  Rows of one key stay together only if one input
    task read them, so a hot key is still reduced by many tasks.
    """
    return df.repartition(*keys, F.spark_partition_id())


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL).

    The aggregation is combined in small parts first, so a row repeated
    millions of times is reduced by many tasks before its copies meet.
    """
    return in_small_parts(df, df.columns).dropDuplicates()


def version_struct(columns: list[str], key: str = "fire_id", order: list[str] | None = None) -> Column:
    """All columns but ``key``, so arranged that the greatest struct is the current version; NULL is lowest."""
    order = [c for c in VERSION_ORDER if c in columns] if order is None else order
    return F.struct(*order, *[c for c in columns if c != key and c not in order])


def current_versions(df: DataFrame, key: str = "fire_id",
                     order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the greatest row by ``order`` then all columns, NULL lowest.

    The rule is a maximum, which is associative, commutative and idempotent:
    applying it to the union of an existing table and new deliveries gives the
    same table whatever the order, grouping or repetition of deliveries.  That
    makes it both the batch reduction and the upsert of the incremental job.
    Partial aggregation runs in small parts first, so a hot key is reduced
    by many tasks before its rows meet.
    """
    best = in_small_parts(df, [key]).groupBy(key).agg(F.max(version_struct(df.columns, key, order)).alias("_best"))
    return best.select(*[key if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def null_counts(df: DataFrame, columns: list[str] | None = None) -> dict[str, int]:
    """Null count of every column, in one pass; a small dict for planning."""
    columns = columns or df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def null_profile(df: DataFrame) -> DataFrame:
    """Columns holding nulls: ``column_name``, ``n_null``, ``pct_null`` (of all rows)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("_rows", cols, "column_name", "n_null")
    return (long.where(F.col("n_null") > 0)
            .select("column_name", F.col("n_null").cast("bigint").alias("n_null"),
                    (F.lit(100.0) * F.col("n_null") / F.col("_rows")).alias("pct_null")))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no null in any of ``columns``."""
    return df.dropna(subset=[c for c in columns if c in df.columns])
