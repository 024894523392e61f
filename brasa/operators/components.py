"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node that is tied to a smaller one is tied to that alone."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("tied")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("tied")))).alias("end")).select("end.*")
    ties = ends.groupBy("node").agg(F.sum("tied").alias("n_tied"), F.count("*").alias("n_edges"))
    return ties.where("n_tied > 0 and n_edges > 1").isEmpty()


def components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node`` and ``label``, the least node it is connected with, for every node of ``edges`` (``a``, ``b``).

    Large-star and small-star steps take turns: each node's larger, then smaller neighbours
    are tied to the least one around it, until only stars are left.  The number of turns
    grows with the logarithm of the longest path.  ``store`` writes the table of a step under its
    name and returns the stored copy, which cuts the lineage.  Nodes that are tied to themselves only are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, turn = store(edges, "0"), 0
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").unionAll(
            least.select("u", "m")).distinct()
        turn += 1
        edges = store(small, str(turn))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label"))).distinct()
