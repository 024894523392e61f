"""Detections by state, from the states' outlines.

A point is inside a state if a line drawn east of it crosses the outline an odd number of
times.  Only edges that reach the point's latitude can count, so the outlines are cut into
strips of latitude, and each detection meets the edges of its own strip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.plans.preparation import DetectionStore

STRIPS_PER_DEGREE = 4
#: Edges, counted once for each strip, that are sent to every task at most; more are joined by a shuffle.
MOST_SENT = 1_000_000


def _strip(latitude: Column) -> Column:
    return F.floor(latitude * STRIPS_PER_DEGREE)


def outline_strips(states: DataFrame) -> DataFrame:
    """``strip`` and ``outlines``: each state's edges (x1, y1, x2, y2) in that strip of latitude."""
    rings = states.select("state_id", F.explode("rings").alias("ring"))
    ends = rings.select("state_id", F.explode(F.transform("ring", lambda p, i: F.struct(
        p.longitude.alias("x1"), p.latitude.alias("y1"), F.get("ring", i + 1).longitude.alias("x2"),
        F.get("ring", i + 1).latitude.alias("y2")))).alias("edge"))
    for end in ("x1", "y1", "x2", "y2"):
        ends = ends.where(F.col(f"edge.{end}").isNotNull() & ~F.isnan(f"edge.{end}"))
    ends = ends.where("edge.y1 <> edge.y2")  # a level edge is never crossed
    low, high = F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")
    edges = ends.select("state_id", "edge", F.explode(F.sequence(_strip(low), _strip(high))).alias("strip"))
    return (edges.groupBy("strip", "state_id").agg(F.collect_list("edge").alias("edges"))
            .groupBy("strip").agg(F.collect_list(F.struct("state_id", "edges")).alias("outlines")))


def with_states(points: DataFrame, states: DataFrame) -> DataFrame:
    """``points`` once for each state they lie in, with its ``state_id``; null outside all states."""
    strips = outline_strips(states)
    if (strips.select(F.sum(F.aggregate("outlines", F.lit(0), lambda n, s: n + F.size(s.edges)))).first()[0] or 0) <= MOST_SENT:
        strips = F.broadcast(strips)

    x, y = F.col("longitude"), F.col("latitude")

    def crossed(e: Column) -> Column:
        return ((e.y1 > y) != (e.y2 > y)) & (x < e.x1 + (y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))

    inside = F.filter("outlines", lambda s: F.size(F.filter(s.edges, crossed)) % 2 == 1)
    return (points.withColumn("strip", _strip(y)).join(strips, "strip", "left")
            .withColumn("state_id", F.explode_outer(F.transform(inside, lambda s: s.state_id)))
            .drop("strip", "outlines"))


def state_risk(points: DataFrame, states: DataFrame) -> DataFrame:
    """Points and high-risk share of every state, and of the points outside all states; each point is placed once."""
    counts = with_states(points, states).groupBy("state_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("nivel_risco") == "Alto").alias("n_alto"))
    named = states.select("state_id", "state_name").join(counts, "state_id", "full")
    n, n_alto = F.coalesce("n", F.lit(0)), F.coalesce("n_alto", F.lit(0))
    return named.select("state_id", "state_name", n.cast("long").alias("n"), n_alto.cast("long").alias("n_alto"),
                        F.when(n > 0, F.lit(100.0) * n_alto / n).otherwise(0.0).alias("pct_alto"))


def risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections and high-risk share of every state, and of the points outside all states."""
    store = DetectionStore(spark, data_dir)
    return state_risk(store.clean().select("longitude", "latitude", "nivel_risco"), spark.read.parquet(store.ws.input("state_boundaries")))
