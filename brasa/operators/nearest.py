"""The nearest target within a given distance of each point, by grid cells on the sphere.

Cells are bands of latitude, each cut into as many cells of longitude as keep them at least as wide as the
distance, so near the poles a band has few.  A point then meets only the targets of its own cell and
of those around it, also across the 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0088
#: Width of a cell over the distance; what is above 1 covers the sphere's curvature.
_SPARE = 1.1


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells_around(band: Column, height: float) -> Column:
    """Cells of a band: as many as stay wide enough at the far edge of the band beyond it."""
    narrowest = F.cos(F.radians(F.least((F.abs(band + 0.5) + 1.5) * height, F.lit(90.0))))
    return F.when(narrowest < 0.01, 1).otherwise(F.greatest(F.floor(360 * narrowest / height), F.lit(1))).cast("long")


def _cell(longitude: Column, n: Column) -> Column:
    return F.pmod(F.floor((longitude + 180) / 360 * n), n)


def nearest_within(points: DataFrame, targets: DataFrame, km: float, same: list[str], key: str) -> DataFrame:
    """``points`` that have a target within ``km``, with that target's ``key`` and ``distance_km``.

    Both tables have ``latitude``, ``longitude`` and the columns ``same``, which must be equal.  The nearest target counts, the least ``key`` on
    a tie.  Points are distinct places: equal rows give one.  Of targets at one place only the least is compared.
    Both sides are shuffled, since either may be large: stored files are much smaller than their rows, and each point is repeated for the cells around it.
    """
    place = ["latitude", "longitude", *same]
    height = math.degrees(km / EARTH_KM) * _SPARE
    targets = targets.groupBy(*place).agg(F.min(key).alias(key)).withColumn("_band", F.floor(F.col("latitude") / height))
    targets = targets.withColumn("_cell", _cell(F.col("longitude"), _cells_around(F.col("_band"), height)))
    targets = targets.select("_band", "_cell", *same, key, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))

    own = F.floor(F.col("latitude") / height)
    near = points.select(*place).distinct().withColumn("_band", F.explode(F.array(own - 1, own, own + 1)))
    n = _cells_around(F.col("_band"), height)
    around = F.array_distinct(F.array(*[F.pmod(_cell(F.col("longitude"), n) + step, n) for step in (-1, 0, 1)]))
    near = near.withColumn("_cell", F.explode(around))
    met = near.hint("merge").join(targets, ["_band", "_cell", *same]).withColumn(
        "distance_km", distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))).where(F.col("distance_km") <= km)
    best = met.groupBy(*place).agg(F.min(F.struct("distance_km", key)).alias("best"))
    return best.select(*place, f"best.{key}", "best.distance_km")


def with_reach(points: DataFrame, sites: DataFrame, km: float) -> DataFrame:
    """``points`` with ``reached_by``, the ``latitude`` and ``longitude`` of all ``sites`` within ``km``; null where there is none.

    ``sites`` are few enough to send to every task, such as the corners of a map grid; ``points`` are not shuffled.
    """
    height = math.degrees(km / EARTH_KM) * _SPARE
    own = F.floor(F.col("latitude") / height)
    near = sites.select("latitude", "longitude").distinct().withColumn("_band", F.explode(F.array(own - 1, own, own + 1)))
    n = _cells_around(F.col("_band"), height)
    around = F.array_distinct(F.array(*[F.pmod(_cell(F.col("longitude"), n) + step, n) for step in (-1, 0, 1)]))
    near = near.withColumn("_cell", F.explode(around)).groupBy("_band", "_cell").agg(F.sort_array(F.collect_list(F.struct("latitude", "longitude"))).alias("_near"))
    placed = points.withColumn("_band", own).withColumn("_cell", _cell(F.col("longitude"), _cells_around(own, height)))
    close = F.filter("_near", lambda s: distance_km(F.col("latitude"), F.col("longitude"), s.latitude, s.longitude) <= km)
    return (placed.join(F.broadcast(near), ["_band", "_cell"], "left").withColumn("reached_by", F.when(F.size(close) > 0, close))
            .drop("_band", "_cell", "_near"))
