"""Positions and running totals in sorted order, for groups of any size.

Rows are dealt to range partitions and sorted there, so that a large group spreads over several of them.  Totals run
within a partition, and what a group brings from earlier partitions is added: at most one group continues into each,
so this table has at most as many rows as there are partitions and is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(df: DataFrame, order: list[str], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with ``at``, which grows in the order of the columns ``order`` (nulls first), and ``part``, its partition.

    ``store`` writes a table and returns the stored copy, so that the numbers stay the same whenever they are read.
    """
    ranked = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return store(ranked).withColumn("part", F.shiftright("at", 33))


def running(rows: DataFrame, group: list[str], values: dict[str, Column], total: Callable[[Column], Column] = F.sum,
            add: Callable[[Column, Column], Column] = lambda a, b: a + b, backward: bool = False) -> DataFrame:
    """``rows`` (of ``in_order``) with a running total of each of ``values``, the row's own included.

    Totals start anew in each ``group`` of consecutive rows, whose columns hold no nulls.  ``total`` aggregates values
    and ``add`` joins two totals.  With ``backward`` they run from the end.
    """
    turn = F.desc if backward else F.asc
    here = Window.partitionBy("part", *group).orderBy(turn("at")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(turn("part")).rowsBetween(Window.unboundedPreceding, -1)
    brought = {name: f"_brought_{name}" for name in values}
    parts = rows.groupBy("part", *group).agg(*[total(v).alias(name) for name, v in values.items()])
    carried = parts.select("part", *group, F.count("*").over(before).alias("_earlier"),
                           *[total(F.col(name)).over(before).alias(b) for name, b in brought.items()]).where("_earlier > 0").drop("_earlier")
    out = rows.withColumns({name: total(v).over(here) for name, v in values.items()}).join(F.broadcast(carried), ["part", *group], "left")
    return out.withColumns({name: F.when(F.col(b).isNull(), F.col(name)).otherwise(add(F.col(name), F.col(b)))
                            for name, b in brought.items()}).drop(*brought.values())
