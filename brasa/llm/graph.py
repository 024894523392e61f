"""Connected components of an edge table, and joins against key tables whose size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch
from brasa.operators.components import components as connected

#: Key tables up to this many rows are sent to every task; larger ones are joined by a shuffle.
MOST_SENT = 2_000_000


def sendable(keys: DataFrame) -> DataFrame:
    """``keys`` (narrow and stored), marked for broadcasting if it has few enough rows."""
    return F.broadcast(keys) if keys.count() <= MOST_SENT else keys


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``label``, the least node it is connected with, for every node of ``edges`` (``a``, ``b``)."""
    return connected(edges, lambda df, step: scratch.store(df, f"{name}-{step}"))
