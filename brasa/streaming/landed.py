"""Tables that hold every delivered row once, however often and however late it is delivered again.

A micro-batch is held against what earlier ones landed, so the stream itself keeps no state.  The table is split by a
value that equal rows share, such as the day of arrival, and only the parts that a batch touches are read.  Each batch has
a folder of its own: one that runs again after a stop sees what it saw before and replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_landed(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows landed so far, with ``part`` and the ``batch`` that brought them."""
    return spark.read.schema(StructType([*schema.fields]).add("batch", "long").add("part", "long")).parquet(table_dir)


def land_new_rows(delivery: DataFrame, batch_id: int, table_dir: str, split_by: Sequence[str] = ("part",)) -> None:
    """Add the rows of ``delivery`` that ``table_dir`` doesn't hold yet, each once.

    Rows are the same if all columns are equal, null equal to null.  ``part`` (long, not null) is one of them; a delivery
    should touch few of its values.  The files are split by the columns ``split_by``.
    """
    rows = delivery.withColumn("landed", F.lit(False))
    if batch_id > 0:
        touched = [r.part for r in delivery.select("part").distinct().collect()]
        schema = StructType([f for f in delivery.schema.fields if f.name != "part"])
        earlier = read_landed(delivery.sparkSession, table_dir, schema).where((F.col("batch") < batch_id) & F.col("part").isin(touched))
        rows = rows.unionByName(earlier.drop("batch").withColumn("landed", F.lit(True)))
    new = rows.groupBy(*delivery.columns).agg(F.max("landed").alias("landed")).where("not landed").drop("landed")
    # Rebalanced, so that a small part is one file and a large one is several.
    new.hint("rebalance", *split_by).write.mode("overwrite").partitionBy(*split_by).parquet(f"{table_dir}/batch={batch_id}")
