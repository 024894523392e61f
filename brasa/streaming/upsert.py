"""Upsert of deliveries into a table that holds the current version of each detection.

The table is split by a hash of ``fire_id``.  A micro-batch rewrites only the parts that its rows
fall into, each into a folder named by the batch; the newest folder of a part counts.  A batch that is run again
after a stop reads what earlier batches left and replaces its own folder, so nothing is lost or
counted twice.  Folders that newer ones have replaced are left for the owner of the table to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brasa.operators.cleaning import current_versions
from brasa.sources.schemas import RAW_COLUMNS, RAW_DETECTION_SCHEMA
from brasa.streaming.common import read_landing

#: Parts of a new table; a table keeps the number it was begun with.
PARTS = 16


def read_current(spark: SparkSession, table_dir: str, before_batch: int | None = None) -> DataFrame:
    """The table as the last batch left it, or as it was before ``before_batch``."""
    schema = StructType([*RAW_DETECTION_SCHEMA.fields]).add("batch", "long").add("part", "integer")
    rows = spark.read.schema(schema).parquet(table_dir)
    if before_batch is not None:
        rows = rows.where(F.col("batch") < before_batch)
    newest = rows.groupBy("part").agg(F.max("batch").alias("batch"))  # a row for each part
    return rows.join(F.broadcast(newest), ["part", "batch"]).select(*RAW_COLUMNS, "part")


def start_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, parts: int = PARTS,
                 available_now: bool = True) -> StreamingQuery:
    """Merge delivery files into the table under ``table_dir``."""
    def merge(delivery: DataFrame, batch_id: int) -> None:
        rows = delivery.withColumn("part", F.pmod(F.xxhash64("fire_id"), F.lit(parts)).cast("int"))
        if batch_id > 0:
            touched = [r.part for r in rows.select("part").distinct().collect()]  # at most ``parts``
            earlier = read_current(delivery.sparkSession, table_dir, batch_id)
            rows = rows.unionByName(earlier.where(F.col("part").isin(touched)))
        # Rebalanced, so that a small part is one file and a large one is several.
        current_versions(rows).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{table_dir}/batch={batch_id}")

    writer = read_landing(spark, landing_dir).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
