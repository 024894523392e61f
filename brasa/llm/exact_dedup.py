"""Exact deduplication as a stream with keyed state on disk.

Documents arrive as digests.  For each digest the state keeps, without expiry, how many
documents had it, the identifier of the one that stays, and where its content lies.  A
digest alone proves nothing: documents that share one are compared by their whole texts.

The state lives in RocksDB and in the stream's checkpoint, so that a stopped run goes on where it
was, and new documents are held against all earlier ones without reading those again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch, documents

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A run takes what has arrived and ends, so no store needs to stay open.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_KEEPER = "struct(doc_id, file, row)"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def located(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Each row as ``document``, its ``doc_id`` and ``text``, and ``file`` and ``row``, where it lies.

    Rows that aren't in Parquet files are stored first.
    """
    def rows(docs: DataFrame) -> DataFrame:
        place = docs.metadataColumn("_metadata")
        return docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"), place["file_path"].alias("file"), place["row_index"].alias("row"))
    try:
        return rows(docs)
    except AnalysisException:
        return rows(scratch.store(docs, "documents"))


def keep_state(arrivals: str, schema: str, checkpoint: str, updates: str, spark: SparkSession) -> DataFrame:
    """Take all digests under ``arrivals`` that the state doesn't have yet into it.

    Returns the state after the last batch: ``digest``, ``n`` and ``keeper`` (``doc_id``, ``file``,
    ``row``), the document with the largest doc_id.  Running it again with the same ``checkpoint``
    and ``updates`` reads new files only.
    """
    session = spark.newSession()  # the state's settings are this stream's alone
    for key, value in _STATE_CONF.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")  # again after a restart: the same rows

    groups = (session.readStream.schema(schema).parquet(arrivals).groupBy("digest")
              .agg(F.count("*").alias("n"), F.max(F.expr(_KEEPER)).alias("keeper")))
    query = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    kind = "digest binary, n long, keeper struct<doc_id: long, file: string, row: long>, batch long"
    newest = F.max_by(F.struct("n", "keeper"), "batch")
    return (spark.read.schema(kind).parquet(updates).groupBy("digest").agg(newest.alias("now"))
            .select("digest", "now.*"))


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Decide for every document whether it stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row, and
    ``file`` and ``row``, its place in the files of ``docs``.  Of equal texts the row with the largest
    doc_id stays, and exactly one if several have it; a null doc_id is smaller than any other.
    Null and empty texts are equal.  Other columns are ignored, whatever their names; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    return _decide(located(docs, scratch), scratch, digest)


def _decide(rows: DataFrame, scratch: Scratch, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    spark = rows.sparkSession
    rows = rows.select("doc_id", "text", "file", "row", digest(F.col("text")).alias("digest"))
    arrivals = scratch.store(rows.select("digest", "doc_id", "file", "row"), "arrivals")
    state = keep_state(scratch.path("arrivals"), arrivals.schema, scratch.path("state"), scratch.path("updates"), spark)
    state = scratch.store(state, "groups")

    # Hits: whole texts are the keys here, so that only equal ones come together.
    hits = state.where("n > 1").select("digest")
    texts = rows.select("digest", "text").join(hits, "digest", "left_semi").groupBy("digest", "text").count()
    false_hits = scratch.store(texts.groupBy("digest").count().where("count > 1").select("digest"), "false-hits")

    by_digest = arrivals.join(state, "digest")
    if not false_hits.isEmpty():
        same = Window.partitionBy("digest", "text")
        apart = (rows.join(false_hits, "digest")
                 .select("digest", "doc_id", "file", "row", F.count("*").over(same).alias("n"),
                         F.max(F.expr(_KEEPER)).over(same).alias("keeper")))
        by_digest = by_digest.join(false_hits, "digest", "left_anti").unionByName(apart)
    stays = (F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))
    return by_digest.select("doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                            stays.alias("kept"), "digest", "file", "row")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = located(docs, scratch)
    gone = _decide(rows, scratch).where(~F.col("kept")).select("file", "row")
    return rows.join(gone, ["file", "row"], "left_anti").select("document.*")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of those with the same text stays."""
    return deduplicate(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
