"""Mixing sources to target weights by capped water-filling.

The mix's words are shared out by the sources' weights.  A source may be
repeated only so often; what it can't take goes to the others in proportion to
their weights, until none is above its limit.  Sorted by limit over weight, that
end state follows from running sums over the sources, without a loop.

A source then repeats all of its documents the whole number of times that its
target holds, and for the rest takes documents in a seeded order up to the
target.  The order is cut into buckets by hash prefix: only the one bucket in which a
source's cut lies is ranked row by row, so a source that holds most of the
corpus is still summed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch, documents

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus, and times a source is used at most.
SHARE, EPOCHS = 1.5, 2
SEED = 42
#: Bits of the hash that name a bucket.
BUCKET_BITS = 12


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   epochs: float = EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in code point order with null last.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    most = F.col("source_size") * F.lit(float(epochs))
    rows = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    by_limit = Window.orderBy(most / F.col("_weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    earlier, later = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                      by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    # The level that all sources share rises while limits hold sources back, and falls afterwards.
    return (rows.withColumn("_level", level)
            .withColumn("target", F.least(most, F.max("_level").over(everything) * F.col("_weight")))
            .drop("_weight", "_level"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, epochs: float = EPOCHS,
        seed: int = SEED) -> DataFrame:
    """Decide how many words the mix takes from each document.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Returns its rows and
    columns with ``source_size``, ``target`` (of the source) and ``taken``
    (repeats counted), which replace columns of those names.  The words taken of a
    source are its target, rounded; at most one document of it is taken in part.  A null
    source is a source; null sizes count as 0; equal rows are separate documents.
    The same rows give the same result.  An empty table stays empty.  Other columns come back unchanged, whatever
    their names.
    """
    added = ("source_size", "target", "taken")
    others = [c for c in docs.columns if c not in ("size", *added)]
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_document"), "doc_id", "source",
                        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"))
            .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
            .withColumn("_bucket", F.shiftrightunsigned("_order", 64 - BUCKET_BITS)))
    buckets = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_in"))
    buckets = Scratch(docs.sparkSession, "mix").store(buckets, "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("_in").alias("source_size")), weights, share, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("_whole", whole.cast("long"))
               .withColumn("_rest", F.round("target").cast("long") - F.col("_whole") * F.col("source_size"))
               .withColumnRenamed("source", "_source"))
    before = F.coalesce(F.sum("_in").over(Window.partitionBy("source").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    # The cut lies in the last bucket that starts before the rest is used up.
    cuts = (buckets.withColumn("_before", before).join(targets, same_source)
            .where(F.col("_before") < F.col("_rest"))
            .groupBy("_source").agg(F.max_by(F.struct("_bucket", "_before"), "_bucket").alias("_cut")))
    plan = (targets.join(cuts.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left")
            .select("_source", "source_size", "target", "_whole", "_rest",
                    F.coalesce("_cut._bucket", F.lit(-1)).alias("_cut"),
                    (F.col("_rest") - F.coalesce("_cut._before", F.lit(0))).alias("_left")))
    # Joined by bucket as well, the rows to rank never meet all others of their source in a task.
    inside = rows.join(plan, same_source & (F.col("_bucket") == F.col("_cut")))
    outside = rows.join(plan, same_source & (F.col("_bucket") != F.col("_cut")))
    ranked = Window.partitionBy("source").orderBy("_order", "doc_id", "size")
    so_far = F.coalesce(F.sum("size").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("_left") - F.col("_so_far")))
    outside = outside.withColumn("_part", F.when(F.col("_bucket") < F.col("_cut"), F.col("size")).otherwise(0))
    inside = inside.withColumn("_so_far", so_far).withColumn("_part", part).drop("_so_far")
    taken = (F.col("_whole") * F.col("size") + F.col("_part")).cast("long")
    return (outside.unionByName(inside).withColumn("taken", taken)
            .select(*[F.col("_document")[c].alias(c) if c in others else c for c in docs.columns if c not in added], *added))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds 1.5 times the corpus's words."""
    sized = documents(spark, data_dir).select("doc_id", "source", word_count("text").alias("size"))
    sized = Scratch(spark, "sizes").store(sized, "documents")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def repeated_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with all its columns.

    The one document of a source that is taken in part is there if at least half of its words are taken.
    """
    rows = docs.select(F.struct("*").alias("_document"), "doc_id", "source", word_count("text").alias("size"))
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    taken = mix(rows).where("size > 0").withColumn("_times", times).where("_times > 0")
    return taken.select("_document", F.explode(F.sequence(F.lit(1), "_times"))).select("_document.*")
