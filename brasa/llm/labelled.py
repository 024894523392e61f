"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int,
                    where: Column | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (double) of at most ``most_rows`` labelled documents.

    The rows are those with the smallest hashes of their doc_id, so the sample is random and
    stays the same.  ``where`` restricts the labels used.  Rows without a label are no examples.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = (chosen.where(where) if where is not None else chosen).select(
        "doc_id", F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    # Bounded by most_rows, so the documents need not be shuffled to meet their labels.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
