"""From raw documents to packed training sequences, in stages that each store their result.

Each stage is a function of ``(spark, docs, sf_dir)``: ``docs`` is what the stage before kept, and
``sf_dir`` the folder of the input tables.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.llm.corpus import Scratch, documents
from brasa.llm.exact_dedup import distinct_documents
from brasa.llm.mixing import repeated_documents
from brasa.llm.near_dedup import one_of_each_group
from brasa.llm.packing import pack
from brasa.llm.quality import judge, train_on
from brasa.llm.tokens import tokenizer_file
from brasa.session import ship_package


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    ship_package(spark)
    model = train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(judge("text", model)["kept"])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that have the same text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return repeated_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    ship_package(spark)
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact deduplication", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    scratch, docs = Scratch(spark, "pipeline"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), str(number))
    return docs
