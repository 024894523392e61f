"""Reading the corpus and storing intermediate tables where every executor reaches them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brasa.session import ship_package
from brasa.sources.store import checkpoint_root

#: Rows of a batch that are turned into Python strings at a time.
SLICE = 256

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table of ``data_dir``, with the library importable in Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


class Scratch:
    """A new folder of its own under ``spark.checkpoint.dir`` for one run's tables."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored copy, whose lineage starts at the files.

        Nothing reads the shuffles behind it again, so their files go as soon as it is written.
        """
        before = self.spark.conf.get(_CLEAN_SHUFFLES)
        self.spark.conf.set(_CLEAN_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(self.path(name))
        finally:
            self.spark.conf.set(_CLEAN_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(self.path(name))


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str]]:
    """(doc_id, text) of each row whose first two columns are these; null text counts as empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                yield key, text or ""


class Rows:
    """Collects output rows and hands them over as record batches of bounded size."""

    def __init__(self, schema: pa.Schema, most_bytes: int = 8 << 20, most_rows: int = 20_000):
        self.schema, self.most_bytes, self.most_rows = schema, most_bytes, most_rows
        self.rows: list[tuple] = []
        self.held = 0

    def add(self, row: tuple, n_bytes: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.held += n_bytes
        if self.held >= self.most_bytes or len(self.rows) >= self.most_rows:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = zip(*self.rows)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, self.schema)]
            self.rows, self.held = [], 0
            yield pa.RecordBatch.from_arrays(arrays, schema=self.schema)
