"""Workspace for tables and fitted values that later stages read back.

Prepared tables, fitted statistics and saved models live under one shared
folder: the ``spark.checkpoint.dir`` the cluster names.  Every executor can
reach that folder, so writing a stage's output there both cuts long lineages
and lets a lost executor's work be recomputed from a stored table rather
than from the raw deliveries.

Outputs are keyed by the input's place and state (files, bytes and latest
change), so later applications find them, and a changed input gets new ones.
Each write makes a new version folder, which counts once it is marked complete:
a stopped run leaves nothing that is read, and readers of an earlier version go on.
Earlier versions are left for the owner of the folder to expire.
Only a local session without a configured checkpoint folder gets a fresh
private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Raised when stored tables change their meaning, so that earlier ones are not read.
LAYOUT = 1


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    A cluster must name it in ``spark.checkpoint.dir``.  A local session
    without one gets a private folder, which is also registered as the
    context's checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="brasa-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """Stored tables and models made from one table of an input folder, or from the whole folder if ``source`` is empty.

    With ``renew``, ``ensure`` builds each table anew, once, whatever is stored.
    """

    def __init__(self, spark: SparkSession, data_dir: str, source: str = "modis_detections",
                 renew: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.source = source
        self.renew = renew
        self._written: set[str] = set()

    @cached_property
    def base(self) -> str:
        """Folder of everything made from the source as it is now."""
        path = self.input(self.source)
        place = path if "://" in path else os.path.abspath(path)
        key = hashlib.sha1(f"{LAYOUT} {place} {self._source_state()}".encode()).hexdigest()[:16]
        return f"{checkpoint_root(self.spark)}/brasa/{key}"

    def _source_state(self) -> str:
        """Number, size and latest change of the source's files; their content is not read."""
        try:
            files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .load(self.input(self.source)))
        except AnalysisException:  # no such table: only rows handed over are prepared
            return "none"
        return str(tuple(files.agg(F.count("path"), F.sum("length"),
                                   F.max(F.unix_micros("modificationTime"))).first()))

    def input(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet" if table else self.data_dir

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _hadoop(self, path: str):
        """Hadoop's file system and path object for ``path``."""
        sc = self.spark.sparkContext
        found = sc._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(sc._jsc.hadoopConfiguration()), found

    def new_version(self, name: str) -> str:
        """A new folder for ``name``, which counts once ``publish`` has marked it."""
        return f"{self.path(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def publish(self, version: str) -> None:
        fs, mark = self._hadoop(f"{version}/_COMPLETE")
        fs.create(mark, True).close()

    def latest(self, name: str) -> str | None:
        """The newest complete version of ``name``, or None."""
        fs, folder = self._hadoop(self.path(name))
        versions = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        for version in sorted(versions, reverse=True):
            found = f"{self.path(name)}/{version}"
            if fs.exists(self._hadoop(f"{found}/_COMPLETE")[1]):
                return found
        return None

    def read(self, name: str) -> DataFrame | None:
        """The stored table ``name``, or None when it has not been written."""
        version = self.latest(name)
        return self.spark.read.parquet(version) if version else None

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` (replacing it) and return the stored copy."""
        version = self.new_version(name)
        df.write.parquet(version)
        self.publish(version)
        self._written.add(name)
        return self.spark.read.parquet(version)

    def ensure(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read table ``name``, building and writing it first if it is missing."""
        stored = None if self.renew and name not in self._written else self.read(name)
        return stored if stored is not None else self.write(build(), name)
