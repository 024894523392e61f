"""Groups of near-duplicate documents by an exact set-similarity join.

A document is the set of its five-word shingles.  Sets are compared within size bands, in
which a Jaccard similarity of at least ``SIMILAR`` bounds how many elements differ.  PartEnum
signatures turn that bound into equality: the elements' domain is split into groups of
partitions, so many that in one group at most one partition differs, and each group gives a signature
for every choice of all its partitions but one.  Similar sets therefore share a signature.

Sets that share one are compared and grouped by ``set_links``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch, documents
from brasa.llm.graph import sendable
from brasa.llm.set_links import LEAST_SIZE, SIMILAR, groups_of_similar, most_different

#: Words of a shingle.
SHINGLE = 5
#: Each band's largest size is this times the one before.
BAND = 1.5

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands(size: int) -> Iterator[int]:
    """Upper ends of the bands a set takes part in: its own, and the next if a similar set may lie there."""
    low, high = LEAST_SIZE - 1, int(LEAST_SIZE * BAND)
    while 100 * size > SIMILAR * low:
        if size <= high:
            yield high
        low, high = high, int(high * BAND) + 1


def signatures(elements: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set, for all of its bands."""
    found = []
    for high in bands(len(elements)):
        differ = most_different(high, high)
        # With more enumerated choices, signatures hold more elements; that pays for small sets.
        parts = 3 if differ < 12 else 2
        needed = (differ + 2) // 2  # of so many groups, one has at most one difference
        spare = 1 + needed // 8
        groups = needed + spare
        mixed = elements * _MIX
        mixed ^= mixed >> np.uint64(32)
        at = (mixed % np.uint64(groups * parts)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        starts = np.searchsorted(at[order], np.arange(groups * parts))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed[order] * _MIX ^ mixed[order] >> np.uint64(29), dtype=np.uint64)])
        ends = np.append(starts[1:], len(elements))
        content = (sums[ends] - sums[starts]).reshape(groups, parts)
        count = (ends - starts).reshape(groups, parts)
        left, n_left = content.sum(1, dtype=np.uint64, keepdims=True) - content, count.sum(1, keepdims=True) - count
        tag = np.arange(groups * parts, dtype=np.uint64).reshape(groups, parts) * np.uint64(2 * high + 1)
        made = (left ^ tag * _MIX) * _MIX
        found.append((made ^ made >> np.uint64(31))[n_left > 0])
        # A choice without elements says nothing.  If that befalls more groups than are spare, a similar
        # set might share only such choices, so the set also gives its first elements by hash:
        # two similar sets share one of those.
        if ((n_left == 0).any(1)).sum() > spare:
            first = len(elements) - -(-SIMILAR * len(elements) // 100) + 1
            found.append(np.sort(mixed)[:first] ^ np.uint64(2 * high))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.  Two documents are linked
    if their shingle sets have a Jaccard similarity of at least ``SIMILAR`` percent; equal sets
    always are.  A text without words (or null) is linked with nothing.  A document without a
    doc_id is linked through its exact copies only.  Other columns are ignored; an empty table gives no rows.
    """
    return groups_of_similar(docs, SHINGLE, signatures, "near-dedup")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents whose doc_id is their group's component_id, or that have none, with all their columns."""
    groups = near_duplicates(docs)
    gone = Scratch(docs.sparkSession, "near-dedup").store(groups.where("doc_id <> component_id").select("doc_id").distinct(), "gone")
    return docs.join(sendable(gone), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(documents(spark, data_dir))
