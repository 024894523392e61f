"""Near-duplicate documents by MinHash: one permutation, densified, with banded buckets.

One hash deals a document's four-word shingles to ``BINS`` bins, and each bin keeps its least.  An empty bin
copies one that isn't, taken in a random order of its own, so that also for short texts two documents
agree in a bin with the probability of their similarity.  ``ROWS`` bins together are a band; documents that agree in a whole band
share its bucket.  Within buckets, candidates form stars around few documents instead of all pairs, and ``set_links``
confirms links on whole sets and finds those that the stars miss.

Two documents of similarity 0.8 share none of the 32 bands with a probability of about 5 in 100 million.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.corpus import documents
from brasa.llm.set_links import groups_of_similar

#: Words of a shingle.
SHINGLE = 4
BINS, ROWS = 128, 4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - (BINS - 1).bit_length())
#: For each bin, all bins in the random order in which it looks for one to copy, itself first.
_DONORS = np.stack([np.roll(order, -int(np.flatnonzero(order == i)[0])) for i, order in enumerate(
    np.random.default_rng(17).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1))])


def min_hashes(elements: np.ndarray) -> np.ndarray:
    """The least element of each bin; an empty bin has that of another.  ``elements`` is a sorted, non-empty set of hashes."""
    first = np.searchsorted(elements, _EDGES)
    filled = np.diff(np.append(first, len(elements))) > 0
    return elements[first[_DONORS[np.arange(BINS), filled[_DONORS].argmax(1)]]]


def band_keys(elements: np.ndarray) -> np.ndarray:
    """A bucket key for each band."""
    keys = np.arange(BINS // ROWS, dtype=np.uint64)
    for row in min_hashes(elements).reshape(-1, ROWS).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys


def minhash_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id that links lead to) and ``kept`` for every document.

    Documents are linked if their shingle sets have a Jaccard similarity of at least 0.8; equal sets always are.  One document of
    each group is kept.  A text without words (or null) is linked with nothing, and so is kept.  A document without a
    doc_id is linked through its exact copies only, and is kept if none of those has a doc_id.  Other columns are ignored; an empty table gives no rows.
    """
    found = groups_of_similar(docs, SHINGLE, band_keys, "minhash-dedup")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus, and whether the document is kept."""
    return minhash_duplicates(documents(spark, data_dir))
