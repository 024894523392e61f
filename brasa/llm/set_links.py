"""Groups of documents whose shingle sets are similar, given candidate buckets that similar sets share.

Sets that share a bucket are joined in steps that keep large groups of copies linear.  In a bucket of many
sets each meets the first and the last only: a star around either.  Each set is linked with the nearest
that it met, and afterwards only pairs that are still apart are looked at: those met before, and
then, in blocks, those of large buckets.  There each set is first linked with the nearest of a block, and only
sets that had more than one near them are compared again.  So no link is lost that a bucket shows.  Buckets with the same
members count once.  Parity sketches, whose distance never exceeds that of the sets, sort out pairs before
whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType
from xxhash import xxh3_64_intdigest

from brasa.llm.corpus import Rows, Scratch, texts
from brasa.llm.graph import components, sendable
from brasa.llm.quality import window_hashes, word_hashes

#: Least similarity, in percent: 100 * shared elements >= SIMILAR * all elements.
SIMILAR = 80
#: Sets below this size have no similar set but equal ones.
LEAST_SIZE = 4
#: Sets of a bucket that all meet each other; in larger ones they meet the first and last.
FEW = 6
#: Rows of a block in which the sets of large buckets are compared.
BLOCK = 2000
#: Bucket rows that a task hands over at a time.
_AT_ONCE = 1 << 16

_SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("sketch", pa.binary())])
_KEYS = pa.schema([("key", pa.int64()), ("node", pa.int64())])


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the text's distinct windows of ``size`` words, ASCII letters in lower case; a shorter text is one."""
    words = word_hashes(text.encode("utf-8", "replace").lower())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def node_of(elements: np.ndarray) -> int:
    """A set's identity, signed as Spark's long."""
    return int(np.uint64(xxh3_64_intdigest(elements.tobytes())).astype(np.int64))


def most_different(smaller: int, larger: int) -> int:
    """Elements in which two similar sets of these sizes can differ: (100 - s) / (100 + s) of their sum."""
    return (100 - SIMILAR) * (smaller + larger) // (100 + SIMILAR)


def sketch(elements: np.ndarray) -> bytes:
    """Parity of the number of elements at each of a power of two of places, two to four for each element."""
    size = max(64, 1 << (2 * len(elements) - 1).bit_length())
    places = np.bincount((elements >> np.uint64(7)).astype(np.int64) & (size - 1), minlength=size)
    return np.packbits((places & 1).astype(np.uint8), bitorder="little").tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """At most the number of elements in which the sets differ.  The longer sketch is folded to the shorter."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if len(x) != len(y):
        n = min(len(x), len(y))
        x, y = (np.bitwise_xor.reduce(v.reshape(-1, n), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def may_be_similar(n_a: int, n_b: int, a: bytes, b: bytes) -> bool:
    return 100 * min(n_a, n_b) >= SIMILAR * max(n_a, n_b) and sketch_distance(a, b) <= most_different(n_a, n_b)


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(_SETS)
        for key, text in texts(batches):
            elements = shingles(text, size)
            mark = sketch(elements) if len(elements) >= LEAST_SIZE else None
            yield from out.add((key, len(elements), node_of(elements) if len(elements) else None, mark), len(mark or b""))
        yield from out.flush()

    return describe


def _deal(size: int, keys_of: Callable[[np.ndarray], np.ndarray]):
    """(key, node) for each bucket key of each set."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys, nodes, held = set(), [], [], 0  # copies in a task are dealt once
        def flush():
            made = np.concatenate(keys).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(made), pa.array(np.repeat(nodes, [len(k) for k in keys]))], schema=_KEYS)

        for _, text in texts(batches):
            elements = shingles(text, size)
            if len(elements) < LEAST_SIZE or (node := node_of(elements)) in seen:
                continue
            seen.add(node)
            keys.append(keys_of(elements))
            nodes.append(node)
            held += len(keys[-1])
            if held >= _AT_ONCE:
                yield flush()
                keys, nodes, held = [], [], 0
        if keys:
            yield flush()

    return deal


def _elements(size: int):
    def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(pa.schema([("node", pa.int64()), ("elements", pa.binary())]))
        for _, text in texts(batches):
            elements = shingles(text, size)
            yield from out.add((node_of(elements), elements.tobytes()), elements.nbytes)
        yield from out.flush()

    return elements_of


@F.pandas_udf(IntegerType())
def _distance(n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """Sketch distance of each pair, or null if it can't be similar."""
    found = [sketch_distance(x, y) for x, y in zip(a, b)]
    limit = (100 - SIMILAR) * (n_a + n_b) // (100 + SIMILAR)
    return pd.Series(found, dtype="Int32", index=limit.index).where(pd.Series(found, dtype="int64", index=limit.index) <= limit)


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        both = np.sort(np.concatenate([x, y]), kind="stable")  # of two sorted runs
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= SIMILAR * (len(both) - shared)

    return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)], dtype=bool)


def _folded(marks: list[bytes], words: int) -> np.ndarray:
    """Sketches folded to rows of ``words`` 64-bit numbers."""
    return np.array([np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, words), axis=0) for m in marks])


def _compare_block(nearest: bool):
    """Pairs of a stray and another set of a block, in different groups, that may be similar.

    With ``nearest``, each stray gives the nearest set only, and ``open`` names the stray if there are more.
    """
    def compare(rows: pa.Table) -> pa.Table:
        node, label, n, stray, other = (rows[c].to_numpy() for c in ("node", "label", "n", "stray", "other"))
        marks, others, found = rows["sketch"].to_pylist(), np.flatnonzero(other), []
        words = max(1, min(len(m) for m in marks) // 16)  # half of the shortest is enough to sort out most
        folded = _folded(marks, words)
        folded_others, n_others, label_others = folded[others], n[others], label[others]
        for i in np.flatnonzero(stray):
            distance = np.bitwise_count(folded_others ^ folded[i]).sum(1)
            limit = (100 - SIMILAR) * (n_others + n[i]) // (100 + SIMILAR)
            at = np.flatnonzero((distance <= limit) & (label_others != label[i]))
            near = (j for j in others[at[np.argsort(distance[at], kind="stable")]] if may_be_similar(int(n[i]), int(n[j]), marks[i], marks[j]))
            near = list(islice(near, 2 if nearest else None))
            more = node[i] if nearest and len(near) > 1 else None
            found += [(min(node[i], node[j]), max(node[i], node[j]), more) for j in (near[:1] if nearest else near)]
        a, b, more = zip(*found) if found else ((), (), ())
        bucket = pa.array(np.repeat(rows["bucket"].to_numpy()[:1], len(a)), pa.int64())
        return pa.table({"bucket": bucket, "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "open": pa.array(more, pa.int64())})

    return compare


def _links(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""
    first, second = (elements.select(F.col("node").alias(c), F.col("elements").alias(f"of_{c}")) for c in "ab")
    return pairs.join(first, "a").join(second, "b").where(_similar("of_a", "of_b")).select("a", "b")


def groups_of_similar(docs: DataFrame, size: int, keys_of: Callable[[np.ndarray], np.ndarray], purpose: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document of ``docs`` (``doc_id``, ``text``).

    Documents are sets of shingles of ``size`` words.  ``keys_of`` gives the bucket keys of a set; sets are compared if they share one.
    """
    scratch = Scratch(docs.sparkSession, purpose)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = scratch.store(docs.mapInArrow(_describe(size), "doc_id long, n long, node long, sketch binary"), "sets")

    same = Window.partitionBy("key")
    shared = (docs.mapInArrow(_deal(size, keys_of), "key long, node long")
              .select("key", "node", F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"))
              .where("first < last").distinct())
    # Buckets with the same members are one, named by them.  Two that got one name by chance would only be searched together.
    shared = shared.select("node", F.bit_xor(F.xxhash64("node")).over(same).alias("bucket")).distinct()
    shared = scratch.store(shared, "shared")
    sizes = scratch.store(shared.groupBy("bucket").agg(F.count("*").alias("n_nodes"), F.min("node").alias("first"), F.max("node").alias("last")), "sizes")
    sketches = (sets.where("sketch is not null").dropDuplicates(["node"]).select("node", "n", "sketch")
                .join(shared.select("node").distinct(), "node", "left_semi"))
    sketches = scratch.store(sketches, "sketches")

    few = shared.join(sizes.where(F.col("n_nodes").between(3, FEW)), "bucket", "left_semi").select("bucket", "node")
    ends = shared.join(sizes, "bucket").select("node", F.explode(F.array("first", "last")).alias("other"))
    met = few.join(few.withColumnRenamed("node", "other"), "bucket").select("node", "other").unionAll(ends)
    met = met.where("node <> other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    # Sizes alone sort out many pairs, which then take no sketches along.
    for c in "ab":
        met = met.join(sketches.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}")), c)
    met = met.where(f"100 * least(n_a, n_b) >= {SIMILAR} * greatest(n_a, n_b)")
    for c in "ab":
        met = met.join(sketches.select(F.col("node").alias(c), F.col("sketch").alias(f"of_{c}")), c)
    met = met.select(
        "a", "b", _distance("n_a", "n_b", "of_a", "of_b").alias("distance")).where("distance is not null")
    met = scratch.store(met, "met")

    def whole_sets(pairs: DataFrame, name: str) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        ids = sets.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        ids = scratch.store(ids.select("doc_id").where("doc_id is not null").distinct(), f"{name}-ids")
        return scratch.store(docs.join(sendable(ids), "doc_id", "left_semi").mapInArrow(_elements(size), "node long, elements binary")
                             .dropDuplicates(["node"]), f"{name}-elements")

    def still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        for c in "ab":
            pairs = pairs.join(groups.select(F.col("node").alias(c), F.col("label").alias(f"group_{c}")), c, "left")
        return pairs.where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b")

    elements = whole_sets(met, "met")
    groups = None

    def link(pairs: DataFrame, elements: DataFrame, name: str) -> None:
        """Join the groups that those of ``pairs`` connect whose sets are similar."""
        nonlocal groups
        found = scratch.store(_links(pairs, elements), f"{name}-links")
        if groups is not None:
            if found.isEmpty():
                return
            found = found.unionByName(groups.select(F.col("node").alias("a"), F.col("label").alias("b")))
        groups = scratch.store(components(found, scratch, name), f"{name}-groups")

    either = met.select("a", "b", "distance", F.explode(F.array("a", "b")).alias("node"))
    link(either.groupBy("node").agg(F.min(F.struct("distance", "a", "b")).alias("best")).select("best.a", "best.b").distinct(),
         elements, "nearest")
    left = scratch.store(still_apart(met, groups), "met-apart")
    wanted = scratch.store(left.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "met-wanted")
    link(left, elements.join(sendable(wanted), "node", "left_semi"), "met")

    # Large buckets whose sets are still apart.  All but the largest group are strays.
    large = shared.join(sizes.where(F.col("n_nodes") > FEW), "bucket").select("bucket", "node", "n_nodes")
    large = scratch.store(large, "large")
    blocks = lambda c: F.ceil(F.col(c) / F.lit(BLOCK)).cast("int")
    block_of = lambda c: F.pmod(F.xxhash64("node"), blocks(c)).cast("int")
    every = lambda c: F.explode(F.sequence(F.lit(0), blocks(c) - 1))
    columns = ["bucket", "node", "label", "n", "sketch"]
    large = large.withColumn("open", F.lit(True))
    for name, nearest in (("strays", True), ("rest", False)):
        placed = large.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
        top = (placed.groupBy("bucket", "label").agg(F.count("*").alias("count"), F.count_if("open").alias("n_open")).groupBy("bucket")
               .agg(F.max(F.struct("count", "label", "n_open")).alias("top"), F.count("*").alias("labels"), F.sum("n_open").alias("n_open"))
               .where("labels > 1 and n_open > 0"))
        # An open set of the largest group may be near any stray; else the open ones are all that is left to compare.
        apart = placed.join(top, "bucket").select(
            "bucket", "node", "label", "n_nodes", F.expr("label <> top.label and (open or top.n_open > 0)").alias("stray"),
            F.expr("if(top.n_open > 0, n_nodes - top.count, n_open)").alias("n_strays"))
        apart = scratch.store(apart, f"{name}-apart")
        if apart.isEmpty():  # the sets of every large bucket are in one group already
            break
        apart = apart.join(sketches, "node")
        # In a bucket of one block a row is stray and other at once.
        whole = F.col("n_nodes") <= BLOCK
        strays = apart.where(F.col("stray") & ~whole).select(*columns, "stray", F.lit(False).alias("other"), block_of("n_strays").alias("i"),
                                                             every("n_nodes").alias("j"))
        others = apart.select(*columns, (F.col("stray") & whole).alias("stray"), F.lit(True).alias("other"), every("n_strays").alias("i"),
                              block_of("n_nodes").alias("j"))
        near = strays.unionByName(others).groupBy("bucket", "i", "j").applyInArrow(_compare_block(nearest), "bucket long, a long, b long, open long")
        near = scratch.store(near, name)
        if near.isEmpty():  # no stray has a set near it
            break
        pairs = near.select("a", "b").distinct()
        link(pairs, whole_sets(pairs, name), f"{name}-all")
        more = near.where("open is not null").select("bucket", F.col("open").alias("node"), F.lit(True).alias("more")).distinct()
        large = large.join(more, ["bucket", "node"], "left").select("bucket", "node", "n_nodes", F.col("more").isNotNull().alias("open"))

    found = sets.select("doc_id", F.col("n").alias("n_shingles"), "node").join(groups, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    least = found.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
