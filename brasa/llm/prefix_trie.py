"""The trie of shared beginnings of conversations: where many start alike, and what sharing them saves.

Each beginning of a conversation has a 128-bit digest, made of its turns' hashes and places.  A count-min
sketch of all digests screens them: an estimate of one proves that a single conversation begins so, and since all its
longer beginnings are its own too, such tails become nodes where they are.  Only beginnings that
may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree: a node's share is booked on the smallest conversation that passes through
it, whose beginnings are just the node's ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch
from brasa.operators.positions import in_order, running

#: Hashes of a digest in the sketch.
LANES = 4
#: Counters of a lane at most, as a power of two.  Larger tables pass more single beginnings on to the exact grouping.
MOST_BITS = 25
#: Bytes of the sketch that are merged as one row.
BLOCK = 1 << 16
#: Characters of a piece of a member list.
PIECE = 1 << 20

_SKETCH = pa.schema([("block", pa.int64()), ("once", pa.binary()), ("twice", pa.binary())])


def places(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Counters of each digest, a row for each lane."""
    lane = np.arange(LANES, dtype=np.uint64)[:, None]
    mixed = a.view(np.uint64) + lane * (b.view(np.uint64) | np.uint64(1))
    return (lane << np.uint64(bits)) + (mixed >> np.uint64(64 - bits))


def _count(bits: int):
    """Counts a task's digests up to two: ``once`` and ``twice`` mark the counters that reached one and two."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LANES << bits, np.uint8)
        for batch in batches:
            cells, n = np.unique(places(*(batch.column(i).to_numpy() for i in (0, 1)), bits), return_counts=True)
            counts[cells.astype(np.int64)] = np.minimum(counts[cells.astype(np.int64)] + np.minimum(n, 2), 2)
        marks = [np.packbits(counts >= least) for least in (1, 2)]
        for block in range(-(-len(marks[0]) // BLOCK)):
            once, twice = (m[block * BLOCK:(block + 1) * BLOCK] for m in marks)
            if once.any():
                yield pa.RecordBatch.from_pylist([{"block": block, "once": once.tobytes(), "twice": twice.tobytes()}], schema=_SKETCH)

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of equal blocks."""
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(row[c], np.uint8) for c in ("once", "twice"))
            if row["block"] in found:
                earlier, more = found[row["block"]]
                once, twice = earlier | once, more | twice | earlier & once
            found[row["block"]] = once, twice
    for block, (once, twice) in found.items():
        yield pa.RecordBatch.from_pylist([{"block": block, "once": once.tobytes(), "twice": twice.tobytes()}], schema=_SKETCH)


def may_be_shared(digests: DataFrame, n_rows: int):
    """A function of two digest columns that is false only for digests that ``digests`` (``a``, ``b``) holds once.

    The sketch has about two counters for each row in every lane, and at most ``LANES`` times 2 ** ``MOST_BITS`` bits reach the driver and each task.
    """
    spark, bits = digests.sparkSession, min(MOST_BITS, max(10, (2 * n_rows).bit_length()))
    blocks = digests.select("a", "b").mapInArrow(_count(bits), "block long, once binary, twice binary")
    merged = blocks.repartition("block").mapInArrow(_merge, "block long, once binary, twice binary")
    twice = np.zeros((LANES << bits) // 8, np.uint8)
    for row in merged.select("block", "twice").toLocalIterator():
        part = np.frombuffer(row.twice, np.uint8)
        twice[row.block * BLOCK:row.block * BLOCK + len(part)] = part
    sent = spark.sparkContext.broadcast(twice)

    @F.pandas_udf("boolean")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        at = places(a.to_numpy(np.int64), b.to_numpy(np.int64), bits)
        return pd.Series((sent.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).all(0))

    return shared


_NODE = ["depth", "a", "b"]
_ENDS = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("at", pa.int64()), ("ids", pa.string())])


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id, at) to comma-joined pieces of each node's list."""
    node, at, ids, size = None, 0, [], 0
    for batch in batches:
        out = []
        for *key, conv_id, place in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if key != node or size > PIECE:
                if ids:
                    out.append((*node, at, ",".join(ids)))
                node, at, ids, size = key, place, [], 0
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ENDS)], schema=_ENDS)
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*node, at, ",".join(ids)), _ENDS)], schema=_ENDS)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces to the hash of each node's whole list."""
    schema = pa.schema([*list(_ENDS)[:3], ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, _, ids in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if key != node:
                if node is not None:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*node, digest.hexdigest()), schema)], schema=schema)


def hashed_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of each node of ``ends`` (depth, a, b, conv_id).

    The list of one node is cut into pieces by range, so that the last step reads a row for each piece only.
    """
    order = [*_NODE, "conv_id"]
    ranked = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    pieces = ranked.mapInArrow(_list_ids, "depth long, a long, b long, at long, ids string")
    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "at").mapInArrow(_hash_lists, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``conversations`` the ``conv_id`` of all conversations, should some have no turns;
    other columns are ignored.  Turns are taken in order of ``turn``, nulls first and ties in a fixed order; null roles and
    texts count as empty.  Rows without a conv_id are left out, and without any conversation there is no row.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` in turns, ``parent_conv_id`` (that of the beginning one turn
    shorter), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (characters that need no
    second reading if each node of the subtree is read once) and ``ends_sha256`` (hash of the conv_ids that end there).
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit(1), text, role).alias("t2"),
        F.char_length(text).cast("long").alias("n_chars"))
    rows = in_order(hashed, ["conv_id", "turn", "t1", "t2"], lambda df: scratch.store(df, "turns"))
    one = F.lit(1).cast("long")
    rows = running(running(rows, ["conv_id"], {"depth": one}), ["conv_id"], {"left": one}, backward=True)
    rows = rows.withColumns({"own_a": F.xxhash64("depth", "t1", "t2"), "own_b": F.xxhash64("t2", "depth", "t1")})
    rows = running(rows, ["conv_id"], {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    rows = scratch.store(rows.select("conv_id", "at", "part", "depth", (F.col("left") == 1).alias("ends"), "n_chars", "a", "b",
                                     F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b")), "beginnings")

    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    turnless = ids.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    first, n_convs = ids.agg(F.min("conv_id"), F.count("*")).first()

    shared = may_be_shared(rows, rows.count())
    screened = scratch.store(rows.withColumns({"shared": shared("a", "b"), "parent_shared": (F.col("depth") > 1) & shared("parent_a", "parent_b")}), "screened")
    alone, grouped = screened.where("not shared"), screened.where("shared")

    nodes = grouped.groupBy(*_NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(
        F.min(c).alias(c) for c in ("n_chars", "parent_a", "parent_b", "parent_shared")))
    nodes = scratch.store(nodes, "nodes")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = alone.where("parent_shared").select(*parent).unionAll(nodes.where("parent_shared").select(*parent)).groupBy(*_NODE).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = scratch.store(nodes.join(hashed_lists(grouped.where("ends")), _NODE, "left"), "nodes-with-children")

    # What a node saves, and whether it is a leaf, is booked on its smallest conversation and counts for all beginnings of that.
    booked = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saves"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    passing = screened.where("shared or ends").join(booked, ["conv_id", "depth"], "left")
    passing = running(passing, ["conv_id"], {"saved_tokens": F.coalesce("saves", F.lit(0)),
                                             "n_leaves": F.coalesce("leaf", F.when(F.col("shared"), 0).otherwise(1).cast("long"))}, backward=True)
    below = passing.where("shared").groupBy(*_NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    nothing = F.sha2(F.lit(""), 256)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tails = alone.select("conv_id", "depth", "parent_a", "parent_b", "parent_shared", one.alias("n_convs"), (~F.col("ends")).cast("long").alias("n_children"),
                         one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                         F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))
    whole = nodes.join(below, _NODE).withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).select(*tails.columns)
    # Above a node whose parent is not shared is its own conversation; above depth 1 is the root.
    near = F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("conv_id")).cast("long")
    found = tails.where("not parent_shared").unionAll(whole.where("not parent_shared")).withColumn("parent_conv_id", near).select(*columns)
    found = found.unionAll(tails.where("parent_shared").unionAll(whole.where("parent_shared")).join(parents, ["depth", "parent_a", "parent_b"]).select(*columns))
    if not n_convs:
        return found
    found = scratch.store(found, "found")
    root = found.agg(F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
                     F.lit(n_convs).cast("long").alias("n_convs"), F.count_if(F.col("depth") == 1).alias("n_children"),
                     F.greatest(F.count_if(F.col("n_children") == 0), one).alias("n_leaves"),
                     F.coalesce(F.sum(F.when(F.col("depth") == 1, F.col("saved_tokens"))), F.lit(0)).alias("saved_tokens"))
    listed = hashed_lists(turnless.select(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id"))
    root = root.join(listed.select("depth", "ends_sha256"), "depth", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    return found.unionAll(root.select(*columns))
