"""Removing passages that an earlier document already holds, to the byte.

Every string of ``LENGTH`` bytes contains an anchor: a position whose next ``GRAM`` bytes hash lowest among
those around it.  Equal strings have their anchors at the same place, so only texts around anchors that several
documents share need sorting.  What follows an anchor, and what stands before it read backwards, is sorted by a
multikey quicksort down to a shallow depth.  Those that still agree have long common prefixes;
blind tries, which look at the bytes where strings part and compare whole strings once, order them.  As in a suffix
array, neighbours in these orders tell how far texts agree on both sides of an anchor, and so which strings of
``LENGTH`` bytes around it are equal.  All but those of the first document are removed.

Equal contexts are merged before they are compared.  An anchor that still has more of them than one task should
hold is settled by grouping its strings of ``LENGTH`` bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from brasa.llm.corpus import Rows, Scratch, documents, texts

LENGTH = 50
GRAM = 20
#: Bytes that the quicksort looks at before blind tries take over.
SHALLOW = 4
#: Text kept on either side of an anchor's first byte.
BEFORE, AFTER = LENGTH - GRAM, LENGTH
#: Stands for what lies beyond a text's ends; UTF-8 has no such byte.
BEYOND = 0xFF
#: Contexts that a task compares at a time.  Anchors with more are compared string by string, and copies of one
#: context beyond it go to several tasks.
COMPARED = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ANCHORS = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("content", pa.int64()), ("at", pa.int32())])
_CONTEXTS = pa.schema([*_ANCHORS, ("after", pa.int32()), ("context", pa.binary())])
_COMPARED = pa.schema([("anchor", pa.int64()), ("context", pa.binary()), ("first", pa.int64()), ("last", pa.int64()),
                       ("n", pa.int64()), ("low", pa.int32()), ("high", pa.int32())])


def content_of(data: bytes) -> int:
    """Tells apart documents that have the same doc_id."""
    return xxh3_64_intdigest(data) - (1 << 63)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed, size, parts = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1, {}
    factor = _MIX
    while size <= GRAM:  # hashes of 1, 2, 4 ... bytes, of which GRAM is put together
        parts[size] = hashed, factor
        hashed = hashed[:-size] * factor + hashed[size:]
        factor, size = np.uint64(int(factor) ** 2 % (1 << 64)), 2 * size
    n, at, value = len(data) - GRAM + 1, 0, np.zeros(len(data) - GRAM + 1, np.uint64)
    for size in sorted(parts, reverse=True):
        if GRAM & size:
            value = value * parts[size][1] + parts[size][0][at:at + n]
            at += size
    value ^= value >> np.uint64(32)
    value *= _MIX
    value ^= value >> np.uint64(29)

    def slide(x: np.ndarray, of) -> np.ndarray:
        width, out = 1, x
        while 2 * width <= BEFORE + 1:
            out, width = of(out[:-width], out[width:]), 2 * width
        rest = BEFORE + 1 - width
        return of(out[:len(out) - rest], out[rest:]) if rest else out

    least = slide(value, np.minimum)
    around = np.concatenate([np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)])
    found = np.flatnonzero(slide(around, np.maximum) == value)
    return found, value[found]


class BlindTrie:
    """Strings of one length by the places where they part; equal ones share a leaf."""

    def __init__(self, first: bytes, item: int):
        self.root: list = [len(first), {}, first, [item]]  # place looked at, branches, a string below, items of a leaf

    def add(self, string: bytes, item: int) -> None:
        node = self.root
        while node[1]:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(string) ^ int.from_bytes(node[2])  # the only comparison of whole strings
        agree = len(string) - (differ.bit_length() + 7) // 8
        if agree == len(string):
            node[3].append(item)
            return
        node = self.root
        while node[1] and node[0] < agree:
            node = node[1][string[node[0]]]
        leaf = [len(string), {}, string, [item]]
        if node[1] and node[0] == agree:
            node[1][string[agree]] = leaf
        else:
            node[:] = [agree, {node[2][agree]: node[:], string[agree]: leaf}, node[2], []]

    def leaves(self) -> Iterator[list[int]]:
        """Items of each string, in the strings' order."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node[1]:
                waiting += [node[1][c] for c in sorted(node[1], reverse=True)]
            else:
                yield node[3]


def sorted_groups(strings: list[bytes]) -> Iterator[list[int]]:
    """Indices of equal strings together, in the strings' order (all have the same length)."""
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        items, depth = waiting.pop()
        if len(items) == 1:
            yield items
        elif depth == min(SHALLOW, len(strings[items[0]])):
            trie = BlindTrie(strings[items[0]], items[0])
            for i in items[1:]:
                trie.add(strings[i], i)
            yield from trie.leaves()
        else:
            pivot = strings[items[len(items) // 2]][depth]
            less, same, more = [], [], []
            for i in items:
                c = strings[i][depth]
                (same if c == pivot else less if c < pivot else more).append(i)
            waiting += [(x, d) for x, d in ((more, depth), (same, depth + 1), (less, depth)) if x]


def _binary(strings: np.ndarray) -> pa.Array:
    """The rows of a matrix of bytes."""
    n, width = strings.shape
    offsets = np.arange(n + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(strings))])


def _matrix(strings: pa.Array, width: int) -> np.ndarray:
    """Strings of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(strings.to_pylist()), np.uint8).reshape(-1, width)


def agreeing(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each string's place in the order of the distinct ones, and how many bytes each of those shares with the one before."""
    coded = _binary(strings).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    order = np.array([group[0] for group in sorted_groups(distinct)])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ordered = _matrix(coded.dictionary, strings.shape[1])[order]
    shared = np.concatenate([[0], (ordered[1:] != ordered[:-1]).argmax(1)])
    return place[coded.indices.to_numpy()], shared


def repeated_spans(anchor: np.ndarray, first: np.ndarray, context: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end, relative to the anchor, of what strings of smaller documents cover; equal if there is nothing.

    All contexts of an anchor are among the rows, each once with its first document.  Strings around one anchor all
    hold it, so together they cover a single run.
    """
    window = _matrix(context, BEFORE + AFTER)
    before = BEFORE - (window[:, :BEFORE] == BEYOND).sum(1)
    after = AFTER - (window[:, BEFORE:] == BEYOND).sum(1)
    low, high = np.zeros(len(window), np.int64), np.zeros(len(window), np.int64)

    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    several = np.flatnonzero(size[group] > 1)
    if len(several):
        (left, left_shared), (right, right_shared) = (
            agreeing(x) for x in (window[several, :BEFORE][:, ::-1], window[several, BEFORE:]))
        for back in range(BEFORE + 1):  # strings that begin so many bytes before the anchor
            fits = np.flatnonzero((before[several] >= back) & (after[several] >= LENGTH - back))
            if len(fits) < 2:
                continue
            same_left, same_right = np.cumsum(left_shared < back), np.cumsum(right_shared < LENGTH - back)
            key = same_left[left[fits]] * (len(right_shared) + 1) + same_right[right[fits]]
            order = np.argsort(key)
            starts = np.flatnonzero(np.diff(key[order], prepend=-1))
            docs = first[several[fits[order]]]
            least = np.repeat(np.minimum.reduceat(docs, starts), np.diff(starts, append=len(order)))
            later = several[fits[order[docs > least]]]
            high[later] = np.where(high[later] == 0, LENGTH - back, high[later])
            low[later] = -back
    return low, high


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], schema=_ANCHORS)

    for key, text in texts(batches):
        data = text.encode("utf-8", "replace")
        at, value = anchors(data)
        if len(at) and key is not None:
            held.append((value.view(np.int64), np.full(len(at), key), np.full(len(at), content_of(data)), at.astype(np.int32)))
            size += len(at)
        if size >= 100_000:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes, int, dict[str, np.ndarray]]]:
    """doc_id, text, its ``content_of`` and, as arrays, the fields of those structs in the third column that belong to it."""
    for batch in batches:
        lists = batch.column(2)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = lists.flatten()
        fields, begin = {f.name: flat.field(f.name).to_numpy() for f in flat.type}, 0
        for end, (key, text) in zip(ends.tolist(), texts(iter([batch]))):
            data = text.encode("utf-8", "replace")
            content = content_of(data)
            mine = fields["content"][begin:end] == content
            yield key, data, content, {name: values[begin:end][mine] for name, values in fields.items()}
            begin = end


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, data, content, found in _with_lists(batches):
        padded = np.full(len(data) + BEFORE + AFTER, BEYOND, np.uint8)
        padded[BEFORE:BEFORE + len(data)] = np.frombuffer(data, np.uint8)
        around = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + AFTER)
        n = len(found["at"])
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["anchor"]), pa.array(np.full(n, key)), pa.array(np.full(n, content)), pa.array(found["at"]),
                 pa.array(np.minimum(len(data) - found["at"], AFTER).astype(np.int32)), _binary(around[found["at"]])], schema=_CONTEXTS)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds their spans to distinct contexts, which come sorted by anchor."""
    def spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        low, high = repeated_spans(rows.column(0).to_numpy(), rows.column(2).to_numpy(), rows.column(1))
        return pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], schema=_COMPARED)

    held, size, enough = [], 0, COMPARED
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= enough:
            rows = pa.concat_batches(held)
            anchor = rows.column(0).to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # rows of anchors that are complete
            if whole:
                yield spans(rows.slice(0, whole))
            held, size = [rows.slice(whole)], len(anchor) - whole
            enough = max(COMPARED, 2 * size)
    if size:
        yield spans(pa.concat_batches(held))


def _compare_strings(contexts: DataFrame) -> DataFrame:
    """What ``_compare`` returns, for anchors with any number of contexts."""
    string = F.substring("context", F.lit(BEFORE + 1) - F.col("back"), F.lit(LENGTH))
    strings = (contexts.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(BEFORE)))).withColumn("string", string)
               .where(~F.contains("string", F.lit(bytearray([BEYOND])))))
    least = strings.groupBy("string").agg(F.min("first").alias("least"))
    back = F.when(F.col("first") > F.col("least"), F.col("back"))
    return strings.join(least, "string").groupBy("anchor", "context", "first", "last", "n").agg(
        F.coalesce(-F.max(back), F.lit(0)).alias("low"), F.coalesce(LENGTH - F.min(back), F.lit(0)).alias("high"))


def _spans(contexts: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``content``, ``begin`` and ``end`` of what earlier documents hold around each anchor."""
    distinct = scratch.store(contexts.groupBy("anchor", "context").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")), "distinct")
    crowded = scratch.store(distinct.groupBy("anchor").count().where(F.col("count") > COMPARED).select("anchor"), "crowded")
    compared = (distinct.join(F.broadcast(crowded), "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compare, "anchor long, context binary, first long, last long, n long, low int, high int"))
    if not crowded.isEmpty():
        compared = compared.unionByName(_compare_strings(distinct.join(F.broadcast(crowded), "anchor", "left_semi")))
    # From here on half a SHA-256 stands for a context, which is much longer.
    digest = F.unhex(F.substring(F.sha2("context", 256), 1, 32)).alias("digest")
    compared = scratch.store(compared.where("high > low or last > first").select(
        digest, "first", "low", "high", F.ceil(F.col("n") / COMPARED).cast("int").alias("parts")), "compared")

    often = F.broadcast(compared.where("parts > 1").select("digest", "parts"))
    part = F.pmod(F.xxhash64("doc_id", "at"), F.coalesce("parts", F.lit(1))).cast("int")
    rows = (contexts.select("doc_id", "content", "at", "after", digest).join(often, "digest", "left")
            .withColumn("part", part).drop("parts"))
    known = compared.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    before = F.least("at", F.lit(BEFORE))
    copy = (F.col("doc_id") > F.col("first")) & (before + F.col("after") >= LENGTH)  # an earlier document has all of the context
    return rows.join(known, ["digest", "part"]).select(
        "doc_id", "content", (F.col("at") + F.when(copy, -before).otherwise(F.col("low"))).alias("begin"),
        (F.col("at") + F.when(copy, F.col("after")).otherwise(F.col("high"))).alias("end")).where("end > begin")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    out = Rows(schema)
    for key, data, _, spans in _with_lists(batches):
        begin, end = [], []
        if len(spans["begin"]):
            order = np.argsort(spans["begin"])
            low, high = spans["begin"][order], np.maximum.accumulate(spans["end"][order])
            gap = np.flatnonzero(low[1:] > high[:-1])
            begin, end = low[np.append(0, gap + 1)].tolist(), high[np.append(gap, -1)].tolist()
        kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)]))
        yield from out.add((key, len(data), len(data) - len(kept), len(begin), kept), len(data))
    yield from out.flush()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every text each byte in a string of ``LENGTH`` bytes that also begins in a document with a smaller doc_id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes).  Null
    texts are empty.  Documents without a doc_id, or with the same, don't count as smaller and keep what they share
    with each other.  Other columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    same = Window.partitionBy("anchor")
    shared = (docs.mapInArrow(_find, "anchor long, doc_id long, content long, at int")
              .select("*", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
              .where("first < last").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "content", "at")).alias("anchors")))
    shared = scratch.store(shared, "shared")
    contexts = (docs.join(shared, "doc_id").select("doc_id", "text", "anchors")
                .mapInArrow(_cut_contexts, "anchor long, doc_id long, content long, at int, after int, context binary"))
    contexts = scratch.store(contexts, "contexts")  # contexts of a text overlap, so that they take little room in its order
    spans = scratch.store(_spans(contexts, scratch).groupBy("doc_id").agg(F.collect_set(F.struct("content", "begin", "end")).alias("spans")), "spans")
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
