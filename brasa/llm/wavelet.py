"""Token-id files as wavelet matrices: succinct, compressed and searchable.

A shard of token ids is stored as one bit-plane for each bit of an id, highest
first.  Each plane holds the ids' bits in the order that a stable partition by
the planes above leaves, so that rank and select on the planes answer ``access``,
``count`` and ``locate`` without the ids themselves.  Planes are cut into blocks
that are compressed one by one, with the number of ones before each block.

File layout, little-endian::

    8 bytes   magic
    4 x u64   tokens, documents, planes, bytes of the directory
    directory (zstd): doc_id i64 and presence u8 of each document, token count u64 of
              each, zeros u64 of each plane, ones before u64 and end offset u64 of each block
    blocks    (zstd) of BLOCK bits each, plane by plane
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.corpus import Rows, Scratch, documents, texts
from brasa.llm.tokens import encoder, tokenizer_file

MAGIC = b"WAVETOK1"
BLOCK = 1 << 16
END_ID = 2
#: Tokens after which a task closes a file; only a single longer document makes a larger one.
SHARD_TOKENS = 4_000_000

_HEAD = struct.Struct("<8s4Q")
_SHARDS = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("path", pa.string()),
                     ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
_DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def to_bytes(ids: np.ndarray, keys: list[int | None], sizes: list[int], planes: int) -> bytes:
    """The file for ``ids``, the tokens of documents ``keys`` with ``sizes`` tokens each."""
    ids = ids.astype("<u2" if planes <= 16 else "<u4")
    zeros, before, ends, blocks, at = [], [], [], [], 0
    pack = zstandard.ZstdCompressor(level=1).compress
    for bit in reversed(range(planes)):
        ones = (ids >> bit & 1).astype(bool)
        plane = np.packbits(ones, bitorder="little")
        seen = 0
        for i in range(0, len(plane), BLOCK // 8):
            part = plane[i:i + BLOCK // 8]
            blocks.append(pack(part.tobytes()))
            at += len(blocks[-1])
            before.append(seen)
            ends.append(at)
            seen += int(np.bitwise_count(part).sum())
        zeros.append(len(ids) - seen)
        ids = np.concatenate([ids[~ones], ids[ones]])
    directory = pack(b"".join([
        np.array([k or 0 for k in keys], "<i8").tobytes(), np.array([k is not None for k in keys], "u1").tobytes(),
        *(np.array(x, "<u8").tobytes() for x in (sizes, zeros, before, ends))]))
    return b"".join([_HEAD.pack(MAGIC, len(ids), len(keys), planes, len(directory)), directory, *blocks])


class WaveletFile:
    """Reads one file's content: whole, or by position and by token id."""

    def __init__(self, content: bytes):
        magic, self.n, docs, self.planes, size = _HEAD.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a wavelet token file")
        self.content, self.base = content, _HEAD.size + size
        directory, at = zstandard.ZstdDecompressor().decompress(content[_HEAD.size:self.base]), 0
        self.per_plane = -(-self.n // BLOCK)

        def column(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(directory, kind, count, at)
            at += out.nbytes
            return out

        keys, present = column("<i8", docs), column("u1", docs)
        self.keys = [k if p else None for k, p in zip(keys.tolist(), present.tolist())]
        self.sizes, self.zeros = column("<u8", docs).astype(int), column("<u8", self.planes).astype(int)
        blocks = self.planes * self.per_plane
        self.before = column("<u8", blocks).astype(int)
        self.ends = np.concatenate([[0], column("<u8", blocks).astype(int)])
        self.block = lru_cache(maxsize=4 * self.planes)(self._block)

    def _raw(self, k: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(
            self.content[self.base + self.ends[k]:self.base + self.ends[k + 1]])

    def _block(self, plane: int, k: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self._raw(plane * self.per_plane + k), "u1"), bitorder="little")

    def _rank(self, plane: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        if i >= self.n:
            return self.n - int(self.zeros[plane])
        k, rest = divmod(i, BLOCK)
        return int(self.before[plane * self.per_plane + k]) + int(self.block(plane, k)[:rest].sum())

    def _select(self, plane: int, bit: int, j: int) -> int:
        """Position of the ``j``-th (from 0) ``bit`` of a plane."""
        ones = self.before[plane * self.per_plane:(plane + 1) * self.per_plane]
        seen = ones if bit else np.arange(self.per_plane) * BLOCK - ones
        k = int(np.searchsorted(seen, j, side="right")) - 1
        return k * BLOCK + int(np.flatnonzero(self.block(plane, k) == bit)[j - int(seen[k])])

    def access(self, i: int) -> int:
        """The token id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for plane in range(self.planes):
            bit = int(self.block(plane, i // BLOCK)[i % BLOCK])
            ones = self._rank(plane, i)
            i = int(self.zeros[plane]) + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        for plane in range(self.planes):
            a, b = self._rank(plane, low), self._rank(plane, high)
            if token >> (self.planes - 1 - plane) & 1:
                low, high = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (by default in the whole file)."""
        if token >> self.planes:
            return 0
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``token``."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        i = self._range(token, self.n)[0] + k
        for plane in reversed(range(self.planes)):
            bit = token >> (self.planes - 1 - plane) & 1
            i = self._select(plane, bit, i - int(self.zeros[plane]) * bit)
        return i

    def decode(self) -> np.ndarray:
        """All ids, by undoing the partitions from the lowest plane up."""
        ids = np.zeros(self.n, "<u2" if self.planes <= 16 else "<u4")
        for plane in reversed(range(self.planes)):
            bits = b"".join(self._raw(plane * self.per_plane + k) for k in range(self.per_plane))
            ones = np.unpackbits(np.frombuffer(bits, "u1"), count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[plane]]
            above[ones] = ids[self.zeros[plane]:] | (1 << (self.planes - 1 - plane))
            ids = above
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode documents in ascending ``doc_id`` order and write them as files under ``folder``.

    ``folder`` is one that all executors reach.  Returns a row for each file:
    ``part`` and ``shard`` (their order is that of the documents), ``path``,
    ``n_docs`` and ``n_tokens``.  Evaluate it once and store it: a file counts
    only if the stored rows name it, so those of lost or repeated attempts do no harm.

    Null and empty texts are the end token alone, a null doc_id comes first, and
    rows that repeat a doc_id are separate documents side by side, ordered by text.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        planes = max(1, (max(encode.vocabulary - 1, end_id)).bit_length())
        store, base = fs.FileSystem.from_uri(folder)
        keys, held, shard = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal keys, held, shard
            name = f"tokens-{part:06d}-{shard:05d}-{uuid.uuid4().hex}.wave"
            sizes = [len(x) // 4 for x in held]
            with store.open_output_stream(f"{base}/{name}", compression=None) as f:
                f.write(to_bytes(np.frombuffer(b"".join(held), "<u4"), keys, sizes, planes))
            row = [[part], [shard], [f"{folder}/{name}"], [len(keys)], [sum(sizes)]]
            keys, held, shard = [], [], shard + 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _SHARDS)], schema=_SHARDS)

        store.create_dir(base, recursive=True)
        size = 0
        for key, text in texts(batches):
            ids = encode.encode(text) + end
            if held and size + len(ids) > 4 * shard_tokens:
                yield close()
                size = 0
            keys.append(key)
            held.append(ids)
            size += len(ids)
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part long, shard long, path string, n_docs long, n_tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document in the files: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("of_part"))  # one row for each writing task
    parts = parts.select("part", (F.sum("of_part").over(Window.orderBy("part")) - F.col("of_part")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    placed = files.withColumn("earlier", earlier).join(parts, "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(_DOCS)
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as f:
                    file = WaveletFile(f.read())
                ids, at = file.decode().astype("<u4"), 0
                for key, size in zip(file.keys, file.sizes.tolist()):
                    yield from out.add((key, start + at, size, ids[at:at + size].tobytes()), 4 * size)
                    at += size
        yield from out.flush()

    n = max(1, files.count())
    spread = placed.select("path", (F.col("before") + F.col("earlier")).alias("start")).repartition(n)
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return, read back from them, where each lies and its checksum."""
    scratch = Scratch(spark, "token-files")
    files = write_token_files(documents(spark, data_dir), scratch.path("files"), tokenizer_file("word_bpe_49k.json"))
    back = read_token_files(scratch.store(files, "list"))
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
