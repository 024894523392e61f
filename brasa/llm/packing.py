"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Whole windows are cut off long documents.  What remains of each document goes,
as it comes, to the fill level that keeps the sum of the squared counts of
partially filled windows smallest; a level array holds those counts.  Windows
still open at the end of a task are cut once more and filled up from each
other, and the last tokens form sequences whose length is a power of two, which
need no padding.

Each task packs the documents it reads, so no document or token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.corpus import Rows, documents, texts
from brasa.llm.tokens import encoder, tokenizer_file

WINDOW = 1024
#: Pieces of words whose ids a worker keeps, so that it fits beside other stages' workers.
PIECES_KEPT = 150_000
END_ID = 0
#: Open windows a task keeps at most before it fills them up from each other.
MOST_OPEN = 8192

PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_PACKED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])

#: (doc_id, tokens before the piece, its ids, tokens of the document)
Piece = tuple[int | None, int, bytes, int]


class SumOfSquares:
    """Windows of one task.  ``place`` and ``finish`` yield each completed window's pieces."""

    def __init__(self, window: int = WINDOW, most_open: int = MOST_OPEN):
        self.window, self.most_open = window, most_open
        self.counts = np.zeros(window + 1, dtype=np.int64)  # open windows by fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def level_for(self, size: int) -> int:
        """Fill level whose window takes ``size`` tokens at the least sum of squares; 0 is a new one."""
        room = self.window - size
        before, after = self.counts[:room + 1], self.counts[size:]
        rise = 2 * (after - before) + 2
        rise[room] = 1 - 2 * before[room]  # a full window is no longer counted
        rise[before == 0] = np.iinfo(np.int64).max
        rise[0] = 2 * after[0] + 1
        return int(len(rise) - 1 - np.argmin(rise[::-1]))  # the fullest window on a tie

    def place(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        total, step = len(ids) // 4, self.window
        whole = total - total % step
        for start in range(0, whole, step):
            yield [(doc_id, start, ids[4 * start:4 * (start + step)], total)]
        if size := total - whole:
            level = self.level_for(size)
            pieces = self.open[level].pop() if level else []
            self.counts[level] -= bool(level)
            pieces.append((doc_id, whole, ids[4 * whole:], total))
            if level + size == step:
                yield pieces
            else:
                self.open[level + size].append(pieces)
                self.counts[level + size] += 1
                if self.counts.sum() > self.most_open:
                    yield from self.fill_up(last=False)

    def fill_up(self, last: bool) -> Iterator[list[Piece]]:
        """Empty all open windows into full ones; the rest stays open, or leaves by powers of two."""
        waiting = [p for level in reversed(self.open) for pieces in level for p in pieces]
        left = sum(len(p[2]) // 4 for p in waiting)
        self.counts[:] = 0
        self.open = [[] for _ in self.open]
        room = 0
        pieces: list[Piece] = []
        for doc_id, start, ids, total in waiting:
            while ids:
                if not room:
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1) if last else left
                part, ids = ids[:4 * room], ids[4 * room:]
                size = len(part) // 4
                pieces.append((doc_id, start, part, total))
                start, room, left = start + size, room - size, left - size
                if not room:
                    filled = sum(len(p[2]) // 4 for p in pieces)
                    if last or filled == self.window:
                        yield pieces
                    else:
                        self.open[filled].append(pieces)
                        self.counts[filled] += 1
                    pieces = []


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack every document's tokens, followed by ``end_id``, into sequences.

    Returns one row for each piece: ``doc_id``, ``start`` (tokens of its
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Null and empty texts are the end token alone.  Rows that repeat a doc_id,
    or have none, are packed as documents of their own.  Other columns are
    ignored; an empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, encode = SumOfSquares(window), encoder(tokenizer, PIECES_KEPT).encode
        out, sequence = Rows(_PACKED), TaskContext.get().partitionId() << 40

        def written(done: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for pieces in done:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    size = len(ids) // 4
                    yield from out.add((doc_id, start, size, ids, total, sequence, offset), len(ids))
                    offset += size
                sequence += 1

        for doc_id, text in texts(batches):
            yield from written(windows.place(doc_id, encode(text) + end))
        yield from written(windows.fill_up(last=True))
        yield from out.flush()

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
