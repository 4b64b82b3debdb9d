"""Packing tokenised documents into fixed windows by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerloom.llm.tokens import CachedTokenizer

SCHEMA = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
#: Pieces handed over together, at most 4 MB of ids in windows of 2,048.
PIECES_AT_ONCE = 512


class OpenWindows:
    """Partially filled windows, counted by fill level.

    A piece goes to the level where the sum of the squared counts of partially filled
    windows grows least, or opens a new window if that is best.  That keeps the levels
    even, so that a window to complete with any size is nearly always at hand.
    """

    def __init__(self, width: int):
        self.width = width
        self.counts = np.zeros(width + 1, np.int64)  # full windows are never counted
        self.at: list[list[list]] = [[] for _ in range(width + 1)]

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece shorter than the window somewhere; return the window it completes."""
        now, then = self.counts[1:self.width - size + 1], self.counts[1 + size:]
        growth = np.where(now > 0, 2 * (then - now) + 2, np.iinfo(np.int64).max)
        growth[-1] -= now[-1] > 0  # a completed window leaves the count
        level = len(growth) - int(np.argmin(growth[::-1]))
        window: list = []
        if now[level - 1] and growth[level - 1] <= 2 * self.counts[size] + 1:
            window = self.at[level].pop()
            self.counts[level] -= 1
        else:
            level = 0
        window.append(piece)
        if level + size == self.width:
            return window
        self.at[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def close(self) -> Iterator[list]:
        """Complete the fullest windows with pieces cut from the emptiest; all but the last are full."""
        left = [(level, w) for level in range(self.width, 0, -1) for w in self.at[level]]
        first, last = 0, len(left) - 1
        while first <= last:
            fill, window = left[first]
            while fill < self.width and first < last:
                rest, donor = left[last]
                key, start, ids, total = donor.pop()
                used = min(self.width - fill, len(ids) // 4)
                window.append((key, start, ids[:4 * used], total))
                fill, rest = fill + used, rest - used
                if 4 * used < len(ids):
                    donor.append((key, start + used, ids[4 * used:], total))
                left[last] = (rest, donor)
                last -= not donor
            yield window
            first += 1


def pack(documents: Iterable[tuple[int | None, bytes]], width: int) -> Iterator[list[tuple]]:
    """Yield windows as lists of pieces (key, start, ids, tokens of the document)."""
    windows = OpenWindows(width)
    for key, ids in documents:
        total = len(ids) // 4
        whole = total - total % width
        for start in range(0, whole, width):
            yield [(key, start, ids[4 * start:4 * (start + width)], total)]
        if whole < total and (full := windows.place((key, whole, ids[4 * whole:], total), total - whole)):
            yield full
    yield from windows.close()


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", *, width: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``width`` tokens.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer; ``end_id`` follows every
    document.  Returns one row per piece: ``key``, ``start`` (ids of the document before
    it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Documents are cut where a window ends, and no id is lost
    or repeated.  Null and empty texts are documents of one end id; null and repeated keys
    are carried through; an empty table gives no rows.

    Every task packs its own part of the input without a shuffle and fills all its
    sequences but one, so padding stays below one window a task.  A rerun of a task reads
    the same rows and numbers its sequences alike.
    """
    source = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = CachedTokenizer.shared(source.value).encode
        rows = ((k.as_py(), encode(t.as_py() or "") + end) for b in batches for k, t in zip(*b.columns, strict=True))
        number, ready = TaskContext.get().partitionId() << 33, []
        for window in pack(rows, width):
            at = 0
            for k, start, ids, total in window:
                ready.append((k, start, ids, total, number, at))
                at += len(ids) // 4
            number += 1
            if len(ready) >= PIECES_AT_ONCE:
                yield pa.record_batch(list(zip(*ready, strict=True)), schema=SCHEMA)
                ready = []
        if ready:
            yield pa.record_batch(list(zip(*ready, strict=True)), schema=SCHEMA)

    out = docs.selectExpr(f"cast(`{key}` as long) key", f"`{text}` text").mapInArrow(
        run, "key long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("key", key)
