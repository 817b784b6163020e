"""Packing documents into training sequences of a fixed length with sum-of-squares placement.

Each document becomes its tokens and an end token. Whole windows are cut off long ones; what is
left of a document goes into the partially filled window for which the sum, over all fill
levels, of the squared number of windows at that level comes out smallest. A level array holds
those numbers, so a placement costs the same however many windows are open. At the end of a
task the open windows are poured together, which cuts a few documents more, and the very last
tokens form sequences with lengths that are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bpe import pieces
from starloom.llm.byte_tokens import byte_codec
from starloom.llm.common import texts_of

WINDOW = 1024
END_TOKEN = 0
# Sequences of a task are numbered from its partition's number times this.
SEQUENCES_PER_TASK = 1 << 36
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents into windows; full windows come out as (piece, sequence, offset)."""

    def __init__(self, window: int, first_sequence: int = 0):
        self.window, self._next = window, first_sequence
        self._count = np.zeros(window + 1, dtype=np.int64)  # open windows at each fill level
        self._open: list[list[list]] = [[] for _ in range(window)]

    def place(self, piece: object, length: int) -> list[tuple[object, int, int]]:
        """Put one piece of at most a window's length somewhere; returns the window that it fills, if any."""
        if length == self.window:
            return self._close([(piece, length)])
        last = self.window - length
        now, then = self._count[:last + 1], self._count[length:]
        # Moving a window from level h to h + length changes the sum of squares by 2 * (then - now + 1).
        change = (then - now + 1).astype(float)
        change[now == 0] = np.inf
        change[0] = then[0] + 0.5  # a new window
        if now[last]:
            change[last] = 0.5 - now[last]  # a full window leaves the sum
        level = int(change.argmin())
        held = self._open[level].pop() if level else []
        if level:
            self._count[level] -= 1
        held.append((piece, length))
        if level + length == self.window:
            return self._close(held)
        self._count[level + length] += 1
        self._open[level + length].append(held)
        return []

    def _close(self, held: list[tuple[object, int]]) -> list[tuple[object, int, int]]:
        placed, at = [], 0
        for piece, length in held:
            placed.append((piece, self._next, at))
            at += length
        self._next += 1
        return placed

    def finish(self, cut) -> Iterator[tuple[object, int, int]]:
        """Pour the open windows together; ``cut(piece, n)`` splits off a piece's first n tokens."""
        rest = [x for level in reversed(self._open) for held in level for x in held]
        left = sum(length for _, length in rest)
        room, held = 0, []
        for piece, length in rest:
            while length:
                if not room:
                    size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                    room, left = size, left - size
                take = min(room, length)
                head, piece = cut(piece, take) if take < length else (piece, None)
                held.append((head, take))
                room, length = room - take, length - take
                if not room:
                    yield from self._close(held)
                    held = []


def pack(documents: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Pack every whole text; one row for each piece of a document.

    Columns: doc_id, start (the document's tokens before the piece), length, ids (32-bit
    little-endian), doc_tokens (all tokens of the document, the end token included), sequence_id,
    offset (in the sequence). A null or empty text is its end token alone. Repeated rows are
    packed as often as they come. Each task packs the documents that it reads; it holds only
    partially filled windows, whose number the placement keeps small.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]

    def cut(piece: tuple, n: int) -> tuple[tuple, tuple]:
        doc, start, ids, total = piece
        return (doc, start, ids[:n], total), (doc, start + n, ids[n:], total)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(name)
        packer = Packer(window, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in batches:
            docs = batch.column("doc_id").to_pylist()
            for first, texts in pieces(batch.column("text").to_pylist()):
                done = []
                for doc, text in zip(docs[first:], texts):
                    ids = np.append(codec.encode(text or ""), END_TOKEN).astype("<u4")
                    for start in range(0, len(ids), window):
                        piece = (doc, start, ids[start:start + window], len(ids))
                        done += packer.place(piece, len(piece[2]))
                if done:
                    yield _rows(done)
        rest = list(packer.finish(cut))
        if rest:
            yield _rows(rest)

    return texts_of(documents).select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, _SCHEMA)


def _rows(placed: list[tuple[tuple, int, int]]) -> pa.RecordBatch:
    pieces_, sequences, offsets = zip(*placed)
    docs, starts, ids, totals = zip(*pieces_)
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(i) for i in ids], pa.int64()),
         pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()),
         pa.array(offsets, pa.int64())], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
