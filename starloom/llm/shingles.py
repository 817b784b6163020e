"""Hashed word shingles of many texts at once, in numpy.

Words are the runs of bytes other than space and the control characters 0x09-0x0D, with
A-Z lower-cased. A shingle is ``width`` consecutive words; a text with fewer words has its
whole word sequence as its only shingle, and a text without words has none. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are hashed in chunks of about this many bytes; one longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES + 1024)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > 2 * CHUNK_BYTES:
            return tables[0], tables[1]  # for one very long text; not kept
        _POWERS[:] = tables
    return _POWERS[0], _POWERS[1]


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased UTF-8 texts in chunks, each with the position of its first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        if held and size + len(raw) > CHUNK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


class Words:
    """The words of some texts, which end in a line break each, and hashes of them and their beginnings."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        self.text_ends = np.cumsum([len(t) + 1 for t in texts])
        space = _SPACE[self.data]
        self.starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        self.ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
        #: For each text, and at the end, the number of words before it.
        self.first = np.concatenate(([0], np.searchsorted(self.starts, self.text_ends)))
        power, self._inverse = _powers(len(self.data) + 1)
        self._running = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * power[:len(self.data)], out=self._running[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``starts`` up to ``ends``, wherever they stand."""
        value = (self._running[ends] - self._running[starts]) * self._inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def shingle_hashes(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of ``texts`` in order, repeats included, and the offset of each text's first one."""
    found = Words(texts)
    words, first = found.hashes(found.starts, found.ends), found.first
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(made)))
    if not len(words):
        return np.zeros(0, dtype=np.uint64), offsets
    rolled = np.zeros(len(words), dtype=np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    for k in range(width):
        rolled = rolled * factor + padded[k:k + len(words)]
    within = np.repeat(np.arange(len(texts)), counts)
    position = np.arange(len(words)) - first[within]
    keep = position < made[within]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:  # the whole sequence, told apart from a full shingle by its length
        value = int(counts[i])
        for word in words[first[i]:first[i + 1]].tolist():
            value = (value * int(factor) + word) & 0xFFFFFFFFFFFFFFFF
        rolled[first[i]] = value
    return mix(rolled[keep]), offsets


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, chunk in chunks(texts):
        hashes, offsets = shingle_hashes(chunk, width)
        for i in range(len(chunk)):
            yield np.unique(hashes[offsets[i]:offsets[i + 1]])
