"""Byte-pair encoding by backtracking over longest token matches, and decoding by an offset table.

A sequence of tokens is the byte-pair encoding of a word exactly if no two neighbours would
have merged differently across their border. So a word is encoded from the left: an
Aho-Corasick automaton gives the longest token at each place, a table of compatible pairs
admits it or not, and shorter tokens or a step back follow where it doesn't. Each place is left
at most once, so the time is linear in the word's length, whatever the number of merges.

Vocabularies are read from a tokenizer's JSON file whose words end in a suffix such as
``</w>``, with the normalisation (NFC, lower case) and word pattern given there.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import texts_of

# Words and token pairs remembered in a process, at most; the memory is emptied when full.
REMEMBERED = 400_000
# Texts are encoded and handed on in pieces of about this many characters.
_PIECE_CHARS = 1 << 21
_LAST = 0x1000  # added to the code point of a word's last symbol


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return [chr(b) if b in set(plain) else chr(256 + others.index(b)) for b in range(256)]


def _ranges(kind: str) -> str:
    """The code points below 65,536 of a Unicode property, as the inside of a character class."""
    everything = "".join(map(chr, range(0x10000)))
    return "".join(f"\\u{m.start():04x}-\\u{m.end() - 1:04x}" for m in regex.finditer(f"{kind}+", everything))


class WordCodec:
    """Encodes texts to token ids and decodes ids, from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model = told["model"]
        suffix = model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.special = special
        self._special_rx = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        pattern = next(p["pattern"]["Regex"] for p in told["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._find_words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        # The same with its classes spelt out for the first 65,536 code points, which the standard library matches faster.
        for name, kind in ((r"\p{L}", r"\p{L}"), (r"\p{N}", r"\p{N}"), (r"\s", r"\p{White_Space}")):
            pattern = pattern.replace(name, _ranges(kind))
        self._find_plain_words = re.compile(pattern).findall
        symbols = byte_symbols()
        self._inner = {b: s for b, s in enumerate(symbols)}
        self._final = [chr(ord(s) + _LAST) for s in symbols]

        def plain(token: str) -> str:
            """The token with one character for each symbol, the end of a word being part of the last."""
            return token[:-len(suffix) - 1] + chr(ord(token[-len(suffix) - 1]) + _LAST) if token.endswith(suffix) and token != suffix else token

        self.ids = {plain(t): i for t, i in model["vocab"].items() if t not in special}
        count = 1 + max([*model["vocab"].values(), *special.values()])
        # Ranks: single symbols come first, then tokens in the order of their merges.
        self._rank, self._halves = np.full(count, -1).tolist(), [None] * count
        self._merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (plain(x) for x in (pair if isinstance(pair, list) else pair.split(" ")))
            token = self.ids[left + right]
            halves = (self.ids[left], self.ids[right])
            self._merged[halves] = rank
            if self._halves[token] is None:
                self._rank[token], self._halves[token] = rank, halves
        self._length = [0] * count
        self._automaton = ahocorasick.Automaton()  # of merged tokens; frequent ones come first, which it finds faster
        for token, i in sorted(self.ids.items(), key=lambda x: self._rank[x[1]]):
            self._length[i] = len(token)
            if self._halves[i]:
                self._automaton.add_word(token, (i, len(token) - 1))
        self._automaton.make_automaton()
        self._shorter = [None] * count  # the longest token that begins a token and isn't the whole of it
        for token, i in self.ids.items():
            self._shorter[i] = next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        # Decoding: every token's text behind a space, end to end, and where each begins.
        texts = [b""] * count
        for token, i in [*model["vocab"].items(), *special.items()]:
            texts[i] = b" " + token.encode()
        self._bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self._starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def compatible(self, left: int, right: int) -> bool:
        """Whether byte-pair merging leaves the border between these two tokens.

        Merging is followed backwards. The later made of the two tokens that touch at the border
        is taken apart again and again; had the two merged before that, the border would be gone.
        """
        known = self._fits.get((left, right))
        if known is not None:
            return known
        a, b, until, holds = left, right, len(self._merged), True
        while True:
            if self._merged.get((a, b), until) < until:
                holds = False
                break
            if self._rank[a] < 0 and self._rank[b] < 0:
                break
            if self._rank[a] > self._rank[b]:
                until, a = self._rank[a], self._halves[a][1]
            else:  # of equal merges the left one comes first, so the one across the border would precede b's
                until, b = self._rank[b] + 1, self._halves[b][0]
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        self._fits[left, right] = holds
        return holds

    def _encode_symbols(self, word: str) -> list[int]:
        whole = self.ids.get(word)
        if whole is not None and (len(word) == 1 or self._halves[whole]):
            return [whole]
        longest = list(map(self.ids.__getitem__, word))
        for end, (token, last) in self._automaton.iter(word):
            longest[end - last] = token  # ends ascend, so the longest comes last
        compatible = self.compatible
        length, shorter = self._length, self._shorter
        tokens: list[int] = []
        dead = bytearray(len(word) + 1)  # places that no encoding passes through
        at, token = 0, longest[0]
        while True:
            end = at + length[token]
            if not dead[end] and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                if end == len(word):
                    return tokens
                at, token = end, longest[end]
                continue
            token = shorter[token]
            while token is None:
                dead[at] = 1
                token = tokens.pop()
                at -= length[token]
                token = shorter[token]

    def encode_word(self, word: str) -> bytes:
        """The ids of one normalised word as 32-bit integers."""
        raw = word.encode("utf-8", "surrogatepass")
        symbols = raw[:-1].decode("latin-1").translate(self._inner) + self._final[raw[-1]]
        made = array("i", self._encode_symbols(symbols)).tobytes()
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        if len(word) < 100:
            self._words[word] = made
        return made

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit integers; none for a null or empty one."""
        if not text:
            return b""
        parts, known = [], self._words.get
        for i, part in enumerate(self._special_rx.split(text) if self._special_rx else [text]):
            if i % 2:
                parts.append(np.int32(self.special[part]).tobytes())
                continue
            # Letter by letter, a capital sigma becomes a plain one, at the end of a word too.
            normal = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            plain = normal.isascii() or len(normal.encode("utf-16-le", "surrogatepass")) == 2 * len(normal)
            parts += [known(w) or self.encode_word(w) for w in (self._find_plain_words if plain else self._find_words)(normal)]
        return b"".join(parts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts of several id sequences: their bytes end to end, and where each begins.

        ``offsets`` says where each sequence begins in ``ids``. Tokens are joined by a space.
        """
        lengths = self._starts[ids + 1] - self._starts[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        where = np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends[:-1], lengths)
        keep = np.ones(len(where), dtype=bool)
        firsts = ends[offsets[:-1][np.diff(offsets) > 0]]
        keep[firsts] = False  # no space before the first token
        sizes = ends[offsets[1:]] - ends[offsets[:-1]]
        return self._bytes[where[keep]], np.concatenate(([0], np.cumsum(np.maximum(sizes - 1, 0))))


@cache
def _codec(file_name: str) -> WordCodec:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return WordCodec(f.read())


def encode(documents: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), and the text they decode to with ``decoded``.

    The vocabulary file reaches the executors through Spark. Null and empty texts have no ids and
    decode to an empty text. Repeated rows give repeated results.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    names = ["doc_id", "ids", "decoded"][:2 + decoded]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for first, texts in pieces(batch.column("text").to_pylist()):
                parts = [codec.encode(t) for t in texts]
                offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts]))).astype(np.int32)
                ids = np.frombuffer(b"".join(parts), dtype=np.int32)
                columns = [batch.column("doc_id").slice(first, len(texts)), pa.ListArray.from_arrays(offsets, ids)]
                if decoded:
                    data, starts = codec.decode(ids, offsets)
                    columns.append(pa.StringArray.from_buffers(len(texts), pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)))
                yield pa.RecordBatch.from_arrays(columns, names)

    return (texts_of(documents).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encoded, "doc_id long, ids array<int>" + ", decoded string" * decoded))


def pieces(texts: Sequence[str | None], characters: int = _PIECE_CHARS) -> Iterator[tuple[int, Sequence[str | None]]]:
    """The texts in runs of about ``characters``, each with the position of its first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters or i + 1 == len(texts):
            yield first, texts[first:i + 1]
            first, size = i + 1, 0
