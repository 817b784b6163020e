"""Secrets in texts: a keyword automaton finds places, anchored expressions read them, checksums confirm.

Kinds, in this order:

* ``assign``: a value given to a name such as ``password`` or ``api_key``, 12 characters or more
* ``access``: access key ids that begin with ``AKIA``, 18 characters or more
* ``hex``: runs of 16 or more lower-case hexadecimal digits
* ``github``, ``npm``: tokens whose last six characters are the CRC-32 of the thirty before them, in base 62

One pass of the automaton over the lower-cased bytes gives every place where a secret can
begin. An expression is then matched at that place only. Matches of a kind don't overlap, and
the leftmost wins; a match that is too short or has a wrong checksum is dropped.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import texts_of

ASSIGN, ACCESS, HEX, GITHUB, NPM = KINDS = ("assign", "access", "hex", "github", "npm")
# Names that a secret is assigned to, and how token kinds begin, in lower case.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_PREFIX = "akia"
GITHUB_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
NPM_PREFIX = "npm_"
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
REPLACEMENT = "[secret]"

_ASSIGN_RX = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_RX = {ACCESS: re.compile(rb"AKIA[A-Z0-9]+"), HEX: re.compile(rb"[0-9a-f]+"),
       GITHUB: re.compile(rb"gh[pousr]_[A-Za-z0-9]+"), NPM: re.compile(rb"npm_[A-Za-z0-9]+")}
_LEAST = {ACCESS: 18, HEX: 16}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in ((ASSIGN, ASSIGNED_NAMES), (ACCESS, (ACCESS_PREFIX,)), (GITHUB, GITHUB_PREFIXES), (NPM, (NPM_PREFIX,)),
                        (HEX, map("".join, product("0123456789abcdef", repeat=4)))):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(token: bytes) -> bool:
    """Whether a token of a four-character prefix, thirty characters and a checksum is genuine."""
    if len(token) != 40:
        return False
    value, digits = zlib.crc32(token[4:34]), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return bytes(reversed(digits)) == token[34:]


def find(text: str | None) -> list[tuple[str, int, int, int]]:
    """Secrets of one text by start and kind: (kind, start, end, start of the value), in code points."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    ends = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (kind, length) in _automaton().iter(raw.lower().decode("latin-1")):
        at = last - length + 1
        if at < ends[kind]:
            continue
        match = (_ASSIGN_RX if kind == ASSIGN else _RX[kind]).match(raw, at)
        if match is None:
            continue
        ends[kind] = match.end()
        value = match.start(2) if kind == ASSIGN else at
        if kind in (GITHUB, NPM):
            kept = checksum_holds(match[0])
        else:
            kept = match.end() - value >= (12 if kind == ASSIGN else _LEAST[kind])
        if kept:
            spans.append((at, KINDS.index(kind), match.end(), value))
    spans.sort()
    if len(raw) != len(text) and spans:  # byte offsets to code points, in one walk
        points, seen, count = {}, 0, 0
        for at in sorted({x for start, _, end, value in spans for x in (start, end, value)}):
            count += len(raw[seen:at].decode("utf-8", "surrogatepass"))
            points[at], seen = count, at
        spans = [(points[start], kind, points[end], points[value]) for start, kind, end, value in spans]
    return [(KINDS[kind], start, end, value) for start, kind, end, value in spans]


def scan(documents: DataFrame) -> DataFrame:
    """The secrets of every whole text: (doc_id, secrets), one row for each row of ``documents``.

    ``secrets`` is an array of (kind, start, end, value_start) by start, then kind; offsets count
    code points and the end is exclusive. Null and empty texts have none.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "value_start"), s)) for s in find(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "secrets"])

    return (texts_of(documents).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scanned, "doc_id long, secrets array<struct<kind:string,start:int,end:int,value_start:int>>"))


def redacted(text: str | None) -> str | None:
    """The text with each secret value replaced; names that values are assigned to stay."""
    spans = sorted((value, end) for _, _, end, value in find(text))
    if not spans:
        return text
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``documents``, with the secrets in ``text_column`` replaced."""
    schema = documents.schema

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            column = pa.array([redacted(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([column if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return documents.mapInArrow(cleaned, schema)
