"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are given as arrays of the byte offsets at which tokens end. Where the tokenizers
agree, the arrays hold the same numbers at a constant shift between their indices. Such a one-to-one
stretch is jumped over with slices that double in length as long as they are equal. At a difference,
the two arrays are followed step by step up to the next common end, which closes an irregular group
and gives the new shift.

A link is a pair of tokens that share a byte. How often each pair of ids is linked in all documents
tells which tokens correspond to each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.bpe import pieces
from starloom.llm.byte_tokens import ByteCodec, byte_codec
from starloom.llm.common import texts_of
from starloom.session import shared_work_dir

# The most frequent id pairs, which every task knows by itself; rarer ones are joined. 24 bytes each.
FREQUENT_PAIRS = 500_000
# Classes of frequency between a number and its double, among which the frequent pairs are told off.
_STEPS = 16
# Characters that are aligned, and links that are counted or looked up, at a time.
_RUN_CHARACTERS = 1 << 19
_RUN_LINKS = 1 << 20
_ALIGNED = "row_id long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def irregular_tokens(a: Sequence[int], b: Sequence[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Tokens that end where none of the other side does, from two lists of ends that finish alike.

    Returns the indices of such tokens of ``a``, for each the token of ``b`` over its end, and the same
    for ``b``. All other tokens end together with one of the other side.
    """
    inner_a, over_a, inner_b, over_b = [], [], [], []
    i = j = 0
    count = len(a)
    while i < count:
        end_a, end_b = a[i], b[j]
        if end_a == end_b:
            i, j, width = i + 1, j + 1, 2
            while i < count and a[i:i + width] == b[j:j + width]:
                i, j, width = i + width, j + width, 2 * width
            while width > 1:  # the first difference lies within the next ``width`` tokens
                width //= 2
                if a[i:i + width] == b[j:j + width]:
                    i, j = i + width, j + width
            continue
        while end_a != end_b:
            if end_a < end_b:
                inner_a.append(i)
                over_a.append(j)
                i += 1
                end_a = a[i]
            else:
                inner_b.append(j)
                over_b.append(i)
                j += 1
                end_b = b[j]
        i, j = i + 1, j + 1
    return inner_a, over_a, inner_b, over_b


class PieceCodec:
    """A sentencepiece model and the bytes of its tokens."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = [self._bytes_of(i) for i in range(self.model.get_piece_size())]

    def _bytes_of(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()


@cache
def _piece_codec(file_name: str) -> PieceCodec:
    return PieceCodec(SparkFiles.get(file_name))


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, a: ByteCodec, b: PieceCodec):
        self._a, self._b = a, b
        self._sizes = [np.array([len(t) for t in codec.token_bytes]) for codec in (a, b)]
        # Every id as text with what follows it: within a group, or at the end of its side.
        self._shown_a = [f"{i}{end}" for i in range(len(a.token_bytes)) for end in ",|"]
        self._shown = self._shown_a + [f"{i}{end}" for i in range(len(b.token_bytes)) for end in ",;"]

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], list[bytes]]:
        """For each text its numbers of tokens and groups, its groups as text, and its links' id pairs."""
        spaced = [" " + t if t else "" for t in texts]
        ids_b = self._b.model.encode([t or "" for t in texts], num_threads=1)
        made = []
        for text, b in zip(spaced, ids_b):
            # Byte-level tokens always give the text back; pieces may stand for other characters.
            same = text and b"".join(map(self._b.token_bytes.__getitem__, b)) == text.encode()
            made.append((self._a.encode(text).astype(np.int64), np.array(b, dtype=np.int64)) if same else (np.zeros(0, np.int64),) * 2)
        n_a, n_b = (np.array([len(ids[side]) for ids in made]) for side in (0, 1))
        a, b = (np.concatenate([ids[side] for ids in made]) for side in (0, 1))
        # All texts end to end; each begins and ends with a common end.
        inner_a, over_a, inner_b, over_b = (np.array(x, dtype=np.int64) for x in irregular_tokens(
            np.cumsum(self._sizes[0][a]).tolist(), np.cumsum(self._sizes[1][b]).tolist()))
        last_a, last_b = np.ones(len(a), dtype=np.int64), np.ones(len(b), dtype=np.int64)
        last_a[inner_a] = 0
        last_b[inner_b] = 0
        ends_a, ends_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # A group's tokens of the first side stand before those of the second.
        shown = np.zeros(len(a) + len(b), dtype=np.int64)
        shown[np.arange(len(a)) + np.concatenate(([0], ends_b + 1))[group_a]] = 2 * a + last_a
        shown[np.arange(len(b)) + (ends_a + 1)[group_b]] = len(self._shown_a) + 2 * b + last_b
        # Links follow each other in a text, one step on either side or, between groups, on both.
        left, right = np.concatenate((ends_a, inner_a, over_b)), np.concatenate((ends_b, over_a, inner_b))
        links = np.zeros(len(left), dtype=np.int64)
        links[left + right - group_a[left]] = b[right] << 32 | a[left]
        until_a, until_b = np.cumsum(n_a), np.cumsum(n_b)
        groups_until = np.concatenate(([0], np.cumsum(last_a)))[until_a]
        cuts = np.concatenate(([0], until_a + until_b))
        texts_shown = ["".join(map(self._shown.__getitem__, shown[i:j].tolist()))[:-1] for i, j in zip(cuts[:-1], cuts[1:])]
        link_cuts = np.concatenate(([0], until_a + until_b - groups_until))
        return (n_a, n_b, np.diff(groups_until, prepend=0), texts_shown,
                [links[i:j].tobytes() for i, j in zip(link_cuts[:-1], link_cuts[1:])])


def align(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The aligned tokens of every whole text: (row_id, doc_id, n_a, n_b, n_groups, groups, links).

    Side a is a byte-level vocabulary's JSON file, side b a sentencepiece model, which puts a space before
    each text, so side a gets one too. ``groups`` lists the smallest groups of tokens that cover the same
    bytes, such as ``a1,a2|b1;a3|b2``. ``links`` holds a 64-bit integer for each pair of tokens that share a
    byte, b's id in the upper half. Strings of special tokens are ordinary text. Null and empty texts, and
    those that side b doesn't give back byte by byte, have no tokens. Repeated rows are aligned each by itself.
    """
    names = []
    for path in (byte_file, piece_file):
        documents.sparkSession.sparkContext.addFile(path)
        names.append(path.rstrip("/").rpartition("/")[2])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(byte_codec(names[0], special=False), _piece_codec(names[1])), TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, texts in pieces(batch.column("text").to_pylist(), _RUN_CHARACTERS):
                n_a, n_b, n_groups, groups, links = aligner(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), batch.column("doc_id").slice(first, len(texts)), pa.array(n_a), pa.array(n_b),
                     pa.array(n_groups), pa.array(groups), pa.array(links, pa.binary())], [f.split()[0] for f in _ALIGNED.split(", ")])
                row += len(texts)

    return texts_of(documents).select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, _ALIGNED)


def _links_of(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows with about a million links: the rows, their links end to end, and where each row's begin and end.

    Links are read where Arrow holds them, so no copy of a whole batch is made.
    """
    column = batch.column("links")
    _, offsets, data = column.buffers()
    cuts = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 8
    links = np.frombuffer(data, dtype=np.int64, count=cuts[-1]) if cuts[-1] else np.zeros(0, dtype=np.int64)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(cuts, cuts[first] + _RUN_LINKS, "right")) - 1)
        yield slice(first, end), links[cuts[first]:cuts[end]], cuts[first:end + 1] - cuts[first]
        first = end


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how often each pair of ids is linked, and whether no token is linked to b's more often."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links, _ in (run for batch in batches for run in _links_of(batch)):
            found, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

    counts = aligned.select("links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # One token has at most as many partners as the other vocabulary has tokens.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("n") == most)


def _frequent(counts: DataFrame, at_most: int) -> list[np.ndarray]:
    """Pairs, numbers and marks of the most frequent pairs, up to ``at_most``, ordered by pair."""
    level = F.floor(F.log2("n") * _STEPS).cast("int")
    lowest, total = -1, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("pairs")).collect(), key=lambda r: -r["level"]):
        total += row["pairs"]
        if total > at_most:
            lowest = row["level"]
            break
    rows = counts.filter(level > lowest).orderBy("pair").toArrow()
    return [rows.column(c).to_numpy() for c in ("pair", "n", "best")]


def with_link_counts(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """The rows of :func:`align`, without links, with n_links, n_best and count_sum.

    ``n_best`` counts the links whose pair is the most frequent one of its b id in all documents, ties
    included; ``count_sum`` adds up how often each link's pair occurs there. Frequent pairs are looked up
    where the links are; the few links of rarer ones are joined, so no common pair gathers rows in one task.
    """
    spark = aligned.sparkSession
    folder = shared_work_dir(spark, "token-alignment")
    aligned.write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    pair_counts(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = spark.sparkContext.broadcast(_frequent(counts, frequent_pairs))
    kept = [c for c in aligned.columns if c != "links"]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers, marks = known.value
        for batch, (rows, links, cuts) in ((batch, run) for batch in batches for run in _links_of(batch)):
            at = np.searchsorted(pairs, links)
            at[at == len(pairs)] = 0
            found = pairs[at] == links if len(pairs) else np.zeros(len(links), dtype=bool)
            sums = [np.concatenate(([0], np.cumsum(np.where(found, values[at], 0) if len(pairs) else np.zeros(len(links), np.int64))))
                    for values in (numbers, marks)]
            rare_cuts = np.concatenate(([0], np.cumsum(~found)))[cuts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c)[rows] for c in kept), pa.array(np.diff(cuts)), *(pa.array(s[cuts[1:]] - s[cuts[:-1]]) for s in reversed(sums)),
                 pa.ListArray.from_arrays(rare_cuts.astype(np.int32), links[~found])], [*kept, "n_links", "n_best", "count_sum", "rare"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    rows = aligned.mapInArrow(looked_up, f"{types}, n_links long, n_best long, count_sum long, rare array<long>")
    # Each row also asks for a pair of its own that can't exist, so that it stays and isn't gathered with others.
    asked = rows.withColumn("pair", F.explode(F.concat("rare", F.array(-F.col("row_id") - 1)))).drop("rare")
    joined = asked.join(counts, "pair", "left")
    return (joined.groupBy(*kept, "n_links", "n_best", "count_sum")
            .agg(F.count_if("best").alias("_best"), F.coalesce(F.sum("n"), F.lit(0)).alias("_sum"))
            .withColumns({"n_best": F.col("n_best") + F.col("_best"), "count_sum": F.col("count_sum") + F.col("_sum")})
            .drop("_best", "_sum"))
