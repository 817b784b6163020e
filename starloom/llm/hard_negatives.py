"""Hard negatives: rows of another label that score high, but not too high, beside an anchor's positives.

All rows are ordered along a Hilbert curve and written as Parquet blocks of near vectors. Each block
carries a zone map, the smallest and greatest value of every dimension, which bounds the inner product of
an anchor with any of its rows. A search first reads the zone maps alone and picks the blocks whose
bounds reach a window of wanted scores. Only those blocks' vectors are then read and scored.

Anchors are taken in chunks of a fixed size, which every task can hold. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import checked_broadcast
from starloom.session import shared_work_dir

BLOCK_ROWS = 512
# Anchors that are searched for at the same time.
CHUNK_ANCHORS = 4096
# The curve runs through the directions of greatest variance, told from a sample, each cut into 2**BITS cells.
CURVE_DIMENSIONS = 8
BITS = 7
SAMPLE_ROWS = 2000
_BLOCKS = "length int, block long, low binary, high binary, labels binary, ids binary, vectors binary"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along a Hilbert curve of rows of cell numbers below ``2**bits``.

    From the highest bit down, each dimension's bit says how the cube below it is turned: it flips
    or swaps the lower bits of the first dimension. A Gray code then puts the corners in order.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            flip = (axis >> bit & 1).astype(bool)
            swapped = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(flip, axes[0] ^ below, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turns = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turns) >> bit & 1)
    return keys


def _directions(rows: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each vector length, the main directions of a bounded sample and its range along them."""
    found: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect():
        found.setdefault(len(row["vector"]), []).append(row["vector"])
    told = {}
    for length, vectors in found.items():
        sample = np.array(vectors)
        _, _, axes = np.linalg.svd(sample - sample.mean(0), full_matrices=False)
        along = sample @ axes[:CURVE_DIMENSIONS].T
        told[length] = axes[:CURVE_DIMENSIONS].T, along.min(0), np.maximum(np.ptp(along, axis=0), 1e-9)
    return told


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def write_blocks(rows: DataFrame, folder: str) -> DataFrame:
    """Write (id, label, vector) rows as blocks along the curve; returns what was written.

    A block holds up to 512 vectors of one length, ordered by id.
    """
    directions = _directions(rows)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), dtype=np.int64)
            lengths = np.array([len(v) for v in batch.column("vector")], dtype=np.int32)
            for length in set(lengths.tolist()) & set(directions):
                at = np.flatnonzero(lengths == length)
                axes, least, span = directions[length]
                along = (_matrix(batch.column("vector").take(pa.array(at))) @ axes - least) / span
                keys[at] = hilbert_keys(np.clip(along * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array(keys)], ["id", "label", "vector", "length", "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, made = batch.column("length").to_numpy(), []
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(lengths)) + 1, [len(lengths)]))
            for first, end in zip(cuts[:-1], cuts[1:]):
                for at in range(first, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at))
                    ids, labels, vectors = part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"))
                    order = np.argsort(ids)
                    made.append((int(lengths[at]), int(ids.min()), *(x.tobytes() for x in (
                        vectors.min(0), vectors.max(0), labels[order], ids[order], vectors[order]))))
            if made:
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], [f.split()[0] for f in _BLOCKS.split(", ")])

    ordered = (rows.mapInArrow(placed, "id long, label long, vector array<double>, length int, place long")
               .repartitionByRange("length", "place", "id").sortWithinPartitions("length", "place", "id"))
    # A block's smallest id is in no other block, so it names the block.
    ordered.select("id", "label", "vector", "length").mapInArrow(packed, _BLOCKS).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


class Windows:
    """Wanted scores for some anchors of one length: up to ``k`` rows from ``low`` to ``high`` in each window.

    ``same`` says whether the rows have the anchor's label or another one. ``owner`` is each window's anchor.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same: bool, k: int):
        self.ids, self.labels, self.vectors, self.owner = ids, labels, vectors, owner
        self.low, self.high, self.same, self.k = low, high, same, k

    def touching(self, least: np.ndarray, greatest: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Windows that a row within these bounds, with one of these labels, may fall into."""
        towards, away = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        top, bottom = towards @ greatest + away @ least, towards @ least + away @ greatest
        known = np.unique(labels)
        fitting = np.isin(self.labels, known) if self.same else (self.labels != known[0]) | (len(known) > 1)
        return np.flatnonzero(fitting[self.owner] & (top[self.owner] >= self.low) & (bottom[self.owner] <= self.high))

    def search(self, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, id, score) of the best rows of these blocks: (windows, labels, ids, vectors) each."""
        window, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        low = self.low.copy()
        for touched, labels, ids, vectors in blocks:
            anchors, column = np.unique(self.owner[touched], return_inverse=True)
            scores = self.vectors[anchors] @ vectors.T
            wanted = (self.labels[anchors, None] == labels) == self.same
            scores[~wanted | (self.ids[anchors, None] == ids)] = np.nan
            scores = scores[column]
            at, found = np.nonzero((scores >= low[touched, None]) & (scores <= self.high[touched, None]))
            if not len(at):
                continue
            window = np.concatenate((window, touched[at]))
            row, score = np.concatenate((row, ids[found])), np.concatenate((score, scores[at, found]))
            order = np.lexsort((row, -score, window))
            window, row, score = window[order], row[order], score[order]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            window, row, score, rank = (x[rank < self.k] for x in (window, row, score, rank))
            full = rank == self.k - 1
            low[window[full]] = score[full]
        return window, row, score


def _in_windows(blocks: DataFrame, length: int, windows: Windows) -> DataFrame:
    """(window, id, score, rank) of the best rows in each window, ties to smaller ids."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(windows)
    blocks = blocks.filter(F.col("length") == length)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                touched = shared.value.touching(np.frombuffer(row["low"]), np.frombuffer(row["high"]), np.frombuffer(row["labels"], np.int64))
                if len(touched):
                    made.append((row["block"], touched.astype(np.int32).tobytes()))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["block", "touched"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for row in batch.to_pylist():
                    labels, ids = (np.frombuffer(row[c], np.int64) for c in ("labels", "ids"))
                    yield np.frombuffer(row["touched"], np.int32), labels, ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1)

        yield pa.RecordBatch.from_arrays([pa.array(x) for x in shared.value.search(read())], ["window", "id", "score"])

    zones = blocks.select("block", "low", "high", "labels").mapInArrow(picked, "block long, touched binary").checkpoint()
    needed, _ = checked_broadcast(zones, row_limit=2000)
    found = (blocks.select("block", "labels", "ids", "vectors").join(needed, "block").select("labels", "ids", "vectors", "touched")
             .mapInArrow(scored, "window long, id long, score double"))
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= windows.k)


def _reached(labels: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """For each anchor, a score that its ``k`` best rows of the same label are known to reach: that of other anchors."""
    least = np.full(len(labels), -np.inf)
    for first in range(0, len(labels), 512):
        part = slice(first, first + 512)
        scores = np.where(labels[part, None] == labels, vectors[part] @ vectors.T, -np.inf)
        scores[np.arange(len(scores)), np.arange(first, first + len(scores))] = -np.inf
        if len(labels) > k:
            least[part] = np.partition(scores, -k, axis=1)[:, -k]
    return least


def mine(rows: DataFrame, every: int, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Hard negatives of every row whose id is divisible by ``every``, from rows (id, label, vector) of whole numbers.

    An anchor's positives are the ``positives`` other rows of its label with the greatest inner
    products. For each, the ``negatives`` best rows of other labels are returned whose score is ``least`` to
    ``most`` per cent of the positive's. Ties go to smaller ids. Columns: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score. Rows with a null label, a null or empty vector or a
    null component take no part. Of rows that share an id, the one with the smallest label, then the smallest
    vector counts. Only vectors of the anchor's length are compared.
    """
    spark = rows.sparkSession
    folder = shared_work_dir(spark, "hard-negatives")
    usable = (rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
              .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
              .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.label", "first.vector").checkpoint())
    blocks = write_blocks(usable, f"{folder}/blocks")
    anchors = usable.filter(F.col("id") % every == 0).select("*", F.size("vector").alias("length"))
    counts = {r["length"]: r["count"] for r in anchors.groupBy("length").count().collect()}
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found/chunk=none")
    for length, count in sorted(counts.items()):
        chunks = -(-count // CHUNK_ANCHORS)
        for chunk in range(chunks):
            # Chunks are dealt by a hash of the id, so they come out about equally large.
            table = anchors.filter((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk)).orderBy("id").toArrow().combine_chunks()
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            if not len(ids):
                continue
            vectors = np.array(table.column("vector").to_pylist())
            near = Windows(ids, labels, vectors, np.arange(len(ids)), _reached(labels, vectors, positives), np.full(len(ids), np.inf), True, positives)
            found = _in_windows(blocks, length, near).select("window", "id", "score").orderBy("window", "rank").toArrow()
            owner, positive, score = (found.column(c).to_numpy() for c in ("window", "id", "score"))
            # 100 * score lies between ``least`` and ``most`` times the positive's, in whole numbers.
            beside = Windows(ids, labels, vectors, owner, np.ceil(least * score / 100), np.floor(most * score / 100), False, negatives)
            asked = spark.createDataFrame(pa.table({"window": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": positive,
                                                    "positive_score": score.astype(np.int64)}))
            (_in_windows(blocks, length, beside).join(F.broadcast(asked), "window")
             .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").cast("long").alias("negative_score"))
             .write.parquet(f"{folder}/found/chunk={length}-{chunk}"))
    return spark.read.schema(schema).parquet(f"{folder}/found").drop("chunk")
