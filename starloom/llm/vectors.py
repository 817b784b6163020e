"""Vectors packed into blocks, and the nearest of them kept for each query.

Search operators cut both sides into blocks: one row holds the ids and components of many
vectors that share a key. Blocks are packed within the partitions as they are read, so a key
that a large share of the vectors has is spread over as many rows and tasks as its size
asks for. A join on the key then brings query blocks to vector blocks, and a matrix product
compares them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
# Queries whose best scores a task remembers between blocks, at most.
_REMEMBERED = 200_000


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of rows with an id and only finite components, each id once.

    Null and empty vectors and those with null or non-finite components take no part. Of the rows
    that share an id, those of the table's commonest length go first, then the one with the
    smallest vector, compared component by component.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad))
    commonest = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if rows.groupBy("id").count().filter("count > 1").isEmpty():
        return rows  # as they are read, so that their blocks are full
    unusual = F.size("vector") != (commonest["length"] if commonest else 0)
    return rows.groupBy("id").agg(F.min(F.struct(unusual.alias("unusual"), "vector")).alias("kept")).select("id", "kept.vector")


def sample(rows: DataFrame, count: int) -> dict[int, np.ndarray]:
    """At most ``count`` vectors, chosen by a hash of the id, on the driver: a matrix for each length."""
    found: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("id"), "id").limit(count).collect():
        found.setdefault(len(row["vector"]), []).append(row["vector"])
    return {length: np.array(vectors, dtype=float) for length, vectors in found.items()}


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows, those with equally long vectors together."""
    lengths = pc.list_value_length(batch.column("vector"))
    for length in pc.unique(lengths):
        yield batch.filter(pc.equal(lengths, length))


def in_blocks(rows: DataFrame, keys_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], prefix: str) -> DataFrame:
    """Pack (id, vector, bound) rows into blocks: (key, <prefix>ids, <prefix>vectors, <prefix>bounds).

    ``keys_of`` takes a matrix of equally long vectors and their bounds and returns row numbers
    and keys; a row may have several keys or none. Vectors of different lengths must have
    different keys.
    """
    names = ["key", *(prefix + n for n in ("ids", "vectors", "bounds"))]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _by_length(whole)):
            ids, vectors = batch.column("id").to_numpy(), matrix(batch.column("vector"))
            bounds = batch.column("bound").to_numpy(zero_copy_only=False)
            row, key = keys_of(vectors, bounds)
            order = np.argsort(key, kind="stable")
            row, key = row[order], key[order]
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)]))
            made = []
            for first, end in zip(cuts[:-1], cuts[1:]):
                for at in range(first, end, BLOCK_ROWS):
                    part = row[at:min(at + BLOCK_ROWS, end)]
                    made.append((int(key[at]), ids[part].tobytes(), vectors[part].tobytes(), bounds[part].tobytes()))
                    if len(made) == 64:
                        yield _batch(made, names)
                        made = []
            if made:
                yield _batch(made, names)

    return rows.mapInArrow(packed, f"key long, {prefix}ids binary, {prefix}vectors binary, {prefix}bounds binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def compare(queries: DataFrame, vectors: DataFrame, closeness: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int) -> DataFrame:
    """Candidates for the ``k`` closest vectors of each query: (query_id, vec_id, closeness).

    Joins blocks of ``queries`` (prefix ``q_``) and ``vectors`` (prefix ``v_``) by key.
    ``closeness`` takes both matrices and gives greater numbers for closer pairs. A query's bound
    is a closeness that its k-th best is known to reach; what stays below it is left out. The
    query itself is no candidate.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, float] = {}  # per query, the k-th best closeness of a block seen so far
        for batch in batches:
            for row in batch.select(["q_ids", "q_vectors", "q_bounds", "v_ids", "v_vectors"]).to_pylist():
                q, v = np.frombuffer(row["q_ids"], dtype=np.int64), np.frombuffer(row["v_ids"], dtype=np.int64)
                near = closeness(np.frombuffer(row["q_vectors"]).reshape(len(q), -1), np.frombuffer(row["v_vectors"]).reshape(len(v), -1))
                near[q[:, None] == v] = -np.inf
                bound = np.maximum(np.frombuffer(row["q_bounds"]), [reached.get(i, -np.inf) for i in q.tolist()])
                if len(v) > k:
                    best = np.partition(near, len(v) - k, axis=1)[:, len(v) - k]
                    bound = np.maximum(bound, best)
                    if len(reached) > _REMEMBERED:
                        reached.clear()
                    reached.update(zip(q.tolist(), bound.tolist()))
                i, j = np.nonzero((near >= bound[:, None]) & (near > -np.inf))
                if len(i) > len(q) * k:  # more than k only where scores are equal: then the smaller ids
                    order = np.lexsort((v[j], -near[i, j], i))
                    place = np.arange(len(order)) - np.searchsorted(i[order], i[order])
                    i, j = i[order][place < k], j[order][place < k]
                if len(i):
                    yield pa.RecordBatch.from_arrays([pa.array(q[i]), pa.array(v[j]), pa.array(near[i, j])], ["query_id", "vec_id", "closeness"])

    return (queries.join(vectors, "key").select("q_ids", "q_vectors", "q_bounds", "v_ids", "v_vectors")
            .mapInArrow(compared, "query_id long, vec_id long, closeness double"))


def best(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` closest vectors of each query: (query_id, rank, vec_id, closeness), ties to smaller ids."""
    once = candidates.groupBy("query_id", "vec_id").agg(F.max("closeness").alias("closeness"))
    order = Window.partitionBy("query_id").orderBy(F.desc("closeness"), "vec_id")
    return (once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "closeness"))
