"""Exact search for the greatest inner products with a pivot-distance index.

Each vector is keyed by its nearest pivot and by the ring around it that its distance falls
in. For a query, the triangle inequality bounds the inner product that any vector of an annulus
can have. Annuli are visited from the greatest bound down: first a few, which give each query a
score that its k-th best reaches; then only those whose bound isn't below it. Vectors of each
length have pivots and annuli of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import best, compare, in_blocks, sample, usable_vectors

PIVOTS = 32
RINGS = 8
# Vectors that pivots, ring borders and the first bounds are taken from, at most.
SAMPLE_ROWS = 2048
# Annuli that each query visits before the others are ruled out by its bound.
FIRST_ANNULI = 8


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` greatest inner products of each query: (query_id, rank, vec_id, score).

    Both sides are (id, vector), each id once, with components that are whole numbers; scores are
    exact up to 2**53. Only vectors of the query's length are candidates. A vector with the query's own id is no candidate. Ties go to the smaller id; a query
    has fewer rows if there are fewer candidates.
    """
    sampled = sample(vectors, SAMPLE_ROWS)
    if not sampled:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots, borders = {}, {}
    for length, rows in sampled.items():
        different = np.unique(rows, axis=0)
        pivots[length] = different[:: max(1, len(different) // PIVOTS)][:PIVOTS]
        borders[length] = np.quantile(_distances(rows, pivots[length]).min(axis=1), np.arange(1, RINGS) / RINGS)

    def pivots_of(length: int) -> np.ndarray:
        """A length too rare to be in the sample has the origin as its only pivot."""
        return pivots[length] if length in pivots else np.zeros((1, length))

    def annulus(rows: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = rows.shape[1]
        apart = _distances(rows, pivots_of(length))
        ring = np.searchsorted(borders.get(length, np.zeros(0)), apart.min(axis=1))
        return np.arange(len(rows)), (length * PIVOTS + apart.argmin(axis=1)) * RINGS + ring

    index = in_blocks(vectors.withColumn("bound", F.lit(0.0)), annulus, "v_").checkpoint()

    def measure(batches):
        for batch in batches:
            for key, raw in zip(batch.column("key").to_pylist(), batch.column("v_vectors").to_pylist()):
                length, pivot = divmod(key // RINGS, PIVOTS)
                rows = np.frombuffer(raw).reshape(-1, length)
                apart = _distances(rows, pivots_of(length)[pivot][None])
                yield pa.RecordBatch.from_pydict({"key": [key], "near": [apart.min()], "far": [apart.max()], "norm": [(rows**2).sum(1).max()]})

    annuli = (index.select("key", "v_vectors").mapInArrow(measure, "key long, near double, far double, norm double")
              .groupBy("key").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.max("norm").alias("norm"))
              .orderBy("key").collect())  # at most PIVOTS * RINGS rows for each length
    measured = {c: np.array([r[c] for r in annuli]) for c in ("key", "near", "far", "norm")}

    def visits(first: int, last: int):
        """Annuli from the ``first`` to before the ``last`` by bound, as long as the bound reaches the query's."""
        def chosen(rows: np.ndarray, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            length = rows.shape[1]
            key, near, far, norm = (c[measured["key"] // (PIVOTS * RINGS) == length] for c in measured.values())
            pivot, at = key // RINGS % PIVOTS, pivots_of(length)
            apart, inner, own = _distances(rows, at)[:, pivot], (rows @ at.T)[:, pivot], (rows**2).sum(1)[:, None]
            gap = np.maximum(np.maximum(apart - far, near - apart), 0)  # no vector of the annulus is closer
            most = np.minimum((own + norm - gap**2) / 2, inner + np.sqrt(own) * far)
            most += 1e-6 * (1 + own + norm)  # for rounding
            place = np.argsort(np.argsort(-most, axis=1, kind="stable"), axis=1, kind="stable")
            row, column = np.nonzero((place >= first) & (place < last) & (most >= reached[:, None]))
            return row, key[column]
        return chosen

    def inner_products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        return q @ v.T

    def found(asked: DataFrame, first: int, last: int) -> DataFrame:
        return compare(in_blocks(asked, visits(first, last), "q_"), index, inner_products, k)

    start = found(queries.withColumn("bound", F.lit(float("-inf"))), 0, FIRST_ANNULI)
    start = best(start, k).select("query_id", "vec_id", "closeness").checkpoint()
    kth = start.groupBy("query_id").agg(F.count("*").alias("n"), F.min("closeness").alias("least")).filter(F.col("n") >= k)
    bounded = (queries.join(kth, queries["id"] == kth["query_id"], "left")
               .select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("bound")))
    rest = found(bounded, FIRST_ANNULI, PIVOTS * RINGS)
    return best(start.unionByName(rest), k).select("query_id", "rank", "vec_id", F.col("closeness").cast("long").alias("score"))


def whole_numbers(rows: DataFrame, scale: int) -> DataFrame:
    """(id, vector) with each component x turned into floor(scale * x)."""
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def top_inner_products(embeddings: DataFrame, id_column: str, vector_column: str, every: int, k: int, scale: int = 256) -> DataFrame:
    """Search all of ``embeddings`` for every row whose id is divisible by ``every``."""
    rows = whole_numbers(usable_vectors(embeddings, id_column, vector_column), scale)
    return search(rows, rows.filter(F.col("id") % every == 0), k)
