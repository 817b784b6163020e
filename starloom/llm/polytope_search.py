"""Approximate nearest neighbours by cross-polytope hashing.

Random signs and Hadamard transforms, three times over, turn each unit vector at random; its
bucket in a table is the signed axis that it then lies nearest to. Several tables with own
signs hold every vector. A query probes in each table the buckets of the axes nearest to it, and
the vectors found there are ranked by their exact distance. Buckets have no cap: a crowded one is
spread over many blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import best, compare, in_blocks, usable_vectors

TABLES = 8
PROBES = 20
TURNS = 3


class Rotations:
    """Pseudo-random rotations of vectors padded with zeros to a power of two."""

    def __init__(self, length: int, tables: int, seed: int = 7):
        self.size = 1 << max(1, (length - 1).bit_length())
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, TURNS, self.size))

    def __call__(self, rows: np.ndarray, table: int) -> np.ndarray:
        turned = np.zeros((len(rows), self.size))
        turned[:, :rows.shape[1]] = rows
        for signs in self.signs[table]:
            turned *= signs
            step = 1
            while step < self.size:  # the fast Hadamard transform
                pairs = turned.reshape(len(rows), -1, 2, step)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
                step *= 2
            turned /= np.sqrt(self.size)
        return turned

    def buckets(self, rows: np.ndarray, probes: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and buckets of the ``probes`` nearest signed axes in each of the first ``tables``."""
        row, bucket = [], []
        for table in range(tables):
            turned = self(rows, table)
            towards = np.concatenate([turned, -turned], axis=1)
            count = min(probes, towards.shape[1])
            nearest = np.argpartition(-towards, count - 1, axis=1)[:, :count] if count > 1 else towards.argmax(axis=1)[:, None]
            row.append(np.repeat(np.arange(len(rows)), count))
            bucket.append((nearest + table * 2 * self.size).reshape(-1))
        return np.concatenate(row), np.concatenate(bucket).astype(np.int64)


def closeness(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Minus the squared distance, rounded so that equal vectors stay equally close."""
    size = (q**2).sum(1)[:, None] + (v**2).sum(1)
    return np.round((2 * q @ v.T - size) / size, 11) * size


def search(vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """About the ``k`` nearest vectors of each query: (query_id, rank, vec_id, score).

    Both sides are (id, vector), each id once, without zero vectors. ``score`` is the Euclidean
    distance of the original vectors. Only vectors of the query's length are candidates. A vector with the query's own id is no candidate; ties go to the smaller
    id. A query that finds fewer than ``k`` goes through every bucket of a table, so it has
    fewer results only if there are fewer candidates.
    """
    def buckets(count: int | None, of_tables: int = tables):
        """The nearest ``count`` buckets of each table, or all of them; those of each length are apart."""
        def chosen(rows: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            length = rows.shape[1]
            rotations = Rotations(length, tables)
            row, bucket = rotations.buckets(rows / np.sqrt((rows**2).sum(1))[:, None], count or 2 * rotations.size, of_tables)
            return row, bucket + (length << 32)
        return chosen

    asked = queries.withColumn("bound", F.lit(float("-inf")))
    index = in_blocks(vectors.withColumn("bound", F.lit(0.0)), buckets(1), "v_")
    # A few more than asked for, since exact distances decide below.
    near = best(compare(in_blocks(asked, buckets(probes), "q_"), index, closeness, k + 4), k + 4).checkpoint()
    short = asked.join(near.filter(F.col("rank") == k), F.col("id") == F.col("query_id"), "left_anti")
    one_table = in_blocks(vectors.withColumn("bound", F.lit(0.0)), buckets(1, 1), "v_")
    more = compare(in_blocks(short, buckets(None, 1), "q_"), one_table, closeness, k + 4)
    both = near.select("query_id", "vec_id").unionByName(more.select("query_id", "vec_id")).distinct()
    pairs = (both.join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("q")), "query_id")
             .join(vectors.select(F.col("id").alias("vec_id"), F.col("vector").alias("v")), "vec_id"))
    apart = F.sqrt(F.aggregate(F.zip_with("q", "v", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return (best(pairs.select("query_id", "vec_id", (-apart).alias("closeness")), k)
            .select("query_id", "rank", "vec_id", (-F.col("closeness")).alias("score")))


def nearest_neighbours(embeddings: DataFrame, id_column: str, vector_column: str, every: int, k: int) -> DataFrame:
    """Search all of ``embeddings`` for every row whose id is divisible by ``every``; zero vectors take no part."""
    rows = usable_vectors(embeddings, id_column, vector_column).filter(F.exists("vector", lambda x: x != 0))
    return search(rows, rows.filter(F.col("id") % every == 0), k)
