"""What several corpus operators share: input columns, a learning fold, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document belongs to the quarter that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def texts_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text, so that no other column is read or can clash."""
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))


def sampled_texts(documents: DataFrame, labelled: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` documents of each label: (doc_id, label, text).

    ``labelled`` holds (doc_id, label). The choice follows a hash of the id, so it doesn't
    depend on the order or partitioning of the rows. Only ids whose hash is small enough for
    about twice the rows asked for are ranked, so a frequent label ranks no more than a rare one.
    The chosen ids are few enough to broadcast because their number is bounded.
    """
    space = 1 << 40
    place = F.pmod(F.xxhash64("doc_id"), F.lit(space))
    totals = labelled.groupBy("label").agg(F.count("*").alias("_total"))  # a row for each label
    near = (labelled.join(F.broadcast(totals), "label").withColumn("_place", place)
            .filter(F.col("_place") * F.col("_total").cast("double") < float(space) * (2 * rows + 100)))
    order = Window.partitionBy("label").orderBy("_place", "doc_id")
    chosen = near.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rows).select("doc_id", "label")
    return texts_of(documents).join(F.broadcast(chosen), "doc_id")


def with_text_results(rows: DataFrame, compute: Callable[[list[str | None]], pa.Array], column: str, kind: str,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with a column computed from batches of whole texts, without any shuffle.

    ``kind`` is the column's type. Only the columns in ``keep`` are returned beside it, by default all.
    """
    kept = [i for i, name in enumerate(rows.columns) if keep is None or name in keep]
    schema = T.StructType([*(rows.schema[i] for i in kept), T.StructField(column, T._parse_datatype_string(kind))])

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = compute(batch.column(batch.schema.get_field_index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), result], schema.names)

    return rows.mapInArrow(computed, schema)


def unused_name(rows: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it as long as ``rows`` has such a column."""
    taken = {c.lower() for c in rows.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted
