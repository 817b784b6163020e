"""Surrogate keys: dense integers in natural-key order above an existing maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def max_key(df: DataFrame, key_col: str) -> int:
    """The greatest existing key, 0 for an empty dimension (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c.asc_nulls_first()
            for c in order_by]


def _key_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str | Column], key_col: str,
                          start_after: int = 0, key_first: bool = True) -> DataFrame:
    """Number the rows ``start_after + 1, start_after + 2, ...`` in ``order_by`` order.

    ``order_by`` must identify rows (natural keys), so the numbering is repeatable.
    The rows are range-partitioned on the order columns and checkpointed to the shared
    checkpoint folder, so the per-partition counts and the numbering read one fixed
    partition assignment. Each partition is numbered on its own and shifted by the
    count of all earlier partitions: no task ever holds more than one range, and the
    driver only sees one count per partition. The result reads the checkpoint, so the
    keyed dimension is computed once however often it is used.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _order_columns(order_by)
    ranged = (df.repartitionByRange(_key_partitions(df), *order)
              .withColumn("_key_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = sorted((r["_key_part"], r["count"]) for r in ranged.groupBy("_key_part").count().collect())
    offsets, running = [], start_after
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(offsets, "_key_part int, _key_offset long")
    within = Window.partitionBy("_key_part").orderBy(*order)
    numbered = (ranged.join(F.broadcast(offset_df), "_key_part")
                .withColumn(key_col, (F.row_number().over(within) + F.col("_key_offset")).cast("bigint"))
                .drop("_key_part", "_key_offset"))
    if key_first:
        numbered = numbered.select(key_col, *[c for c in df.columns if c != key_col])
    return numbered
