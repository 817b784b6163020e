"""Session settings and the shared working folder for materialised intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
# Independent table writes that are submitted at the same time, at most.
WRITES_AT_ONCE = 6

# Settings every job relies on: UTC wall clock for timestamps, adaptive execution for
# runtime re-planning of joins (broadcast conversion, skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only where none is configured."""
    named = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not named:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(named)
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.conf.set("spark.checkpoint.dir", named)
    return named


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's written tables."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), f"{label}-{uuid.uuid4().hex[:12]}")


def write_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back, so that several readers don't compute it anew."""
    path = f"{shared_work_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent writes at the same time, so that small tables don't wait for each other."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return [done.result() for done in [pool.submit(task) for task in tasks]]
