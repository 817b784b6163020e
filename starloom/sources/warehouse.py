"""The warehouse on Parquet: batch-partitioned facts, per-run dimension states, a run log.

Plain Parquet has no in-place update, so the warehouse never rewrites what it reads:

* the fact (warehouse and staging copies) has a folder for each ``batch_id``; writing a batch
  overwrites its folder, so a retry replaces exactly its own rows, even if none are left;
* a reload of past days is a batch too; a row in ``_reloads`` lets it take over those days from all that
  was written before it, whose rows for them are then left out by readers. Each write of a batch has an id of
  its own, so what is written again after a reload counts;
* moving load times back adds a row to ``_rewinds``, which readers of the staged fact apply;
* dimension and price tables are written as a whole new state per run under
  ``<table>/run_id=<run>``; readers take the state of the latest completed run;
* aggregates are partitioned by ``calendar_block`` (32-day blocks of the calendar key)
  and only blocks holding touched days are rewritten, from a copy staged first;
* a run is recorded in ``_runs`` after all its writes, so an interrupted run is redone
  from the previous completed state.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.model import FACT_SCHEMA, STAGED_FACT_SCHEMA

CALENDAR_BLOCK_DAYS = 32
# How the ids of batches begin that load a past period again.
RELOAD = "reload-"
# Tells apart the writes of one batch.
WRITE_ID = "write_id"
NIGHTLY = "nightly"
_RUN_SCHEMA = "run_id string, kind string, first_date date, run_date date, completed_at timestamp_ntz, tables array<string>"

# The state tables that each open run has written, by warehouse root and run.
_WRITTEN: dict[tuple[str, str], set[str]] = {}


def calendar_block(calendar_key: str = "calendar_key"):
    """Partition value of a calendar key: 32 consecutive days share one block."""
    return F.floor(F.col(calendar_key) / F.lit(CALENDAR_BLOCK_DAYS)).cast("int")


def materialize_table(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Replace the whole table at ``target`` with ``df``, partitions without rows included."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(target))


class Warehouse:
    """Paths and write protocols of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._runs: list[dict] | None = None  # the run log as this object first read it

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    # Run log ---------------------------------------------------------------------------
    def completed_runs(self) -> list[dict]:
        """Completed runs in the order they finished (one small row per run), read once."""
        if self._runs is None:
            path = self.path("_runs")
            if not self._exists(path):
                self._runs = []
            else:
                rows = self.spark.read.schema(_RUN_SCHEMA).parquet(path).orderBy("completed_at", "run_id").collect()
                self._runs = [r.asDict() for r in rows]
        return self._runs

    def is_complete(self, run_id: str) -> bool:
        return any(r["run_id"] == run_id for r in self.completed_runs())

    def night_is_complete(self, day: dt.date) -> bool:
        """Whether a nightly run for ``day`` is recorded, by itself or as part of a period."""
        return any(r["kind"] == NIGHTLY and (r["first_date"] or r["run_date"]) <= day <= r["run_date"] for r in self.completed_runs())

    def record_run(self, run_id: str, kind: str, run_date: dt.date, first_date: dt.date | None = None) -> None:
        """Mark a run complete, with the state tables it wrote; written last. A period begins at ``first_date``."""
        tables = sorted(_WRITTEN.get((self.root, run_id), set()))
        row = self.spark.createDataFrame(
            [(kind, first_date, run_date, dt.datetime.now(), tables)], _RUN_SCHEMA.split(", ", 1)[1])
        row.write.mode("overwrite").parquet(self.path("_runs", f"run_id={run_id}"))
        self._runs = None

    # Whole-state tables (dimensions, prices, rejects) -------------------------------------
    def write_state(self, table: str, df: DataFrame, run_id: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table, f"run_id={run_id}"))
        _WRITTEN.setdefault((self.root, run_id), set()).add(table)

    def read_state(self, table: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.state_run(table)
        if run_id is None:
            raise FileNotFoundError(f"no completed run holds {table}")
        return self.spark.read.parquet(self.path(table, f"run_id={run_id}"))

    def wrote(self, table: str, run_id: str) -> bool:
        """Whether ``run_id`` wrote ``table``: in this process, or as the run log records."""
        if table in _WRITTEN.get((self.root, run_id), set()):
            return True
        return any(r["run_id"] == run_id and table in (r.get("tables") or [])
                   for r in self.completed_runs())

    def state_run(self, table: str, before: str | None = None) -> str | None:
        """The latest completed run (before ``before``) that wrote ``table``."""
        runs = self.completed_runs()
        ids = [r["run_id"] for r in runs]
        if before is not None and before in ids:
            runs = runs[:ids.index(before)]
        for run in reversed(runs):
            if table in (run.get("tables") or []):
                return run["run_id"]
        return None

    # Facts ------------------------------------------------------------------------------
    def write_fact_batch(self, df: DataFrame, batch_id: str, area: str = "warehouse", is_copy: bool = False) -> None:
        """Write one batch of fact rows, replacing any earlier copy of that batch, by no rows too.

        Files are sorted by day, so that a scan for some days skips most of their pages; a copy of
        written rows keeps their order.
        """
        rows = df.withColumn(WRITE_ID, F.lit(uuid.uuid4().hex))
        ((rows if is_copy else rows.sortWithinPartitions("calendar_key")).write.mode("overwrite")
         .parquet(self.path(area, "fact_revenue", f"batch_id={batch_id}")))

    def read_batch(self, batch_id: str, area: str = "warehouse") -> DataFrame:
        """One written batch, whether it counts yet or not."""
        schema = STAGED_FACT_SCHEMA if area == "staging" else FACT_SCHEMA
        return self.spark.read.schema(schema).parquet(self.path(area, "fact_revenue", f"batch_id={batch_id}"))

    def _replacements(self) -> list[dict]:
        """Reload batches that count, with the days and the batches that each took over (a small row each)."""
        path = self.path("_reloads")
        return [r.asDict() for r in self.spark.read.parquet(path).collect()] if self._exists(path) else []

    def next_reload(self) -> str:
        """The batch that the next reload writes; it doesn't count before :meth:`replace_days`."""
        return f"{RELOAD}{len(self._replacements()) + 1}"

    def replace_days(self, batch_id: str, days: DataFrame) -> None:
        """Let a reload batch take over consecutive ``days`` from all that was written so far, in one step."""
        first, last = days.agg(F.min("calendar_key"), F.max("calendar_key")).first()
        written = [rows.filter(F.col("batch_id") != F.lit(batch_id)).select(WRITE_ID).distinct()
                   for area in ("staging", "warehouse") if (rows := self._read_all(area)) is not None]
        earlier = [r[WRITE_ID] for rows in written for r in rows.collect()]
        row = self.spark.createDataFrame([(batch_id, first, last, earlier)],
                                         "batch_id string, first_key long, last_key long, replaced array<string>")
        row.coalesce(1).write.mode("append").parquet(self.path("_reloads"))

    def rewind(self, rewind_id: str, days: int) -> None:
        """Move the load times of all staged batches written so far back by ``days``, once for each ``rewind_id``."""
        path = self.path("_rewinds", f"rewind_id={rewind_id}")
        if self._exists(path):
            return
        batches = [r["batch_id"] for r in self.read_fact("staging", with_batch=True).select("batch_id").distinct().collect()]
        row = self.spark.createDataFrame([(days, batches)], "days int, batches array<string>")
        row.coalesce(1).write.mode("overwrite").parquet(path)

    def _read_all(self, area: str) -> DataFrame | None:
        """Every fact row on disk with its batch and write, whether it counts or not; None before the first batch."""
        base = STAGED_FACT_SCHEMA if area == "staging" else FACT_SCHEMA
        schema = T.StructType(base.fields + [T.StructField(c, T.StringType()) for c in (WRITE_ID, "batch_id")])
        try:
            return self.spark.read.schema(schema).parquet(self.path(area, "fact_revenue"))
        except AnalysisException:
            return None

    def read_fact(self, area: str = "warehouse", exclude_batches: list[str] | None = None,
                  with_batch: bool = False) -> DataFrame | None:
        """The fact of one area with its declared layout; None before the first batch."""
        df = self._read_all(area)
        if df is None:
            return None
        replacements = self._replacements()
        batch = F.col("batch_id")
        df = df.filter(~batch.startswith(RELOAD) | batch.isin([r["batch_id"] for r in replacements]))
        for r in replacements:
            df = df.filter(~(F.col(WRITE_ID).isin(r["replaced"]) & F.col("calendar_key").between(r["first_key"], r["last_key"])))
        if exclude_batches:
            df = df.filter(~F.col("batch_id").isin(*exclude_batches))
        if area == "staging" and self._exists(self.path("_rewinds")):
            for r in self.spark.read.parquet(self.path("_rewinds")).collect():
                back = F.when(batch.isin(r["batches"]), F.lit(r["days"])).otherwise(F.lit(0))
                df = df.withColumn("load_ts", F.col("load_ts") - F.make_dt_interval(back))
        df = df.drop(WRITE_ID)
        return df if with_batch else df.drop("batch_id")

    def other_batches(self, batch_id: str) -> bool:
        """Whether either copy of the fact, or the run log, holds anything but ``batch_id``."""
        facts = [f for f in (self.read_fact(a, with_batch=True) for a in ("staging", "warehouse")) if f is not None]
        return (any(r["run_id"] != batch_id for r in self.completed_runs())
                or any(not f.filter(F.col("batch_id") != batch_id).isEmpty() for f in facts))

    # Aggregates ---------------------------------------------------------------------------
    def write_aggregate(self, table: str, df: DataFrame) -> None:
        """Replace a whole aggregate table, partitioned by calendar block."""
        materialize_table(df.withColumn("calendar_block", calendar_block()), self.path("warehouse", table), ["calendar_block"])

    def read_aggregate(self, table: str) -> DataFrame | None:
        """An aggregate table, or None while it holds no rows yet."""
        try:
            return self.spark.read.parquet(self.path("warehouse", table)).drop("calendar_block")
        except AnalysisException:
            return None

    def refresh_aggregate_days(self, table: str, recomputed: DataFrame, touched_days: DataFrame,
                               run_id: str) -> None:
        """Replace the rows of touched days; other days keep their rows.

        Blocks holding a touched day are assembled (previous rows of untouched days plus
        the recomputed rows) into a staged copy, then swapped in with dynamic partition
        overwrite, so the table is never overwritten while it is being read.
        """
        target = self.path("warehouse", table)
        days = touched_days.select("calendar_key").distinct()
        if not self._exists(target):
            self.write_aggregate(table, recomputed.join(F.broadcast(days), "calendar_key", "left_semi")
                                 .select(*recomputed.columns))
            return
        blocks = days.select(calendar_block().alias("calendar_block")).distinct()
        current = self.spark.read.parquet(target)
        previous = (current.join(F.broadcast(blocks), "calendar_block", "left_semi")
                    .join(F.broadcast(days), "calendar_key", "left_anti")
                    .select(*current.columns))
        fresh = (recomputed.join(F.broadcast(days), "calendar_key", "left_semi")
                 .select(*recomputed.columns).withColumn("calendar_block", calendar_block()))
        path = self.path("_work", run_id, table)
        previous.unionByName(fresh.select(*previous.columns)).write.mode("overwrite").parquet(path)
        staged = self.spark.read.parquet(path)
        # A block without any rows left is no partition of the copy, so its folder is emptied by itself.
        emptied = (current.select("calendar_block").distinct().join(F.broadcast(blocks), "calendar_block", "left_semi")
                   .join(staged.select("calendar_block").distinct(), "calendar_block", "left_anti").collect())
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("calendar_block").parquet(target))
        for row in emptied:
            (staged.limit(0).drop("calendar_block").write.mode("overwrite")
             .parquet(f"{target}/calendar_block={row['calendar_block']}"))
