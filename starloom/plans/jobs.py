"""Warehouse jobs over a source folder, each writing to its own fresh warehouse folder.

The folder is created under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path, and every job returns what
it reads back from the tables it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import add_audit_columns
from starloom.model import (
    DEFAULT_CUTOVER, DEFAULT_REPLAY_END, DEFAULT_RUN_DATE, OPERATIONAL_SCHEMAS, OPERATIONAL_TABLES,
    REQUIRED_KEY_COLUMNS, REVENUE_WEEKLY, end_of_day,
)
from starloom.operators import aggregates as agg
from starloom.operators import dimensions as dims
from starloom.operators import facts
from starloom.operators.analysis import flat_revenue
from starloom.operators.sketches import customer_sketches, customers_by_period
from starloom.plans import checks, loads, reports
from starloom.plans.build import StarBuild, visible_headers
from starloom.plans.history import MasterView, customer_history, price_history, product_history
from starloom.session import shared_work_dir
from starloom.sources.operational import conform_schema, read_operational, table_location
from starloom.sources.warehouse import Warehouse

DEFAULT_RUN_TS = dt.datetime(2019, 12, 31, 23, 59, 59)


def _fresh(spark: SparkSession, label: str) -> str:
    return shared_work_dir(spark, label)


def _cutover_star(spark: SparkSession, source: str, cutover: dt.date) -> StarBuild:
    return StarBuild.from_source(spark, source, end_of_day(cutover), visible_headers(cutover, cutover))


# Operational intake ---------------------------------------------------------------------------

def ingest_tables(spark: SparkSession, source: str, staging: str) -> DataFrame:
    """Read the operational tables by name into their declared types; quarantine null keys.

    Staged rows go to ``<staging>/<table>``, quarantined ones to
    ``<staging>/_quarantine/table_name=<table>``. Returns the row counts per table.
    """
    counts = []
    for table in OPERATIONAL_TABLES:
        df = conform_schema(spark.read.parquet(table_location(source, table)), OPERATIONAL_SCHEMAS[table], table)
        missing = F.lit(False)
        for c in REQUIRED_KEY_COLUMNS[table]:
            missing = missing | F.col(c).isNull()
        flagged = df.withColumn("_quarantined", missing)
        flagged.filter(~F.col("_quarantined")).drop("_quarantined").write.mode("overwrite").parquet(
            f"{staging}/{table}")
        flagged.filter(F.col("_quarantined")).drop("_quarantined").write.mode("overwrite").parquet(
            f"{staging}/_quarantine/table_name={table}")
        staged = spark.read.parquet(f"{staging}/{table}")
        quarantined = spark.read.parquet(f"{staging}/_quarantine/table_name={table}")
        both = (staged.select(F.lit(False).alias("_q"))
                .unionByName(quarantined.select(F.lit(True).alias("_q"))))
        counts.append(both.agg(F.count(F.lit(1)).alias("rows_read"),
                               F.count_if(~F.col("_q")).alias("rows_staged"),
                               F.count_if(F.col("_q")).alias("rows_quarantined"))
                      .select(F.lit(table).alias("table_name"), "rows_read", "rows_staged", "rows_quarantined"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def ingest_operational_tables(spark: SparkSession, source: str) -> DataFrame:
    """Stage the eleven operational tables with declared schemas and count quarantined rows."""
    return ingest_tables(spark, source, _fresh(spark, "ingest"))


def dedupe_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write each table without exact repeated rows; returns row, distinct and repeated counts."""
    tables = read_operational(spark, source)
    parts = []
    for table in OPERATIONAL_TABLES:
        tables[table].distinct().write.mode("overwrite").parquet(f"{target}/{table}")
        deduped = spark.read.parquet(f"{target}/{table}")
        both = (tables[table].select(F.lit(True).alias("_source"))
                .unionByName(deduped.select(F.lit(False).alias("_source"))))
        parts.append(both.agg(F.count_if(F.col("_source")).alias("row_count"),
                              F.count_if(~F.col("_source")).alias("distinct_rows"))
                     .select(F.lit(table).alias("table_name"), "row_count", "distinct_rows",
                             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dedupe_operational_rows(spark: SparkSession, source: str) -> DataFrame:
    """Measure and remove exact repeated rows of each operational table."""
    return dedupe_tables(spark, source, _fresh(spark, "dedupe"))


# Staging and publishing ---------------------------------------------------------------------------

def stage_audit_columns(spark: SparkSession, source: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                        backdate_days: int = 2) -> DataFrame:
    """The fact with the loaded flag and a load time back-dated by ``backdate_days``."""
    fact = StarBuild.from_source(spark, source).fact
    return add_audit_columns(fact, run_ts, backdate_days, loaded=True)


def load_watermark(spark: SparkSession, source: str) -> DataFrame:
    """The date of the latest load time of the staged fact, as one row."""
    staged = stage_audit_columns(spark, source)
    return staged.agg(F.to_date(F.max("load_ts")).alias("watermark"))


def rewind_load_watermark(spark: SparkSession, source: str, days: int = 1) -> DataFrame:
    """The staged fact with every load time moved back ``days`` days, so they load again."""
    staged = stage_audit_columns(spark, source)
    return staged.withColumn("load_ts", F.col("load_ts") - F.make_dt_interval(F.lit(days)))


def publish_dimensions(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER) -> DataFrame:
    """Stage the dimensions at the cut-over with audit columns, publish them, read dim_product back."""
    wh = Warehouse(spark, _fresh(spark, "publish-dimensions"))
    star = _cutover_star(spark, source, cutover)
    run_id = f"initial-{cutover.isoformat()}"
    load_ts = dt.datetime.combine(cutover, dt.time())
    for name in ("dim_calendar", "dim_store", "dim_product", "product_price", "dim_customer"):
        loads.stage_and_publish_dimension(wh, name, getattr(star, name), run_id, load_ts)
    return wh.read_state("warehouse/dim_product", run_id)


def publish_fact(spark: SparkSession, source: str) -> DataFrame:
    """Copy the staged fact to the warehouse by load batch; a retry leaves the same rows."""
    wh = Warehouse(spark, _fresh(spark, "publish-fact"))
    staged = stage_audit_columns(spark, source)
    wh.write_fact_batch(staged, "initial", area="staging")
    for _ in range(2):
        loads.publish_fact_batch(wh, loads._fact_batch(wh, "staging", "initial"), "initial")
    return wh.read_fact()


def publish_aggregates(spark: SparkSession, source: str) -> DataFrame:
    """Write the snapshots, roll-ups and shrunken dimensions; report row counts and orphan keys."""
    wh = Warehouse(spark, _fresh(spark, "publish-aggregates"))
    star = StarBuild.from_source(spark, source)
    d = loads.WarehouseDims(star.dim_calendar, star.dim_store, star.dim_product, star.dim_customer,
                            star.product_price, star.dim_category, star.dim_region)
    written = loads.write_aggregates(wh, star.written_fact, d)
    for name in ("dim_category", "dim_region"):
        wh.write_state(f"warehouse/{name}", getattr(star, name), "published")
        written[name] = wh.read_state(f"warehouse/{name}", "published")
    parents = {"calendar_key": d.dim_calendar, "store_key": d.dim_store, "customer_key": d.dim_customer,
               "category_key": written["dim_category"], "region_key": written["dim_region"]}
    rows = []
    for name, df in written.items():
        orphan = F.lit(False)
        joined = df
        for col, parent in parents.items():
            if col in df.columns and not name.startswith("dim_"):
                flag = f"_has_{col}"
                joined = joined.join(parent.select(col).withColumn(flag, F.lit(True)), col, "left")
                orphan = orphan | (F.col(col).isNotNull() & F.col(flag).isNull())
        rows.append(joined.agg(F.count(F.lit(1)).alias("row_count"),
                               F.count_if(orphan).alias("orphans"))
                    .select(F.lit(name).alias("table_name"), "row_count", "orphans"))
    empty = [(name, 0, 0) for name in loads.AGGREGATE_TABLES if name not in written]
    result = spark.createDataFrame(empty, "table_name string, row_count long, orphans long")
    for part in rows:
        result = result.unionByName(part)
    return result


def publish_unloaded_rows(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                          run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """After the initial load, stage the run date's rows unloaded and publish only those.

    The staged fact then holds published rows (loaded) and new rows (not loaded);
    publishing appends the new ones once and flags them. Returns the warehouse fact.
    """
    wh_root = _fresh(spark, "publish-unloaded")
    loads.initial_warehouse_load(spark, source, wh_root, cutover)
    wh = Warehouse(spark, wh_root)
    d = loads.WarehouseDims.read(wh)
    view = loads.MasterView.from_source(spark, source)
    batch_id = f"daily-{run_date.isoformat()}"
    rows = loads.daily_fact_rows(view, wh, run_date, d, [batch_id])
    load_ts = dt.datetime.combine(run_date, dt.time())
    wh.write_fact_batch(add_audit_columns(rows.select(*loads.FACT_COLUMNS), load_ts, loaded=False),
                        batch_id, area="staging")
    for _ in range(2):
        publish_unloaded(wh, load_ts)
    return wh.read_fact()


def publish_unloaded(wh: Warehouse, load_ts: dt.datetime) -> None:
    """Publish every staged batch that still holds unloaded rows, then flag it loaded."""
    staged = wh.read_fact("staging", with_batch=True)
    pending = [r["batch_id"] for r in staged.filter(~F.col("loaded")).select("batch_id").distinct().collect()]
    for batch_id in pending:
        batch = loads._fact_batch(wh, "staging", batch_id)
        loads.publish_fact_batch(wh, batch, batch_id)
        published = loads._fact_batch(wh, "warehouse", batch_id)
        wh.write_fact_batch(add_audit_columns(published, load_ts, loaded=True), batch_id, area="staging")


# Loads ---------------------------------------------------------------------------------------------

def initial_warehouse_load(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER) -> DataFrame:
    """Build the warehouse at the cut-over date in a fresh folder; returns the fact."""
    return loads.initial_warehouse_load(spark, source, _fresh(spark, "initial-load"), cutover)


def daily_fact_refresh(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                       run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Initial load at the cut-over, then the nightly fact load for ``run_date``."""
    root = _fresh(spark, "daily-refresh")
    loads.initial_warehouse_load(spark, source, root, cutover)
    return loads.daily_fact_refresh(spark, source, root, run_date)


def late_fact_refresh(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                      run_date: dt.date = DEFAULT_RUN_DATE, grain: str = "line") -> DataFrame:
    """Initial load, the daily load for ``run_date``, then the late lines of any date."""
    root = _fresh(spark, "late-refresh")
    loads.initial_warehouse_load(spark, source, root, cutover)
    loads.daily_fact_refresh(spark, source, root, run_date)
    return loads.late_fact_refresh(spark, source, root, run_date, grain)


def nightly_refresh(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                    run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Initial load at the cut-over, then the whole nightly job for ``run_date``."""
    root = _fresh(spark, "nightly")
    loads.initial_warehouse_load(spark, source, root, cutover)
    return loads.nightly_refresh(spark, source, root, run_date)


def nightly_refresh_period(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER, first: dt.date = dt.date(2020, 1, 1),
                           last: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Initial load at the cut-over, then all nightly runs of a period; returns what each night added."""
    root = _fresh(spark, "nights")
    loads.initial_warehouse_load(spark, source, root, cutover)
    return loads.nightly_refresh_period(spark, source, root, first, last)


def fact_reextraction(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER, run_date: dt.date = DEFAULT_RUN_DATE,
                      days: int = 1) -> DataFrame:
    """Initial load, then load times moved back by ``days`` and loaded again from there; returns the staged fact."""
    root = _fresh(spark, "reextraction")
    loads.initial_warehouse_load(spark, source, root, cutover)
    return loads.fact_reextraction(spark, source, root, run_date, days)


def fact_period_reload(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                       run_date: dt.date = DEFAULT_RUN_DATE, first: dt.date = dt.date(2019, 1, 1),
                       last: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Initial load and one nightly run, then the days of a past period loaded again; returns the fact."""
    root = _fresh(spark, "period-reload")
    loads.initial_warehouse_load(spark, source, root, cutover)
    loads.nightly_refresh(spark, source, root, run_date)
    return loads.fact_period_reload(spark, source, root, run_date, first, last)


def dimension_refresh(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                      run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Initial load, then the nightly dimension maintenance alone; returns the changed rows."""
    root = _fresh(spark, "dimension-refresh")
    loads.initial_warehouse_load(spark, source, root, cutover)
    return loads.dimension_refresh(spark, source, root, run_date)


def aggregate_refresh(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                      run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Initial load, the daily load for ``run_date``, then the touched aggregate days recomputed."""
    root = _fresh(spark, "aggregate-refresh")
    loads.initial_warehouse_load(spark, source, root, cutover)
    batch = loads.daily_fact_refresh(spark, source, root, run_date)
    wh = Warehouse(spark, root)
    return loads.refresh_aggregate_days(wh, loads.WarehouseDims.read(wh), batch, f"daily-{run_date}")


# Reports -------------------------------------------------------------------------------------------

def duplicate_key_report(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER) -> DataFrame:
    """Repeated or null natural keys of the operational tables and repeated dimension keys."""
    star = _cutover_star(spark, source, cutover)
    dims_ = {name: getattr(star, name) for name in
             ("dim_calendar", "dim_store", "dim_product", "dim_customer", "dim_category", "dim_region")}
    return checks.duplicate_key_report(star.tables, dims_)


def orphan_reference_report(spark: SparkSession, source: str) -> DataFrame:
    """Operational references without a parent row, and fact keys without a dimension row."""
    star = StarBuild.from_source(spark, source)
    dims_ = {"dim_customer": star.dim_customer, "dim_store": star.dim_store,
             "dim_product": star.dim_product, "dim_calendar": star.dim_calendar}
    return checks.orphan_reference_report(star.tables, star.written_fact, dims_)


def column_contract_violations(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER) -> DataFrame:
    """Declared column contract violations of the tables of the initial load."""
    star = _cutover_star(spark, source, cutover)
    tables = {name: getattr(star, name) for name in
              ("dim_calendar", "dim_store", "dim_product", "dim_customer", "product_price", "fact")}
    tables["fact_revenue"] = tables.pop("fact")
    return checks.column_contract_violations(tables)


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Line revenue against fact, rejects and both roll-ups, per revenue source."""
    star = StarBuild.from_source(spark, source)
    fact = star.written_fact
    return checks.revenue_reconciliation(
        star.lines, fact, star.rejects,
        agg.agg_by_category(fact, star.dim_product, star.dim_category),
        agg.agg_by_category_region(fact, star.dim_product, star.dim_category, star.dim_store, star.dim_region))


def warehouse_integrity_report(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER) -> DataFrame:
    """Key and column violations of a warehouse written by the initial load."""
    root = _fresh(spark, "integrity")
    loads.initial_warehouse_load(spark, source, root, cutover)
    wh = Warehouse(spark, root)
    return wh.read_state("warehouse/integrity", f"initial-{cutover.isoformat()}")


def fact_backfill_source(spark: SparkSession, source: str, revenue_source: str = REVENUE_WEEKLY) -> DataFrame:
    """A fact loaded without one revenue source, then that source backfilled, twice."""
    star = StarBuild.from_source(spark, source)
    fact = star.written_fact
    without = fact.filter(F.col("revenue_source") != F.lit(revenue_source))
    rows = fact.filter(F.col("revenue_source") == F.lit(revenue_source))
    once = facts.fact_backfill_source(without, rows)
    return facts.fact_backfill_source(once, rows)


def _write_historical_fact(spark: SparkSession, source: str, cutover: dt.date, end: dt.date) -> tuple[Warehouse, loads.WarehouseDims]:
    """Write the fact at the prices in force on each transaction's day; returns it with the dimensions of its keys."""
    view = MasterView.from_source(spark, source)
    initial = view.star(cutover)
    customers = customer_history(view, initial.dim_customer, cutover, end)
    products = product_history(view, initial.dim_product, cutover, end)
    prices = price_history(view, initial.product_price, products, cutover, end)
    star = StarBuild(spark, view.tables)
    fact = facts.fact_lookup_asof(star.lines, customers, star.dim_store, products, star.dim_calendar)
    wh = Warehouse(spark, _fresh(spark, "historical-prices"))
    wh.write_fact_batch(facts.fact_historical_prices(fact, prices, star.dim_calendar), "historical-prices")
    return wh, loads.WarehouseDims(star.dim_calendar, star.dim_store, products, customers, prices, dims.dim_category(products), star.dim_region)


def fact_historical_prices(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                           end: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Write the fact at the prices in force on each transaction's day, with its aggregates; returns it."""
    wh, d = _write_historical_fact(spark, source, cutover, end)
    loads.write_aggregates(wh, wh.read_fact(), d)
    return wh.read_fact()


def revenue_flat_table(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER, end: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Write the fact at historical prices as one flat table, with each line's attributes as they were on its day."""
    wh, d = _write_historical_fact(spark, source, cutover, end)
    target = wh.path("warehouse", "revenue_flat")
    flat_revenue(wh.read_fact(), d.dim_calendar, d.dim_customer, d.dim_store, d.dim_product).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def rebuild_equivalence_audit(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                              last_run: dt.date = dt.date(2020, 1, 3)) -> DataFrame:
    """Compare an initial load plus nightly runs with a fresh initial load at the last run date.

    Lines are compared on their natural key (tid, revenue source, product id) and units.
    One row per revenue source with the line counts on each side and the differences.
    """
    incremental_root = _fresh(spark, "rebuild-incremental")
    loads.initial_warehouse_load(spark, source, incremental_root, cutover)
    day = cutover
    while day < last_run:
        day = day + dt.timedelta(days=1)
        loads.nightly_refresh(spark, source, incremental_root, day)
    rebuilt_root = _fresh(spark, "rebuild-fresh")
    loads.initial_warehouse_load(spark, source, rebuilt_root, last_run)

    def natural_lines(root: str) -> DataFrame:
        wh = Warehouse(spark, root)
        products = spark.read.parquet(wh.path("warehouse", "dim_product")).select(
            "product_key", F.col("product_id").alias("productid")).distinct()
        return wh.read_fact().join(products, "product_key").select("tid", "revenue_source", "productid", "units")

    return _audit(natural_lines(incremental_root), natural_lines(rebuilt_root),
                  ["tid", "revenue_source", "productid"])


def _audit(inc: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    left = inc.withColumn("_in_incremental", F.lit(True)).withColumnRenamed("units", "incremental_units")
    right = fresh.withColumn("_in_rebuild", F.lit(True)).withColumnRenamed("units", "rebuild_units")
    both = left.join(right, key, "full")
    only_inc = F.col("_in_incremental") & F.col("_in_rebuild").isNull()
    only_fresh = F.col("_in_rebuild") & F.col("_in_incremental").isNull()
    differ = (F.col("_in_incremental") & F.col("_in_rebuild")
              & ~F.col("incremental_units").eqNullSafe(F.col("rebuild_units")))
    result = both.groupBy("revenue_source").agg(
        F.count_if(F.col("_in_incremental").isNotNull()).alias("incremental_lines"),
        F.count_if(F.col("_in_rebuild").isNotNull()).alias("rebuild_lines"),
        F.count_if(F.coalesce(only_inc, F.lit(False))).alias("only_incremental"),
        F.count_if(F.coalesce(only_fresh, F.lit(False))).alias("only_rebuild"),
        F.count_if(F.coalesce(differ, F.lit(False))).alias("units_differ"))
    return result.withColumn("equivalent", (F.col("only_incremental") == 0) & (F.col("only_rebuild") == 0)
                             & (F.col("units_differ") == 0))


def store_customers_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Different customers of each store by month and year, merged from sketches stored by month of arrival."""
    target = f"{shared_work_dir(spark, 'sketches')}/customers"
    star = StarBuild.from_source(spark, source)
    (customer_sketches(reports.fact_with_arrival(star)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("arrived").parquet(target))
    return customers_by_period(spark.read.parquet(target), star.dim_calendar)
