"""Warehouse loads: the initial load, nightly fact and dimension refreshes, aggregate refresh.

Every job takes the source folder and the warehouse root explicitly and writes through
:class:`starloom.sources.warehouse.Warehouse`. Progress is kept by batch ids and the run
log instead of updating rows in place: the watermark and the set of loaded transactions
are read once, before anything is written, and always without the batches of the run
being written, so a retry after any failure rebuilds the same batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import add_audit_columns, money, transaction_kind
from starloom.functions.keys import assign_surrogate_keys, max_key
from starloom.model import (
    DEFAULT_CUTOVER, FACT_COLUMNS, KIND_RENTAL, KIND_SALE, REVENUE_DAILY, REVENUE_SALES, end_of_day, start_of_day,
)
from starloom.operators import aggregates as agg
from starloom.operators import dimensions as dims
from starloom.operators import facts
from starloom.operators.joins import checked_broadcast, lookup
from starloom.plans.build import StarBuild, visible_headers
from starloom.plans.checks import warehouse_integrity
from starloom.plans.history import (
    DimensionState, MasterView, customer_history, nightly_dimensions, price_history, prices_by_day, product_history,
)
from starloom.session import run_together, write_once
from starloom.sources.operational import read_operational
from starloom.sources.warehouse import NIGHTLY, Warehouse

AUDIT = ("loaded", "load_ts")
STATE_TABLES = ("dim_calendar", "dim_store", "dim_product", "dim_customer", "product_price",
                "dim_category", "dim_region")
AGGREGATE_TABLES = ("daily_store_snapshot", "snapshot_wide", "snapshot_local_category",
                    "agg_by_category", "agg_by_category_region")
LOADED_FACT_COLUMNS = (*FACT_COLUMNS, "load_ts")


@dataclass
class WarehouseDims:
    """The dimensions a fact load looks keys up in."""

    dim_calendar: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    product_price: DataFrame
    dim_category: DataFrame
    dim_region: DataFrame

    @classmethod
    def read(cls, wh: Warehouse, run_id: str | None = None) -> "WarehouseDims":
        def latest(table: str) -> DataFrame:
            return wh.read_state(f"warehouse/{table}", wh.state_run(f"warehouse/{table}", before=run_id))
        return cls(*[latest(t) for t in STATE_TABLES])


def stage_and_publish_dimension(wh: Warehouse, table: str, df: DataFrame, run_id: str, load_ts: dt.datetime) -> DataFrame:
    """Stage a dimension state unloaded, publish it without audit columns, then flag it loaded.

    Each step reads one location and writes another, so no write replaces its own input.
    """
    wh.write_state(f"staging/{table}", add_audit_columns(df, load_ts, loaded=False), run_id)
    published = publish_dimension(wh, table, wh.read_state(f"staging/{table}", run_id), run_id)
    wh.write_state(f"staging/{table}", add_audit_columns(published, load_ts, loaded=True), run_id)
    return published


def publish_dimension(wh: Warehouse, table: str, staged: DataFrame, run_id: str) -> DataFrame:
    """Copy a staged dimension to the warehouse with its keys and without audit columns."""
    wh.write_state(f"warehouse/{table}", staged.drop(*AUDIT), run_id)
    return wh.read_state(f"warehouse/{table}", run_id)


def stage_and_publish_fact(wh: Warehouse, rows: DataFrame, batch_id: str, load_ts: dt.datetime) -> DataFrame:
    """Stage a fact batch unloaded, publish it to the warehouse, then flag the staged copy loaded.

    Each write replaces only ``batch_id``, so a retry after a failure between any two
    steps ends with the same rows, never twice.
    """
    wh.write_fact_batch(add_audit_columns(rows.select(*FACT_COLUMNS), load_ts, loaded=False),
                        batch_id, area="staging")
    publish_fact_batch(wh, _fact_batch(wh, "staging", batch_id), batch_id)
    published = _fact_batch(wh, "warehouse", batch_id)
    wh.write_fact_batch(add_audit_columns(published, load_ts, loaded=True), batch_id, area="staging", is_copy=True)
    return _fact_batch(wh, "staging", batch_id)


def publish_fact_batch(wh: Warehouse, staged: DataFrame, batch_id: str) -> None:
    """Copy one staged batch to the warehouse fact without audit columns, replacing that batch."""
    wh.write_fact_batch(staged.drop(*AUDIT), batch_id, area="warehouse", is_copy=True)


def _fact_batch(wh: Warehouse, area: str, batch_id: str) -> DataFrame:
    return (wh.read_fact(area, with_batch=True)
            .filter(F.col("batch_id") == F.lit(batch_id)).drop("batch_id"))


def write_aggregates(wh: Warehouse, fact: DataFrame, dims_: WarehouseDims) -> dict[str, DataFrame]:
    """Compute and write the snapshots and roll-ups over the whole fact."""
    tables = aggregate_queries(fact, dims_)
    run_together([partial(wh.write_aggregate, name, df) for name, df in tables.items()])
    return {name: df for name in tables if (df := wh.read_aggregate(name)) is not None}


def aggregate_queries(fact: DataFrame, d: WarehouseDims) -> dict[str, DataFrame]:
    """The snapshots and roll-ups of ``fact``; the transactions that two of them sum up are written first."""
    flagged = write_once(agg.flagged_transactions(fact, d.dim_customer, d.dim_store, d.dim_product), "transactions")
    return {
        "daily_store_snapshot": agg.daily_store_snapshot(fact),
        "snapshot_wide": agg.widened(flagged),
        "snapshot_local_category": agg.local_and_category(flagged),
        "agg_by_category": agg.agg_by_category(fact, d.dim_product, d.dim_category),
        "agg_by_category_region": agg.agg_by_category_region(fact, d.dim_product, d.dim_category,
                                                             d.dim_store, d.dim_region),
    }


# Initial load --------------------------------------------------------------------------------

def initial_warehouse_load(spark: SparkSession, source: str, warehouse: str,
                           cutover: dt.date = DEFAULT_CUTOVER) -> DataFrame:
    """Build the warehouse at ``cutover``; returns the warehouse fact.

    Dimensions and prices come from the master state at the end of the cut-over day,
    all versions open from the start of history. Transactions that had arrived by the
    end of that day and are dated on or before it become fact rows; lines failing a
    lookup are written to the rejects with their reason. A rerun replaces every table.
    A warehouse that holds another cut-over or later runs is refused, since its facts would
    no longer fit the new dimensions; load into a new folder instead.
    """
    wh = Warehouse(spark, warehouse)
    run_id = f"initial-{cutover.isoformat()}"
    if wh.other_batches(run_id):
        raise ValueError(f"{warehouse} already holds other loads than {run_id}")
    load_ts = start_of_day(cutover)
    tables = read_operational(spark, source)
    star = StarBuild(spark, tables, end_of_day(cutover), visible_headers(cutover, cutover))
    built = {
        "dim_calendar": star.dim_calendar, "dim_store": star.dim_store, "dim_product": star.dim_product,
        "dim_customer": star.dim_customer, "product_price": star.product_price,
        "dim_category": star.dim_category, "dim_region": star.dim_region,
    }
    d = WarehouseDims(*run_together([
        partial(stage_and_publish_dimension, wh, name, built[name], run_id, load_ts) for name in STATE_TABLES]))
    judged = write_once(star.judged_of(d.dim_customer, d.dim_store, d.dim_product, d.dim_calendar), "lines")
    stage_and_publish_fact(wh, facts.accepted_lines(judged), run_id, load_ts)
    wh.write_state("warehouse/fact_rejects", facts.rejected_lines(judged), run_id)
    fact = wh.read_fact()
    write_aggregates(wh, fact, d)
    wh.write_state("warehouse/integrity", warehouse_integrity(wh, run_id), run_id)
    wh.record_run(run_id, "initial", cutover)
    return wh.read_fact()


# Nightly fact loads ----------------------------------------------------------------------------

def load_watermark(staged_fact: DataFrame | None) -> dt.date | None:
    """The date of the greatest load timestamp (one scalar to the driver); None if empty."""
    if staged_fact is None:
        return None
    value = staged_fact.agg(F.to_date(F.max("load_ts"))).first()[0]
    return value


def _with_tids_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` cut to the transactions in ``wanted``; where those are few, the others aren't even shuffled.

    Otherwise rows are dealt by ``tid``, as grouping and joining them needs in any case, and the others go before that.
    """
    ids, few = checked_broadcast(wanted.select("tid").distinct())
    if few:
        return rows.join(ids, "tid", "left_semi")
    return rows.repartition("tid").join(wanted.select("tid").hint("shuffle_hash"), "tid", "left_semi")


def _fact_rows(view: MasterView, run_date: dt.date, d: WarehouseDims, sales: tuple[DataFrame, DataFrame],
               rentals: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Fact rows of headers and their lines at the prices of ``run_date``, with the member versions of their day."""
    (sold, soldvia), (rented, rentvia) = [(facts.asof_headers(headers, d.dim_customer, d.dim_store, d.dim_calendar), lines)
                                          for headers, lines in (sales, rentals)]
    lines = facts.revenue_lines(sold, soldvia, rented, rentvia, view.product_state(run_date), view.rental_state(run_date),
                                header_extra=facts.HEADER_KEYS)
    return facts.fact_lookup_asof(lines, d.dim_customer, d.dim_store, d.dim_product, d.dim_calendar)


def _new_transactions(view: MasterView, wanted: Column, fact: DataFrame | None) -> list[tuple[DataFrame, DataFrame]]:
    """Headers and lines, of sales and of rentals, of the ``wanted`` transactions of which ``fact`` has no line.

    The headers are settled first, so that the line tables are cut to them before they are grouped.
    """
    def cut(header_table: str, line_table: str, kind: str) -> tuple[DataFrame, DataFrame]:
        headers = view.tables[header_table].filter(wanted)
        if fact is not None:
            headers = headers.join(fact.filter(transaction_kind() == F.lit(kind)).select("tid"), "tid", "left_anti")
        headers = write_once(headers, "headers")
        return headers, _with_tids_of(view.tables[line_table], headers)

    return [cut("sales_txn", "soldvia", KIND_SALE), cut("rental_txn", "rentvia", KIND_RENTAL)]


def _same_line(lines: DataFrame, known: DataFrame) -> Column:
    """Whether two rows are the same line of a transaction.

    Only ``tid`` is an equality, so a join keeps the lines dealt by ``tid``; a transaction has few lines to compare.
    """
    others = [lines[c].between(known[c], known[c]) for c in known.columns if c != "tid"]
    return reduce(lambda a, b: a & b, others, lines["tid"] == known["tid"])


def _missing_lines(view: MasterView, wanted: Column, fact: DataFrame,
                   dim_product: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Headers and lines, of sales and of rentals, that ``fact`` lacks, also where it has others of the transaction.

    Source lines of the ``wanted`` headers are matched to the loaded ones first, so only what is missing is
    written, grouped and priced.
    """
    product_ids = dim_product.select("product_key", F.col("product_id").alias("productid"))
    loaded = lookup(fact.select("tid", "revenue_source", "product_key"), product_ids, ["product_key"])
    source = F.col("revenue_source")
    sold = loaded.filter(source == F.lit(REVENUE_SALES)).select("tid", "productid")
    rented = loaded.filter(source != F.lit(REVENUE_SALES)).select(
        "tid", "productid", F.when(source == F.lit(REVENUE_DAILY), F.lit("D")).otherwise(F.lit("W")).alias("rentaltype"))

    def cut(header_table: str, line_table: str, known: DataFrame) -> tuple[DataFrame, DataFrame]:
        headers = view.tables[header_table].filter(wanted)
        lines = view.tables[line_table].join(headers.select("tid"), "tid", "left_semi")
        lines = write_once(lines.join(known, _same_line(lines, known), "left_anti"), "lines")
        return _with_tids_of(headers, lines), lines

    return [cut("sales_txn", "soldvia", sold), cut("rental_txn", "rentvia", rented)]


def daily_fact_rows(view: MasterView, wh: Warehouse, run_date: dt.date, d: WarehouseDims,
                    own_batches: list[str]) -> DataFrame:
    """Fact rows of transactions dated after the watermark, up to the run date, not yet loaded."""
    staged = wh.read_fact("staging", exclude_batches=own_batches)
    watermark = load_watermark(staged)
    cond = visible_headers(run_date, run_date)
    if watermark is not None:
        cond = cond & (F.col("tdate") > F.lit(watermark))
    fact = wh.read_fact("warehouse", exclude_batches=own_batches)
    return _fact_rows(view, run_date, d, *_new_transactions(view, cond, fact))


def late_fact_rows(view: MasterView, wh: Warehouse, run_date: dt.date, d: WarehouseDims,
                   own_batches: list[str], grain: str = "line") -> DataFrame:
    """Fact rows of lines of any date, visible by the run date, that the fact lacks."""
    wanted = visible_headers(run_date, run_date)
    fact = wh.read_fact("warehouse", exclude_batches=own_batches)
    if fact is None or grain == "transaction":
        found = _new_transactions(view, wanted, fact)
    else:
        found = _missing_lines(view, wanted, fact, d.dim_product)
    return _fact_rows(view, run_date, d, *found)


def night_fact_rows(view: MasterView, wh: Warehouse, run_date: dt.date, d: WarehouseDims,
                    own_batches: list[str]) -> tuple[DataFrame, DataFrame]:
    """All fact rows that a night adds, in one pass over the lines: those dated after the watermark, and the late ones."""
    watermark = load_watermark(wh.read_fact("staging", exclude_batches=own_batches))
    rows = write_once(late_fact_rows(view, wh, run_date, d, own_batches), "rows")
    since = F.lit(True) if watermark is None else F.col("full_date") > F.lit(watermark)
    days = F.broadcast(d.dim_calendar.filter(since).select("calendar_key"))
    return rows.join(days, "calendar_key", "left_semi"), rows.join(days, "calendar_key", "left_anti")


def daily_fact_refresh(spark: SparkSession, source: str, warehouse: str, run_date: dt.date,
                       dims_: WarehouseDims | None = None, run_id: str | None = None) -> DataFrame:
    """Load the run date's new transactions; returns the added rows with their load time.

    A load that is recorded complete, by itself or as part of the night's run, adds nothing.
    """
    wh = Warehouse(spark, warehouse)
    batch_id = f"daily-{run_date.isoformat()}"
    if _night_has(wh, batch_id, run_date):
        return _fact_batches(wh, [batch_id]).limit(0)
    run_id = run_id or f"daily-{run_date.isoformat()}"
    d = dims_ or WarehouseDims.read(wh, run_id)
    view = MasterView.from_source(spark, source)
    rows = daily_fact_rows(view, wh, run_date, d, [batch_id, f"late-{run_date.isoformat()}"])
    added = stage_and_publish_fact(wh, rows, batch_id, start_of_day(run_date)).select(*LOADED_FACT_COLUMNS)
    wh.record_run(batch_id, "daily", run_date)
    return added


def _night_has(wh: Warehouse, batch_id: str, run_date: dt.date) -> bool:
    return wh.is_complete(batch_id) or wh.night_is_complete(run_date)


def late_fact_refresh(spark: SparkSession, source: str, warehouse: str, run_date: dt.date,
                      grain: str = "line", dims_: WarehouseDims | None = None,
                      refresh_aggregates: bool = True) -> DataFrame:
    """Load lines that arrived after their day was loaded, under their own calendar key.

    As with the daily load, a second run for the same date adds nothing.
    """
    wh = Warehouse(spark, warehouse)
    batch_id = f"late-{run_date.isoformat()}"
    if _night_has(wh, batch_id, run_date):
        return _fact_batches(wh, [batch_id]).limit(0)
    d = dims_ or WarehouseDims.read(wh)
    view = MasterView.from_source(spark, source)
    rows = late_fact_rows(view, wh, run_date, d, [batch_id], grain)
    added = stage_and_publish_fact(wh, rows, batch_id, start_of_day(run_date)).select(*LOADED_FACT_COLUMNS)
    if refresh_aggregates:
        refresh_aggregate_days(wh, d, added, batch_id)
    wh.record_run(batch_id, "late", run_date)
    return added


def refresh_aggregate_days(wh: Warehouse, d: WarehouseDims, batch: DataFrame, run_id: str) -> DataFrame:
    """Recompute every aggregate for the calendar days ``batch`` touches; others stay as they are.

    Returns (aggregate, calendar_key, row_count) for each table and touched day.
    """
    # At most the days of the calendar; as literals they let the scan skip other days.
    days = [r["calendar_key"] for r in batch.select("calendar_key").distinct().collect()]
    touched = wh.spark.createDataFrame([(key,) for key in days], "calendar_key long")
    fact = wh.read_fact().filter(F.col("calendar_key").isin(days))
    counts = []
    tables = aggregate_queries(fact, d)
    run_together([partial(wh.refresh_aggregate_days, name, df, touched, run_id) for name, df in tables.items()])
    for name in tables:
        now = wh.read_aggregate(name)
        rows = touched.withColumn("count", F.lit(0)) if now is None else now.groupBy("calendar_key").count()
        counts.append(touched.join(rows, "calendar_key", "left")
                      .select(F.lit(name).alias("aggregate"), "calendar_key",
                              F.coalesce("count", F.lit(0)).cast("long").alias("row_count")))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def fact_period_reload(spark: SparkSession, source: str, warehouse: str, run_date: dt.date,
                       first: dt.date, last: dt.date) -> DataFrame:
    """Load the days ``first`` to ``last`` again from the sources; returns the whole fact with load times.

    All lines visible at ``run_date`` of transactions dated in the period take the place of what the
    fact has for those days, at the prices of ``run_date``. So corrected lines stand once, and removed
    ones disappear. The new rows count from the moment that the replacement is recorded, and the old
    ones until then. After that, the period's aggregates are recomputed. An interrupted reload is run again.
    """
    wh = Warehouse(spark, warehouse)
    d = WarehouseDims.read(wh)
    view = MasterView.from_source(spark, source)
    in_period = visible_headers(run_date, run_date) & F.col("tdate").between(F.lit(first), F.lit(last))
    rows = _fact_rows(view, run_date, d, *_new_transactions(view, in_period, None))
    days = d.dim_calendar.filter(F.col("full_date").between(F.lit(first), F.lit(last))).select("calendar_key")
    batch_id = wh.next_reload()
    wh.write_fact_batch(add_audit_columns(rows.select(*FACT_COLUMNS), start_of_day(run_date)), batch_id, area="staging")
    wh.write_fact_batch(wh.read_batch(batch_id, "staging").drop(*AUDIT), batch_id)
    wh.replace_days(batch_id, days)
    refresh_aggregate_days(wh, d, days, batch_id)
    return wh.read_fact("staging").select(*LOADED_FACT_COLUMNS)


# Nightly dimensions ------------------------------------------------------------------------------

def _extend_shrunken(existing: DataFrame, source: DataFrame, id_col: str, name_col: str,
                     key_col: str) -> DataFrame:
    """Add members first seen in ``source`` with keys above the maximum; existing keys stay."""
    fresh = source.join(existing.select(id_col), id_col, "left_anti")
    added = assign_surrogate_keys(fresh, [id_col], key_col, max_key(existing, key_col))
    return existing.unionByName(added.select(*existing.columns))


def dimension_refresh_run(spark: SparkSession, source: str, warehouse: str, run_date: dt.date,
                          run_id: str) -> tuple[WarehouseDims, DataFrame]:
    """Apply the nightly dimension merges for ``run_date`` and publish the new states.

    Returns the dimensions after the run and the changed or added rows.
    """
    wh = Warehouse(spark, warehouse)
    before = WarehouseDims.read(wh, run_id)
    view = MasterView.from_source(spark, source)
    state = nightly_dimensions(view, DimensionState(before.dim_product, before.dim_customer,
                                                    before.product_price), run_date)
    after = _publish_dimension_state(wh, before, state, run_id, start_of_day(run_date))
    return after, changed_rows(before, after)


def _publish_dimension_state(wh: Warehouse, before: WarehouseDims, state: DimensionState, run_id: str,
                             load_ts: dt.datetime) -> WarehouseDims:
    """Publish the versioned dimensions, and the categories with those first used in them."""
    product, customer, price = run_together([
        partial(stage_and_publish_dimension, wh, name, getattr(state, name), run_id, load_ts)
        for name in ("dim_product", "dim_customer", "product_price")])
    categories = dims.dim_category(product).select("category_id", "category_name")
    category = stage_and_publish_dimension(wh, "dim_category", _extend_shrunken(
        before.dim_category, categories, "category_id", "category_name", "category_key"), run_id, load_ts)
    return WarehouseDims(before.dim_calendar, before.dim_store, product, customer, price, category, before.dim_region)


def dimension_refresh(spark: SparkSession, source: str, warehouse: str, run_date: dt.date) -> DataFrame:
    """Nightly dimension maintenance alone; returns the changed or added rows, none on a second run."""
    wh = Warehouse(spark, warehouse)
    run_id = f"dimensions-{run_date.isoformat()}"
    if wh.is_complete(run_id):
        return wh.read_state("changes/dimensions", run_id).limit(0)
    _, changed = dimension_refresh_run(spark, source, warehouse, run_date, run_id)
    wh.write_state("changes/dimensions", changed, run_id)
    wh.record_run(run_id, "dimensions", run_date)
    return wh.read_state("changes/dimensions", run_id)


def changed_rows(before: WarehouseDims, after: WarehouseDims) -> DataFrame:
    """Rows of the product, customer and price tables that a run added or changed."""
    cols = ["valid_from", "valid_until", "status"]

    def diff(name: str, old: DataFrame, new: DataFrame, key: str, with_type: bool) -> DataFrame:
        price_type = F.col("price_type") if with_type else F.lit(None).cast("string")
        return new.subtract(old.select(*new.columns)).select(
            F.lit(name).alias("dimension"), F.col(key).alias("row_key"), price_type.alias("price_type"), *cols)

    return (diff("dim_product", before.dim_product, after.dim_product, "product_key", False)
            .unionByName(diff("dim_customer", before.dim_customer, after.dim_customer, "customer_key", False))
            .unionByName(diff("product_price", before.product_price, after.product_price, "product_key", True)))


def nightly_refresh(spark: SparkSession, source: str, warehouse: str, run_date: dt.date) -> DataFrame:
    """The nightly job: dimension changes, daily and late facts, then touched aggregate days.

    Returns the fact rows added by this run. A run recorded complete is not repeated;
    an interrupted one is redone from the previous completed state.
    """
    wh = Warehouse(spark, warehouse)
    run_id = f"nightly-{run_date.isoformat()}"
    daily_batch, late_batch = f"daily-{run_date.isoformat()}", f"late-{run_date.isoformat()}"
    if wh.night_is_complete(run_date):
        return _fact_batches(wh, [daily_batch, late_batch]).limit(0)
    d, _ = dimension_refresh_run(spark, source, warehouse, run_date, run_id)
    view = MasterView.from_source(spark, source)
    own = [daily_batch, late_batch]
    for batch_id, rows in zip(own, night_fact_rows(view, wh, run_date, d, own)):
        stage_and_publish_fact(wh, rows, batch_id, start_of_day(run_date))
    added = _fact_batches(wh, own)
    refresh_aggregate_days(wh, d, added, run_id).count()
    wh.record_run(run_id, NIGHTLY, run_date)
    return added


def _first_nights(view: MasterView, lines: DataFrame, d: WarehouseDims, first: dt.date) -> DataFrame:
    """Lines with ``night``, the first one from ``first`` on at which they load, and revenue at that night's prices.

    That is when their transaction is visible and dated, and their customer and product are known.
    """
    products = d.dim_product.groupBy(F.col("product_id").alias("productid"), "product_type").agg(F.min("valid_from").alias("_product_from"))
    known = lookup(lines.withColumn("product_type", facts.product_type_of()), products, ["productid", "product_type"])
    night = F.greatest(F.lit(first), F.to_date("entered_at"), "tdate", "_customer_from", "_product_from")
    priced = facts.asof_lookup(known.withColumn("night", night), prices_by_day(view), ["productid", "revenue_source"], "price", "night", how="left")
    return priced.withColumn("revenue", money(F.col("units") * F.col("price"))).select(*facts.LINE_COLUMNS, *facts.HEADER_KEYS, "night")


def _run_nights(wh: Warehouse, view: MasterView, first: dt.date, last: dt.date) -> None:
    """All nightly runs from ``first`` to ``last`` in one pass, from the state of the night before ``first``."""
    run_id = f"nights-{first.isoformat()}-{last.isoformat()}"
    before, eve = WarehouseDims.read(wh, run_id), first - dt.timedelta(days=1)
    customers = customer_history(view, before.dim_customer, eve, last)
    products = product_history(view, before.dim_product, eve, last)
    prices = price_history(view, before.product_price, products, eve, last)
    d = _publish_dimension_state(wh, before, DimensionState(products, customers, prices), run_id, start_of_day(last))
    fact = wh.read_fact("warehouse", exclude_batches=[run_id])
    missing = _missing_lines(view, visible_headers(last, last), fact, d.dim_product)
    since = d.dim_customer.groupBy(F.col("customer_id").alias("customerid")).agg(F.min("valid_from").alias("_customer_from"))
    (sold, soldvia), (rented, rentvia) = [
        (facts.asof_headers(lookup(headers, since, ["customerid"]), d.dim_customer, d.dim_store, d.dim_calendar), lines)
        for headers, lines in missing]
    lines = facts.revenue_lines(sold, soldvia, rented, rentvia, view.product_state(last), view.rental_state(last),
                                header_extra=("entered_at", "_customer_from", *facts.HEADER_KEYS))
    rows = facts.fact_lookup_asof(_first_nights(view, lines, d, first), d.dim_customer, d.dim_store, d.dim_product, d.dim_calendar,
                                  keep=("night",))
    work = wh.path("_work", run_id, "fact_rows")
    rows.write.mode("overwrite").parquet(work)
    rows = wh.spark.read.parquet(work)
    wh.write_fact_batch(rows.select(*FACT_COLUMNS), run_id)
    staged = add_audit_columns(rows, start_of_day(last), loaded=True).withColumn("load_ts", F.col("night").cast("timestamp_ntz"))
    wh.write_fact_batch(staged.drop("night"), run_id, area="staging")
    refresh_aggregate_days(wh, d, rows, run_id)
    wh.record_run(run_id, NIGHTLY, last, first)


def nightly_refresh_period(spark: SparkSession, source: str, warehouse: str, first: dt.date, last: dt.date) -> DataFrame:
    """Run the nightly job for every day from ``first`` to ``last``; returns (run_date, fact_rows, aggregate_days).

    The warehouse ends as after single runs in order, but each table is written once: dimension
    histories are replayed, and each line is given the first night at which it would load. Nights that are
    recorded complete are not repeated. An interrupted period is redone from the state before it.
    """
    wh = Warehouse(spark, warehouse)
    start = first
    while start <= last and wh.night_is_complete(start):
        start += dt.timedelta(days=1)
    if start <= last and not any(r["run_date"] == start - dt.timedelta(days=1) for r in wh.completed_runs()):
        nightly_refresh(spark, source, warehouse, start)  # days without a run lie before it; this night takes them in
        wh, start = Warehouse(spark, warehouse), start + dt.timedelta(days=1)
    if start <= last:
        _run_nights(wh, MasterView.from_source(spark, source), start, last)
    nights = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("run_date"))
    added = (wh.read_fact("staging").withColumn("run_date", F.to_date("load_ts")).filter(F.col("run_date").between(F.lit(first), F.lit(last)))
             .groupBy("run_date", "calendar_key").agg(F.count("*").alias("n"))
             .groupBy("run_date").agg(F.sum("n").alias("fact_rows"), F.count("*").alias("aggregate_days")))
    return nights.join(added, "run_date", "left").select(
        "run_date", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), F.coalesce("aggregate_days", F.lit(0)).alias("aggregate_days"))


def fact_reextraction(spark: SparkSession, source: str, warehouse: str, run_date: dt.date, days: int) -> DataFrame:
    """Move all load times back by ``days`` and load from there again; returns the whole staged fact.

    Transactions of the last loaded days that arrived later enter the fact so. A second run for
    the same date neither moves load times nor adds rows.
    """
    wh = Warehouse(spark, warehouse)
    wh.rewind(f"before-{run_date.isoformat()}", days)
    daily_fact_refresh(spark, source, warehouse, run_date)
    return wh.read_fact("staging").select(*LOADED_FACT_COLUMNS)


def _fact_batches(wh: Warehouse, batches: list[str]) -> DataFrame:
    return (wh.read_fact("staging", with_batch=True)
            .filter(F.col("batch_id").isin(*batches)).select(*LOADED_FACT_COLUMNS))
