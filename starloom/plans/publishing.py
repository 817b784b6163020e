"""Dimension jobs that publish their result: new members, Type 2 merges, whole histories.

Each job writes the dimension at the cut-over to a fresh warehouse folder, stages the changed
state unloaded, publishes it, flags the staged rows loaded and returns what it reads back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import max_key
from starloom.model import DEFAULT_CUTOVER, DEFAULT_REPLAY_END, DEFAULT_RUN_DATE, RENTAL, SALES, start_of_day
from starloom.plans import history, loads
from starloom.plans.history import MasterView
from starloom.session import shared_work_dir
from starloom.sources.warehouse import Warehouse


def publish_state(wh: Warehouse, name: str, before: DataFrame, after: DataFrame, cutover: dt.date,
                  run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Publish a dimension as of the cut-over, then its state after a run; returns both as published."""
    old = loads.publish_dimension(wh, name, before, f"initial-{cutover.isoformat()}")
    new = loads.stage_and_publish_dimension(wh, name, after, f"dimensions-{run_date.isoformat()}",
                                            start_of_day(run_date))
    return old, new


def _with_added(spark: SparkSession, name: str, key: str, before: DataFrame, added: DataFrame,
                cutover: dt.date, run_date: dt.date) -> DataFrame:
    """Publish a dimension with ``added`` rows; returns those rows as published."""
    wh = Warehouse(spark, shared_work_dir(spark, "new-members"))
    old, new = publish_state(wh, name, before, before.unionByName(added), cutover, run_date)
    return new.filter(F.col(key) > max_key(old, key))


def _new_products(spark: SparkSession, source: str, cutover: dt.date, run_date: dt.date, product_type: str) -> DataFrame:
    view = MasterView.from_source(spark, source)
    before = view.star(cutover).dim_product
    added = history.add_new_products(view, before, run_date, product_type)
    return _with_added(spark, "dim_product", "product_key", before, added, cutover, run_date)


def new_sales_products(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                       run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Publish sold products the dimension has never seen, valid from the run date; returns them."""
    return _new_products(spark, source, cutover, run_date, SALES)


def new_rental_products(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                        run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Publish rented products the dimension has never seen, valid from the run date; returns them."""
    return _new_products(spark, source, cutover, run_date, RENTAL)


def new_customers(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                  run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Publish customers the dimension has never seen, valid from the run date; returns them."""
    view = MasterView.from_source(spark, source)
    before = view.star(cutover).dim_customer
    added = history.add_new_customers(view, before, run_date)
    return _with_added(spark, "dim_customer", "customer_key", before, added, cutover, run_date)


def _merged_products(spark: SparkSession, source: str, cutover: dt.date, run_date: dt.date, product_type: str) -> DataFrame:
    view = MasterView.from_source(spark, source)
    before = view.star(cutover).dim_product
    after = history.merge_products(view, before, run_date, product_type)
    return publish_state(Warehouse(spark, shared_work_dir(spark, "versions")), "dim_product", before, after, cutover, run_date)[1]


def scd2_product_sales(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                       run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The published product dimension after the sold-product Type 2 merge for the run date."""
    return _merged_products(spark, source, cutover, run_date, SALES)


def scd2_product_rental(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                        run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The published product dimension after the rented-product Type 2 merge for the run date."""
    return _merged_products(spark, source, cutover, run_date, RENTAL)


def scd2_customer(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                  run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The published customer dimension after the Type 2 merge for the run date."""
    view = MasterView.from_source(spark, source)
    before = view.star(cutover).dim_customer
    after = history.merge_customers(view, before, run_date)
    return publish_state(Warehouse(spark, shared_work_dir(spark, "versions")), "dim_customer", before, after, cutover, run_date)[1]


def published_changes(name: str, before: DataFrame, after: DataFrame, row_key: str, identity: Sequence[str]) -> DataFrame:
    """Rows of a published table that a run added or closed, told apart by ``identity``."""
    old = before.select(*identity, F.struct("valid_until", "status").alias("_old"))
    kind = (F.when(F.col("_old").isNull(), F.lit("added"))
            .when(F.col("_old") != F.struct("valid_until", "status"), F.lit("expired")))
    price_type = F.col("price_type") if "price_type" in after.columns else F.lit(None).cast("string")
    return (after.join(old, list(identity), "left").withColumn("change_kind", kind).filter(F.col("change_kind").isNotNull())
            .select(F.lit(name).alias("dimension"), F.col(row_key).alias("row_key"), price_type.alias("price_type"),
                    "change_kind", "valid_from", "valid_until", "status"))


def publish_dimension_changes(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                              end: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Publish the product, customer and price histories up to ``end``; returns the rows added or closed."""
    view = MasterView.from_source(spark, source)
    initial = view.star(cutover)
    products = history.product_history(view, initial.dim_product, cutover, end)
    tables = (
        ("dim_product", initial.dim_product, products, "product_key", ["product_key"]),
        ("dim_customer", initial.dim_customer, history.customer_history(view, initial.dim_customer, cutover, end),
         "customer_key", ["customer_key"]),
        ("product_price", initial.product_price, history.price_history(view, initial.product_price, products, cutover, end),
         "product_key", ["product_key", "price_type", "valid_from"]),
    )
    wh = Warehouse(spark, shared_work_dir(spark, "dimension-changes"))
    return reduce(DataFrame.unionByName, [
        published_changes(name, *publish_state(wh, name, before, after, cutover, end), row_key, identity)
        for name, before, after, row_key, identity in tables])
