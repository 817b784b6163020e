"""Dimension maintenance jobs of the retail warehouse: new members, Type 2 merges, prices.

Standalone jobs start from the dimensions of the initial load at ``cutover`` (end of
day) and apply one run date. :class:`DimensionState` carries the product, customer
and price tables through the nightly sequence of merges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import assign_surrogate_keys, max_key
from starloom.model import (
    CUSTOMER_TRACKED, DEFAULT_CUTOVER, DEFAULT_REPLAY_END, DEFAULT_RUN_DATE, PRICE_DAILY, PRICE_SALES,
    PRICE_WEEKLY, PRODUCT_TRACKED, RENTAL, REVENUE_DAILY, REVENUE_SALES, REVENUE_WEEKLY, SALES, end_of_day,
)
from starloom.operators import dimensions as dims
from starloom.operators import scd
from starloom.operators.state import master_state
from starloom.plans.build import StarBuild
from starloom.sources.operational import read_operational

PRODUCT_KEY = ("product_id", "product_type")


def _is_type(product_type: str):
    return F.col("product_type") == F.lit(product_type)


@dataclass
class DimensionState:
    """The versioned product, customer and price tables between nightly runs."""

    dim_product: DataFrame
    dim_customer: DataFrame
    product_price: DataFrame


class MasterView:
    """Master states and dimension candidates of one source folder at the end of a day."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.tables = tables

    @classmethod
    def from_source(cls, spark: SparkSession, location: str) -> "MasterView":
        return cls(spark, read_operational(spark, location))

    def star(self, day: dt.date | None) -> StarBuild:
        return StarBuild(self.spark, self.tables, end_of_day(day) if day else None)

    def product_state(self, day: dt.date) -> DataFrame:
        return master_state(self.tables["product"], "productid", as_of=end_of_day(day))

    def rental_state(self, day: dt.date) -> DataFrame:
        return master_state(self.tables["rental_product"], "productid", as_of=end_of_day(day))

    def product_candidates(self, day: dt.date, product_type: str) -> DataFrame:
        state = self.product_state(day) if product_type == SALES else self.rental_state(day)
        return dims.product_members(state, self.tables["vendor"], self.tables["category"], product_type)

    def customer_candidates(self, day: dt.date) -> DataFrame:
        return dims.customer_members(master_state(self.tables["shopper"], "customerid", as_of=end_of_day(day)))

    def initial_state(self, cutover: dt.date) -> DimensionState:
        star = self.star(cutover)
        return DimensionState(star.dim_product, star.dim_customer, star.product_price)


# Detection and new members ---------------------------------------------------------------

def detect_product_changes(view: MasterView, dim_product: DataFrame, run_date: dt.date) -> DataFrame:
    """Products whose state at ``run_date`` differs from their current row, or that are unseen."""
    current = dim_product.filter(F.col("status") == F.lit("C")).select(*PRODUCT_KEY, *PRODUCT_TRACKED)
    found = [scd.detect_changes(current.filter(_is_type(t)), view.product_candidates(run_date, t),
                                PRODUCT_KEY, PRODUCT_TRACKED) for t in (SALES, RENTAL)]
    return found[0].unionByName(found[1]).select(*PRODUCT_KEY, "change_kind")


def add_new_products(view: MasterView, dim_product: DataFrame, run_date: dt.date,
                     product_type: str) -> DataFrame:
    """Added rows for products of one type the dimension has never seen."""
    return scd.new_members(dim_product, view.product_candidates(run_date, product_type), PRODUCT_KEY,
                           "product_key", run_date, scope=_is_type(product_type))


def add_new_customers(view: MasterView, dim_customer: DataFrame, run_date: dt.date) -> DataFrame:
    """Added rows for customers first seen on or before ``run_date``."""
    return scd.new_members(dim_customer, view.customer_candidates(run_date), ["customer_id"],
                           "customer_key", run_date)


def add_new_sales_prices(view: MasterView, prices: DataFrame, dim_product: DataFrame,
                         run_date: dt.date) -> DataFrame:
    """Unit prices for current sold keys without one, when the state still matches the key's row."""
    priced = prices.filter(F.col("price_type") == F.lit(PRICE_SALES)).select("product_key").distinct()
    keys = (dim_product.filter((F.col("status") == F.lit("C")) & _is_type(SALES))
            .join(priced, "product_key", "left_anti"))
    state = view.product_state(run_date).select(
        F.col("productid").alias("_id"), F.col("productname").alias("_name"),
        F.col("vendorid").alias("_vendor"), F.col("categoryid").alias("_category"),
        F.col("productprice").alias("price"))
    match = ((F.col("product_id") == F.col("_id")) & F.col("product_name").eqNullSafe(F.col("_name"))
             & F.col("vendor_id").eqNullSafe(F.col("_vendor")) & F.col("category_id").eqNullSafe(F.col("_category")))
    rows = (keys.join(state, match).filter(F.col("price").isNotNull())
            .select("product_key", "price", F.lit(PRICE_SALES).alias("price_type")))
    return rows.withColumns({"valid_from": F.lit(run_date).cast("date"),
                             "valid_until": F.lit(dt.date(2030, 1, 1)).cast("date"),
                             "status": F.lit("C")})


def add_new_rental_prices(view: MasterView, added: DataFrame, run_date: dt.date) -> DataFrame:
    """Daily and weekly prices for newly added rental keys."""
    state = view.rental_state(run_date).select(F.col("productid").alias("product_id"),
                                               F.col("productpricedaily").alias("daily"),
                                               F.col("productpriceweekly").alias("weekly"))
    rows = dims.rental_price_rows(added.select("product_key", "product_id").join(state, "product_id")
                                  .select("product_key", "daily", "weekly"))
    return rows.withColumns({"valid_from": F.lit(run_date).cast("date"),
                             "valid_until": F.lit(dt.date(2030, 1, 1)).cast("date"),
                             "status": F.lit("C")})


# Type 2 merges -----------------------------------------------------------------------------

def merge_products(view: MasterView, dim_product: DataFrame, run_date: dt.date,
                   product_type: str) -> DataFrame:
    """Type 2 merge of one product type for ``run_date``; the other type is left as it is."""
    return scd.scd2_merge(dim_product, view.product_candidates(run_date, product_type), PRODUCT_KEY,
                          PRODUCT_TRACKED, "product_key", run_date, scope=_is_type(product_type))


def merge_customers(view: MasterView, dim_customer: DataFrame, run_date: dt.date) -> DataFrame:
    """Type 2 merge of customers on name and zip for ``run_date``."""
    return scd.scd2_merge(dim_customer, view.customer_candidates(run_date), ["customer_id"],
                          CUSTOMER_TRACKED, "customer_key", run_date)


def merge_sales_prices(view: MasterView, prices: DataFrame, dim_product: DataFrame,
                       run_date: dt.date) -> DataFrame:
    """Version unit sales prices against the current sold keys and their states."""
    current = dim_product.filter((F.col("status") == F.lit("C")) & _is_type(SALES))
    wanted = (current.select("product_key", "product_id")
              .join(view.product_state(run_date).select(F.col("productid").alias("product_id"),
                                                        F.col("productprice").alias("wanted")), "product_id"))
    return scd.price_merge(prices, wanted, current, PRICE_SALES, run_date)


def merge_rental_prices(view: MasterView, prices: DataFrame, dim_product: DataFrame,
                        run_date: dt.date) -> DataFrame:
    """Version daily and weekly rental prices, each type on its own."""
    current = dim_product.filter((F.col("status") == F.lit("C")) & _is_type(RENTAL))
    state = view.rental_state(run_date).select(F.col("productid").alias("product_id"),
                                               F.col("productpricedaily").alias("daily"),
                                               F.col("productpriceweekly").alias("weekly"))
    keyed = current.select("product_key", "product_id").join(state, "product_id")
    daily = scd.price_merge(prices, keyed.select("product_key", F.col("daily").alias("wanted")),
                            current, PRICE_DAILY, run_date)
    return scd.price_merge(daily, keyed.select("product_key", F.col("weekly").alias("wanted")),
                           current, PRICE_WEEKLY, run_date)


def nightly_dimensions(view: MasterView, state: DimensionState, run_date: dt.date) -> DimensionState:
    """Customers, sold and rented products, then their prices, for one run date."""
    customers = merge_customers(view, state.dim_customer, run_date)
    products = merge_products(view, state.dim_product, run_date, SALES)
    products = merge_products(view, products, run_date, RENTAL)
    prices = merge_sales_prices(view, state.product_price, products, run_date)
    prices = merge_rental_prices(view, prices, products, run_date)
    return DimensionState(products, customers, prices)


# History replay ----------------------------------------------------------------------------

def _daily(log: DataFrame, key: str, start: dt.date, end: dt.date) -> DataFrame:
    """End-of-day states per member and day with a save, for days after ``start`` up to ``end``."""
    window = log.filter((F.col("updated_at") > F.lit(end_of_day(start)))
                        & (F.col("updated_at") <= F.lit(end_of_day(end))))
    window = window.withColumn("day", F.to_date("updated_at"))
    return master_state(window, [key, "day"]).withColumn("day", F.to_date("updated_at"))


def customer_history(view: MasterView, initial: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Customer dimension after one merge per day from ``start`` + 1 to ``end``."""
    daily = _daily(view.tables["shopper"], "customerid", start, end)
    states = daily.select(F.col("customerid").alias("customer_id"), F.col("customername").alias("customer_name"),
                          F.col("customerzip").alias("customer_zip"), "day")
    return scd.replay_history(initial, states, ["customer_id"], CUSTOMER_TRACKED, "customer_key",
                              ["day", "customer_id"])


def product_history(view: MasterView, initial: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Product dimension after the sold and rented product merges of each day in the period."""
    parts = [_members_by_day(_daily(view.tables[table], "productid", start, end), view, product_type)
             for table, product_type in (("product", SALES), ("rental_product", RENTAL))]
    states = parts[0].unionByName(parts[1])
    type_rank = F.when(_is_type(SALES), F.lit(0)).otherwise(F.lit(1))
    return scd.replay_history(initial, states, PRODUCT_KEY, PRODUCT_TRACKED, "product_key",
                              [F.col("day"), type_rank, F.col("product_id")])


def price_history(view: MasterView, initial: DataFrame, products: DataFrame, start: dt.date,
                  end: dt.date) -> DataFrame:
    """Price table after the price merges of each day; ``products`` is the product history of the period."""
    def prices(table: str, column: str, price_type: str, product_type: str) -> DataFrame:
        return _daily(view.tables[table], "productid", start, end).select(
            F.col("productid").alias("product_id"), F.lit(product_type).alias("product_type"),
            F.lit(price_type).alias("price_type"), "day", F.col(column).alias("price"))

    daily = (prices("product", "productprice", PRICE_SALES, SALES)
             .unionByName(prices("rental_product", "productpricedaily", PRICE_DAILY, RENTAL))
             .unionByName(prices("rental_product", "productpriceweekly", PRICE_WEEKLY, RENTAL)))
    return scd.replay_prices(initial, daily, products, PRODUCT_KEY)


def prices_by_day(view: MasterView) -> DataFrame:
    """Prices of the masters with the days that each was in force: (productid, revenue_source, price, eff_from, eff_until).

    A day's last save counts. The latest price has no end.
    """
    parts = (("product", "productprice", REVENUE_SALES), ("rental_product", "productpricedaily", REVENUE_DAILY),
             ("rental_product", "productpriceweekly", REVENUE_WEEKLY))
    logs = {table: master_state(view.tables[table].withColumn("day", F.to_date("updated_at")), ["productid", "day"])
            for table in ("product", "rental_product")}
    prices = reduce(DataFrame.unionByName, [logs[table].select("productid", F.lit(source).alias("revenue_source"), F.col(column).alias("price"),
                                                               F.col("day").alias("eff_from")) for table, column, source in parts])
    order = Window.partitionBy("productid", "revenue_source").orderBy("eff_from")
    return prices.withColumn("eff_until", F.date_sub(F.lead("eff_from").over(order), 1))


def _members_by_day(daily: DataFrame, view: MasterView, product_type: str) -> DataFrame:
    vendors = view.tables["vendor"].select("vendorid", "vendorname")
    categories = F.broadcast(view.tables["category"].select("categoryid", "categoryname"))
    return (daily.join(vendors, "vendorid").join(categories, "categoryid")
            .select(F.col("productid").alias("product_id"), F.col("productname").alias("product_name"),
                    F.col("vendorid").alias("vendor_id"), F.col("vendorname").alias("vendor_name"),
                    F.col("categoryid").alias("category_id"), F.col("categoryname").alias("category_name"),
                    F.lit(product_type).alias("product_type"), "day"))


# Jobs over a source folder -------------------------------------------------------------------

def scd2_detect_changes(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                        run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Products whose master state at the run date differs from the dimension, or are unseen."""
    view = MasterView.from_source(spark, source)
    return detect_product_changes(view, view.star(cutover).dim_product, run_date)


def new_sales_prices(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                     run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Unit sales prices for current sold keys that have none."""
    view = MasterView.from_source(spark, source)
    star = view.star(cutover)
    added = add_new_products(view, star.dim_product, run_date, SALES)
    return add_new_sales_prices(view, star.price_sales, star.dim_product.unionByName(added), run_date)


def new_rental_prices(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                      run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Daily and weekly prices for the rental keys just added."""
    view = MasterView.from_source(spark, source)
    added = add_new_products(view, view.star(cutover).dim_product, run_date, RENTAL)
    return add_new_rental_prices(view, added, run_date)


def customer_keys(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                  known_by: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Keys of every customer known by ``known_by``: existing keys kept, new ones numbered above."""
    view = MasterView.from_source(spark, source)
    existing = view.star(cutover).dim_customer.select("customer_id", "customer_key")
    known = view.customer_candidates(known_by).select("customer_id")
    fresh = known.join(existing, "customer_id", "left_anti")
    added = assign_surrogate_keys(fresh, ["customer_id"], "customer_key", max_key(existing, "customer_key"))
    return existing.unionByName(added.select("customer_id", "customer_key"))


def scd2_price_sales(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                     run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The price table after versioning unit sales prices for the run date."""
    view = MasterView.from_source(spark, source)
    star = view.star(cutover)
    products = merge_products(view, star.dim_product, run_date, SALES)
    return merge_sales_prices(view, star.product_price, products, run_date)


def scd2_price_rental(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                      run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The price table after versioning daily and weekly rental prices for the run date."""
    view = MasterView.from_source(spark, source)
    star = view.star(cutover)
    products = merge_products(view, star.dim_product, run_date, RENTAL)
    return merge_rental_prices(view, star.product_price, products, run_date)


def _both_product_merges(view: MasterView, cutover: dt.date, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    before = view.star(cutover).dim_product
    after = merge_products(view, merge_products(view, before, run_date, SALES), run_date, RENTAL)
    return before, after


def multi_version_members(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                          run_date: dt.date = DEFAULT_RUN_DATE, type_prefix: str = "S") -> DataFrame:
    """Product ids with more than one row of a type after the run date's product merges."""
    view = MasterView.from_source(spark, source)
    return scd.multi_version_members(_both_product_merges(view, cutover, run_date)[1], type_prefix)


def scd2_expire_superseded(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                           run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The warehouse product dimension after closing rows that staging has superseded."""
    view = MasterView.from_source(spark, source)
    warehouse, staged = _both_product_merges(view, cutover, run_date)
    return scd.expire_superseded(warehouse, staged, PRODUCT_KEY, "product_key").select(
        "product_key", "product_id", "product_type", "valid_from", "valid_until", "status")


def scd2_history_replay(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                        end: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Customer Type 2 history from the cut-over to ``end``, one merge per day."""
    view = MasterView.from_source(spark, source)
    return customer_history(view, view.star(cutover).dim_customer, cutover, end)


def scd2_product_history_replay(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                                end: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Product Type 2 history from the cut-over to ``end``, one pair of merges per day."""
    view = MasterView.from_source(spark, source)
    return product_history(view, view.star(cutover).dim_product, cutover, end)


def scd2_price_history_replay(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                              end: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """Sales and rental price history from the cut-over to ``end``, one pair of merges per day."""
    view = MasterView.from_source(spark, source)
    initial = view.star(cutover)
    products = product_history(view, initial.dim_product, cutover, end)
    return price_history(view, initial.product_price, products, cutover, end)
