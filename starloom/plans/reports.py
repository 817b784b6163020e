"""Read-only warehouse queries over a folder of operational tables.

Each function takes a session and the source folder and returns a lazy DataFrame.
Dimensions default to the master state at the end of the default cut-over day; the
fact and everything derived from it default to the latest master state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import (
    DEFAULT_CUTOVER, DEFAULT_REPLAY_END, FEATURED_CATEGORY, HIGH_VALUE_THRESHOLD, PRICE_TYPE_SOURCE,
    REVENUE_DAILY, REVENUE_SALES, REVENUE_WEEKLY, end_of_day,
)
from starloom.operators import aggregates as agg
from starloom.operators import analysis
from starloom.operators import dimensions as dims
from starloom.operators import facts
from starloom.operators.similarity import similar_names
from starloom.plans.build import StarBuild
from starloom.plans.history import MasterView, customer_history, product_history

DEFAULT_AS_OF = end_of_day(DEFAULT_CUTOVER)


def _star(spark: SparkSession, source: str, as_of: dt.datetime | None) -> StarBuild:
    return StarBuild.from_source(spark, source, as_of)


# Dimensions -----------------------------------------------------------------------------

def dim_store(spark: SparkSession, source: str) -> DataFrame:
    """Store dimension with the region flattened in."""
    return _star(spark, source, None).dim_store


def dim_customer(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension from the shopper state at ``as_of``."""
    return _star(spark, source, as_of).dim_customer


def dim_product_sales(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sold products with vendor and category flattened in."""
    return _star(spark, source, as_of).sales_members


def dim_product_rental(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rented products with vendor and category flattened in."""
    return _star(spark, source, as_of).rental_members


def dim_product(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One product dimension for sold and rented goods."""
    return _star(spark, source, as_of).dim_product


def price_sales(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unit sales price rows, one per sold product key."""
    return _star(spark, source, as_of).price_sales


def price_rental(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily and weekly rental price rows per rented product key."""
    return _star(spark, source, as_of).price_rental


def dim_category(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Shrunken category dimension of the product dimension."""
    return _star(spark, source, as_of).dim_category


def dim_region(spark: SparkSession, source: str) -> DataFrame:
    """Shrunken region dimension of the store dimension."""
    return _star(spark, source, None).dim_region


def distinct_dimension_members(spark: SparkSession, source: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product dimension rows without the surrogate key, de-duplicated, with their copy count."""
    return dims.distinct_members(_star(spark, source, as_of).dim_product, "product_key")


# Lines and fact -------------------------------------------------------------------------

def revenue_lines(spark: SparkSession, source: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Priced sales, daily-rental and weekly-rental lines with natural keys."""
    return _star(spark, source, as_of).lines


def _lines_of(spark: SparkSession, source: str, revenue_source: str,
              as_of: dt.datetime | None) -> DataFrame:
    star = _star(spark, source, as_of)
    if revenue_source == REVENUE_SALES:
        return facts.sales_lines(star.headers("sales_txn"), star.tables["soldvia"], star.product_state)
    rental_type = "D" if revenue_source == REVENUE_DAILY else "W"
    return facts.rental_lines(star.headers("rental_txn"), star.tables["rentvia"], star.rental_state,
                        rental_types=(rental_type,))


def sales_lines(spark: SparkSession, source: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Sales lines joined to their header, priced at the product's present price."""
    return _lines_of(spark, source, REVENUE_SALES, as_of)


def daily_rental_lines(spark: SparkSession, source: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rental lines by the day, priced at the daily rate."""
    return _lines_of(spark, source, REVENUE_DAILY, as_of)


def weekly_rental_lines(spark: SparkSession, source: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rental lines by the week, priced at the weekly rate."""
    return _lines_of(spark, source, REVENUE_WEEKLY, as_of)


def fact_revenue(spark: SparkSession, source: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The revenue fact with surrogate keys."""
    return _star(spark, source, as_of).fact


def fact_rejects(spark: SparkSession, source: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Source lines that do not become fact rows, with the first failing reason."""
    return _star(spark, source, as_of).rejects


# Snapshots and roll-ups -------------------------------------------------------------------

def daily_store_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Per store and day: total revenue, distinct transactions, revenue per transaction."""
    return agg.daily_store_snapshot(_star(spark, source, None).fact)


def daily_store_snapshot_approx(spark: SparkSession, source: str) -> DataFrame:
    """The daily store snapshot with a sketch-based distinct transaction count."""
    return agg.daily_store_snapshot_approx(_star(spark, source, None).fact)


def transaction_totals(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per store, day and transaction."""
    return agg.transaction_totals(_star(spark, source, None).fact)


def snapshot_local_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Per store-day revenue and transactions of local customers."""
    star = _star(spark, source, None)
    return agg.snapshot_local_revenue(star.fact_with_zip, star.dim_customer, star.dim_store)


def snapshot_category_units(spark: SparkSession, source: str, category: str = FEATURED_CATEGORY) -> DataFrame:
    """Per store-day units sold of the featured category, sales only."""
    star = _star(spark, source, None)
    return agg.snapshot_category_units(star.fact, star.dim_product, category)


def snapshot_category_revenue(spark: SparkSession, source: str, category: str = FEATURED_CATEGORY) -> DataFrame:
    """Per store-day revenue and units of the featured category, rentals included."""
    star = _star(spark, source, None)
    return agg.snapshot_category_revenue(star.fact, star.dim_product, category)


def snapshot_high_value_count(spark: SparkSession, source: str,
                              threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Per store-day count of transactions above the threshold."""
    return agg.snapshot_high_value_count(agg.transaction_totals(_star(spark, source, None).fact), threshold)


def snapshot_wide(spark: SparkSession, source: str) -> DataFrame:
    """The daily snapshot widened with local revenue, featured units and the high-value count."""
    star = _star(spark, source, None)
    return agg.snapshot_wide(star.fact_with_zip, star.dim_customer, star.dim_store, star.dim_product)


def snapshot_local_category(spark: SparkSession, source: str) -> DataFrame:
    """Local and featured-category revenue side by side per store-day."""
    star = _star(spark, source, None)
    return agg.snapshot_local_category(star.fact_with_zip, star.dim_customer, star.dim_store, star.dim_product)


def agg_by_category(spark: SparkSession, source: str) -> DataFrame:
    """One-way aggregate by day, customer, store, category and revenue source."""
    star = _star(spark, source, None)
    return agg.agg_by_category(star.fact, star.dim_product, star.dim_category)


def agg_by_category_region(spark: SparkSession, source: str) -> DataFrame:
    """Two-way aggregate by day, customer, region, category and revenue source."""
    star = _star(spark, source, None)
    return agg.agg_by_category_region(star.fact, star.dim_product, star.dim_category,
                                      star.dim_store, star.dim_region)


def category_levels(spark: SparkSession, source: str) -> DataFrame:
    """Units and revenue by day, category and revenue source at three levels: store, region, all stores."""
    star = _star(spark, source, None)
    return agg.category_levels(star.fact, star.dim_product, star.dim_category, star.dim_store, star.dim_region)


# Lookup variants ----------------------------------------------------------------------------

def fact_lookup_contains(spark: SparkSession, source: str) -> DataFrame:
    """The fact built with a label-contains-type product lookup on the same product id."""
    star = _star(spark, source, None)
    return facts.fact_lookup_contains(star.lines, star.dim_customer, star.dim_store,
                                      star.dim_product, star.dim_calendar)


def fact_lookup_prefix(spark: SparkSession, source: str) -> DataFrame:
    """The fact built with a first-letter and Daily/Weekly-prefix product lookup."""
    star = _star(spark, source, None)
    return facts.fact_lookup_prefix(star.lines, star.dim_customer, star.dim_store,
                                    star.dim_product, star.dim_calendar)


def fact_lookup_asof(spark: SparkSession, source: str, cutover: dt.date = DEFAULT_CUTOVER,
                     end: dt.date = DEFAULT_REPLAY_END) -> DataFrame:
    """The fact looked up against Type 2 customer and product histories, by transaction date."""
    view = MasterView.from_source(spark, source)
    initial = view.star(cutover)
    customers = customer_history(view, initial.dim_customer, cutover, end)
    products = product_history(view, initial.dim_product, cutover, end)
    star = StarBuild(spark, view.tables, None)
    return facts.fact_lookup_asof(star.lines, customers, star.dim_store, products, star.dim_calendar)


def fact_reprice(spark: SparkSession, source: str, price_type: str = "Weekly Rental Price") -> DataFrame:
    """The fact with one revenue source restated from the current rows of the price table."""
    star = _star(spark, source, None)
    return facts.fact_reprice(star.fact, star.product_price, price_type, PRICE_TYPE_SOURCE[price_type])


# Analyses -------------------------------------------------------------------------------

def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    """How many customers of each first month come back in later months, and the revenue they bring."""
    star = _star(spark, source, None)
    return analysis.customer_retention(star.fact, star.dim_calendar)


def products_bought_together(spark: SparkSession, source: str, least_receipts: int = 5) -> DataFrame:
    """Products that are often on one receipt, and how much more often than by chance."""
    return analysis.products_bought_together(_star(spark, source, None).fact, least_receipts)


def fact_with_arrival(star: StarBuild) -> DataFrame:
    """The fact with the date of each line and the time ``entered_at`` when its receipt arrived."""
    return star.fact_of(star.dim_customer, star.dim_store, star.dim_product, star.dim_calendar, keep=("tdate", "entered_at"))


def snapshot_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Store-days whose figures changed because transactions arrived late."""
    return analysis.snapshot_restatements(fact_with_arrival(_star(spark, source, None)))


def similar_product_names(spark: SparkSession, source: str, least: float = 0.8, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product names that look alike without being equal: products that may have been entered twice."""
    return similar_names(dim_product(spark, source, as_of).select(F.col("product_name").alias("name")), least)
