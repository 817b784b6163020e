"""Dimension builders: calendar, store, customer, product and the price outrigger.

Masters are small next to the transaction tables (they grow with the assortment and
the store count, not with sales volume), but each builder still keys through
:func:`assign_surrogate_keys`, which keeps large dimensions off a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import add_validity_columns
from starloom.functions.keys import assign_surrogate_keys
from starloom.model import (
    CALENDAR_DAYS, HISTORY_START, PRICE_DAILY, PRICE_SALES, PRICE_WEEKLY, RENTAL, SALES,
)

PRODUCT_FLAT_COLUMNS = ("product_id", "product_name", "vendor_id", "vendor_name",
                        "category_id", "category_name", "product_type")


def dim_calendar(spark: SparkSession, start: dt.date = HISTORY_START,
                 days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``, keyed from 1; ``month_year`` is ``yyyyMM`` text."""
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (spark.range(days)
            .select((F.col("id") + 1).alias("calendar_key"), day.alias("full_date"))
            .select("calendar_key", "full_date",
                    F.month("full_date").alias("calendar_month"),
                    F.year("full_date").alias("calendar_year"),
                    F.date_format("full_date", "yyyyMM").alias("month_year")))


def dim_store(store: DataFrame, region: DataFrame) -> DataFrame:
    """Stores with their region flattened in; a store of an unknown region is left out."""
    flat = (store.join(F.broadcast(region.select("regionid", "regionname")), "regionid")
            .select(F.col("storeid").alias("store_id"), F.col("storezip").alias("store_zip"),
                    F.col("regionid").alias("region_id"), F.col("regionname").alias("region_name")))
    keyed = assign_surrogate_keys(flat, ["store_id"], "store_key")
    return add_validity_columns(keyed)


def customer_members(state: DataFrame) -> DataFrame:
    """Customer master state in warehouse column names."""
    return state.select(F.col("customerid").alias("customer_id"),
                        F.col("customername").alias("customer_name"),
                        F.col("customerzip").alias("customer_zip"))


def dim_customer(state: DataFrame) -> DataFrame:
    """Customers keyed in ascending id order with open-ended version columns."""
    keyed = assign_surrogate_keys(customer_members(state), ["customer_id"], "customer_key")
    return add_validity_columns(keyed)


def product_members(state: DataFrame, vendor: DataFrame, category: DataFrame,
                    product_type: str) -> DataFrame:
    """Product states with vendor and category flattened in; unknown references drop out."""
    return (state.select("productid", "productname", "vendorid", "categoryid")
            .join(vendor.select("vendorid", "vendorname"), "vendorid")
            .join(F.broadcast(category.select("categoryid", "categoryname")), "categoryid")
            .select(F.col("productid").alias("product_id"),
                    F.col("productname").alias("product_name"),
                    F.col("vendorid").alias("vendor_id"),
                    F.col("vendorname").alias("vendor_name"),
                    F.col("categoryid").alias("category_id"),
                    F.col("categoryname").alias("category_name"),
                    F.lit(product_type).alias("product_type")))


def dim_product(sales_members: DataFrame, rental_members: DataFrame) -> DataFrame:
    """Sold and rented goods in one key space: sales keys first, each part in id order."""
    stacked = sales_members.select(*PRODUCT_FLAT_COLUMNS).unionByName(
        rental_members.select(*PRODUCT_FLAT_COLUMNS))
    type_rank = F.when(F.col("product_type") == F.lit(SALES), F.lit(0)).otherwise(F.lit(1))
    keyed = assign_surrogate_keys(stacked, [type_rank, F.col("product_id")], "product_key")
    return add_validity_columns(keyed)


def price_sales(dim: DataFrame, product_state: DataFrame) -> DataFrame:
    """One unit-price row per sold product key, matched on id and type together."""
    sold = dim.filter(F.col("product_type") == F.lit(SALES)).select("product_key", "product_id")
    prices = (sold.join(product_state.select(F.col("productid").alias("product_id"),
                                             F.col("productprice").alias("price")), "product_id")
              .filter(F.col("price").isNotNull())
              .select("product_key", "price", F.lit(PRICE_SALES).alias("price_type")))
    return add_validity_columns(prices)


def rental_price_rows(keys_and_prices: DataFrame) -> DataFrame:
    """Unpivot daily and weekly rates into one row per key and price type; nulls give none."""
    return (keys_and_prices
            .unpivot(["product_key"], ["daily", "weekly"], "rate", "price")
            .filter(F.col("price").isNotNull())
            .select("product_key", F.col("price").cast("decimal(7,2)").alias("price"),
                    F.when(F.col("rate") == "daily", F.lit(PRICE_DAILY))
                    .otherwise(F.lit(PRICE_WEEKLY)).alias("price_type")))


def price_rental(dim: DataFrame, rental_state: DataFrame) -> DataFrame:
    """Daily and weekly price rows for every rented product key."""
    rented = dim.filter(F.col("product_type") == F.lit(RENTAL)).select("product_key", "product_id")
    joined = rented.join(rental_state.select(F.col("productid").alias("product_id"),
                                             F.col("productpricedaily").alias("daily"),
                                             F.col("productpriceweekly").alias("weekly")),
                         "product_id")
    return add_validity_columns(rental_price_rows(joined.select("product_key", "daily", "weekly")))


def dim_category(dim: DataFrame) -> DataFrame:
    """Categories in use, one row per id named as on its highest product key."""
    named = (dim.groupBy("category_id")
             .agg(F.max_by("category_name", "product_key").alias("category_name")))
    return assign_surrogate_keys(named, ["category_id"], "category_key")


def dim_region(dim: DataFrame) -> DataFrame:
    """Regions that have a store, keyed in ascending id order."""
    regions = dim.groupBy("region_id").agg(F.max("region_name").alias("region_name"))
    return assign_surrogate_keys(regions, ["region_id"], "region_key")


def distinct_members(dim: DataFrame, key_col: str) -> DataFrame:
    """Dimension rows without their surrogate key, one per distinct combination, with copies."""
    rest = [c for c in dim.columns if c != key_col]
    return dim.groupBy(*rest).agg(F.count(F.lit(1)).alias("copies"))
