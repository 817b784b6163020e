"""Snapshots and roll-ups of the revenue fact.

Distinct transaction counts are planned as two grouped aggregates: first per
transaction (store, day, kind, tid), then per store-day. The first shuffle spreads a hot
store-day over its transactions, and each stage combines map-side, so no single
store, customer or day concentrates in one task. The widened snapshots fuse their
measures into that one two-level pass with conditional aggregates instead of joining
separately computed snapshots.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import divide_round_half_up, money, transaction_kind
from starloom.model import FEATURED_CATEGORY, HIGH_VALUE_THRESHOLD, REVENUE_SALES
from starloom.operators.joins import lookup

STORE_DAY = ("store_key", "calendar_key")
TRANSACTION = ("store_key", "calendar_key", "kind", "tid")


def _with_kind(fact: DataFrame) -> DataFrame:
    return fact.withColumn("kind", transaction_kind())


def transaction_totals(fact: DataFrame) -> DataFrame:
    """Revenue per store, day and transaction (kind, tid); null if all its revenue is null."""
    return (_with_kind(fact).groupBy(*TRANSACTION)
            .agg(money(F.sum("revenue")).alias("transaction_revenue")))


def daily_store_snapshot(fact: DataFrame) -> DataFrame:
    """Per store-day: total revenue, distinct transactions and revenue per transaction."""
    per_day = (transaction_totals(fact).groupBy(*STORE_DAY)
               .agg(money(F.sum("transaction_revenue")).alias("total_revenue"),
                    F.count(F.lit(1)).alias("num_transactions")))
    return per_day.withColumn(
        "avg_revenue", divide_round_half_up(F.col("total_revenue"), F.col("num_transactions")))


def daily_store_snapshot_approx(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """The daily snapshot with a sketch-based distinct count: one shuffle, mergeable partials.

    A sketch is as large as what it holds until that fills its registers, so many store-days of few
    transactions stay small.
    """
    txn = F.concat_ws("|", transaction_kind(), F.col("tid"))
    log_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))
    per_day = (fact.groupBy(*STORE_DAY)
               .agg(money(F.sum("revenue")).alias("total_revenue"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(txn, log_registers)).alias("num_transactions")))
    return per_day.withColumn(
        "avg_revenue", divide_round_half_up(F.col("total_revenue"), F.col("num_transactions")))


def _local_flag(fact: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                prefix_len: int = 2) -> DataFrame:
    """Add ``is_local``; rows that have their ``customer_zip`` already need no lookup of the customer."""
    stores = dim_store.select("store_key", F.col("store_zip").alias("_szip"))
    joined = lookup(fact, stores, ["store_key"], how="left")
    if "customer_zip" in fact.columns:
        joined = joined.withColumnRenamed("customer_zip", "_czip")
    else:
        customers = dim_customer.select("customer_key", F.col("customer_zip").alias("_czip"))
        joined = lookup(joined, customers, ["customer_key"], how="left")
    local = (F.left(F.col("_czip"), F.lit(prefix_len)) == F.left(F.col("_szip"), F.lit(prefix_len)))
    return joined.withColumn("is_local", F.coalesce(local, F.lit(False))).drop("_czip", "_szip")


def _category_flag(fact: DataFrame, dim_product: DataFrame, category: str) -> DataFrame:
    products = dim_product.select("product_key", F.col("category_name").alias("_cat"))
    joined = lookup(fact, products, ["product_key"], how="left")
    return joined.withColumn("is_featured", F.coalesce(F.col("_cat") == F.lit(category), F.lit(False))
                             ).drop("_cat")


def snapshot_local_revenue(fact: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                           prefix_len: int = 2) -> DataFrame:
    """Revenue and transactions of customers whose zip shares its first characters with the store's."""
    local = _local_flag(fact, dim_customer, dim_store, prefix_len).filter(F.col("is_local"))
    per_txn = _with_kind(local).groupBy(*TRANSACTION).agg(F.sum("revenue").alias("_rev"))
    return (per_txn.groupBy(*STORE_DAY)
            .agg(money(F.sum("_rev")).alias("local_revenue"),
                 F.count(F.lit(1)).alias("local_transactions")))


def snapshot_category_units(fact: DataFrame, dim_product: DataFrame,
                            category: str = FEATURED_CATEGORY) -> DataFrame:
    """Units sold of one category per store-day, sales only."""
    sales = fact.filter(F.col("revenue_source") == F.lit(REVENUE_SALES))
    featured = _category_flag(sales, dim_product, category).filter(F.col("is_featured"))
    return featured.groupBy(*STORE_DAY).agg(F.sum("units").cast("bigint").alias("category_units"))


def snapshot_category_revenue(fact: DataFrame, dim_product: DataFrame,
                              category: str = FEATURED_CATEGORY) -> DataFrame:
    """Revenue and units of one category per store-day, rentals included."""
    featured = _category_flag(fact, dim_product, category).filter(F.col("is_featured"))
    return featured.groupBy(*STORE_DAY).agg(
        money(F.sum("revenue")).alias("category_revenue"),
        F.sum("units").cast("bigint").alias("category_units"))


def snapshot_high_value_count(totals: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Transactions whose total is strictly above ``threshold``, per store-day; none gives no row."""
    return (totals.filter(F.col("transaction_revenue") > F.lit(threshold))
            .groupBy(*STORE_DAY).agg(F.count(F.lit(1)).alias("high_value_transactions")))


def flagged_transactions(fact: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                         dim_product: DataFrame, category: str = FEATURED_CATEGORY) -> DataFrame:
    """Per transaction: revenue, local revenue, featured measures and presence flags.

    Both widened snapshots are sums of these; a job that needs both computes them once.
    """
    rows = _with_kind(_category_flag(_local_flag(fact, dim_customer, dim_store), dim_product, category))
    featured_sale = F.col("is_featured") & (F.col("revenue_source") == F.lit(REVENUE_SALES))

    def when_flag(flag: Column, value: str) -> Column:
        return F.when(flag, F.col(value))

    return rows.groupBy(*TRANSACTION).agg(
        F.sum("revenue").alias("rev"),
        F.sum(when_flag(F.col("is_local"), "revenue")).alias("local_rev"),
        F.max("is_local").alias("has_local"),
        F.sum(when_flag(featured_sale, "units")).alias("fsale_units"),
        F.max(featured_sale).alias("has_fsale"),
        F.sum(when_flag(F.col("is_featured"), "revenue")).alias("cat_rev"),
        F.sum(when_flag(F.col("is_featured"), "units")).alias("cat_units"),
        F.max("is_featured").alias("has_cat"),
    )


def snapshot_wide(fact: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                  dim_product: DataFrame, category: str = FEATURED_CATEGORY,
                  threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The daily snapshot plus local revenue, featured-category units and the high-value count.

    A measure whose own snapshot has no row for the store-day is 0.
    """
    return widened(flagged_transactions(fact, dim_customer, dim_store, dim_product, category), threshold)


def widened(flagged: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """:func:`snapshot_wide` of transactions that are flagged already."""
    per_day = flagged.groupBy(*STORE_DAY).agg(
        money(F.sum("rev")).alias("total_revenue"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.when(F.max("has_local"), money(F.sum("local_rev"))).otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("local_revenue"),
        F.when(F.max("has_fsale"), F.sum("fsale_units").cast("bigint")).otherwise(F.lit(0).cast("bigint"))
        .alias("category_units"),
        F.count(F.when(F.col("rev") > F.lit(threshold), F.lit(1))).alias("high_value_transactions"),
    )
    return per_day.select(
        *STORE_DAY, "total_revenue", "num_transactions",
        divide_round_half_up(F.col("total_revenue"), F.col("num_transactions")).alias("avg_revenue"),
        "local_revenue", "category_units", "high_value_transactions")


def snapshot_local_category(fact: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                            dim_product: DataFrame, category: str = FEATURED_CATEGORY) -> DataFrame:
    """Local and featured-category measures side by side, where either exists; the other side null."""
    return local_and_category(flagged_transactions(fact, dim_customer, dim_store, dim_product, category))


def local_and_category(flagged: DataFrame) -> DataFrame:
    """:func:`snapshot_local_category` of transactions that are flagged already."""
    per_day = flagged.groupBy(*STORE_DAY).agg(
        F.max("has_local").alias("_any_local"),
        F.max("has_cat").alias("_any_cat"),
        F.sum("local_rev").alias("_local_rev"),
        F.count(F.when(F.col("has_local"), F.lit(1))).alias("_local_txn"),
        F.sum("cat_rev").alias("_cat_rev"),
        F.sum("cat_units").alias("_cat_units"),
    )
    local, cat = F.col("_any_local"), F.col("_any_cat")
    return per_day.filter(local | cat).select(
        *STORE_DAY,
        F.when(local, money(F.col("_local_rev"))).alias("local_revenue"),
        F.when(local, F.col("_local_txn")).alias("local_transactions"),
        F.when(cat, money(F.col("_cat_rev"))).alias("category_revenue"),
        F.when(cat, F.col("_cat_units").cast("bigint")).alias("category_units"))


def _category_keys(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    product_category = (dim_product.select("product_key", "category_id")
                        .join(F.broadcast(dim_category.select("category_id", "category_key")), "category_id")
                        .select("product_key", "category_key"))
    return lookup(fact, product_category, ["product_key"])


def agg_by_category(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Units and revenue by day, customer, store, category and revenue source."""
    keyed = _category_keys(fact, dim_product, dim_category)
    return keyed.groupBy("calendar_key", "customer_key", "store_key", "category_key",
                         "revenue_source", "measure_units").agg(
        F.sum("units").cast("bigint").alias("units"), money(F.sum("revenue")).alias("revenue"))


def _store_regions(dim_store: DataFrame, dim_region: DataFrame) -> DataFrame:
    return (dim_store.select("store_key", "region_id")
            .join(F.broadcast(dim_region.select("region_id", "region_key")), "region_id")
            .select("store_key", "region_key"))


def agg_by_category_region(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                           dim_store: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Units and revenue by day, customer, region, category and revenue source."""
    keyed = lookup(_category_keys(fact, dim_product, dim_category), _store_regions(dim_store, dim_region), ["store_key"])
    return keyed.groupBy("calendar_key", "customer_key", "region_key", "category_key",
                         "revenue_source").agg(
        F.sum("units").cast("bigint").alias("units"), money(F.sum("revenue")).alias("revenue"))


def category_levels(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                    dim_store: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Units and revenue by day, category and revenue source, for each store, each region and all stores.

    ``level`` is ``store``, ``region`` or ``all``; keys below the level are null. The fact is read and
    summed per store once, and the higher levels are sums of those few rows.
    """
    shared = ["calendar_key", "category_key", "revenue_source"]
    per_store = (_category_keys(fact, dim_product, dim_category).groupBy(*shared, "store_key")
                 .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    keyed = lookup(per_store, _store_regions(dim_store, dim_region), ["store_key"])
    levels = keyed.groupingSets([[*shared, "region_key", "store_key"], [*shared, "region_key"], shared],
                                *shared, "region_key", "store_key")
    level = (F.when(F.grouping("store_key") == 0, F.lit("store"))
             .when(F.grouping("region_key") == 0, F.lit("region")).otherwise(F.lit("all")))
    return (levels.agg(level.alias("level"), F.sum("units").cast("bigint").alias("units"),
                       money(F.sum("revenue")).alias("revenue"))
            .select("level", *shared, "region_key", "store_key", "units", "revenue"))
