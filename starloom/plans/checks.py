"""Integrity reports of the retail warehouse: keys, references, column contracts, balances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import (
    DECLARED_LENGTHS, DECLARED_PRECISION, NATURAL_KEYS, OPERATIONAL_TABLES, REVENUE_DAILY,
    REVENUE_SALES, REVENUE_WEEKLY,
)
from starloom.operators import quality
from starloom.sources.warehouse import Warehouse

# Surrogate or composite keys of the warehouse tables.
WAREHOUSE_KEYS = {
    "dim_calendar": ("calendar_key",),
    "dim_store": ("store_key",),
    "dim_product": ("product_key",),
    "dim_customer": ("customer_key",),
    "product_price": ("product_key", "price_type", "valid_from"),
    "dim_category": ("category_key",),
    "dim_region": ("region_key",),
    "fact_revenue": ("tid", "revenue_source", "product_key"),
    "daily_store_snapshot": ("store_key", "calendar_key"),
    "snapshot_wide": ("store_key", "calendar_key"),
    "snapshot_local_category": ("store_key", "calendar_key"),
    "agg_by_category": ("calendar_key", "customer_key", "store_key", "category_key", "revenue_source"),
    "agg_by_category_region": ("calendar_key", "customer_key", "region_key", "category_key", "revenue_source"),
}

# Which dimension each key column refers to.
KEY_PARENTS = {
    "calendar_key": "dim_calendar", "store_key": "dim_store", "product_key": "dim_product",
    "customer_key": "dim_customer", "category_key": "dim_category", "region_key": "dim_region",
}

# Operational references: (child table, child column, parent table, parent column).
OPERATIONAL_REFERENCES = (
    ("store", "regionid", "store_region", "regionid"),
    ("product", "vendorid", "vendor", "vendorid"),
    ("rental_product", "vendorid", "vendor", "vendorid"),
    ("product", "categoryid", "category", "categoryid"),
    ("rental_product", "categoryid", "category", "categoryid"),
    ("sales_txn", "customerid", "shopper", "customerid"),
    ("rental_txn", "customerid", "shopper", "customerid"),
    ("sales_txn", "storeid", "store", "storeid"),
    ("rental_txn", "storeid", "store", "storeid"),
    ("soldvia", "tid", "sales_txn", "tid"),
    ("soldvia", "productid", "product", "productid"),
    ("rentvia", "tid", "rental_txn", "tid"),
    ("rentvia", "productid", "rental_product", "productid"),
)

# Tables with declared column contracts, and their not-null columns.
CONTRACT_TABLES = ("dim_calendar", "dim_store", "dim_product", "dim_customer", "product_price", "fact_revenue")
NOT_NULL = {
    "dim_calendar": ("calendar_key", "full_date"),
    "dim_store": ("store_key", "valid_from", "valid_until", "status"),
    "dim_product": ("product_key", "valid_from", "valid_until", "status"),
    "dim_customer": ("customer_key", "valid_from", "valid_until", "status"),
    "product_price": ("product_key", "price", "valid_from", "valid_until", "status"),
    "fact_revenue": ("customer_key", "store_key", "product_key", "calendar_key", "revenue"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_report(tables: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """Natural-key values repeated or null in the operational tables, and repeated dimension keys."""
    parts = [quality.duplicate_keys(tables[t], t, NATURAL_KEYS[t]) for t in OPERATIONAL_TABLES]
    parts += [quality.duplicate_keys(df, name, WAREHOUSE_KEYS[name]) for name, df in dimensions.items()]
    return _union(parts)


def orphan_reference_report(tables: dict[str, DataFrame], fact: DataFrame,
                            dimensions: dict[str, DataFrame]) -> DataFrame:
    """Non-null references without a parent, in the operational tables and the fact."""
    parts = [quality.orphan_references(tables[c], c, cc, tables[p], pc)
             for c, cc, p, pc in OPERATIONAL_REFERENCES]
    parts += [quality.orphan_references(fact, "fact_revenue", key, dimensions[KEY_PARENTS[key]], key)
              for key in ("customer_key", "store_key", "product_key", "calendar_key")]
    return _union(parts)


def column_contract_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, length and precision violations of the tables with declared contracts."""
    return _union([quality.column_violations(tables[name], name, NOT_NULL[name], DECLARED_LENGTHS,
                                             DECLARED_PRECISION)
                   for name in CONTRACT_TABLES if name in tables])


def read_warehouse_tables(wh: Warehouse, run_id: str | None = None) -> dict[str, DataFrame]:
    """The dimensions, price table, fact and aggregates of the warehouse.

    Each state table is read as written by ``run_id`` where that run wrote it, else as
    of the latest completed run.
    """
    def state(name: str) -> DataFrame:
        table = f"warehouse/{name}"
        if run_id and wh.wrote(table, run_id):
            return wh.read_state(table, run_id)
        return wh.read_state(table, wh.state_run(table))

    tables = {name: state(name) for name in ("dim_calendar", "dim_store", "dim_product", "dim_customer",
                                             "product_price", "dim_category", "dim_region")}
    tables["fact_revenue"] = wh.read_fact()
    for name in ("daily_store_snapshot", "snapshot_wide", "snapshot_local_category",
                 "agg_by_category", "agg_by_category_region"):
        table = wh.read_aggregate(name)
        if table is not None:
            tables[name] = table
    return tables


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, foreign-key and column-contract violations of written warehouse tables."""
    parts = []
    for name, key in WAREHOUSE_KEYS.items():
        if name not in tables:
            continue
        parts.append(quality.key_violations(tables[name], key).select(
            F.lit("primary_key").alias("check_name"), F.lit(name).alias("table_name"),
            F.lit("|".join(key)).alias("column_name"), "violations"))
    for name, df in tables.items():
        for col, parent in KEY_PARENTS.items():
            if col in df.columns and parent in tables and parent != name:
                orphans = quality.orphan_references(df, name, col, tables[parent], col)
                parts.append(orphans.groupBy("child_table", "child_column")
                             .agg(F.sum("row_count").alias("violations"))
                             .select(F.lit("foreign_key").alias("check_name"),
                                     F.col("child_table").alias("table_name"),
                                     F.col("child_column").alias("column_name"), "violations"))
    contracts = column_contract_violations(tables)
    parts.append(contracts.select(F.col("check_name"), "table_name", "column_name", "violations"))
    return (_union(parts).filter(F.col("violations") > 0)
            .select("check_name", "table_name", "column_name",
                    F.col("violations").cast("bigint").alias("violations")))


def warehouse_integrity(wh: Warehouse, run_id: str) -> DataFrame:
    """The integrity report of a warehouse whose tables are written, for the run's states."""
    return integrity_report(read_warehouse_tables(wh, run_id))


def source_of_reject() -> F.Column:
    return (F.when(F.col("kind") == F.lit("sale"), F.lit(REVENUE_SALES))
            .when(F.col("rentaltype") == F.lit("D"), F.lit(REVENUE_DAILY))
            .when(F.col("rentaltype") == F.lit("W"), F.lit(REVENUE_WEEKLY)))


def revenue_reconciliation(lines: DataFrame, fact: DataFrame, rejects: DataFrame,
                           by_category: DataFrame, by_region: DataFrame) -> DataFrame:
    """Per revenue source: lines against fact plus rejects, and fact against both roll-ups."""
    def total(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("revenue_source").agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias(name))

    base = total(lines, "line_revenue")
    rejected = total(rejects.withColumn("revenue_source", source_of_reject())
                     .filter(F.col("revenue_source").isNotNull()), "rejected_revenue")
    joined = (base.join(total(fact, "fact_revenue"), "revenue_source", "left")
              .join(rejected, "revenue_source", "left")
              .join(total(by_category, "category_rollup"), "revenue_source", "left")
              .join(total(by_region, "region_rollup"), "revenue_source", "left"))
    zero = F.lit(0).cast("decimal(18,2)")
    filled = joined.select("revenue_source", "line_revenue", *[
        F.coalesce(F.col(c), zero).alias(c)
        for c in ("fact_revenue", "rejected_revenue", "category_rollup", "region_rollup")])
    balanced = ((F.col("line_revenue") == F.col("fact_revenue") + F.col("rejected_revenue"))
                & (F.col("fact_revenue") == F.col("category_rollup"))
                & (F.col("fact_revenue") == F.col("region_rollup")))
    return filled.withColumn("balanced", balanced)
