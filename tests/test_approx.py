"""The sketch-based snapshot stays within its error bounds of the exact one."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starloom.operators import aggregates as agg
from starloom.plans import reports


def test_approx_snapshot_within_bounds(spark, sf01):
    exact = {(r.store_key, r.calendar_key): r for r in reports.daily_store_snapshot(spark, sf01).collect()}
    approx = {(r.store_key, r.calendar_key): r for r in reports.daily_store_snapshot_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    within_5 = 0
    for key, row in exact.items():
        other = approx[key]
        assert other.total_revenue == row.total_revenue
        error = abs(other.num_transactions - row.num_transactions)
        assert error <= math.ceil(0.15 * row.num_transactions)
        within_5 += error <= math.ceil(0.05 * row.num_transactions)
    assert within_5 >= 0.95 * len(exact)


def test_a_few_hundred_transactions_are_counted_exactly(spark):
    fact = spark.range(12_000).select(
        F.lit(1).alias("store_key"), (F.col("id") % 30).alias("calendar_key"), F.lit(1).cast("decimal(18,2)").alias("revenue"),
        F.lit("Sales").alias("revenue_source"), F.col("id").cast("string").alias("tid"))
    assert {r.num_transactions for r in agg.daily_store_snapshot_approx(fact.unionByName(fact)).collect()} == {400}
