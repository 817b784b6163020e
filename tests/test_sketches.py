"""Customer counts from merged sketches, against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.dimensions import dim_calendar
from starloom.operators.sketches import customer_sketches, customers_by_period
from starloom.plans import jobs, reports
from starloom.plans.build import StarBuild


def test_periods_count_a_returning_customer_once_and_take_late_rows(spark):
    calendar = dim_calendar(spark, dt.date(2020, 1, 1), 60)
    fact = "customer_key long, store_key long, calendar_key long, entered_at timestamp_ntz"
    january = spark.createDataFrame([(c, 1, d, dt.datetime(2020, 1, d)) for d in (1, 2, 2, 3) for c in (7, 8)]
                                    + [(9, 2, 1, None)], fact)
    stored = customer_sketches(january)

    def counts(sketches):
        return {(r["store_key"], r["period"]): r["customers"] for r in customers_by_period(sketches, calendar).collect()}

    assert counts(stored) == {(1, "202001"): 2, (1, "2020"): 2, (2, "202001"): 1, (2, "2020"): 1}
    # In February come a late row of a new customer for January, a row seen before, and a new day.
    february = spark.createDataFrame([(5, 1, 3, dt.datetime(2020, 2, 1)), (7, 1, 2, dt.datetime(2020, 2, 1)),
                                      (7, 1, 40, dt.datetime(2020, 2, 9))], fact)
    assert counts(stored.unionByName(customer_sketches(february))) == {
        (1, "202001"): 3, (1, "202002"): 1, (1, "2020"): 3, (2, "202001"): 1, (2, "2020"): 1}
    assert counts(stored.limit(0)) == {}


def test_large_counts_stay_within_the_error(spark):
    fact = spark.range(200_000).select(
        (F.col("id") % 50_000).alias("customer_key"), F.lit(1).alias("store_key"), (F.col("id") % 31 + 1).alias("calendar_key"),
        F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz").alias("entered_at"))
    rows = customers_by_period(customer_sketches(fact), dim_calendar(spark, dt.date(2020, 1, 1), 31)).collect()
    assert [r["customers"] for r in rows] == [pytest.approx(50_000, rel=0.06)] * 2


def test_job_agrees_with_exact_counts(spark, sf001):
    star = StarBuild.from_source(spark, sf001)
    exact = (reports.fact_revenue(spark, sf001).join(star.dim_calendar, "calendar_key")
             .groupBy("store_key", F.col("month_year").alias("period")).agg(F.count_distinct("customer_key").alias("exact")))
    found = jobs.store_customers_by_period(spark, sf001).filter(F.length("period") == 6)
    both = exact.join(found, ["store_key", "period"], "full").collect()
    assert both and all(r["customers"] == pytest.approx(r["exact"], rel=0.06) for r in both)
