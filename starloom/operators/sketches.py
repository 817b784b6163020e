"""Counts of different customers from stored sketches, which merge where plain counts can't be added.

A customer who comes back counts once in a month, so monthly counts don't follow from daily
ones. A HyperLogLog sketch for each store, day and month of arrival is a few kilobytes at most;
any period is the union of its sketches, and rows that arrive late add sketches of their own
without the earlier facts being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 12 registers: the standard error of a count is under 2%, and small counts are nearly exact.
LOG_REGISTERS = 12
SKETCH_KEY = ("arrived", "store_key", "calendar_key")


def customer_sketches(fact: DataFrame) -> DataFrame:
    """A sketch of the customers of each store and day, by the month ``entered_at`` in which the rows arrived.

    Rows without a time of arrival belong to the month ``unknown``. A row that is delivered again changes nothing.
    """
    arrived = F.coalesce(F.date_format("entered_at", "yyyyMM"), F.lit("unknown"))
    return (fact.withColumn("arrived", arrived).groupBy(*SKETCH_KEY)
            .agg(F.hll_sketch_agg("customer_key", F.lit(LOG_REGISTERS)).alias("customers")))


def customers_by_period(sketches: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """About how many different customers each store had in every month (``yyyyMM``) and year (``yyyy``)."""
    periods = dim_calendar.select(  # a fixed number of days
        "calendar_key", F.explode(F.array("month_year", F.col("calendar_year").cast("string"))).alias("period"))
    return (sketches.join(F.broadcast(periods), "calendar_key").groupBy("store_key", "period")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))
