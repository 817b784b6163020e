"""Streaming state of transactions: what has arrived of each header and its lines.

Headers and lines of a transaction arrive in any order and at any distance. The state holds the
different rows seen so far, and for each transaction its header, once there is one, with the
different counts of its lines. So a micro-batch reads its own rows and the transactions they belong
to, never the history. Spark's own de-duplication and grouping keep it, in the state store and its
checkpoint, so no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_LINE = ("kind", "tid", "customerid", "storeid", "tdate", "productid", "rentaltype")
SETTLED_LINES = """kind string, tid string, customerid string, storeid string, tdate date,
                   productid string, rentaltype string, units int"""


def settled_counts(arrivals: DataFrame) -> DataFrame:
    """All counts of the transactions that have their header and gained a row, as a stream.

    ``arrivals`` has kind, tid, is_header, customerid, storeid, tdate, productid, rentaltype and
    amount. Rows without a transaction id can't be matched and are left out, and rows that are
    delivered again change nothing. :func:`line_units` sums the counts of a micro-batch.
    """
    is_header = F.col("is_header")
    header = F.max(F.when(is_header, F.struct("customerid", "storeid", "tdate"))).alias("header")
    counts = F.collect_set(F.when(~is_header, F.struct("productid", "rentaltype", "amount"))).alias("counts")
    known = (arrivals.filter(F.col("tid").isNotNull()).dropDuplicates()
             .groupBy("kind", "tid").agg(header, counts).filter(F.col("header").isNotNull()))
    return known.select("kind", "tid", "header.*", F.inline("counts"))


def line_units(counts: DataFrame) -> DataFrame:
    """Lines as in SETTLED_LINES with the sum of their different counts; null if they have none."""
    return counts.groupBy(*_LINE).agg(F.sum("amount").cast("int").alias("units"))


def use_durable_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk, without counting its rows at each change."""
    spark.conf.set(f"{STATE_STORE}.providerClass", ROCKSDB)
    spark.conf.set(f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows", "false")
