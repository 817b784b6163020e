"""The star schema at one point in time, built lazily from the operational tables.

:class:`StarBuild` wires the generic operators to the retail model: master states at
``as_of``, the dimensions, priced lines, the fact and its rejects. Every attribute is a
lazy DataFrame built on first use and shared by the reports of one job, so a job that
needs the fact and three snapshots plans one fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import RENTAL, SALES
from starloom.operators import dimensions as dims
from starloom.operators import facts
from starloom.operators.state import master_state
from starloom.session import write_once
from starloom.sources.operational import read_operational

HEADER_TABLES = ("sales_txn", "rental_txn")
LINE_TABLES = ("soldvia", "rentvia")


def visible_headers(cutoff_day: dt.date, through_day: dt.date | None = None) -> Column:
    """Headers that had reached the operational database by the end of ``cutoff_day``.

    ``through_day`` further limits business dates to that day or earlier.
    """
    cond = F.col("entered_at") < F.lit(dt.datetime.combine(cutoff_day + dt.timedelta(days=1), dt.time()))
    if through_day is not None:
        cond = cond & (F.col("tdate") <= F.lit(through_day))
    return cond


class StarBuild:
    """Dimensions, lines and fact of the retail star at master state ``as_of`` (None: latest)."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 as_of: dt.datetime | None = None, header_filter: Column | None = None):
        self.spark = spark
        self.tables = tables
        self.as_of = as_of
        self.header_filter = header_filter

    @classmethod
    def from_source(cls, spark: SparkSession, location: str, as_of: dt.datetime | None = None,
                    header_filter: Column | None = None) -> "StarBuild":
        return cls(spark, read_operational(spark, location), as_of, header_filter)

    # Master states -------------------------------------------------------------------
    @cached_property
    def product_state(self) -> DataFrame:
        return master_state(self.tables["product"], "productid", as_of=self.as_of)

    @cached_property
    def rental_state(self) -> DataFrame:
        return master_state(self.tables["rental_product"], "productid", as_of=self.as_of)

    @cached_property
    def customer_state(self) -> DataFrame:
        return master_state(self.tables["shopper"], "customerid", as_of=self.as_of)

    # Dimensions ----------------------------------------------------------------------
    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dims.dim_calendar(self.spark)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.tables["store"], self.tables["store_region"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.customer_state)

    @cached_property
    def sales_members(self) -> DataFrame:
        return dims.product_members(self.product_state, self.tables["vendor"], self.tables["category"], SALES)

    @cached_property
    def rental_members(self) -> DataFrame:
        return dims.product_members(self.rental_state, self.tables["vendor"], self.tables["category"], RENTAL)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.sales_members, self.rental_members)

    @cached_property
    def price_sales(self) -> DataFrame:
        return dims.price_sales(self.dim_product, self.product_state)

    @cached_property
    def price_rental(self) -> DataFrame:
        return dims.price_rental(self.dim_product, self.rental_state)

    @cached_property
    def product_price(self) -> DataFrame:
        return self.price_sales.unionByName(self.price_rental)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dims.dim_category(self.dim_product)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dims.dim_region(self.dim_store)

    # Lines and fact ------------------------------------------------------------------
    def headers(self, table: str) -> DataFrame:
        df = self.tables[table]
        return df.filter(self.header_filter) if self.header_filter is not None else df

    @cached_property
    def _source_lines(self) -> list[DataFrame]:
        """Lines of sales and of rentals, without those of transactions that the header filter leaves out.

        They go before lines are summed, joined and priced, which costs far more than finding them. Only ids
        are held for it, a partition at a time.
        """
        if self.header_filter is None:
            return [self.tables[t] for t in LINE_TABLES]
        left_out = ~F.coalesce(self.header_filter, F.lit(False))
        return [self.tables[t].repartition("tid").join(
            self.tables[h].filter(left_out).select("tid").hint("shuffle_hash"), "tid", "left_anti")
            for t, h in zip(LINE_TABLES, HEADER_TABLES)]

    @cached_property
    def lines(self) -> DataFrame:
        soldvia, rentvia = self._source_lines
        return facts.revenue_lines(self.headers("sales_txn"), soldvia, self.headers("rental_txn"), rentvia,
                                   self.product_state, self.rental_state)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_of(self.dim_customer, self.dim_store, self.dim_product, self.dim_calendar)

    @cached_property
    def fact_with_zip(self) -> DataFrame:
        """The fact with ``customer_zip``, which comes with the customer's key and so needs no lookup of its own."""
        return self.fact_of(self.dim_customer, self.dim_store, self.dim_product, self.dim_calendar, keep=("customer_zip",))

    @cached_property
    def written_fact(self) -> DataFrame:
        """The fact written to the shared folder once, for jobs that read it several times."""
        return write_once(self.fact, "fact")

    @cached_property
    def rejects(self) -> DataFrame:
        return self.rejects_of(self.dim_customer, self.dim_store, self.dim_product, self.dim_calendar)

    def fact_of(self, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame, dim_calendar: DataFrame,
                keep: Sequence[str] = ()) -> DataFrame:
        """The fact with the keys of the given dimensions, and with the columns ``keep`` of its transactions or customers."""
        extra = [c for c in keep if c not in facts.HEADER_COLUMNS]
        of_customer = [c for c in keep if c in dim_customer.columns]
        sales, rentals = (facts.keyed_headers(self.headers(t), dim_customer, dim_store, dim_calendar, of_customer=of_customer)
                          for t in HEADER_TABLES)
        soldvia, rentvia = self._source_lines
        lines = facts.revenue_lines(sales, soldvia, rentals, rentvia, self.product_state, self.rental_state,
                                    header_extra=(*facts.HEADER_KEYS, *extra))
        return facts.fact_revenue(lines, dim_customer, dim_store, dim_product, dim_calendar, keep=keep)

    def judged_of(self, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                  dim_calendar: DataFrame) -> DataFrame:
        """The rows of :meth:`fact_of` and of :meth:`rejects_of` in one pass over the lines."""
        sales, rentals = (facts.keyed_headers(self.headers(t), dim_customer, dim_store, dim_calendar, "left") for t in HEADER_TABLES)
        soldvia, rentvia = self._source_lines
        candidates = facts.line_candidates(sales, soldvia, rentals, rentvia, self.product_state, self.rental_state,
                                           header_extra=facts.HEADER_KEYS)
        return facts.judged_lines(candidates, dim_customer, dim_store, dim_product, dim_calendar)

    def rejects_of(self, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                   dim_calendar: DataFrame) -> DataFrame:
        """The lines that :meth:`fact_of` leaves out, with their reason."""
        return facts.rejected_lines(self.judged_of(dim_customer, dim_store, dim_product, dim_calendar))
