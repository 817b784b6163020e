"""Fact builders: priced revenue lines, surrogate-key lookups and their rejects.

Lines are grouped on the transaction id first, so the header join reuses that
partitioning; product prices and dimensions are looked up through
:func:`starloom.operators.joins.lookup`, which broadcasts checked-small sides. What a header
decides (customer, store and day) may be looked up before its lines join it, since a
transaction has several lines: see :func:`keyed_headers`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import money, update_where
from starloom.model import (
    FACT_COLUMNS, KIND_RENTAL, KIND_SALE, PRICE_TYPE_SOURCE, RENTAL, REVENUE_DAILY, REVENUE_SALES, REVENUE_WEEKLY,
    SALES, UNITS_DAILY, UNITS_SALES, UNITS_WEEKLY,
)
from starloom.operators.joins import lookup

LINE_COLUMNS = ("units", "revenue", "revenue_source", "measure_units", "tid",
                "customerid", "storeid", "productid", "tdate")
LINE_KEY = ("tid", "revenue_source", "productid")
FACT_KEY = ("tid", "revenue_source", "product_key")
HEADER_COLUMNS = ("tid", "customerid", "storeid", "tdate")
HEADER_KEYS = ("calendar_key", "store_key", "customer_key")


def unique_headers(headers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Transaction headers with re-delivered copies counted once (copies share the tid).

    They are partitioned on ``tid`` first, as lines are, so that they are sorted once.
    """
    return headers.select(*HEADER_COLUMNS, *extra).repartition("tid").dropDuplicates(["tid"])


def sale_line_units(soldvia: DataFrame) -> DataFrame:
    """One row per (tid, productid): items summed over the distinct rows of the line.

    Rows of one line differ only in the count, so the sum over distinct rows is the
    sum of distinct non-null counts. The lines are hash-partitioned on ``tid`` once:
    both stages of the distinct sum and the header join reuse that partitioning, so
    the largest table crosses the network a single time, and ``tid`` has no hot values.
    """
    return (soldvia.repartition("tid").groupBy("tid", "productid")
            .agg(F.sum_distinct("noofitems").cast("int").alias("units")))


def rental_line_units(rentvia: DataFrame, valid_types_only: bool = True) -> DataFrame:
    """One row per (tid, productid, rentaltype): durations summed over distinct rows."""
    if valid_types_only:
        rentvia = rentvia.filter(F.col("rentaltype").isin("D", "W"))
    return (rentvia.repartition("tid").groupBy("tid", "productid", "rentaltype")
            .agg(F.sum_distinct("duration").cast("int").alias("units")))


def sales_lines(sales_headers: DataFrame, soldvia: DataFrame, product_state: DataFrame,
                header_extra: Sequence[str] = ()) -> DataFrame:
    """Sales lines with their header, valued at the product's price state."""
    lines = sale_line_units(soldvia).join(unique_headers(sales_headers, header_extra), "tid")
    return value_sales(lines, product_state, header_extra)


def value_sales(lines: DataFrame, product_state: DataFrame, header_extra: Sequence[str] = ()) -> DataFrame:
    """Sales lines that have their header and units, with their revenue."""
    prices = product_state.select("productid", F.col("productprice").alias("price"))
    return lookup(lines, prices, ["productid"]).select(
        "units", money(F.col("units") * F.col("price")).alias("revenue"),
        F.lit(REVENUE_SALES).alias("revenue_source"), F.lit(UNITS_SALES).alias("measure_units"),
        "tid", "customerid", "storeid", "productid", "tdate", *header_extra)


def rental_lines(rental_headers: DataFrame, rentvia: DataFrame, rental_state: DataFrame,
                 rental_types: Sequence[str] = ("D", "W"),
                 header_extra: Sequence[str] = ()) -> DataFrame:
    """Daily and weekly rental lines valued at the matching rate of the rental state."""
    units = rental_line_units(rentvia).filter(F.col("rentaltype").isin(*rental_types))
    lines = units.join(unique_headers(rental_headers, header_extra), "tid")
    return value_rentals(lines, rental_state, header_extra)


def value_rentals(lines: DataFrame, rental_state: DataFrame, header_extra: Sequence[str] = ()) -> DataFrame:
    """Daily and weekly rental lines that have their header and units, with their revenue."""
    prices = rental_state.select("productid", F.col("productpricedaily").alias("daily"),
                                 F.col("productpriceweekly").alias("weekly"))
    lines = lookup(lines, prices, ["productid"])
    daily = F.col("rentaltype") == F.lit("D")
    return lines.select(
        "units",
        money(F.col("units") * F.when(daily, F.col("daily")).otherwise(F.col("weekly"))).alias("revenue"),
        F.when(daily, F.lit(REVENUE_DAILY)).otherwise(F.lit(REVENUE_WEEKLY)).alias("revenue_source"),
        F.when(daily, F.lit(UNITS_DAILY)).otherwise(F.lit(UNITS_WEEKLY)).alias("measure_units"),
        "tid", "customerid", "storeid", "productid", "tdate", *header_extra)


def revenue_lines(sales_headers: DataFrame, soldvia: DataFrame, rental_headers: DataFrame,
                  rentvia: DataFrame, product_state: DataFrame, rental_state: DataFrame,
                  header_extra: Sequence[str] = ()) -> DataFrame:
    """Sales, daily-rental and weekly-rental lines stacked before key lookup, duplicates kept."""
    return sales_lines(sales_headers, soldvia, product_state, header_extra).unionByName(
        rental_lines(rental_headers, rentvia, rental_state, header_extra=header_extra))


def product_type_of(revenue_source: Column | str = "revenue_source") -> Column:
    source = F.col(revenue_source) if isinstance(revenue_source, str) else revenue_source
    return F.when(source == F.lit(REVENUE_SALES), F.lit(SALES)).otherwise(F.lit(RENTAL))


def _customers(dim: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return dim.select(F.col("customer_id").alias("customerid"), "customer_key", *also)


def _stores(dim: DataFrame) -> DataFrame:
    return dim.select(F.col("store_id").alias("storeid"), "store_key")


def _products(dim: DataFrame) -> DataFrame:
    return dim.select(F.col("product_id").alias("productid"), "product_type", "product_key")


def _days(dim: DataFrame) -> DataFrame:
    return dim.select(F.col("full_date").alias("tdate"), "calendar_key")


def fact_revenue(lines: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                 dim_product: DataFrame, dim_calendar: DataFrame,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Swap natural keys for surrogate keys; a line with any unmatched lookup drops out.

    The dimensions hold one version per member. Lines whose headers have been given their
    keys (see :func:`keyed_headers`) keep those.
    """
    typed = lines.withColumn("product_type", product_type_of())
    joined = lookup(_with_header_keys(typed, dim_customer, dim_store, dim_calendar), _products(dim_product),
                    ["productid", "product_type"])
    return joined.select(*FACT_COLUMNS, *keep)


def _with_header_keys(rows: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_calendar: DataFrame,
                      how: str = "inner", of_customer: Sequence[str] = ()) -> DataFrame:
    """Add the calendar, store and customer keys that ``rows`` lacks, and the columns ``of_customer``.

    The calendar is a fixed number of days and is broadcast without a count.
    """
    if "calendar_key" not in rows.columns:
        rows = lookup(rows, _days(dim_calendar), ["tdate"], how, size_checked=True)
    if "store_key" not in rows.columns:
        rows = lookup(rows, _stores(dim_store), ["storeid"], how)
    if "customer_key" not in rows.columns:
        rows = lookup(rows, _customers(dim_customer, of_customer), ["customerid"], how)
    return rows


def keyed_headers(headers: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_calendar: DataFrame,
                  how: str = "inner", of_customer: Sequence[str] = ()) -> DataFrame:
    """Transaction headers with the columns of ``HEADER_KEYS``; with ``how="left"`` also those of unknown members.

    ``of_customer`` names further columns to take from the customer dimension in the same lookup. Passed on as ``header_extra``, the keys reach each line without a lookup of its own.
    """
    return _with_header_keys(headers, dim_customer, dim_store, dim_calendar, how, of_customer)


def line_candidates(sales_headers: DataFrame, soldvia: DataFrame, rental_headers: DataFrame,
                    rentvia: DataFrame, product_state: DataFrame, rental_state: DataFrame,
                    header_extra: Sequence[str] = ()) -> DataFrame:
    """Every source line, rentals of any type included, with its header and price state if any.

    Columns: kind, tid, productid, rentaltype, units, revenue (null unless the line is a
    priced revenue line), revenue_source, customerid, storeid, tdate, has_header, has_state.
    Lines that belong to a later load are to be left out beforehand, with their headers.
    """
    def with_header(units: DataFrame, headers: DataFrame) -> DataFrame:
        known = unique_headers(headers, header_extra).withColumn("has_header", F.lit(True))
        return units.join(known, "tid", "left")

    sales = lookup(with_header(sale_line_units(soldvia), sales_headers), product_state.select(
        "productid", F.col("productprice").alias("price"), F.lit(True).alias("has_state")), ["productid"], how="left")
    rentals = lookup(with_header(rental_line_units(rentvia, valid_types_only=False), rental_headers), rental_state.select(
        "productid", F.col("productpricedaily").alias("daily"), F.col("productpriceweekly").alias("weekly"),
        F.lit(True).alias("has_state")), ["productid"], how="left")
    rental_type = F.col("rentaltype")
    source = F.when(rental_type == F.lit("D"), F.lit(REVENUE_DAILY)).when(rental_type == F.lit("W"), F.lit(REVENUE_WEEKLY))
    rate = F.when(rental_type == F.lit("D"), F.col("daily")).otherwise(F.col("weekly"))
    lines = (sales.withColumns({"kind": F.lit(KIND_SALE), "rentaltype": F.lit(None).cast("string"), "revenue_source": F.lit(REVENUE_SALES)})
             .unionByName(rentals.withColumns({"kind": F.lit(KIND_RENTAL), "revenue_source": source, "price": rate}).drop("daily", "weekly")))
    priced = F.col("has_header").isNotNull() & F.col("has_state").isNotNull() & F.col("revenue_source").isNotNull()
    return lines.select(
        "kind", "tid", "productid", "rentaltype", "units",
        F.when(priced, money(F.col("units") * F.col("price"))).alias("revenue"),
        "revenue_source", "customerid", "storeid", "tdate", *header_extra,
        F.col("has_header").isNotNull().alias("has_header"),
        F.col("has_state").isNotNull().alias("has_state"))


REJECT_COLUMNS = ("kind", "tid", "productid", "rentaltype", "units", "revenue", "reason")


def judged_lines(candidates: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                 dim_product: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Candidates with their keys and ``reason``, the first lookup that fails; it is null for fact rows."""
    typed = candidates.withColumn(
        "product_type", F.when(F.col("kind") == F.lit(KIND_SALE), F.lit(SALES)).otherwise(F.lit(RENTAL)))
    joined = lookup(_with_header_keys(typed, dim_customer, dim_store, dim_calendar, how="left"), _products(dim_product),
                    ["productid", "product_type"], how="left")
    reason = (F.when(~F.col("has_header"), F.lit("no header"))
              .when(F.col("revenue_source").isNull(), F.lit("bad rental type"))
              .when(~F.col("has_state") | F.col("product_key").isNull(), F.lit("unknown product"))
              .when(F.col("customer_key").isNull(), F.lit("unknown customer"))
              .when(F.col("store_key").isNull(), F.lit("unknown store"))
              .when(F.col("calendar_key").isNull(), F.lit("date outside calendar")))
    units = (F.when(F.col("revenue_source") == F.lit(REVENUE_SALES), F.lit(UNITS_SALES))
             .when(F.col("revenue_source") == F.lit(REVENUE_DAILY), F.lit(UNITS_DAILY)).otherwise(F.lit(UNITS_WEEKLY)))
    return (joined.withColumns({"reason": reason, "measure_units": units})
            .select(*REJECT_COLUMNS, *[c for c in FACT_COLUMNS if c not in REJECT_COLUMNS]))


def accepted_lines(judged: DataFrame) -> DataFrame:
    """The fact rows among :func:`judged_lines`."""
    return judged.filter(F.col("reason").isNull()).select(*FACT_COLUMNS)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The lines among :func:`judged_lines` that do not become fact rows."""
    return judged.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def fact_rejects(candidates: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                 dim_product: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Lines that do not become fact rows, each with the first lookup that fails."""
    return rejected_lines(judged_lines(candidates, dim_customer, dim_store, dim_product, dim_calendar))


def effective_versions(dim: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Versions with the range of transaction dates each one covers.

    A version covers ``valid_from .. valid_until``; the earliest version of a member also
    covers every earlier date and the current one every later date.
    """
    first = F.min("valid_from").over(Window.partitionBy(*natural_key))
    return dim.withColumns({
        "eff_from": F.when(F.col("valid_from") == first, F.lit(None).cast("date")).otherwise(F.col("valid_from")),
        "eff_until": F.when(F.col("status") == F.lit("C"), F.lit(None).cast("date")).otherwise(F.col("valid_until")),
    })


def asof_lookup(lines: DataFrame, versions: DataFrame, keys: Sequence[str], value: str,
                date_col: str = "tdate", how: str = "inner") -> DataFrame:
    """Add ``value`` of the member version that covers each line's date.

    A member's few versions travel as one row, so the join has unique keys, hot members are
    split off as in every other lookup, and no line can fan out.
    """
    packed = versions.groupBy(*keys).agg(
        F.collect_list(F.struct(value, "eff_from", "eff_until")).alias("_versions"))
    day = F.col(date_col)

    def covers(version: Column) -> Column:
        return ((version["eff_from"].isNull() | (version["eff_from"] <= day))
                & (version["eff_until"].isNull() | (day <= version["eff_until"])))

    # Most members have one version, which is tried before the list is searched.
    first = F.get("_versions", F.lit(0))
    found = F.when(covers(first), first[value]).otherwise(F.get(F.filter("_versions", covers), F.lit(0))[value])
    joined = lookup(lines, packed, keys, how).withColumn(value, found).drop("_versions")
    return joined if how == "left" else joined.filter(F.col(value).isNotNull())


def fact_lookup_asof(lines: DataFrame, customer_versions: DataFrame, dim_store: DataFrame,
                     product_versions: DataFrame, dim_calendar: DataFrame,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Key lookup where customer and product take the version valid on the line's date.

    Lines whose headers have been given their keys (see :func:`asof_headers`) keep those.
    """
    products = effective_versions(
        product_versions.select(F.col("product_id").alias("productid"), "product_type", "product_key",
                                "valid_from", "valid_until", "status"), ["productid", "product_type"])
    typed = asof_headers(lines.withColumn("product_type", product_type_of()), customer_versions, dim_store, dim_calendar)
    joined = asof_lookup(typed, products, ["productid", "product_type"], "product_key")
    return joined.select(*FACT_COLUMNS, *keep)


def asof_headers(headers: DataFrame, customer_versions: DataFrame, dim_store: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """As :func:`keyed_headers`, with the customer version valid on the transaction's date."""
    if "customer_key" not in headers.columns:
        customers = effective_versions(
            customer_versions.select(F.col("customer_id").alias("customerid"), "customer_key",
                                     "valid_from", "valid_until", "status"), ["customerid"])
        headers = asof_lookup(headers, customers, ["customerid"], "customer_key")
    return _with_header_keys(headers, customer_versions, dim_store, dim_calendar)


def _other_lookups(lines: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                   dim_calendar: DataFrame) -> DataFrame:
    joined = lookup(lines, _days(dim_calendar), ["tdate"], size_checked=True)
    joined = lookup(joined, _stores(dim_store), ["storeid"])
    return lookup(joined, _customers(dim_customer), ["customerid"])


def _one_product(lines: DataFrame, dim_product: DataFrame, matches: Callable[[Column], Column]) -> DataFrame:
    """Lines for which exactly one product row of their id ``matches`` by its type, with its key."""
    products = dim_product.groupBy(F.col("product_id").alias("productid")).agg(
        F.collect_list(F.struct("product_type", "product_key")).alias("_products"))
    found = lookup(lines, products, ["productid"]).withColumn(
        "_products", F.filter("_products", lambda p: matches(p["product_type"])))
    return (found.filter(F.size("_products") == 1)
            .withColumn("product_key", F.get("_products", F.lit(0))["product_key"]).select(*FACT_COLUMNS))


def fact_lookup_contains(lines: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                         dim_product: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Product lookup on the same id where the upper-cased label contains the upper-cased type.

    Lines with more than one matching product row are dropped, as are lines with none.
    """
    label = F.upper(F.col("revenue_source"))
    return _one_product(_other_lookups(lines, dim_customer, dim_store, dim_calendar), dim_product,
                        lambda product_type: label.contains(F.upper(product_type)))


def fact_lookup_prefix(lines: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                       dim_product: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Product lookup: sales match a type starting with 'S'; 'Daily%'/'Weekly%' labels match 'Rental'."""
    source = F.col("revenue_source")
    rented = source.startswith("Daily") | source.startswith("Weekly")
    return _one_product(_other_lookups(lines, dim_customer, dim_store, dim_calendar), dim_product,
                        lambda product_type: ((source == F.lit(REVENUE_SALES)) & product_type.startswith("S"))
                        | (rented & (product_type == F.lit(RENTAL))))


def fact_backfill_source(fact: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Add the rows of one revenue source that the fact lacks, by (tid, revenue_source, product_key)."""
    missing = source_rows.select(*FACT_COLUMNS).join(fact.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return fact.select(*FACT_COLUMNS).unionByName(missing.select(*FACT_COLUMNS))


def fact_reprice(fact: DataFrame, prices: DataFrame, price_type: str, revenue_source: str) -> DataFrame:
    """Restate revenue of one revenue source as units times the current price of that type."""
    current = (prices.filter((F.col("status") == F.lit("C")) & (F.col("price_type") == F.lit(price_type)))
               .groupBy("product_key").agg(F.max("price").alias("_price")))
    joined = lookup(fact, current, ["product_key"], how="left")
    hit = (F.col("revenue_source") == F.lit(revenue_source)) & F.col("_price").isNotNull()
    return update_where(joined, hit, {"revenue": money(F.col("units") * F.col("_price"))}).select(*FACT_COLUMNS)


def fact_historical_prices(fact: DataFrame, prices: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Restate revenue as units times the price in force on each row's day.

    The earliest price of a key and type also covers all earlier days, the current one all
    later days. A row whose product has no price on its day keeps its revenue.
    """
    price_types = F.create_map(*[F.lit(x) for kind, source in PRICE_TYPE_SOURCE.items() for x in (source, kind)])
    dated = lookup(fact.withColumn("price_type", price_types[F.col("revenue_source")]), _days(dim_calendar),
                   ["calendar_key"], how="left", size_checked=True)
    versions = effective_versions(prices, ["product_key", "price_type"])
    priced = asof_lookup(dated, versions, ["product_key", "price_type"], "price", how="left")
    return update_where(priced, F.col("price").isNotNull(),
                        {"revenue": money(F.col("units") * F.col("price"))}).select(*FACT_COLUMNS)
