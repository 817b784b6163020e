"""The retail warehouse model: operational schemas, natural keys, labels and defaults.

Everything that is specific to the retailer (which tables exist, how they are keyed,
which labels the warehouse writes) lives here, so that the operators stay generic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Declared layouts of the eleven operational tables, in table order.
DECIMAL_PRICE = T.DecimalType(7, 2)
DECIMAL_MONEY = T.DecimalType(18, 2)

OPERATIONAL_SCHEMAS: dict[str, T.StructType] = {
    "store_region": T.StructType([
        T.StructField("regionid", T.StringType()),
        T.StructField("regionname", T.StringType()),
    ]),
    "category": T.StructType([
        T.StructField("categoryid", T.StringType()),
        T.StructField("categoryname", T.StringType()),
    ]),
    "vendor": T.StructType([
        T.StructField("vendorid", T.StringType()),
        T.StructField("vendorname", T.StringType()),
    ]),
    "store": T.StructType([
        T.StructField("storeid", T.StringType()),
        T.StructField("storezip", T.StringType()),
        T.StructField("regionid", T.StringType()),
    ]),
    "product": T.StructType([
        T.StructField("productid", T.StringType()),
        T.StructField("productname", T.StringType()),
        T.StructField("productprice", DECIMAL_PRICE),
        T.StructField("vendorid", T.StringType()),
        T.StructField("categoryid", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "rental_product": T.StructType([
        T.StructField("productid", T.StringType()),
        T.StructField("productname", T.StringType()),
        T.StructField("vendorid", T.StringType()),
        T.StructField("categoryid", T.StringType()),
        T.StructField("productpricedaily", DECIMAL_PRICE),
        T.StructField("productpriceweekly", DECIMAL_PRICE),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "shopper": T.StructType([
        T.StructField("customerid", T.StringType()),
        T.StructField("customername", T.StringType()),
        T.StructField("customerzip", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "sales_txn": T.StructType([
        T.StructField("tid", T.StringType()),
        T.StructField("customerid", T.StringType()),
        T.StructField("storeid", T.StringType()),
        T.StructField("tdate", T.DateType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]),
    "soldvia": T.StructType([
        T.StructField("productid", T.StringType()),
        T.StructField("tid", T.StringType()),
        T.StructField("noofitems", T.IntegerType()),
    ]),
    "rental_txn": T.StructType([
        T.StructField("tid", T.StringType()),
        T.StructField("customerid", T.StringType()),
        T.StructField("storeid", T.StringType()),
        T.StructField("tdate", T.DateType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]),
    "rentvia": T.StructType([
        T.StructField("productid", T.StringType()),
        T.StructField("tid", T.StringType()),
        T.StructField("rentaltype", T.StringType()),
        T.StructField("duration", T.IntegerType()),
    ]),
}

OPERATIONAL_TABLES = tuple(OPERATIONAL_SCHEMAS)

# Natural keys of the operational tables. Change logs are keyed by id and save time.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "store_region": ("regionid",),
    "store": ("storeid",),
    "vendor": ("vendorid",),
    "category": ("categoryid",),
    "product": ("productid", "updated_at"),
    "rental_product": ("productid", "updated_at"),
    "shopper": ("customerid", "updated_at"),
    "sales_txn": ("tid",),
    "soldvia": ("tid", "productid"),
    "rental_txn": ("tid",),
    "rentvia": ("tid", "productid", "rentaltype"),
}

# Columns that must be present for a row to be staged (a missing one quarantines it).
REQUIRED_KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "store_region": ("regionid",),
    "store": ("storeid",),
    "vendor": ("vendorid",),
    "category": ("categoryid",),
    "product": ("productid",),
    "rental_product": ("productid",),
    "shopper": ("customerid",),
    "sales_txn": ("tid",),
    "soldvia": ("tid", "productid"),
    "rental_txn": ("tid",),
    "rentvia": ("tid", "productid"),
}

# Version columns: the start of history and the open end the warehouse writes.
HISTORY_START = dt.date(2013, 1, 1)
OPEN_END = dt.date(2030, 1, 1)
CURRENT = "C"
EXPIRED = "N"

# Calendar: one row per day from the start of history.
CALENDAR_DAYS = 6000

# Default cut-over of the initial load and the first run date of the nightly jobs.
DEFAULT_CUTOVER = dt.date(2019, 12, 31)
DEFAULT_RUN_DATE = dt.date(2020, 6, 30)
DEFAULT_REPLAY_END = dt.date(2024, 12, 31)

# Product types of the one product dimension.
SALES = "Sales"
RENTAL = "Rental"

# Revenue sources, their unit labels and the price type that values them.
REVENUE_SALES = "Sales"
REVENUE_DAILY = "Daily Rental"
REVENUE_WEEKLY = "Weekly Rental"
UNITS_SALES = "NoofUnitSold"
UNITS_DAILY = "Duration In Days"
UNITS_WEEKLY = "Duration In Weeks"
PRICE_SALES = "Unit Sales Price"
PRICE_DAILY = "Daily Rental Price"
PRICE_WEEKLY = "Weekly Rental Price"
PRICE_TYPE_SOURCE = {
    PRICE_SALES: REVENUE_SALES,
    PRICE_DAILY: REVENUE_DAILY,
    PRICE_WEEKLY: REVENUE_WEEKLY,
}

# Transaction kinds: a sale and a rental may share a tid, so they are told apart by kind.
KIND_SALE = "sale"
KIND_RENTAL = "rental"

# Report defaults: the featured category and the high-value transaction threshold.
FEATURED_CATEGORY = "Footwear"
HIGH_VALUE_THRESHOLD = 100

# Declared character lengths of warehouse columns, checked but never enforced by cutting.
DECLARED_LENGTHS = {
    "store_id": 3, "store_zip": 5, "region_id": 3, "region_name": 15,
    "product_id": 3, "product_name": 25, "vendor_id": 3, "vendor_name": 25,
    "category_id": 2, "category_name": 25, "product_type": 15,
    "customer_id": 7, "customer_name": 15, "customer_zip": 5,
    "price_type": 20, "revenue_source": 50, "tid": 8, "month_year": 10,
}

# Declared precisions: prices fit decimal(7,2) and fact revenue decimal(9,2).
DECLARED_PRECISION = {"price": (7, 2), "revenue": (9, 2)}

# Warehouse column layouts written by the jobs.
FACT_COLUMNS = (
    "units", "revenue", "revenue_source", "measure_units", "tid",
    "customer_key", "store_key", "product_key", "calendar_key",
)
FACT_SCHEMA = T.StructType([
    T.StructField("units", T.IntegerType()),
    T.StructField("revenue", DECIMAL_MONEY),
    T.StructField("revenue_source", T.StringType()),
    T.StructField("measure_units", T.StringType()),
    T.StructField("tid", T.StringType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("calendar_key", T.LongType()),
])
STAGED_FACT_SCHEMA = T.StructType(FACT_SCHEMA.fields + [
    T.StructField("loaded", T.BooleanType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])
PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_name", "vendor_id", "vendor_name",
    "category_id", "category_name", "product_type", "valid_from", "valid_until", "status",
)
PRODUCT_TRACKED = ("product_name", "vendor_id", "vendor_name", "category_id", "category_name")
CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_name", "customer_zip",
    "valid_from", "valid_until", "status",
)
CUSTOMER_TRACKED = ("customer_name", "customer_zip")
PRICE_COLUMNS = ("product_key", "price", "price_type", "valid_from", "valid_until", "status")
STORE_COLUMNS = (
    "store_key", "store_id", "store_zip", "region_id", "region_name",
    "valid_from", "valid_until", "status",
)
CALENDAR_COLUMNS = ("calendar_key", "full_date", "calendar_month", "calendar_year", "month_year")


def end_of_day(day: dt.date) -> dt.datetime:
    """The last microsecond of a day: master states 'at the end of D' include every save on D."""
    return dt.datetime.combine(day, dt.time(23, 59, 59, 999999))


def start_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(0, 0))
