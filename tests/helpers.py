"""Build small operational folders from rows written in the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from starloom.model import OPERATIONAL_SCHEMAS

D = Decimal


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.combine(dt.date.fromisoformat(day), dt.time(hour))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def write_source(spark, tables: dict[str, list[tuple]]) -> str:
    """Write every operational table (empty where not given) to a fresh folder."""
    folder = tempfile.mkdtemp(prefix="starloom-source-")
    for name, schema in OPERATIONAL_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def base_masters() -> dict[str, list[tuple]]:
    """A made-up chain: two regions, three stores, two vendors, two categories, a few goods."""
    return {
        "store_region": [("NE", "Northeast"), ("SE", "Southeast")],
        "category": [("FW", "Footwear"), ("CP", "Camping")],
        "vendor": [("AAA", "Alpine Co"), ("BBB", None)],
        "store": [("S1", "10001", "NE"), ("S2", "20002", "SE"), ("S3", "10099", "NE"), ("S9", "99999", "XX")],
        "product": [
            ("2X4", "Boot", D("10.00"), "AAA", "FW", ts("2018-01-01")),
            ("8X8", "Tent", D("250.50"), "BBB", "CP", ts("2018-01-01")),
            ("6X9", "Kayak", D("1000.00"), "AAA", "CP", ts("2018-01-01")),
            ("2X2", "Stove", D("40.00"), "AAA", "CP", ts("2018-01-01")),
        ],
        "rental_product": [
            ("6X9", "Kayak rental", "AAA", "CP", D("100.00"), D("500.00"), ts("2018-01-01")),
            ("3X3", "Ski set", "BBB", "FW", D("20.00"), D("90.00"), ts("2018-01-01")),
            ("5X5", "Bike", "AAA", "CP", D("15.00"), D("70.00"), ts("2018-01-01")),
        ],
        "shopper": [
            ("0-0-100", "House Account", "10500", ts("2014-01-01")),
            ("1-1-200", "Ada Lind", "20777", ts("2018-01-01")),
            ("1-1-300", "Bo Rask", None, ts("2018-01-01")),
        ],
    }
