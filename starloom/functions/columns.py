"""Column-level building blocks shared by the warehouse jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.model import (
    CURRENT, HISTORY_START, KIND_RENTAL, KIND_SALE, OPEN_END, REVENUE_SALES,
)


def add_validity_columns(df: DataFrame, valid_from: dt.date = HISTORY_START,
                         valid_until: dt.date = OPEN_END, status: str = CURRENT) -> DataFrame:
    """Start version history: every row valid from ``valid_from`` to ``valid_until``."""
    return df.withColumns({
        "valid_from": F.lit(valid_from).cast("date"),
        "valid_until": F.lit(valid_until).cast("date"),
        "status": F.lit(status),
    })


def add_audit_columns(df: DataFrame, run_ts: dt.datetime, backdate_days: int = 0,
                      loaded: bool = True) -> DataFrame:
    """Add the ``loaded`` flag and a load timestamp back-dated by ``backdate_days``."""
    load_ts = F.lit(run_ts).cast("timestamp_ntz") - F.make_dt_interval(F.lit(backdate_days))
    return df.withColumns({"loaded": F.lit(loaded), "load_ts": load_ts})


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Overwrite columns on the rows matching ``condition`` in one projection."""
    return df.withColumns({
        name: F.when(condition, value if isinstance(value, Column) else F.lit(value)).otherwise(F.col(name))
        for name, value in assignments.items()
    })


def transaction_kind(revenue_source: Column | str = "revenue_source") -> Column:
    """'sale' for sales revenue, 'rental' otherwise: sales and rentals may share a tid."""
    source = F.col(revenue_source) if isinstance(revenue_source, str) else revenue_source
    return F.when(source == F.lit(REVENUE_SALES), F.lit(KIND_SALE)).otherwise(F.lit(KIND_RENTAL))


def money(column: Column) -> Column:
    """Cast an amount to the warehouse money type, decimal(18,2)."""
    return column.cast("decimal(18,2)")


def divide_round_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded to ``scale`` places with halves away from zero; null on zero.

    A decimal(18,2) divided by a decimal(20,0) carries 22 fractional digits, so rounding
    that quotient is exact for any realistic count.
    """
    quotient = F.try_divide(total.cast("decimal(18,2)"), count.cast("decimal(20,0)"))
    return F.round(quotient, scale).cast("decimal(18,2)")
