"""Master states from change logs: the latest saved row of each member at a point in time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def master_state(log: DataFrame, key: Sequence[str] | str, ts_col: str = "updated_at",
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Per key, the change-log row with the greatest ``ts_col`` on or before ``as_of``.

    Exact copies are one row. Differing rows tied on the timestamp resolve to the one
    greatest in the other columns compared in table order, nulls lowest. This is the
    ordering of ``max`` over a struct, so the state is one grouped aggregate with a
    map-side partial step; ``as_of`` is a plain filter that reaches the Parquet scan.
    ``as_of=None`` takes the latest state.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if as_of is not None:
        log = log.filter(F.col(ts_col) <= F.lit(as_of))
    others = [c for c in log.columns if c not in keys and c != ts_col]
    latest = F.max(F.struct(F.col(ts_col), *[F.col(c) for c in others])).alias("_state")
    return (log.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_state.{c}").alias(c) for c in others],
                    F.col(f"_state.{ts_col}").alias(ts_col))
            .select(*log.columns))
