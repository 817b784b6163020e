"""Dimension lookups that stay balanced under skewed keys.

A lookup joins a large fact-side relation to a dimension on its natural key. The
dimension is broadcast when its row count is checked to be below a bound; beyond it,
the join shuffles the fact side once, and adaptive execution divides the partition of a
hot member (a house account, a best-selling product) among several tasks. Where that is
not enough, a caller may have hot keys counted and joined apart, at the price of
computing the fact side three times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions with at most this many rows are broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# The most frequent keys that are split off at most; the others take the shuffled join.
MAX_HOT_KEYS = 1000


_ROW_COUNTS: dict[tuple[int, frozenset[str]], int] = {}


def row_count(df: DataFrame) -> int:
    """Rows of ``df``, counted once in this process for each distinct plan and set of files it reads.

    A table that is written again or grows has other files, so it is counted anew.
    """
    plan = df.semanticHash(), frozenset(df.inputFiles())
    if plan not in _ROW_COUNTS:
        _ROW_COUNTS[plan] = df.count()
    return _ROW_COUNTS[plan]


def checked_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Hint a broadcast only after counting the rows; returns the frame and the decision."""
    if row_count(df) <= row_limit:
        return F.broadcast(df), True
    return df, False


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> list[tuple]:
    """The most frequent key values held by more than ``min_rows`` rows, at most ``MAX_HOT_KEYS``."""
    counted = (df.groupBy(*keys).count().filter(F.col("count") > min_rows)
               .filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
               .orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS))
    return [tuple(r[k] for k in keys) for r in counted.collect()]


def _key_match(keys: Sequence[str], values: list[tuple]) -> Column:
    if len(keys) == 1:
        return F.col(keys[0]).isin([v[0] for v in values])
    cond = F.lit(False)
    for value in values:
        part = F.lit(True)
        for k, v in zip(keys, value):
            part = part & (F.col(k) == F.lit(v))
        cond = cond | part
    return cond


def lookup(left: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "inner",
           row_limit: int = BROADCAST_ROW_LIMIT, hot_rows: int | None = None,
           size_checked: bool | None = None) -> DataFrame:
    """Join ``left`` to a dimension whose ``keys`` are unique, choosing the strategy by size.

    ``size_checked=True`` states that the caller has bounded the dimension (for example
    a calendar of a fixed number of days), which skips the count. With ``hot_rows``, keys of
    more rows than that are joined apart; use it on a ``left`` that is cheap to read again.
    """
    keys = list(keys)
    if size_checked:
        return left.join(F.broadcast(dim), keys, how)
    small, is_small = checked_broadcast(dim, row_limit)
    if is_small:
        return left.join(small, keys, how)
    if hot_rows is None:
        return left.join(dim, keys, how)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    if how == "left":
        # Rows without a key match nothing; shuffled, they would meet in one task.
        kinds = {f.name: f.dataType for f in dim.schema if f.name not in keys}
        unmatched = left.filter(any_null).withColumns({c: F.lit(None).cast(t) for c, t in kinds.items()})
        return _large_lookup(left.filter(~any_null), dim, keys, how, hot_rows).unionByName(unmatched)
    return _large_lookup(left.filter(~any_null), dim, keys, how, hot_rows)


def _large_lookup(left: DataFrame, dim: DataFrame, keys: list[str], how: str, hot_rows: int) -> DataFrame:
    """A shuffled join of rows whose keys aren't null, with hot keys joined apart."""
    hot = hot_keys(left, keys, hot_rows)
    if not hot:
        return left.join(dim, keys, how)
    is_hot = _key_match(keys, hot)
    hot_part = left.filter(is_hot).join(F.broadcast(dim.filter(is_hot)), keys, how)
    return hot_part.unionByName(left.filter(~is_hot).join(dim.filter(~is_hot), keys, how))
