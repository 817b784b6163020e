"""Slowly changing dimensions: new members, Type 2 merges, price versions and history replay.

A merge rewrites the dimension as one relation: untouched rows, expired rows,
rows overwritten in place and new versions, each found by joining candidates to the
current rows on the natural key. Comparisons are column by column and null-safe.
The history replay computes the result of one merge per day over a whole period in a
single pass: end-of-day states per member and day, a window over each member's days
to find the changes, and one key assignment ordered by (day, natural key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import assign_surrogate_keys, max_key
from starloom.model import CURRENT, EXPIRED, OPEN_END
from starloom.session import ensure_checkpoint_dir


def _differs(left: Sequence[str], right: Sequence[str]) -> Column:
    """True when any pair of columns differs; null equals null and differs from a value."""
    return reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)])


def detect_changes(current: DataFrame, candidates: DataFrame, natural_key: Sequence[str],
                   tracked: Sequence[str]) -> DataFrame:
    """Candidates with ``change_kind`` 'new' (no current row) or 'changed' (a tracked column differs).

    ``current`` holds the status C rows. The result keeps the candidate's columns plus the
    current row's key columns prefixed ``cur_`` (null for new members).
    """
    natural_key, tracked = list(natural_key), list(tracked)
    cur = current.select(*natural_key, *[F.col(c).alias(f"cur_{c}") for c in current.columns
                                         if c not in natural_key], F.lit(True).alias("_current"))
    joined = candidates.join(cur, natural_key, "left")
    is_new = F.col("_current").isNull()
    changed = _differs(tracked, [f"cur_{c}" for c in tracked])
    return (joined.withColumn("change_kind", F.when(is_new, F.lit("new"))
                              .when(changed, F.lit("changed")))
            .filter(F.col("change_kind").isNotNull()).drop("_current"))


def scd2_merge(dim: DataFrame, candidates: DataFrame, natural_key: Sequence[str],
               tracked: Sequence[str], key_col: str, run_date: dt.date,
               scope: Column | None = None, open_end: dt.date = OPEN_END,
               key_order: Sequence[str] | None = None) -> DataFrame:
    """One nightly Type 2 merge of ``candidates`` into ``dim`` for ``run_date``.

    A changed member's current row ends the day before ``run_date`` with status N,
    unless it began on ``run_date``, in which case it is overwritten in place and keeps
    its key. New members and changed members not overwritten get a new current row,
    keyed above the dimension's maximum in ``key_order`` (default: natural key) order.
    ``scope`` limits which current rows the candidates are compared with (a product type).
    Returns the whole dimension.
    """
    natural_key, tracked = list(natural_key), list(tracked)
    columns = dim.columns
    run = F.lit(run_date).cast("date")
    current = dim.filter(F.col("status") == F.lit(CURRENT))
    if scope is not None:
        current = current.filter(scope)
    changes = detect_changes(current.select(*natural_key, key_col, "valid_from", *tracked),
                             candidates.select(*natural_key, *tracked), natural_key, tracked)
    in_place = changes.filter((F.col("change_kind") == "changed") & (F.col("cur_valid_from") == run))
    expiring = changes.filter((F.col("change_kind") == "changed") & (F.col("cur_valid_from") != run))
    added = changes.filter((F.col("change_kind") == "new") | (F.col("cur_valid_from") != run))
    touched = in_place.select(F.col(f"cur_{key_col}").alias(key_col)).unionByName(
        expiring.select(F.col(f"cur_{key_col}").alias(key_col)))

    kept = dim.join(touched, key_col, "left_anti")
    overwrite_values = in_place.select(F.col(f"cur_{key_col}").alias(key_col),
                                       *[F.col(c).alias(f"_new_{c}") for c in tracked],
                                       F.lit(True).alias("_overwrite"))
    rewritten = (dim.join(touched, key_col, "left_semi")
                 .join(overwrite_values, key_col, "left")
                 .withColumn("_overwrite", F.coalesce(F.col("_overwrite"), F.lit(False))))
    over = F.col("_overwrite")
    rewritten = rewritten.withColumns({
        **{c: F.when(over, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in tracked},
        "valid_until": F.when(over, F.col("valid_until")).otherwise(F.date_sub(run, 1)),
        "status": F.when(over, F.col("status")).otherwise(F.lit(EXPIRED)),
    }).select(*columns)

    start = max_key(dim, key_col)
    new_rows = added.select(*natural_key, *tracked).withColumns({
        "valid_from": run, "valid_until": F.lit(open_end).cast("date"), "status": F.lit(CURRENT)})
    new_rows = _fill_constant_columns(new_rows, dim, natural_key, key_col)
    keyed = assign_surrogate_keys(new_rows, list(key_order or natural_key), key_col, start)
    return _materialized(kept.unionByName(rewritten).unionByName(keyed.select(*columns)))


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint a merged state to the shared checkpoint folder.

    Nightly merges feed each other; cutting the lineage after each one keeps the plans
    (and their analysis on the driver) the size of one merge.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fill_constant_columns(new_rows: DataFrame, dim: DataFrame, natural_key: Sequence[str],
                           key_col: str) -> DataFrame:
    """Give new rows every dimension column they lack (typed nulls)."""
    types = dict(dim.dtypes)
    missing = [c for c in dim.columns if c not in new_rows.columns and c != key_col]
    return new_rows.withColumns({c: F.lit(None).cast(types[c]) for c in missing})


def new_members(dim: DataFrame, candidates: DataFrame, natural_key: Sequence[str], key_col: str,
                run_date: dt.date, scope: Column | None = None,
                open_end: dt.date = OPEN_END) -> DataFrame:
    """Candidates whose natural key has no row in ``dim`` (within ``scope``), keyed above the maximum.

    Returns only the added rows, valid from ``run_date``.
    """
    natural_key = list(natural_key)
    known = dim if scope is None else dim.filter(scope)
    fresh = candidates.join(known.select(*natural_key).distinct(), natural_key, "left_anti")
    fresh = fresh.withColumns({"valid_from": F.lit(run_date).cast("date"),
                               "valid_until": F.lit(open_end).cast("date"),
                               "status": F.lit(CURRENT)})
    keyed = assign_surrogate_keys(fresh, natural_key, key_col, max_key(dim, key_col))
    return keyed.select(*dim.columns)


def price_merge(prices: DataFrame, wanted: DataFrame, current_keys: DataFrame, price_type: str,
                run_date: dt.date, open_end: dt.date = OPEN_END) -> DataFrame:
    """Version one price type: close rows of superseded keys or changed prices, open the wanted ones.

    ``wanted`` holds (product_key, wanted) for current keys; ``current_keys`` lists the
    keys that are current. Rows are identified by (product_key, price_type, valid_from).
    A row to close that began on ``run_date`` is overwritten in place when its key is
    still current and has a wanted price. Returns the whole price table.
    """
    run = F.lit(run_date).cast("date")
    is_type = F.col("price_type") == F.lit(price_type)
    open_rows = prices.filter(is_type & (F.col("status") == F.lit(CURRENT)))
    others = prices.filter(~is_type | (F.col("status") != F.lit(CURRENT)))
    want = (current_keys.select("product_key").distinct()
            .join(wanted.select("product_key", "wanted"), "product_key", "left"))
    judged = (open_rows.join(want.withColumn("_current", F.lit(True)), "product_key", "left")
              .withColumn("_current", F.coalesce(F.col("_current"), F.lit(False))))
    keep = F.col("_current") & F.col("price").eqNullSafe(F.col("wanted"))
    overwrite = (~keep & F.col("_current") & F.col("wanted").isNotNull() & (F.col("valid_from") == run))
    closed = judged.select(
        "product_key",
        F.when(overwrite, F.col("wanted")).otherwise(F.col("price")).alias("price"),
        "price_type", "valid_from",
        F.when(keep | overwrite, F.col("valid_until")).otherwise(F.date_sub(run, 1)).alias("valid_until"),
        F.when(keep | overwrite, F.col("status")).otherwise(F.lit("N")).alias("status"))
    still_open = judged.filter(keep | overwrite).select("product_key")
    opened = (want.filter(F.col("wanted").isNotNull())
              .join(still_open, "product_key", "left_anti")
              .select("product_key", F.col("wanted").cast("decimal(7,2)").alias("price"),
                      F.lit(price_type).alias("price_type"), run.alias("valid_from"),
                      F.lit(open_end).cast("date").alias("valid_until"), F.lit(CURRENT).alias("status")))
    columns = ["product_key", "price", "price_type", "valid_from", "valid_until", "status"]
    return _materialized(others.select(*columns).unionByName(closed.select(*columns)).unionByName(opened))


def expire_superseded(warehouse: DataFrame, staged: DataFrame, natural_key: Sequence[str],
                      key_col: str) -> DataFrame:
    """Close current warehouse rows for which staging holds a later version of the same member.

    The row ends the day before the earliest later ``valid_from``; staged rows the
    warehouse lacks are added. Returns the warehouse dimension after.
    """
    natural_key = list(natural_key)
    later = (staged.select(*natural_key, F.col("valid_from").alias("_later"))
             .join(warehouse.filter(F.col("status") == F.lit(CURRENT))
                   .select(*natural_key, key_col, F.col("valid_from").alias("_from")), natural_key)
             .filter(F.col("_later") > F.col("_from"))
             .groupBy(key_col).agg(F.min("_later").alias("_next_from")))
    closed = (warehouse.join(later, key_col, "left")
              .withColumns({
                  "valid_until": F.when(F.col("_next_from").isNotNull(), F.date_sub(F.col("_next_from"), 1))
                  .otherwise(F.col("valid_until")),
                  "status": F.when(F.col("_next_from").isNotNull(), F.lit(EXPIRED)).otherwise(F.col("status")),
              }).select(*warehouse.columns))
    added = staged.join(warehouse.select(key_col), key_col, "left_anti").select(*warehouse.columns)
    return closed.unionByName(added)


def multi_version_members(dim: DataFrame, type_prefix: str = "S") -> DataFrame:
    """Product ids with more than one row of a type that begins with ``type_prefix``."""
    return (dim.filter(F.col("product_type").startswith(type_prefix))
            .groupBy("product_id", "product_type").agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") > 1))


def replay_history(initial: DataFrame, daily_states: DataFrame, natural_key: Sequence[str],
                   tracked: Sequence[str], key_col: str, key_order: Sequence[str | Column],
                   open_end: dt.date = OPEN_END) -> DataFrame:
    """The dimension after one nightly merge per day, computed in one pass.

    ``initial`` is the dimension before the period (one current row per member).
    ``daily_states`` holds one row per member and day with a save: ``day`` and the
    member's end-of-day tracked values. A version starts on each day whose state differs
    from the one before it; new versions are keyed above the initial maximum in
    ``key_order`` order (which should begin with ``day``).
    """
    natural_key, tracked = list(natural_key), list(tracked)
    columns = initial.columns
    base = initial.filter(F.col("status") == F.lit(CURRENT))
    start_rows = base.select(*natural_key, *tracked, F.col("valid_from").alias("day"),
                             F.lit(True).alias("_initial"), key_col)
    day_rows = daily_states.select(*natural_key, *tracked, "day", F.lit(False).alias("_initial"),
                                   F.lit(None).cast("bigint").alias(key_col))
    ordered = Window.partitionBy(*natural_key).orderBy(F.col("_initial").desc(), "day")
    timeline = start_rows.unionByName(day_rows)
    timeline = timeline.withColumns({f"_prev_{c}": F.lag(c).over(ordered) for c in tracked})
    timeline = timeline.withColumn("_pos", F.row_number().over(ordered))
    starts = timeline.filter(
        F.col("_initial") | (F.col("_pos") == 1) | _differs(tracked, [f"_prev_{c}" for c in tracked]))
    fresh = starts.filter(~F.col("_initial")).drop(key_col)
    keyed_new = assign_surrogate_keys(fresh, key_order, key_col, max_key(initial, key_col), key_first=False)
    initial_rows = starts.filter(F.col("_initial")).select(*natural_key, *tracked, "day", key_col)
    versions = initial_rows.unionByName(keyed_new.select(*natural_key, *tracked, "day", key_col))
    by_member = Window.partitionBy(*natural_key).orderBy("day")
    next_start = F.lead("day").over(by_member)
    history = versions.select(
        *natural_key, *tracked, key_col, F.col("day").alias("valid_from"),
        F.when(next_start.isNull(), F.lit(open_end).cast("date")).otherwise(F.date_sub(next_start, 1))
        .alias("valid_until"),
        F.when(next_start.isNull(), F.lit(CURRENT)).otherwise(F.lit(EXPIRED)).alias("status"))
    untouched = initial.filter(F.col("status") != F.lit(CURRENT))
    extra = [c for c in columns if c not in history.columns]
    if extra:
        types = dict(initial.dtypes)
        history = history.withColumns({c: F.lit(None).cast(types[c]) for c in extra})
    return untouched.select(*columns).unionByName(history.select(*columns))


def replay_prices(initial: DataFrame, daily_prices: DataFrame, versions: DataFrame,
                  natural_key: Sequence[str]) -> DataFrame:
    """The price table after one nightly price merge per day, computed in one pass.

    ``initial`` holds the open prices before the period, ``daily_prices`` the end-of-day price
    (``natural_key``, price_type, day, price) of each day with a save, and ``versions`` the
    product dimension after the period. A price starts when its key becomes current or when it
    changes meanwhile; it ends before the next change, to null too, or with its key.
    """
    keys = versions.select("product_key", *natural_key, F.col("valid_from").alias("_from"),
                           F.col("valid_until").alias("_until"), F.col("status").alias("_status"))
    columns = ["product_key", "price_type", "day", "price", "_until", "_status"]
    saved = (daily_prices.join(keys, list(natural_key))
             .filter(F.col("day").between(F.col("_from"), F.col("_until"))).select(*columns))
    opening = initial.withColumnRenamed("valid_from", "day").join(keys, "product_key").select(*columns)
    order = Window.partitionBy("product_key", "price_type").orderBy("day")
    changes = (opening.unionByName(saved).withColumn("_before", F.lag("price").over(order))
               .filter(~F.col("price").eqNullSafe(F.col("_before")))
               .withColumn("_next", F.lead("day").over(order)))
    return changes.filter(F.col("price").isNotNull()).select(
        "product_key", "price", "price_type", F.col("day").alias("valid_from"),
        F.coalesce(F.date_sub("_next", 1), "_until").alias("valid_until"),
        F.when(F.col("_next").isNotNull(), F.lit(EXPIRED)).otherwise(F.col("_status")).alias("status"))
