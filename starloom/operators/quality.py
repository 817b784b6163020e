"""Key and column checks: duplicate keys, orphan references and declared column contracts.

Every check is one grouped aggregate or one anti-join per table, so the reports scale
with the tables they read and never gather a table on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """Key parts joined by '|', a null part shown as '<null>', timestamps as ISO text with microseconds."""
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        else:
            text = F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("<null>")))
    return F.concat_ws("|", *parts)


def duplicate_keys(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row or with a null part: rows and distinct rows per value."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = (per_row.groupBy(*cols)
               .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                    F.max(any_null).alias("_null_part")))
    return (grouped.filter((F.col("row_count") > 1) | F.col("_null_part"))
            .select(F.lit(table_name).alias("table_name"), key_text(grouped, cols).alias("key_value"),
                    "row_count", "distinct_rows"))


def key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of key values held by more than one row or with a null part, as one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"), F.max(any_null).alias("_null"))
    return per_key.agg(F.count_if((F.col("_rows") > 1) | F.col("_null")).alias("violations"))


def orphan_references(child: DataFrame, child_table: str, child_column: str,
                      parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values with no parent row, with the number of child rows holding each."""
    values = child.filter(F.col(child_column).isNotNull()).groupBy(child_column).agg(
        F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_column).alias(child_column)).distinct()
    return values.join(parents, child_column, "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.col(child_column).cast("string").alias("ref_value"), "row_count")


def column_violations(df: DataFrame, table_name: str, not_null: Iterable[str] = (),
                      lengths: Mapping[str, int] | None = None,
                      precision: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Counts of not-null, length (characters) and precision violations in one aggregate.

    Returns one row per (table_name, column_name, check_name) with at least one violation.
    """
    lengths = {c: n for c, n in (lengths or {}).items() if c in df.columns}
    precision = {c: ps for c, ps in (precision or {}).items() if c in df.columns}
    checks: list[tuple[str, str, Column]] = []
    for c in not_null:
        if c in df.columns:
            checks.append((c, "not_null", F.col(c).isNull()))
    for c, n in lengths.items():
        checks.append((c, "length", F.char_length(F.col(c)) > F.lit(n)))
    for c, (p, s) in precision.items():
        narrowed = F.col(c).try_cast(f"decimal({p},{s})")
        fits = narrowed.isNotNull() & (narrowed == F.col(c))
        checks.append((c, "precision", F.col(c).isNotNull() & ~F.coalesce(fits, F.lit(False))))
    if not checks:
        return _empty_violations(df)
    counts = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check_name"),
                 F.col(f"_v{i}").alias("violations"))
        for i, (c, check, _) in enumerate(checks)])).alias("v"))
    return (stacked.select(F.lit(table_name).alias("table_name"), "v.column_name", "v.check_name",
                           F.col("v.violations").cast("bigint").alias("violations"))
            .filter(F.col("violations") > 0))


def _empty_violations(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table_name string, column_name string, check_name string, violations bigint")
