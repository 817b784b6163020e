"""Operational sources: read tables by column name into their declared layouts.

Parquet scans stay lazy, so the columns a job selects and the filters it applies reach
the scan (``ReadSchema`` / ``PushedFilters`` in the physical plan).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.model import OPERATIONAL_SCHEMAS, OPERATIONAL_TABLES


class MissingColumnError(ValueError):
    """A declared column is absent from the source table."""


def table_location(location: str, table: str) -> str:
    """Path of one table under a source folder: ``<location>/<table>.parquet``."""
    return os.path.join(location, f"{table}.parquet")


def conform_schema(df: DataFrame, schema: T.StructType, table: str = "",
                   mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Map columns by name onto a declared layout, casting each to its declared type.

    ``mapping`` renames source columns to declared ones. Extra columns are dropped;
    a missing declared column raises :class:`MissingColumnError`.
    """
    mapping = dict(mapping or {})
    source_by_lower = {c.lower(): c for c in df.columns}
    picked = []
    for field in schema.fields:
        source_name = mapping.get(field.name, field.name)
        actual = source_by_lower.get(source_name.lower())
        if actual is None:
            raise MissingColumnError(f"{table or 'table'}: declared column {field.name!r} is missing")
        column = F.col(f"`{actual}`")
        if df.schema[actual].dataType != field.dataType:
            column = column.cast(field.dataType)
        picked.append(column.alias(field.name))
    return df.select(*picked)


def source_scan(spark: SparkSession, location: str, table: str,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Read one operational table in its declared layout, optionally only some columns."""
    schema = OPERATIONAL_SCHEMAS[table]
    df = conform_schema(spark.read.parquet(table_location(location, table)), schema, table)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_operational(spark: SparkSession, location: str,
                     tables: Iterable[str] = OPERATIONAL_TABLES) -> dict[str, DataFrame]:
    """All operational tables of a source folder, each conformed to its declared layout."""
    return {name: source_scan(spark, location, name) for name in tables}
