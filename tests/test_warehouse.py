"""Warehouse laws over a written warehouse: reruns, integrity, aggregates after a nightly run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_tables import duck_over
from starloom.plans import jobs, loads
from starloom.plans.checks import read_warehouse_tables
from starloom.session import shared_work_dir
from starloom.sources.warehouse import Warehouse

CUTOVER, RUN = dt.date(2019, 12, 31), dt.date(2020, 6, 30)


@pytest.fixture(scope="module")
def warehouse(spark, sf001):
    root = shared_work_dir(spark, "test-warehouse")
    first = loads.initial_warehouse_load(spark, sf001, root, CUTOVER).collect()
    second = loads.initial_warehouse_load(spark, sf001, root, CUTOVER).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    added = loads.nightly_refresh(spark, sf001, root, RUN).count()
    return root, added


def test_nightly_adds_rows_once(spark, sf001, warehouse):
    root, added = warehouse
    assert added > 0
    assert loads.nightly_refresh(spark, sf001, root, RUN).count() == 0


def test_aggregates_equal_their_queries_over_the_whole_fact(spark, warehouse):
    root, _ = warehouse
    wh = Warehouse(spark, root)
    dims = loads.WarehouseDims.read(wh)
    fact = wh.read_fact()
    for name, query in loads.aggregate_queries(fact, dims).items():
        stored = wh.read_aggregate(name)
        assert stored.exceptAll(query.select(*stored.columns)).count() == 0, name
        assert query.select(*stored.columns).exceptAll(stored).count() == 0, name


def test_one_current_version_per_member_and_no_key_violations(spark, warehouse):
    root, _ = warehouse
    tables = read_warehouse_tables(Warehouse(spark, root))
    current = (tables["dim_product"].filter(F.col("status") == "C")
               .groupBy("product_id", "product_type").count())
    assert current.filter(F.col("count") != 1).count() == 0
    report = jobs.checks.integrity_report(tables)
    assert report.filter(F.col("check_name").isin("primary_key", "foreign_key")).count() == 0


def test_intake_counts_match_the_tables(spark, sf001):
    con = duck_over(sf001)
    dedupe = {r.table_name: r for r in jobs.dedupe_operational_rows(spark, sf001).collect()}
    ingest = {r.table_name: r for r in jobs.ingest_operational_tables(spark, sf001).collect()}
    for table, row in dedupe.items():
        total, distinct = con.execute(
            f"SELECT (SELECT COUNT(*) FROM {table}), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))"
        ).fetchone()
        assert (row.row_count, row.distinct_rows) == (total, distinct)
        assert ingest[table].rows_read == total == ingest[table].rows_staged + ingest[table].rows_quarantined
