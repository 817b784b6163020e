"""Lookups in dimensions too large to broadcast, and facts that several tables of a job read."""

from __future__ import annotations

import re

from helpers import D, base_masters, day, ts, write_source
from starloom.operators import aggregates, facts, joins
from starloom.plans import jobs, loads, reports
from starloom.plans.build import StarBuild
from starloom.plans.loads import initial_warehouse_load
from starloom.session import shared_work_dir
from starloom.sources.warehouse import Warehouse


def _made_up_receipts() -> dict[str, list[tuple]]:
    """One sale of two products, one rental, one sale without a known customer; made up for these tests."""
    return base_masters() | {
        "sales_txn": [("T1", "1-1-200", "S1", day("2019-05-01"), ts("2019-05-01")),
                      ("T2", None, "S1", day("2019-05-01"), ts("2019-05-01"))],
        "soldvia": [("2X4", "T1", 2), ("8X8", "T1", 1), ("2X4", "T2", 1), ("2X4", "T9", 1)],
        "rental_txn": [("R1", "1-1-300", "S2", day("2019-05-02"), ts("2019-05-02"))],
        "rentvia": [("3X3", "R1", "D", 3)],
    }


def test_a_large_lookup_plans_its_rows_once(spark):
    """Counting hot keys first would run the rows' whole plan again, and joining them apart twice more."""
    computed = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            computed.add(1)
            yield row

    rows = spark.createDataFrame(spark.sparkContext.parallelize([(i % 3, i) for i in range(60)], 2)
                                 .mapPartitions(counted), "id long, n long")
    members = spark.createDataFrame([(0, "a"), (1, "b")], "id long, name string")
    for how, expected in (("inner", 40), ("left", 60)):
        computed.value = 0
        assert len(joins.lookup(rows, members, ["id"], how, row_limit=0).collect()) == expected
        assert computed.value == 60


def test_jobs_with_several_tables_read_one_written_fact(spark):
    source = write_source(spark, _made_up_receipts())
    star = StarBuild.from_source(spark, source)
    fact = star.written_fact
    assert sorted(fact.collect()) == sorted(star.fact.collect())
    assert all("fact" in f for f in fact.inputFiles())
    assert {(r.tid, r.reason) for r in star.rejects.collect()} == {("T2", "unknown customer"), ("T9", "no header")}
    balance = {r.revenue_source: r for r in jobs.revenue_reconciliation(spark, source).collect()}
    assert all(r.balanced for r in balance.values())
    assert (balance["Sales"].fact_revenue, balance["Sales"].rejected_revenue) == (D("270.50"), D("10.00"))


def test_initial_load_sums_lines_once_and_none_of_later_transactions(spark, monkeypatch):
    receipts = _made_up_receipts()
    receipts["sales_txn"] += [("T5", "1-1-200", "S1", day("2020-05-01"), ts("2020-05-01")), ("T6", "1-1-200", "S1", None, ts("2019-05-01"))]
    receipts["soldvia"] += [("2X4", "T5", 1), ("2X4", "T6", 1)]
    summed, sum_lines = [], facts.sale_line_units
    monkeypatch.setattr(facts, "sale_line_units", lambda lines: summed.append(lines) or sum_lines(lines))
    root = shared_work_dir(spark, "initial")
    fact = initial_warehouse_load(spark, write_source(spark, receipts), root).collect()
    assert [{r.tid for r in lines.collect()} for lines in summed] == [{"T1", "T2", "T9"}]
    assert sorted((r.tid, r.units, r.measure_units) for r in fact) == [
        ("R1", 3, "Duration In Days"), ("T1", 1, "NoofUnitSold"), ("T1", 2, "NoofUnitSold")]
    rejects = Warehouse(spark, root).read_state("warehouse/fact_rejects").collect()
    assert {(r.tid, r.reason) for r in rejects} == {("T2", "unknown customer"), ("T9", "no header")}


def test_local_snapshots_look_customers_up_on_headers_only(spark, monkeypatch):
    source = write_source(spark, _made_up_receipts() | {"sales_txn": [("T1", "1-1-200", "S2", day("2019-05-01"), ts("2019-05-01"))]})
    looked_up, look_up = [], aggregates.lookup
    monkeypatch.setattr(aggregates, "lookup", lambda left, dim, keys, **how: looked_up.extend(keys) or look_up(left, dim, keys, **how))
    wide = reports.snapshot_wide(spark, source).collect()
    assert {(r.total_revenue, r.local_revenue) for r in wide} == {(D("270.50"), D("270.50")), (D("60.00"), D("0.00"))}
    both = reports.snapshot_local_category(spark, source).collect()
    assert {(r.local_revenue, r.category_revenue) for r in both} == {(D("270.50"), D("20.00")), (None, D("60.00"))}
    assert [r.local_revenue for r in reports.snapshot_local_revenue(spark, source).collect()] == [D("270.50")]
    assert "store_key" in looked_up and "customer_key" not in looked_up


def test_lines_are_cut_to_many_transactions_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(loads, "checked_broadcast", lambda df: (df, False))
    lines = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), (None, 3)], "tid string, amount int")
    wanted = spark.createDataFrame([("A",), ("A",), (None,)], "tid string")
    assert [tuple(r) for r in loads._with_tids_of(lines, wanted).collect()] == [("A", 1), ("A", 1)]


def test_a_night_goes_through_the_lines_once(spark, monkeypatch):
    receipts = _made_up_receipts()
    root = shared_work_dir(spark, "night")
    initial_warehouse_load(spark, write_source(spark, receipts), root)
    receipts["sales_txn"] += [("T5", "1-1-200", "S1", day("2020-01-01"), ts("2020-01-01")), ("T4", "1-1-200", "S1", day("2019-04-01"), ts("2020-01-01"))]
    receipts["soldvia"] += [("2X4", "T5", 1), ("2X4", "T4", 3), ("6X9", "T1", 4)]
    summed, sum_lines = [], facts.sale_line_units
    monkeypatch.setattr(facts, "sale_line_units", lambda lines: summed.append(lines) or sum_lines(lines))
    loads.nightly_refresh(spark, write_source(spark, receipts), root, day("2020-01-01"))
    assert len(summed) == 1
    written = Warehouse(spark, root).read_fact(with_batch=True).filter("batch_id not like 'initial%'").collect()
    assert sorted((r.batch_id, r.tid, r.units) for r in written) == [
        ("daily-2020-01-01", "T5", 1), ("late-2020-01-01", "T1", 4), ("late-2020-01-01", "T4", 3)]


def test_missing_lines_stay_dealt_by_transaction(spark):
    lines = spark.createDataFrame([("A", "x", "D"), ("A", "x", "W"), ("A", None, "D"), ("B", "x", "D")], "tid string, productid string, rentaltype string")
    known = spark.createDataFrame([("A", "x", "D"), ("B", "y", "D")], "tid string, productid string, rentaltype string")
    missing = lines.join(known.hint("merge"), loads._same_line(lines, known), "left_anti")
    assert sorted(map(str, missing.collect())) == sorted(map(str, lines.join(known, known.columns, "left_anti").collect()))
    plan = missing._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(tid" in plan and not re.search(r"hashpartitioning\([^)]*productid", plan)
