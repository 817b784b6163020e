"""Hand-worked scenarios on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import D, base_masters, day, ts, write_source
from starloom.model import FACT_SCHEMA
from starloom.plans import reports
from starloom.plans.loads import (
    WarehouseDims, aggregate_queries, daily_fact_refresh, dimension_refresh, fact_period_reload, initial_warehouse_load,
    late_fact_refresh, nightly_refresh,
)
from starloom.session import shared_work_dir
from starloom.sources.warehouse import Warehouse


def _source(spark, **transactions):
    tables = base_masters()
    tables.update(transactions)
    return write_source(spark, tables)


def test_store_day_arithmetic_and_rates(spark):
    # One store-day: a sale of 3 x 6X9 and one rental of it for 2 days and 5 weeks.
    src = _source(
        spark,
        sales_txn=[("T1", "1-1-200", "S1", day("2020-02-01"), ts("2020-02-01"))],
        soldvia=[("6X9", "T1", 3)],
        rental_txn=[("R1", "1-1-200", "S1", day("2020-02-01"), ts("2020-02-01"))],
        rentvia=[("6X9", "R1", "D", 2), ("6X9", "R1", "W", 5)],
    )
    snapshot = reports.daily_store_snapshot(spark, src).collect()
    assert len(snapshot) == 1
    row = snapshot[0]
    assert row.total_revenue == D("5700.00")
    assert row.num_transactions == 2
    assert row.avg_revenue == D("2850.00")
    fact = reports.fact_revenue(spark, src).collect()
    by_source = {r.revenue_source: r.revenue for r in fact}
    assert by_source == {"Sales": D("3000.00"), "Daily Rental": D("200.00"), "Weekly Rental": D("2500.00")}
    products = {(r.product_id, r.product_type) for r in reports.dim_product(spark, src).collect()}
    assert ("6X9", "Sales") in products and ("6X9", "Rental") in products


def test_sale_and_rental_sharing_a_tid_count_twice(spark):
    src = _source(
        spark,
        sales_txn=[("T7", "1-1-200", "S1", day("2020-02-01"), ts("2020-02-01"))],
        soldvia=[("2X4", "T7", 1)],
        rental_txn=[("T7", "1-1-200", "S1", day("2020-02-01"), ts("2020-02-01"))],
        rentvia=[("3X3", "T7", "D", 1)],
    )
    assert reports.daily_store_snapshot(spark, src).first().num_transactions == 2


def test_half_cent_average_rounds_away_from_zero(spark):
    # Two transactions totalling 0.05 + 0.10 = 0.15 -> 0.075 -> 0.08.
    tables = base_masters()
    tables["product"].append(("1X1", "Lace", D("0.05"), "AAA", "FW", ts("2018-01-01")))
    tables.update(
        sales_txn=[("T1", "1-1-200", "S1", day("2020-03-01"), ts("2020-03-01")),
                   ("T2", "1-1-200", "S1", day("2020-03-01"), ts("2020-03-01"))],
        soldvia=[("1X1", "T1", 1), ("1X1", "T2", 2)],
    )
    row = reports.daily_store_snapshot(spark, write_source(spark, tables)).first()
    assert row.total_revenue == D("0.15") and row.avg_revenue == D("0.08")


def test_high_value_threshold_is_strict(spark):
    tables = base_masters()
    tables["product"].append(("7X7", "Lamp", D("100.00"), "AAA", "CP", ts("2018-01-01")))
    tables.update(
        sales_txn=[("T1", "1-1-200", "S1", day("2020-03-01"), ts("2020-03-01")),
                   ("T2", "1-1-200", "S1", day("2020-03-01"), ts("2020-03-01"))],
        soldvia=[("7X7", "T1", 1), ("7X7", "T2", 2)],
    )
    rows = reports.snapshot_high_value_count(spark, write_source(spark, tables)).collect()
    assert [r.high_value_transactions for r in rows] == [1]


def test_rejects_give_the_first_failing_reason(spark):
    src = _source(
        spark,
        sales_txn=[("T1", None, "S1", day("2020-02-01"), ts("2020-02-01")),
                   ("T2", "9-9-999", "S1", day("2020-02-01"), ts("2020-02-01")),
                   ("T3", "1-1-200", "S0", day("2020-02-01"), ts("2020-02-01")),
                   ("T4", "1-1-200", "S1", day("2031-01-01"), ts("2020-02-01")),
                   ("T5", "1-1-200", "S1", None, ts("2020-02-01"))],
        soldvia=[("2X4", "T1", 1), ("2X4", "T2", 1), ("2X4", "T3", 1), ("2X4", "T4", 1),
                 ("2X4", "T5", 1), ("0X0", "T3", 1), ("2X4", "T404", 1)],
        rental_txn=[("R1", "1-1-200", "S1", day("2020-02-01"), ts("2020-02-01"))],
        rentvia=[("3X3", "R1", "d", 1), ("3X3", "R1", None, 1), ("3X3", "R1", "D", 2)],
    )
    reasons = {(r.tid, r.productid, r.rentaltype): r.reason for r in reports.fact_rejects(spark, src).collect()}
    assert reasons == {
        ("T1", "2X4", None): "unknown customer",
        ("T2", "2X4", None): "unknown customer",
        ("T3", "2X4", None): "unknown store",
        ("T3", "0X0", None): "unknown product",
        ("T4", "2X4", None): "date outside calendar",
        ("T5", "2X4", None): "date outside calendar",
        ("T404", "2X4", None): "no header",
        ("R1", "3X3", "d"): "bad rental type",
        ("R1", "3X3", None): "bad rental type",
    }
    assert reports.fact_revenue(spark, src).count() == 1


def test_repeated_lines_count_distinct_rows_once(spark):
    src = _source(
        spark,
        sales_txn=[("T1", "1-1-200", "S1", day("2020-02-01"), ts("2020-02-01"))] * 2,
        soldvia=[("2X4", "T1", 3), ("2X4", "T1", 3), ("2X4", "T1", 2), ("2X4", "T1", None)],
    )
    line = reports.sales_lines(spark, src).collect()
    assert len(line) == 1 and line[0].units == 5 and line[0].revenue == D("50.00")


# A made-up winter: a tent sold before the cut-over, a kayak trip's purchases two days into the year,
# and an October receipt that turns up with them.
WINTER_SALES = [("T71", "1-1-300", "S3", day("2019-12-28"), ts("2019-12-28")),
                ("T72", "1-1-200", "S1", day("2020-01-02"), ts("2020-01-02")),
                ("T73", "0-0-100", "S2", day("2019-10-17"), ts("2020-01-02"))]
WINTER_LINES = [("8X8", "T71", 1), ("6X9", "T72", 1), ("2X2", "T72", 2), ("2X4", "T73", 4)]


def test_nightly_refresh_loads_once_and_late_rows_keep_their_day(spark):
    src = _source(spark, sales_txn=WINTER_SALES, soldvia=WINTER_LINES)
    root = shared_work_dir(spark, "scenario-nightly")
    initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    night = nightly_refresh(spark, src, root, dt.date(2020, 1, 2)).collect()
    assert sorted((r.tid, r.units) for r in night) == [("T72", 1), ("T72", 2), ("T73", 4)]
    late = next(r for r in night if r.tid == "T73")
    assert late.calendar_key == (dt.date(2019, 10, 17) - dt.date(2013, 1, 1)).days + 1
    assert nightly_refresh(spark, src, root, dt.date(2020, 1, 2)).count() == 0
    with pytest.raises(ValueError):
        initial_warehouse_load(spark, src, root, dt.date(2019, 11, 30))


def test_retried_night_writes_no_duplicates(spark):
    """The late load takes a line added to a loaded sale; the night then stops and is run again."""
    src = _source(spark, sales_txn=WINTER_SALES, soldvia=WINTER_LINES)
    root = shared_work_dir(spark, "scenario-retry")
    run_date = dt.date(2020, 1, 2)
    initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    daily_fact_refresh(spark, src, root, run_date)
    grown = _source(spark, sales_txn=WINTER_SALES, soldvia=[*WINTER_LINES, ("2X4", "T72", 6)])
    late_fact_refresh(spark, grown, root, run_date)
    nightly_refresh(spark, grown, root, run_date)
    lines = Warehouse(spark, root).read_fact().collect()
    assert sorted((r.tid, r.units) for r in lines) == [("T71", 1), ("T72", 1), ("T72", 2), ("T72", 6), ("T73", 4)]


def test_second_runs_add_nothing(spark):
    src = _source(spark, sales_txn=WINTER_SALES, soldvia=WINTER_LINES)
    tables = base_masters()
    tables["shopper"].append(("1-1-300", "Bo Rask", "10001", ts("2020-01-02")))
    moved = write_source(spark, tables)
    root = shared_work_dir(spark, "scenario-second")
    run_date = dt.date(2020, 1, 2)
    initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    assert [dimension_refresh(spark, moved, root, run_date).count() for _ in range(2)] == [2, 0]
    assert [daily_fact_refresh(spark, src, root, run_date).count() for _ in range(2)] == [2, 0]
    assert [late_fact_refresh(spark, src, root, run_date).count() for _ in range(2)] == [1, 0]
    assert Warehouse(spark, root).read_fact().count() == 4


def test_late_load_takes_only_missing_lines_of_a_rental(spark):
    rental = [("R71", "1-1-300", "S3", day("2019-12-28"), ts("2019-12-28"))]
    src = _source(spark, rental_txn=rental, rentvia=[("3X3", "R71", "D", 2)])
    root = shared_work_dir(spark, "scenario-rental")
    initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    grown = _source(spark, rental_txn=rental, rentvia=[("3X3", "R71", "D", 2), ("3X3", "R71", "W", 1), ("5X5", "R71", "D", 4)])
    added = late_fact_refresh(spark, grown, root, dt.date(2020, 1, 2)).collect()
    assert sorted((r.revenue_source, r.units) for r in added) == [("Daily Rental", 4), ("Weekly Rental", 1)]


def test_reloaded_period_takes_the_place_of_its_days(spark):
    """A sale of the period is corrected, one is removed and a rental turns up; the days after it stay."""
    root = shared_work_dir(spark, "scenario-reload")
    src = _source(spark, sales_txn=WINTER_SALES, soldvia=WINTER_LINES)
    initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    run_date = dt.date(2020, 1, 2)
    nightly_refresh(spark, src, root, run_date)
    corrected = _source(spark, sales_txn=WINTER_SALES, soldvia=[("8X8", "T71", 3), ("6X9", "T72", 9), ("2X2", "T72", 2)],
                        rental_txn=[("R79", "1-1-200", "S1", day("2019-11-05"), ts("2020-01-02"))], rentvia=[("3X3", "R79", "W", 1)])
    for _ in range(2):
        fact = fact_period_reload(spark, corrected, root, run_date, dt.date(2019, 10, 1), dt.date(2019, 12, 31)).collect()
        assert sorted((r.tid, r.units) for r in fact) == [("R79", 1), ("T71", 3), ("T72", 1), ("T72", 2)]
    assert nightly_refresh(spark, corrected, root, dt.date(2020, 1, 3)).count() == 0
    wh = Warehouse(spark, root)
    for name, query in aggregate_queries(wh.read_fact(), WarehouseDims.read(wh)).items():
        stored = wh.read_aggregate(name)
        assert sorted(map(str, stored.collect())) == sorted(map(str, query.select(*stored.columns).collect())), name


def test_receipt_without_a_date_makes_no_rejects(spark):
    src = _source(spark, sales_txn=[("T81", "1-1-200", "S1", None, ts("2019-05-01"))], soldvia=[("2X4", "T81", 1)])
    root = shared_work_dir(spark, "scenario-undated")
    initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    assert Warehouse(spark, root).read_state("warehouse/fact_rejects").count() == 0


def test_writes_replace_earlier_rows_even_by_none(spark):
    wh = Warehouse(spark, shared_work_dir(spark, "replace"))
    rows = spark.createDataFrame([(1, D("2.00"), "Sales", "each", "T1", 1, 1, 1, day_key) for day_key in (1, 900)], FACT_SCHEMA)
    wh.write_fact_batch(rows, "night")
    wh.write_fact_batch(rows.limit(0), "night")
    assert wh.read_fact().count() == 0
    wh.write_aggregate("by_day", rows)
    wh.write_aggregate("by_day", rows.filter("calendar_key = 1"))
    assert wh.read_aggregate("by_day").count() == 1
