"""Nightly runs of a period in one pass, and load times moved back, on made-up receipts."""

from __future__ import annotations

import datetime as dt

from helpers import D, base_masters, day, ts, write_source
from starloom.plans.loads import (
    WarehouseDims, aggregate_queries, daily_fact_refresh, fact_period_reload, fact_reextraction, initial_warehouse_load, nightly_refresh,
    nightly_refresh_period,
)
from starloom.session import shared_work_dir
from starloom.sources.warehouse import Warehouse

# A customer who is entered on the third of January but bought on the second, a price and a name that
# change meanwhile, a late receipt, a product first saved on the third, and one from an unknown store.
SALES = [("T1", "1-1-200", "S1", day("2019-12-30"), ts("2019-12-30")), ("T2", "1-1-400", "S1", day("2020-01-02"), ts("2020-01-02")),
         ("T3", "1-1-300", "S2", day("2020-01-01"), ts("2020-01-03")), ("T4", "1-1-200", "S3", day("2020-01-03"), ts("2020-01-01")),
         ("T5", "1-1-200", "S0", day("2020-01-01"), ts("2020-01-01")), ("T6", "1-1-300", "S1", day("2020-01-02"), ts("2020-01-02"))]
LINES = [("2X4", "T1", 1), ("2X4", "T2", 2), ("2X2", "T2", 1), ("2X4", "T3", 3), ("2X4", "T4", 4), ("2X4", "T5", 5), ("2X4", "T6", 6), ("9X9", "T6", 7)]


def _source(spark):
    tables = base_masters()
    tables["shopper"] += [("1-1-400", "Cy Moe", "30001", ts("2020-01-03")), ("1-1-300", "Bo Rusk", None, ts("2020-01-02"))]
    tables["product"] += [("2X4", "Boot", D("12.00"), "AAA", "FW", ts("2020-01-03")), ("2X2", "Gas stove", D("40.00"), "AAA", "CP", ts("2020-01-02")),
                          ("9X9", "Lamp", D("5.00"), "BBB", "CP", ts("2020-01-03"))]
    tables.update(sales_txn=SALES, soldvia=LINES, rental_txn=[("R1", "1-1-200", "S1", day("2020-01-02"), ts("2020-01-02"))], rentvia=[("5X5", "R1", "W", 2)])
    return write_source(spark, tables)


def _state(spark, root):
    wh = Warehouse(spark, root)
    d = WarehouseDims.read(wh)
    for name, query in aggregate_queries(wh.read_fact(), d).items():
        stored = wh.read_aggregate(name)
        assert sorted(map(str, stored.collect())) == sorted(map(str, query.select(*stored.columns).collect())), name
    return [sorted(map(str, df.collect())) for df in (wh.read_fact("staging"), wh.read_fact(), d.dim_product, d.dim_customer, d.product_price)]


def test_a_period_in_one_pass_equals_single_nights(spark):
    src, nights = _source(spark), [dt.date(2020, 1, n) for n in (1, 2, 3)]
    single, whole, halves = (shared_work_dir(spark, f"nights-{n}") for n in ("single", "whole", "halves"))
    for root in (single, whole, halves):
        initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    added = [nightly_refresh(spark, src, single, night).collect() for night in nights]
    expected = [(night, len(rows), len({r.calendar_key for r in rows})) for night, rows in zip(nights, added)]
    assert [n for _, n, _ in expected] == [0, 2, 5]
    report = nightly_refresh_period(spark, src, whole, nights[0], nights[-1])
    assert sorted(map(tuple, report.collect())) == expected
    state = _state(spark, whole)
    assert state == _state(spark, single)
    assert sorted(map(tuple, nightly_refresh_period(spark, src, whole, nights[0], nights[-1]).collect())) == expected
    assert nightly_refresh(spark, src, whole, nights[1]).count() == 0 and _state(spark, whole) == state
    parts = [nightly_refresh_period(spark, src, halves, *part).collect() for part in ((nights[0], nights[1]), (nights[2], nights[2]))]
    assert sorted(map(tuple, parts[0] + parts[1])) == expected and _state(spark, halves) == state


def test_rewound_load_times_load_late_receipts_once(spark):
    early = [("T1", "1-1-200", "S1", day("2019-12-31"), ts("2019-12-31")), ("T2", "1-1-300", "S1", day("2019-12-31"), ts("2020-01-01")),
             ("T3", "1-1-300", "S1", day("2020-01-02"), ts("2020-01-02"))]
    tables = base_masters() | {"sales_txn": early, "soldvia": [("2X4", "T1", 1), ("2X4", "T2", 2), ("2X4", "T3", 3)]}
    src, run_date = write_source(spark, tables), dt.date(2020, 1, 2)
    for days, expected in ((0, [("T1", 31), ("T3", 2)]), (1, [("T1", 30), ("T2", 2), ("T3", 2)])):
        root = shared_work_dir(spark, "rewound")
        initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
        for _ in range(2):
            rows = fact_reextraction(spark, src, root, run_date, days).collect()
            assert sorted((r.tid, r.load_ts.day) for r in rows) == expected


def test_a_night_repeated_after_a_reload_shows_its_rows(spark):
    """The night stops before it is recorded, a past period is reloaded, and a line is added to a sale of that period."""
    sales = [("T1", "1-1-200", "S1", day("2019-12-30"), ts("2019-12-30")), ("T2", "1-1-300", "S1", day("2019-12-30"), ts("2020-01-02"))]
    tables = base_masters() | {"sales_txn": sales, "soldvia": [("2X4", "T1", 1), ("2X4", "T2", 2)]}
    src, run_date, root = write_source(spark, tables), dt.date(2020, 1, 2), shared_work_dir(spark, "repeated")
    initial_warehouse_load(spark, src, root, dt.date(2019, 12, 31))
    wh = Warehouse(spark, root)
    daily_fact_refresh(spark, src, root, run_date)
    wh.write_fact_batch(wh.read_fact().limit(0), f"late-{run_date}")
    fact_period_reload(spark, src, root, run_date, dt.date(2019, 12, 1), dt.date(2019, 12, 31))
    grown = write_source(spark, tables | {"soldvia": [("2X4", "T1", 1), ("2X4", "T2", 2), ("8X8", "T1", 3)]})
    added = nightly_refresh(spark, grown, root, run_date).collect()
    assert [(r.tid, r.units) for r in added] == [("T1", 3)]
    assert sorted((r.tid, r.units) for r in Warehouse(spark, root).read_fact().collect()) == [("T1", 1), ("T1", 3), ("T2", 2)]
