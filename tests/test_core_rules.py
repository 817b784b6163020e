"""Rules of single warehouse steps on small made-up rows, among them broken ones."""

from __future__ import annotations

import datetime as dt

from helpers import D, base_masters, day, ts, write_source
from starloom.functions.columns import add_audit_columns
from starloom.model import FACT_SCHEMA, SALES
from starloom.operators import facts, quality, scd
from starloom.operators.similarity import similar_names
from starloom.plans import checks, history, jobs, loads
from starloom.session import shared_work_dir
from starloom.sources.warehouse import Warehouse

VERSIONS = "valid_from date, valid_until date, status string"
OPEN = day("2030-01-01")


def _fact(spark, *rows):
    """Rows (tid, revenue_source, product_key, units, revenue)."""
    return spark.createDataFrame([(u, D(r), s, "each", t, 1, 1, p, 10) for t, s, p, u, r in rows], FACT_SCHEMA)


def test_lines_take_the_version_of_their_day(spark):
    customers = spark.createDataFrame([("c", 1, day("2020-01-10"), day("2020-01-19"), "N"), ("c", 2, day("2020-01-20"), day("2020-01-31"), "N"),
                                       ("c", 3, day("2020-02-01"), OPEN, "C")], f"customer_id string, customer_key long, {VERSIONS}")
    products = spark.createDataFrame([("p", "Sales", 7, day("2013-01-01"), OPEN, "C"), ("p", "Rental", 8, day("2013-01-01"), OPEN, "C")],
                                     f"product_id string, product_type string, product_key long, {VERSIONS}")
    stores = spark.createDataFrame([("s", 1)], "store_id string, store_key long")
    days = ["2020-01-01", "2020-01-10", "2020-01-19", "2020-01-20", "2020-01-31", "2020-02-01", "2029-12-31"]
    calendar = spark.createDataFrame([(i, day(d)) for i, d in enumerate(days)], "calendar_key long, full_date date")
    lines = spark.createDataFrame([(1, D("1.00"), "Sales", "each", d, "c", "s", "p", day(d)) for d in days],
                                  "units int, revenue decimal(18,2), revenue_source string, measure_units string, tid string, customerid string, "
                                  "storeid string, productid string, tdate date")
    found = facts.fact_lookup_asof(lines, customers, stores, products, calendar).collect()
    assert [(r.customer_key, r.product_key) for r in sorted(found, key=lambda r: r.tid)] == [(k, 7) for k in (1, 1, 1, 2, 2, 3, 3)]


def test_backfill_and_reprice_touch_only_their_source(spark):
    fact = _fact(spark, ("T1", "Sales", 1, 2, "9.00"), ("R1", "Weekly Rental", 1, 3, "9.00"))
    rows = _fact(spark, ("R1", "Weekly Rental", 1, 5, "1.00"), ("R2", "Weekly Rental", 1, 1, "4.00"))
    filled = facts.fact_backfill_source(fact, rows)
    assert sorted((r.tid, r.units) for r in filled.collect()) == [("R1", 3), ("R2", 1), ("T1", 2)]
    prices = spark.createDataFrame([(1, "unit", D("5.00"), "C"), (1, "unit", D("7.00"), "N"), (1, "week", D("1.50"), "C")],
                                   "product_key long, price_type string, price decimal(7,2), status string")
    repriced = facts.fact_reprice(filled, prices, "week", "Weekly Rental")
    assert sorted((r.tid, r.revenue) for r in repriced.collect()) == [("R1", D("4.50")), ("R2", D("1.50")), ("T1", D("9.00"))]


def test_superseded_rows_close_and_versions_are_counted(spark):
    schema = f"product_key long, product_id string, product_type string, {VERSIONS}"
    old = [(1, "a", "Sales", day("2013-01-01"), OPEN, "C"), (2, "a", "Rental", day("2013-01-01"), OPEN, "C")]
    staged = spark.createDataFrame([old[0], (3, "a", "Sales", day("2020-05-05"), OPEN, "C"), old[1]], schema)
    after = scd.expire_superseded(spark.createDataFrame(old, schema), staged, history.PRODUCT_KEY, "product_key")
    assert sorted((r.product_key, r.valid_until, r.status) for r in after.collect()) == [(1, day("2020-05-04"), "N"), (2, OPEN, "C"), (3, OPEN, "C")]
    assert [tuple(r) for r in scd.multi_version_members(after).collect()] == [("a", SALES, 2)]
    assert scd.multi_version_members(after, "R").count() == 0


def test_new_rental_prices_are_those_of_added_products(spark):
    tables = base_masters()
    tables["rental_product"] += [("7X7", "Canoe", "AAA", "CP", D("30.00"), D("120.00"), ts("2020-03-01")), ("8X8", "Tent", "AAA", "CP", None, None, ts("2020-03-01"))]
    rows = history.new_rental_prices(spark, write_source(spark, tables), dt.date(2019, 12, 31), dt.date(2020, 6, 30)).collect()
    assert sorted((r.price, r.valid_from, r.status) for r in rows) == [(D("30.00"), day("2020-06-30"), "C"), (D("120.00"), day("2020-06-30"), "C")]


def test_reports_name_broken_keys_references_and_columns(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("a", "long", 2), ("b", None, None), (None, "x", 3)], "id string, ref string, n int")
    assert sorted(map(tuple, quality.duplicate_keys(rows, "t", ["id"]).collect())) == [("t", "<null>", 1, 1), ("t", "a", 3, 2)]
    assert quality.key_violations(rows, ["id"]).first().violations == 2
    parents = spark.createDataFrame([("x",)], "key string")
    assert [tuple(r) for r in quality.orphan_references(rows, "t", "ref", parents, "key").collect()] == [("t", "ref", "long", 1)]
    found = quality.column_violations(rows.selectExpr("id", "ref", "cast(n * 60.5 as decimal(9,2)) as n"), "t", ["id", "n"], {"ref": 3}, {"n": (3, 1)})
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("id", "not_null", 1), ("n", "not_null", 1), ("n", "precision", 2), ("ref", "length", 1)]


def test_reconciliation_and_audit_show_differences(spark):
    fact = _fact(spark, ("T1", "Sales", 1, 2, "9.00"), ("T2", "Sales", 1, 2, "1.00"), ("R1", "Daily Rental", 1, 3, "9.00"))
    rejects = spark.createDataFrame([("rental", "D", D("2.00"))], "kind string, rentaltype string, revenue decimal(18,2)")
    lines = fact.unionByName(_fact(spark, ("R2", "Daily Rental", 1, 1, "2.00")))
    found = checks.revenue_reconciliation(lines, fact, rejects, fact, fact.filter("tid != 'T2'")).collect()
    assert {r.revenue_source: r.balanced for r in found} == {"Sales": False, "Daily Rental": True}
    key = ["tid", "revenue_source"]
    audit = jobs._audit(fact.select(*key, "units"), lines.filter("tid != 'T1'").selectExpr(*key, "if(tid = 'T2', 9, units) as units"), key).collect()
    assert sorted((r.revenue_source, r.only_incremental, r.only_rebuild, r.units_differ, r.equivalent) for r in audit) == [
        ("Daily Rental", 0, 1, 0, False), ("Sales", 1, 0, 1, False)]


def test_unloaded_rows_are_published_once(spark):
    wh, stamp = Warehouse(spark, shared_work_dir(spark, "unloaded")), dt.datetime(2020, 1, 2)
    first, second = (_fact(spark, (tid, "Sales", 1, 1, "1.00")) for tid in ("T1", "T2"))
    wh.write_fact_batch(add_audit_columns(first, stamp, backdate_days=2), "one", area="staging")
    wh.write_fact_batch(first, "one")
    wh.write_fact_batch(add_audit_columns(second, stamp, loaded=False), "two", area="staging")
    assert loads.load_watermark(wh.read_fact("staging")) == stamp.date()
    for _ in range(2):
        jobs.publish_unloaded(wh, stamp)
        assert sorted(r.tid for r in wh.read_fact().collect()) == ["T1", "T2"]
        assert {(r.tid, r.loaded, r.load_ts.day) for r in wh.read_fact("staging").collect()} == {("T1", True, 31), ("T2", True, 2)}
    for _ in range(2):
        wh.rewind("once", 1)
        assert {r.load_ts.day for r in wh.read_fact("staging").collect()} == {30, 1}


def test_similar_names(spark):
    names = ["Trail Boot", "trail boot", "Trail Boots", "Tent", "tent ", "ab", "AB", "", None, "Trail Boot", "Quite another name"]
    found = similar_names(spark.createDataFrame([(n,) for n in names], "name string"), 0.8).collect()
    assert sorted((r.name_1, r.name_2, round(r.similarity, 3), r.members_1, r.members_2) for r in found) == [
        ("AB", "ab", 1.0, 1, 1), ("Trail Boot", "Trail Boots", 0.889, 2, 1), ("Trail Boot", "trail boot", 1.0, 2, 1), ("Trail Boots", "trail boot", 0.889, 1, 1)]
