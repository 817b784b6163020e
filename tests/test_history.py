"""Type 2 history: merge laws, replay equals day-by-day merges, new members and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import D, base_masters, ts, write_source
from starloom.model import PRODUCT_COLUMNS
from starloom.plans import history, jobs, publishing
from starloom.plans.history import MasterView, merge_customers, merge_products, nightly_dimensions


def _changing_source(spark):
    # Made-up change logs: a rename, a reprice, a revert, two edits in one day, a new product.
    tables = base_masters()
    tables["product"] += [
        ("2X2", "Stove Pro", D("40.00"), "AAA", "CP", ts("2020-01-02", 9)),
        ("2X2", "Stove Max", D("100.00"), "AAA", "CP", ts("2020-01-02", 15)),
        ("8X8", "Tent", D("199.00"), "BBB", "CP", ts("2020-01-03")),
        ("2X4", "Boot II", D("10.00"), "AAA", "FW", ts("2020-01-03")),
        ("2X4", "Boot", D("10.00"), "AAA", "FW", ts("2020-01-04")),
        ("9X1", "Canoe", D("800.00"), "AAA", "CP", ts("2020-01-03")),
    ]
    tables["shopper"] += [
        ("1-1-200", "Ada Lind", "20778", ts("2020-01-02")),
        ("1-1-111", "New One", "77889", ts("2020-01-03")),
        ("1-1-200", "Ada Lind", "20777", ts("2020-01-04")),
    ]
    return write_source(spark, tables)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_product_merge_expires_the_day_before_and_keys_above_max(spark):
    src = _changing_source(spark)
    dim = publishing.scd2_product_sales(spark, src, dt.date(2019, 12, 31), dt.date(2020, 1, 2))
    rows = {(r.product_id, r.product_type, r.status): r for r in dim.collect()}
    old, new = rows[("2X2", "Sales", "N")], rows[("2X2", "Sales", "C")]
    assert old.valid_until == dt.date(2020, 1, 1) and new.valid_from == dt.date(2020, 1, 2)
    assert new.product_name == "Stove Max"
    assert new.product_key == max(r.product_key for r in dim.collect() if r.product_key != new.product_key) + 1
    current = dim.filter(F.col("status") == "C").groupBy("product_id", "product_type").count()
    assert current.filter(F.col("count") != 1).count() == 0


def test_rerun_of_a_merge_changes_nothing(spark):
    src = _changing_source(spark)
    view = MasterView.from_source(spark, src)
    start = view.star(dt.date(2019, 12, 31)).dim_product
    once = merge_products(view, start, dt.date(2020, 1, 3), "Sales")
    twice = merge_products(view, once, dt.date(2020, 1, 3), "Sales")
    assert _rows(once, PRODUCT_COLUMNS) == _rows(twice, PRODUCT_COLUMNS)


def test_replay_equals_one_merge_per_day(spark):
    src = _changing_source(spark)
    view = MasterView.from_source(spark, src)
    cutover, end = dt.date(2019, 12, 31), dt.date(2020, 1, 5)
    star = view.star(cutover)
    customers, products = star.dim_customer, star.dim_product
    day = cutover
    while day < end:
        day += dt.timedelta(days=1)
        customers = merge_customers(view, customers, day)
        products = merge_products(view, merge_products(view, products, day, "Sales"), day, "Rental")
    replay_c = history.customer_history(view, star.dim_customer, cutover, end)
    replay_p = history.product_history(view, star.dim_product, cutover, end)
    assert _rows(replay_c, replay_c.columns) == _rows(customers, replay_c.columns)
    assert _rows(replay_p, PRODUCT_COLUMNS) == _rows(products, PRODUCT_COLUMNS)
    ada = sorted((r.valid_from, r.customer_zip) for r in replay_c.collect() if r.customer_id == "1-1-200")
    assert [z for _, z in ada] == ["20777", "20778", "20777"]


def test_new_members_and_prices(spark):
    src = _changing_source(spark)
    added = publishing.new_sales_products(spark, src, dt.date(2019, 12, 31), dt.date(2020, 1, 3)).collect()
    assert [(r.product_id, r.valid_from, r.status) for r in added] == [("9X1", dt.date(2020, 1, 3), "C")]
    prices = history.new_sales_prices(spark, src, dt.date(2019, 12, 31), dt.date(2020, 1, 3)).collect()
    assert [(r.product_key, r.price) for r in prices] == [(added[0].product_key, D("800.00"))]
    customers = publishing.new_customers(spark, src, dt.date(2019, 12, 31), dt.date(2020, 1, 3)).collect()
    assert [r.customer_id for r in customers] == ["1-1-111"]


def test_price_versions_close_and_open(spark):
    src = _changing_source(spark)
    prices = history.scd2_price_sales(spark, src, dt.date(2019, 12, 31), dt.date(2020, 1, 3)).collect()
    tent = sorted((r.valid_from, r.price, r.status) for r in prices
                  if r.price_type == "Unit Sales Price" and r.price in (D("250.50"), D("199.00")))
    assert tent == [(dt.date(2013, 1, 1), D("250.50"), "N"), (dt.date(2020, 1, 3), D("199.00"), "C")]


def _repriced_source(spark):
    # Made-up prices: changed, withdrawn and set again; a rename at an unchanged price; sales before, on and after a change.
    tables = base_masters()
    tables["product"] += [
        ("2X4", "Boot", D("12.00"), "AAA", "FW", ts("2020-01-02")),
        ("2X4", "Boot", None, "AAA", "FW", ts("2020-01-03")),
        ("2X4", "Boot", D("12.00"), "AAA", "FW", ts("2020-01-04")),
        ("8X8", "Big tent", D("250.50"), "BBB", "CP", ts("2020-01-02")),
        ("6X9", "Kayak", D("900.00"), "AAA", "CP", ts("2020-01-03")),
        ("9X1", "Canoe", D("800.00"), "AAA", "CP", ts("2020-01-03")),
    ]
    tables["rental_product"] += [("5X5", "Bike", "AAA", "CP", D("16.00"), D("70.00"), ts("2020-01-03"))]
    tables["sales_txn"] = [(f"T{n}", "1-1-200", "S1", dt.date(2020, 1, n), ts(f"2020-01-0{n}")) for n in (2, 3, 4)]
    tables["soldvia"] = [("6X9", f"T{n}", 2) for n in (2, 3, 4)]
    return write_source(spark, tables)


def test_price_replay_equals_one_merge_per_day(spark):
    src = _repriced_source(spark)
    start, end = dt.date(2019, 12, 31), dt.date(2020, 1, 4)
    view = MasterView.from_source(spark, src)
    state = view.initial_state(start)
    for n in range(1, 5):
        state = nightly_dimensions(view, state, dt.date(2020, 1, n))
    replayed = history.scd2_price_history_replay(spark, src, start, end)
    columns = ("product_key", "price_type", "valid_from", "valid_until", "status", "price")
    assert _rows(replayed, columns) == _rows(state.product_price, columns)


def test_facts_take_the_price_of_their_day(spark):
    fact = jobs.fact_historical_prices(spark, _repriced_source(spark))
    assert _rows(fact, ("tid", "revenue")) == [("T2", D("2000.00")), ("T3", D("1800.00")), ("T4", D("1800.00"))]


def test_published_changes_are_additions_and_expiries(spark):
    rows = publishing.publish_dimension_changes(spark, _repriced_source(spark)).collect()
    products = sorted((r.change_kind, r.valid_from.isoformat(), r.status) for r in rows if r.dimension == "dim_product")
    assert products == [("added", "2020-01-02", "C"), ("added", "2020-01-03", "C"), ("expired", "2013-01-01", "N")]
    assert not [r for r in rows if r.dimension == "dim_customer"]
    prices = [(r.change_kind, r.price_type) for r in rows if r.dimension == "product_price"]
    assert prices.count(("expired", "Unit Sales Price")) == 3 and prices.count(("added", "Daily Rental Price")) == 1
