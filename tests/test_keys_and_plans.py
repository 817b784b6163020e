"""Surrogate keys and physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions.keys import assign_surrogate_keys
from starloom.operators.joins import lookup
from starloom.plans import reports
from starloom.plans.build import StarBuild


def test_keys_follow_natural_order_above_start(spark):
    df = spark.range(5000).select(F.format_string("K%05d", (F.lit(4999) - F.col("id"))).alias("code"))
    keyed = assign_surrogate_keys(df.repartition(7), ["code"], "code_key", start_after=100)
    expected = df.withColumn("code_key", F.row_number().over(Window.orderBy("code")) + 100)
    assert sorted(keyed.collect()) == sorted(expected.select("code_key", "code").collect())


def test_fact_plan_has_no_cartesian_or_python(spark, sf001):
    plan = reports.fact_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_master_state_filter_and_columns_reach_the_scan(spark, sf001):
    star = StarBuild.from_source(spark, sf001, as_of=reports.DEFAULT_AS_OF)
    plan = star.customer_state.select("customerid")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), LessThanOrEqual(updated_at" in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookups_equal_a_plain_join(spark, how):
    lines = spark.createDataFrame([(k, t, n) for n, (k, t) in enumerate(
        [("a", "x")] * 9 + [("b", "x"), ("a", "y"), ("c", "z"), (None, "x"), ("b", None)])], "id string, kind string, n int")
    members = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3)], "id string, kind string, key int")
    plain = sorted(map(str, lines.join(members, ["id", "kind"], how).collect()))
    for hot_rows in (5, 100):
        found = lookup(lines, members, ["id", "kind"], how, row_limit=0, hot_rows=hot_rows)
        assert sorted(map(str, found.collect())) == plain
