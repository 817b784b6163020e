"""Each read-only query against its independently written reference SQL."""

from __future__ import annotations

import os

import pytest

from sql_tables import data_root, duck_over, rows_of, sql_rows
from starloom.plans import reports
from starloom.plans.reference_sql import REFERENCE_SQL

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    query = getattr(reports, name)
    expected = sql_rows(duck_over(folder), REFERENCE_SQL[name])
    assert rows_of(query(spark, folder)) == expected
