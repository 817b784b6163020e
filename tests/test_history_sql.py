"""New members, new keys and change detection against their reference SQL."""

from __future__ import annotations

import os

import pytest

from sql_tables import data_root, duck_over, rows_of, sql_rows
from starloom.plans import history, publishing
from starloom.plans.history_sql import HISTORY_SQL


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(HISTORY_SQL))
def test_history_query_matches_reference_sql(spark, folder_name, name):
    folder = os.path.join(data_root(), folder_name)
    expected = sql_rows(duck_over(folder), HISTORY_SQL[name])
    assert rows_of((getattr(publishing, name, None) or getattr(history, name))(spark, folder)) == expected
