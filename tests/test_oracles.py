"""Each job against its DuckDB statement over the same tables (small and odd data)."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from songsift.jobs import catalog, corrections, model_tables, search_log, training, users

MODULES = (search_log, training, users, catalog, corrections, model_tables)
PAIRS = list(
    (mod, name[: -len("_SQL")].lower())
    for mod in MODULES for name in dir(mod)
    if name.endswith("_SQL") and hasattr(mod, name[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = os.path.join(data_root(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("mod,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_sql(spark, tables, mod, name):
    root, con = tables
    job = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same_rows(job(spark, root), con, sql)
