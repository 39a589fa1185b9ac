"""Jobs whose result plain SQL can state, compared row for row with that SQL on DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from recaudo.plans import calls
from tests.conftest import _norm, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agent_daily_matches_sql_over_timeline(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    timeline = calls.timeline_job(spark, root)
    con = duckdb.connect()
    con.register("timeline", timeline.toPandas())
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(calls.AGENT_DAILY_SQL).fetchall())
    assert rows_of(calls.agent_daily(timeline)) == want
