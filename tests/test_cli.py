"""The command line lists every (spark, folder) job and runs one."""

from __future__ import annotations

import contextlib
import io

from fitledger import __main__ as cli


def test_lists_jobs():
    names = cli.available()
    assert {"revenue_by_country", "payment_history", "ingest_raw_tables", "stream_daily_revenue"} <= set(names)
    assert "Tables" not in names


def test_runs_a_job(spark, data_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cli.main(["run", "location_distribution", f"{data_dir}/sf0.001"])
    out = buf.getvalue()
    assert "place_type" in out and "percent_sessions" in out
