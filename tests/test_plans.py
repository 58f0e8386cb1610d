"""Plan shape of the status job: one shuffle, no global sort, no Python."""

from __future__ import annotations

import datetime as dt

import pytest
from odoline.plans import status
from odoline.sources import read_snapshots


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """A table that other tests left cached would be read from memory, not by a scan of its own."""
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_job_has_one_exchange(spark, small_dir):
    df = status.subscription_status(read_snapshots(spark, small_dir), dt.date(2024, 1, 1), policy=None)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "rangepartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(plan_type), IsNotNull(enrolled_on), IsNotNull(activated_on), IsNotNull(expires_on)]" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = read_snapshots(spark, small_dir).groupBy("provider").count()
    plan = _plan(df)
    assert "ReadSchema: struct<provider:string>" in plan
