"""The jobs run on tables with NULLs, repeated rows and repeated keys everywhere."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from odoline.plans import history, quality_reports, registry_reports, status, usage_reports
from odoline.sources import read_snapshots


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    return folder


def test_status_on_odd_rows(spark, odd_dir):
    raw = read_snapshots(spark, odd_dir)
    df = status.subscription_status(raw, dt.date(2024, 1, 1))
    assert df.count() > 0
    assert df.where(F.col("completion_ratio") > 1).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        usage_reports.vehicle_distance,
        usage_reports.term_summary,
        usage_reports.allowance_alerts,
        usage_reports.provider_switches,
        usage_reports.revocation_audit,
        quality_reports.provider_quality,
        quality_reports.delivery_reconciliation,
        quality_reports.snapshot_ingest,
        registry_reports.renewal_chains,
        history.latest_subscription_state,
    ],
)
def test_reports_on_odd_rows(spark, odd_dir, job):
    assert job(spark, odd_dir).count() >= 0
