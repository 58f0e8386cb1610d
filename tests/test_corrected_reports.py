"""Repaired distances, silent stretches, delays and class changes: against SQL, and worked examples by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from odoline.functions import read_counter
from odoline.operators import corrected, registry
from odoline.operators.cleaning import clean_snapshots
from odoline.plans import corrected_reports, corrected_sql, quality_reports, registry_reports, usage_reports
from tests.helpers import assert_same_rows
from tests.rows import frame, snapshot

REPORTS = {
    "corrected_distance": corrected_reports.corrected_distance,
    "distance_breakdown": corrected_reports.distance_breakdown,
    "allowance_recheck": corrected_reports.allowance_recheck,
    "silent_vehicles": registry_reports.silent_vehicles,
    "provider_load_delays": quality_reports.provider_load_delays,
    "vehicle_class_changes": usage_reports.vehicle_class_changes,
    "revocation_reactivation_pairs": usage_reports.revocation_reactivation_pairs,
}
DAY = dt.date(2021, 6, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    assert_same_rows(REPORTS[name](spark, path), path, getattr(corrected_sql, name.upper()), digits=2)


def test_read_counter(spark):
    texts = {"1.234,56": 1234.56, "1,234.5": 1234.5, "1.234.567": 1234.57, "12": 12.0, " 7,005 ": 7.01, "n/d": None, "": None, "NaN": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", read_counter("text").alias("km")).collect()
    assert {r["text"]: r["km"] for r in rows} == texts


def readings(*values, **more) -> list[dict]:
    """One snapshot a day with these texts in the first counter."""
    return [snapshot(snapshot_date=DAY + dt.timedelta(days=i), a1_u_eco=v, **more) for i, v in enumerate(values)]


def test_unreadable_counters_keep_the_last_value(spark):
    # Gaps at the start, in the middle and at the end; a dip; and a reset that counts in full.
    rows = readings("n/d", "100,00", None, "150,00", "140,00", "20,00", "n/d")
    days = corrected.term_days(frame(spark, rows + rows[:3])).orderBy("snapshot_date").collect()
    assert [r["km_day"] for r in days] == [0.0, 100.0, 0.0, 50.0, 0.0, 20.0, 0.0]
    assert [r["part_km_a1_u_eco"] for r in days] == [0.0, 100.0, 0.0, 50.0, 0.0, 20.0, 0.0]


def test_hashes_without_any_plate_are_left_out(spark):
    rows = readings("10,00", "20,00", plate=None) + readings("5,00", vehicle_id="V2", plate=None) + readings("6,00", vehicle_id="V2")
    assert {r["vehicle_id"] for r in corrected.term_days(frame(spark, rows)).collect()} == {"V2"}


def test_silent_stretches(spark):
    day = dt.date.fromisoformat
    terms = spark.createDataFrame(
        [
            ("V1", "P1", day("2021-01-01"), day("2022-01-01"), None),
            ("V1", "P2", day("2021-06-01"), day("2022-06-01"), day("2021-08-01")),
            ("V2", "P1", day("2021-01-01"), day("2022-01-01"), None),
            ("V3", "P1", day("2021-01-01"), day("2022-01-01"), day("2021-01-20")),
        ],
        "vehicle_id string, provider string, activated_on date, expires_on date, revoked_on date",
    )
    seen = [("V1", day(d)) for d in ("2021-01-05", "2021-01-05", "2021-06-10", "2021-07-10", "2021-12-20")]
    found = registry.silent_stretches(terms, spark.createDataFrame(seen, "vehicle_id string, snapshot_date date"))
    assert sorted((r[0], r[1], str(r[3]), str(r[4]), r[5]) for r in found.collect()) == [
        ("V1", "P1", "2021-01-06", "2021-06-09", 155),
        ("V1", "P1", "2021-07-11", "2021-12-19", 162),
        ("V2", "P1", "2021-01-01", "2021-12-31", 365),
    ]


def test_pairs_match_missing_class_values_and_the_same_day(spark, scratch_dir):
    gone = dict(emission_class=None, revoked_on="10-07-2021", snapshot_date=dt.date(2021, 8, 1))
    rows = [snapshot(emission_class=None), snapshot(**gone), snapshot(**gone, reactivated_on="20-12-2021")]
    frame(spark, rows).write.parquet(f"{scratch_dir}/snapshots.parquet")
    pairs = usage_reports.revocation_reactivation_pairs(spark, scratch_dir).select("revoked_on", "reactivated_on", "days_without_service")
    assert [tuple(r) for r in pairs.collect()] == [(dt.date(2021, 7, 10), dt.date(2021, 12, 20), 163)]


def test_distance_reports_read_only_what_they_need(spark, small_dir):
    plan = usage_reports.vehicle_distance(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.split("\n") if "FileScan" in line]
    assert read and all(c not in line.split("ReadSchema")[0].split("DataFilters")[0] for line in read for c in ("plate#", "ingest_week#", "limit_reached_on#", "threshold#"))


def test_existing_table_is_read_and_kept(spark, small_dir):
    from odoline.plans.jobs import scan_snapshots

    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    frame(spark, readings("1", "2", "3")).write.mode("overwrite").saveAsTable("kept.own_snapshots")
    assert scan_snapshots(spark, small_dir, "kept.own_snapshots").count() == 3
    assert spark.table("kept.own_snapshots").where(F.col("vehicle_id") == "V1").count() == 3
    assert scan_snapshots(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/snapshots.parquet").count()
