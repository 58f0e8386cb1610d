"""Statements and permits against SQL; figures known earlier against runs over the tables cut at that day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from odoline.operators import corrected, drivers, known, registry
from odoline.plans import driver_reports, driver_sql
from odoline.sources import read_snapshots, read_table
from tests.helpers import assert_same_rows, duckdb_rows
from tests.rows import frame, snapshot


def folder(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {name}")
    return path


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_permits_match_sql(spark, data_root, data):
    path = folder(data_root, data)
    assert_same_rows(driver_reports.driving_permits(spark, path), path, driver_sql.DRIVING_PERMITS)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_statements_match_sql(spark, data_root, data):
    path = folder(data_root, data)
    found = driver_reports.monthly_statements(spark, path)
    rows = {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}
    wanted = {r[:3]: r[3:] for r in duckdb_rows(path, driver_sql.MONTHLY_STATEMENTS, found.columns)}
    assert rows.keys() == wanted.keys()
    # Shares of a day are not rounded, so they are compared within a margin.
    assert [k for k in rows if rows[k] != pytest.approx(wanted[k], abs=1e-6)] == []


def test_distance_is_spread_over_the_days_since_the_last_report(spark):
    term = dict(activated_on="30-01-2021", expires_on="30-01-2022", enrolled_on="20-01-2021")
    rows = [snapshot(snapshot_date=dt.date(2021, 1, 30), reading=100, **term), snapshot(snapshot_date=dt.date(2021, 2, 9), reading=300, **term)]
    found = drivers.monthly_statements(corrected.term_days(frame(spark, rows))).orderBy("month").collect()
    assert [(r["month"].month, r["km_month"], r["km_to_date"], r["reports"]) for r in found] == [(1, 120.0, 120.0, 1), (2, 180.0, 300.0, 1)]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_restatements_match_runs_over_what_was_loaded(spark, data_root, data):
    path = folder(data_root, data)
    raw = read_snapshots(spark, path).cache()
    found = driver_reports.month_restatements(spark, path).collect()
    months = {r["month"] for r in found}
    assert len(found) == 4 * len(months) and any(r["km_known"] != r["km_final"] for r in found)
    closings = sorted({r["closed_on"] for r in found})
    for closed_on in closings[1 :: max(1, len(closings) // 5)]:
        days = corrected.term_days(raw.where(F.col("ingest_date") <= F.lit(closed_on)))
        sums = days.groupBy(F.trunc("snapshot_date", "month")).agg(F.sum("km_day"), F.count_distinct("vehicle_id")).collect()
        wanted = {r[0]: (r[1], r[2]) for r in sums}
        for r in (r for r in found if r["closed_on"] == closed_on):
            km, vehicles = wanted.get(r["month"], (0.0, 0))
            assert (r["km_known"], r["vehicles_known"]) == (pytest.approx(km, abs=0.011), vehicles), r
            assert r["vehicles_known"] <= r["vehicles_final"]
    raw.unpersist()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_training_rows_match_runs_over_what_was_loaded(spark, data_root, data):
    path = folder(data_root, data)
    raw, changes = read_snapshots(spark, path).cache(), read_table(spark, path, "enrolment_changes").cache()
    found = driver_reports.renewal_training_table(spark, path).collect()
    assert len({(r["vehicle_id"], r["provider"], r["activated_on"], r["age"]) for r in found}) == len(found) > 0
    days = sorted({r["known_on"] for r in found})
    for day in days[:: max(1, len(days) // 5)]:
        loaded = corrected.term_days(raw.where(F.col("ingest_date") <= F.lit(day)))
        sums = loaded.groupBy(*corrected.TERM).agg(F.sum("km_day"), F.count("*"), F.max("snapshot_date")).collect()
        distances = {(r[0], r[1]): tuple(r[2:]) for r in sums}
        terms = registry.registry_merge(changes.where(F.to_date("loaded_at") <= F.lit(day))).collect()
        for r in (r for r in found if r["known_on"] == day):
            km, reports, last = distances.get((r["vehicle_id"], r["activated_on"]), (0.0, 0, None))
            assert (r["km_known"], r["reported_days"], r["last_reported_on"]) == (pytest.approx(km, abs=0.011), reports, last), r
            own = [t for t in terms if t["vehicle_id"] == r["vehicle_id"]]
            assert r["earlier_terms"] == sum(t["activated_on"] < r["activated_on"] for t in own), r
            same = [t for t in own if (t["provider"], t["activated_on"]) == (r["provider"], r["activated_on"])]
            assert r["revoked_known"] == any(t["revoked_on"] is not None for t in same), r
    raw.unpersist()
    changes.unpersist()


def test_earlier_terms_follow_late_loads_and_deletions(spark):
    day = dt.date.fromisoformat
    at = lambda d: dt.datetime.fromisoformat(d)
    # V1's first term is loaded on 1 May 2021 and deleted on 1 August 2022; the second starts in January 2022.
    changes = spark.createDataFrame(
        [
            ("V1", "P1", day("2021-01-01"), 1, "insert", at("2021-01-01"), at("2021-05-01")),
            ("V1", "P1", day("2021-01-01"), 2, "delete", at("2022-07-01"), at("2022-08-01")),
            ("V1", "P1", day("2022-01-01"), 3, "insert", at("2022-01-01"), at("2022-01-01")),
        ],
        "vehicle_id string, provider string, activated_on date, change_id long, op string, changed_at timestamp, loaded_at timestamp",
    )
    terms = changes.where("change_id = 3").select(*registry.TERM_KEY)
    found = known.earlier_terms_at_ages(terms, changes, (90, 180, 270)).collect()
    assert {r["age"]: r["earlier_terms"] for r in found} == {90: 1, 180: 1, 270: 0}
