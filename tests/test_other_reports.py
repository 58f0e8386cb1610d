"""Reports without an exact SQL statement, checked by brute force, round trips or bounds."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from odoline.model import STATUS_COLUMNS
from odoline.operators import changes
from odoline.plans import history, jobs, status, usage_reports
from odoline.sources import publish_dated_table, read_snapshots, read_stage, write_stage
from tests.helpers import as_multiset, spark_rows

AS_OF = dt.date(2024, 1, 1)


def test_approx_daily_vehicles_within_five_percent(spark, medium_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in usage_reports.approx_daily_vehicles(spark, medium_dir).collect()}
    exact = (
        read_snapshots(spark, medium_dir)
        .groupBy("snapshot_date", "provider")
        .agg(F.count_distinct("vehicle_id").alias("v"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        vehicles, rows = got[(r[0], r[1])]
        assert rows == r["n"]
        assert abs(vehicles - r["v"]) <= 0.05 * r["v"]


def test_approx_quantiles_rank_within_one_percent(spark, medium_dir):
    terms = usage_reports.term_distance(spark, medium_dir).select("vehicle_category", "km_term").collect()
    by_class: dict = {}
    for r in terms:
        by_class.setdefault(r[0], []).append(r[1])
    for row in usage_reports.approx_distance_quantiles(spark, medium_dir).collect():
        values = sorted(by_class[row["vehicle_category"]])
        assert row["terms"] == len(values)
        slack = math.ceil(0.01 * len(values))
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_busiest_vehicles_are_exact_top_counts(spark, medium_dir):
    got = usage_reports.approx_busiest_vehicles(spark, medium_dir).collect()
    exact = read_snapshots(spark, medium_dir).groupBy("vehicle_id").count().orderBy(F.desc("count")).collect()
    counts = {r[0]: r[1] for r in exact}
    assert len(got) == 20
    assert all(counts[r["vehicle_id"]] == r["rows"] for r in got)
    assert got[0]["rows"] == exact[0]["count"]


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for vid, plate in edges:
        parent[find(("v", vid))] = find(("p", plate))
    groups: dict = {}
    for vid, plate in edges:
        groups.setdefault(find(("v", vid)), set()).add((vid, plate))
    out = {}
    for members in groups.values():
        vids = {v for v, _ in members}
        plates = {p for _, p in members}
        for v in vids:
            out[v] = (min(vids), len(vids), len(plates))
    return out


def test_plate_hash_groups_match_union_find(spark, medium_dir):
    rows = read_snapshots(spark, medium_dir).where(F.col("vehicle_id").isNotNull() & F.col("plate").isNotNull())
    edges = {(r[0], r[1].strip().upper()) for r in rows.select("vehicle_id", "plate").collect() if r[1].strip()}
    want = _components(edges)
    got = {r[0]: (r[1], r[2], r[3]) for r in usage_reports.plate_hash_groups(spark, medium_dir).collect()}
    assert got == want


def test_stage_round_trip_keeps_rows(spark, small_dir, tmp_path):
    clean = status.clean_with_totals(read_snapshots(spark, small_dir))
    folder = str(tmp_path / "stage")
    write_stage(clean, folder)
    write_stage(clean.limit(3), folder)
    write_stage(clean, folder)
    back = read_stage(spark, folder)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in clean.schema]
    assert as_multiset(spark_rows(back)) == as_multiset(spark_rows(clean))


def test_publish_replaces_same_day_and_keeps_others(spark, small_dir):
    rows = status.subscription_status(read_snapshots(spark, small_dir), AS_OF)
    n = rows.count()
    first = publish_dated_table(rows.limit(5), "pubtest", "status", AS_OF).first()
    assert first["table_name"] == "pubtest.status_2024_01_01" and first["row_count"] == 5
    other = publish_dated_table(rows, "pubtest", "status", dt.date(2023, 12, 31)).first()
    again = publish_dated_table(rows, "pubtest", "status", AS_OF).first()
    assert again["row_count"] == n and other["row_count"] == n
    assert spark.table("pubtest.status_2023_12_31").count() == n
    assert spark.table("pubtest.status_2024_01_01").columns == list(STATUS_COLUMNS)


def test_incremental_status_equals_full_rebuild(spark, medium_dir):
    got = history.incremental_status(spark, medium_dir, cutoff=dt.date(2022, 6, 30))
    full = status.subscription_status(read_snapshots(spark, medium_dir), AS_OF).select(*got.columns)
    assert as_multiset(spark_rows(got)) == as_multiset(spark_rows(full))


def test_status_change_report_against_states(spark, medium_dir):
    a, b = dt.date(2022, 6, 30), dt.date(2023, 6, 30)
    got = history.status_change_report(spark, medium_dir, a, b, AS_OF)
    raw = read_snapshots(spark, medium_dir)
    before = {tuple(r[:6]): r for r in history.state_at(raw, a, AS_OF).collect()}
    after = {tuple(r[:6]): r for r in history.state_at(raw, b, AS_OF).collect()}
    want = {}
    for k in before.keys() | after.keys():
        if k not in before:
            want[k] = "new"
        elif k not in after:
            want[k] = "gone"
        elif any(before[k][c] != after[k][c] for c in changes.COMPARED):
            want[k] = "changed"
    assert {tuple(r[:6]): r["change"] for r in got.collect()} == want


def test_scan_follows_the_data_folder(spark, small_dir, medium_dir):
    small = jobs.scan_snapshots(spark, small_dir).count()
    medium = jobs.scan_snapshots(spark, medium_dir).count()
    assert small == read_snapshots(spark, small_dir).count()
    assert medium == read_snapshots(spark, medium_dir).count()
    assert jobs.scan_snapshots(spark, small_dir).count() == small
