"""Results of small jobs that nothing else compares: distinct rows, order, allowance days and the export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from odoline.model import STATUS_COLUMNS
from odoline.operators import cleaning, linking
from odoline.plans import history, status
from odoline.sources import read_snapshots
from tests.helpers import as_multiset, spark_rows
from tests.rows import frame, snapshot

DAY = dt.date(2021, 6, 1)


def test_distinct_rows_differ_in_nulls_case_and_white_space(spark):
    base = snapshot(plate=None)
    others = [{"plate": ""}, {"plate": "ab1"}, {"plate": "AB1"}, {"plate": "AB1 "}, {"threshold": None}]
    rows = [base, base, *[base | o for o in others], base | others[2]]
    found = cleaning.distinct_rows(frame(spark, rows))
    assert as_multiset(spark_rows(found)) == as_multiset(spark_rows(frame(spark, [base, *[base | o for o in others]])))


def test_sorted_rows_are_in_order(spark, small_dir):
    raw = read_snapshots(spark, small_dir)
    order = [F.col("snapshot_date").desc_nulls_last(), F.col("vehicle_id").asc_nulls_first()]
    found = [(r[0], r[1]) for r in cleaning.sort_snapshots(raw, *order).select("snapshot_date", "vehicle_id").collect()]
    assert found == sorted(found, key=lambda r: (-r[0].toordinal(), r[1] is not None, r[1] or ""))
    assert len(found) == raw.count()


def test_export_has_no_plates_and_all_other_rows(spark, small_dir):
    found = history.anonymised_status_export(spark, small_dir, db="exports")
    table = spark.table("exports.status_export_2024_01_01")
    assert table.columns == [c for c in STATUS_COLUMNS if c != "plate"]
    full = status.subscription_status(read_snapshots(spark, small_dir), dt.date(2024, 1, 1)).drop("plate").distinct()
    assert as_multiset(spark_rows(found)) == as_multiset(spark_rows(full.select(*found.columns)))


def test_long_hashes_stay_whole_in_plate_groups(spark):
    long = "f" * 1500
    rows = [snapshot(vehicle_id=long + "1", plate="A"), snapshot(vehicle_id=long + "2", plate="a "), snapshot(vehicle_id="x", plate="B")]
    found = {r["vehicle_id"]: (r["group_id"], r["hashes"]) for r in linking.plate_hash_groups(frame(spark, rows)).collect()}
    assert found == {long + "1": (long + "1", 2), long + "2": (long + "1", 2), "x": ("x", 1)}
