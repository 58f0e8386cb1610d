"""Keys are spread over as many partitions as their rows need, whatever the session's settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from odoline.model import DEFAULT_AS_OF, VEHICLE
from odoline.operators import changes, corrected, heat, known, terms
from odoline.plans import history, status
from odoline.sources import read_snapshots
from tests.helpers import as_multiset, spark_rows
from tests.rows import frame, snapshot


@pytest.fixture()
def one_partition(spark):
    """The session's settings ask for a single partition, and for joins as between large tables."""
    asked = {"spark.sql.shuffle.partitions": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in asked}
    for name in asked:
        spark.conf.set(name, asked[name])
    yield
    for name in asked:
        spark.conf.set(name, before[name])


def test_status_rows_are_spread_by_their_number(spark, small_dir, one_partition):
    raw = read_snapshots(spark, small_dir)
    policy = heat.HotKeyPolicy(rows_per_partition=50)
    ((rows, _),) = status.split_by_heat(raw, policy=policy)
    required = raw.dropna(subset=["plan_type", "enrolled_on", "activated_on", "expires_on"]).count()
    assert rows.rdd.getNumPartitions() == -(-required // 50) > 8
    placed = rows.select(*VEHICLE, F.spark_partition_id().alias("at")).distinct()
    assert placed.count() == placed.select(*VEHICLE).distinct().count()


def test_wide_rows_get_smaller_partitions(spark):
    wide, narrow = heat.partitions_for(spark, 6_000_000, heat.DEFAULT_POLICY), heat.partitions_for(spark, 6_000_000)
    assert (wide, narrow) == (200, 60)


def test_report_days_are_spread_for_every_cut(spark, small_dir, one_partition, monkeypatch):
    monkeypatch.setattr(heat.partitions_for, "__defaults__", (heat.HotKeyPolicy(rows_per_partition=50),))
    raw = read_snapshots(spark, small_dir)
    rows = raw.count()
    assert corrected.term_days(raw).rdd.getNumPartitions() == -(-rows // 50)
    assert known.days_by_load(raw, 4).rdd.getNumPartitions() == -(-rows * 4 // 50)


def test_unreadable_plates_are_spread_by_term(spark, one_partition, monkeypatch):
    """Made-up cars without a clear plate share one hash, but not their activation days."""
    monkeypatch.setattr(heat.partitions_for, "__defaults__", (heat.HotKeyPolicy(rows_per_partition=10),))
    text = lambda year, n: f"{n % 28 + 1:02d}-{n // 28 + 1:02d}-{year}"
    terms = [dict(enrolled_on=text(2021, n), activated_on=text(2021, n), expires_on=text(2022, n)) for n in range(200)]
    cars = [snapshot(vehicle_id="unreadable", plate=None, snapshot_date=dt.date(2022, 1, 1), **t) for t in terms]
    raw = frame(spark, [*cars, snapshot(plate="PL1", reading=7)])
    placed = []
    read_days = corrected.read_days
    monkeypatch.setattr(corrected, "read_days", lambda rows, *more, **k: placed.append(rows) or read_days(rows, *more, **k))
    assert [r["vehicle_id"] for r in corrected.term_days(raw).collect()] == ["V1"]
    assert [r["km_a1_u_eco"] for r in known.days_by_load(raw, 1).collect()] == [7.0]
    for rows in placed:
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 201 and max(sizes) < 40


def test_rows_carry_no_sets_of_terms(spark):
    """Made-up rows of two subscriptions, one without a provider, with repeated dates."""
    day = lambda n: dt.date(2021, 1, n) if n else None
    dates = [(1, 2, None), (1, 2, None), (1, 3, None), (2, 3, None), (1, 2, 5), (1, 2, 7), (4, 5, 7), (4, 5, 7)]
    rows = [
        ("V1", "M1", "private", "petrol", "E5", provider, day(enrolled), day(activated), day(20), day(revoked), n / 10, 1, 365)
        for provider in ("P1", None) for n, (enrolled, activated, revoked) in enumerate(dates)
    ]
    rows.append(("V1", "M1", "private", "petrol", "E5", "P2", day(1), day(2), day(20), day(9), 0.5, 1, 365))
    dated = ", ".join(f"{c} date" for c in ("enrolled_on", "activated_on", "expires_on", "revoked_on"))
    keys = ", ".join(f"{c} string" for c in (*VEHICLE, "provider"))
    df = spark.createDataFrame(rows, f"{keys}, {dated}, completion_ratio double, served_days int, term_days int")
    counted = terms.attach_counts_by_window(df)
    assert "collect_set" not in counted._jdf.queryExecution().executedPlan().toString()
    counts = {(r["provider"], r["term_count"], r["revocation_count"]) for r in counted.collect()}
    assert counts == {("P1", 3, 2), ("P2", 0, 1), (None, 0, 0)}
    joined = terms.attach_counts_by_join(df).select(*counted.columns)
    assert as_multiset(spark_rows(counted)) == as_multiset(spark_rows(joined))


def test_states_move_one_total_for_ten_counters(spark, medium_dir):
    raw = read_snapshots(spark, medium_dir)
    narrow = status.subscription_states(raw, DEFAULT_AS_OF)
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    moved = plan[: plan.index("Exchange hashpartitioning")]
    assert "km_tot" in moved and "a1_u_eco" not in moved and plan.count("Exchange hashpartitioning") == 1
    full = changes.latest_subscription_state(status.subscription_status(raw, DEFAULT_AS_OF))
    assert as_multiset(spark_rows(changes.latest_subscription_state(narrow))) == as_multiset(spark_rows(full))


def test_rows_of_vehicles_with_missing_classes(spark):
    """Made-up vehicles that differ in a missing class only."""
    raw = frame(spark, [snapshot(emission_class=None), snapshot(), snapshot(vehicle_id=None), snapshot(emission_class=None)])
    some = raw.where("emission_class IS NULL").select(*VEHICLE).distinct()
    found = history.rows_of(raw, some)
    assert [r["emission_class"] for r in found.collect()] == [None, None]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
