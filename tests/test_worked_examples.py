"""Boundary cases of each business rule, on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from odoline.model import SUBSCRIPTION
from odoline.operators import cleaning, revocations
from odoline.plans import status
from tests.rows import frame, snapshot

D = dt.date


def clean(spark, rows):
    return cleaning.clean_snapshots(frame(spark, rows))


@pytest.mark.parametrize(
    "change, kept",
    [
        ({}, True),
        ({"expires_on": "02-01-2022"}, True),
        ({"enrolled_on": "01-01-2021"}, True),
        ({"expires_on": "31-12-2021"}, False),
        ({"expires_on": "03-01-2022"}, False),
        ({"enrolled_on": "02-01-2021"}, False),
        ({"activated_on": "31-02-2021"}, False),
        ({"plan_type": None}, False),
        ({"activated_on": "1-1-2021"}, True),
        ({"activated_on": "01-01-2021 10:30:00"}, True),
        ({"activated_on": " 01-01-2021"}, True),
        ({"activated_on": "2021-01-01"}, False),
        ({"expires_on": "01-01-22"}, False),
        ({"enrolled_on": "00-00-0000"}, False),
    ],
)
def test_valid_terms(spark, change, kept):
    assert clean(spark, [snapshot(**change)]).count() == (1 if kept else 0)


def test_blank_required_text_counts_as_present(spark):
    rows = frame(spark, [snapshot(plan_type=""), snapshot(plan_type="  ")])
    assert cleaning.require_fields(rows).count() == 2


@pytest.mark.parametrize(
    "revoked, reactivated, expected",
    [
        ("01-01-2021", None, None),
        ("01-03-2021", "01-03-2021", None),
        ("01-03-2021", "30-05-2021", None),
        ("01-03-2021", "31-05-2021", D(2021, 3, 1)),
        ("01-03-2021", "28-02-2021", D(2021, 3, 1)),
        ("01-03-2021", None, D(2021, 3, 1)),
        ("garbage", None, None),
    ],
)
def test_row_revocation_rules(spark, revoked, reactivated, expected):
    out = clean(spark, [snapshot(revoked_on=revoked, reactivated_on=reactivated)]).collect()
    assert len(out) == 1 and out[0]["revoked_on"] == expected


@pytest.mark.parametrize(
    "text, value",
    [
        ("12,5", 12.5), ("12.5", 12.5), ("1,005", 1.01), ("1.234,56", 0.0), ("n/d", 0.0),
        ("NaN", 0.0), ("", 0.0), (None, 0.0), (" 7,25 ", 7.25), ("-3,00", -3.0), ("1e5", 0.0), ("Infinity", 0.0),
    ],
)
def test_counter_text(spark, text, value):
    out = cleaning.parse_counters(frame(spark, [snapshot(a1_u_eco=text)])).first()
    assert out["a1_u_eco"] == value


def test_totals(spark):
    counters = ["a1_u_eco", "a1_u_noeco", "a1_a_eco", "a1_a_noeco", "a1_e", "a2_u_eco", "a2_u_noeco", "a2_a_eco", "a2_a_noeco", "a2_e"]
    row = snapshot(**{c: str(2**i) for i, c in enumerate(counters)})
    out = status.clean_with_totals(frame(spark, [row])).first()
    expected = {
        "km_tot_eco": 165, "km_tot_noeco": 330, "km_tot_a1": 31, "km_tot_a2": 992, "km_tot_u": 99, "km_tot_a": 396,
        "km_tot_e": 528, "km_tot_a1_u": 3, "km_tot_a1_a": 12, "km_tot_a2_u": 96, "km_tot_a2_a": 384, "km_tot": 1023,
    }
    assert {k: out[k] for k in expected} == expected


def _usage(spark, readings, dates=None):
    dates = dates or [D(2021, 2, 1) + dt.timedelta(days=i) for i in range(len(readings))]
    rows = [snapshot(reading=r, snapshot_date=d) for r, d in zip(readings, dates)]
    out = status.usage_rows(frame(spark, rows)).orderBy("snapshot_date", "ingest_run").collect()
    return [(r["km_increment"], r["km_lifetime"]) for r in out]


def test_increments_dip_boundary_and_reset(spark):
    got = _usage(spark, [100, 300, 290, 310, 210, 20, 50])
    assert [g[0] for g in got] == [100, 200, 0, 20, 0, 20, 30]
    assert [g[1] for g in got] == [100, 300, 300, 320, 320, 340, 370]


def test_floating_point_reset(spark):
    got = _usage(spark, [128.02, 28.02])
    assert got[1][0] == pytest.approx(28.02) and got[1][1] == pytest.approx(156.04)


def test_same_day_rows_share_lifetime(spark):
    got = _usage(spark, [10, 20, 25], [D(2021, 2, 1), D(2021, 2, 2), D(2021, 2, 2)])
    assert [g[0] for g in got] == [10, 10, 5]
    assert [g[1] for g in got] == [10, 25, 25]


def _history_frame(spark, rows):
    """Rows as (revoked_on, km_lifetime) of one subscription, one day apart."""
    data = [
        ("V1", "M1", "private", "diesel", "E6", "P1", rev, D(2021, 7, 1) + dt.timedelta(days=i), i, f"f{i}", float(life))
        for i, (rev, life) in enumerate(rows)
    ]
    schema = (
        "vehicle_id string, vehicle_category string, plan_type string, fuel_type string, emission_class string, "
        "provider string, revoked_on date, snapshot_date date, ingest_run bigint, ingest_file string, km_lifetime double"
    )
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(None, 100), (D(2021, 3, 1), 100), (D(2021, 3, 1), 100)], [None, D(2021, 3, 1), None]),
        ([(None, 100), (D(2021, 3, 1), 120)], [None, None]),
        ([(D(2021, 3, 1), 100), (D(2021, 5, 20), 100), (D(2021, 8, 8), 100)], [D(2021, 3, 1), None, None]),
        ([(D(2021, 3, 1), 100), (D(2021, 5, 30), 100)], [D(2021, 3, 1), None]),
        ([(D(2021, 3, 1), 100), (D(2021, 5, 31), 100)], [D(2021, 3, 1), D(2021, 5, 31)]),
        ([(D(2021, 3, 1), 100), (D(2021, 5, 31), 150)], [D(2021, 3, 1), None]),
    ],
)
def test_false_revocations(spark, rows, expected):
    out = revocations.debounce_and_moving(_history_frame(spark, rows), SUBSCRIPTION).orderBy("ingest_run").collect()
    assert [r["revoked_on"] for r in out] == expected


def test_earliest_enrolment(spark):
    df = _history_frame(spark, [(None, 1), (None, 1), (D(2021, 3, 1), 1)]).withColumn(
        "enrolled_on",
        F.element_at(F.array(F.lit(D(2020, 12, 20)), F.lit(D(2020, 12, 25)), F.lit(D(2020, 11, 1))), F.col("ingest_run").cast("int") + 1),
    )
    out = revocations.earliest_enrollment(df, SUBSCRIPTION).orderBy("ingest_run").collect()
    assert [r["enrolled_on"] for r in out] == [D(2020, 12, 20), D(2020, 12, 20), D(2020, 11, 1)]


@pytest.mark.parametrize("next_activation, cleared", [("01-01-2022", True), ("02-01-2022", False)])
def test_revocation_at_renewal(spark, next_activation, cleared):
    renewal_expiry = (dt.datetime.strptime(next_activation, "%d-%m-%Y").date() + dt.timedelta(days=365)).strftime("%d-%m-%Y")
    rows = [
        snapshot(revoked_on="01-01-2022", snapshot_date=D(2021, 12, 30), reading=10),
        snapshot(activated_on=next_activation, expires_on=renewal_expiry, snapshot_date=D(2022, 1, 5), reading=20),
    ]
    out = status.history_rows(frame(spark, rows)).orderBy("snapshot_date").collect()
    assert (out[0]["revoked_on"] is None) == cleared


@pytest.mark.parametrize(
    "revoked, next_activation, served, ratio",
    [
        ("02-07-2021", None, 182, 0.5),
        ("11-01-2022", None, 365, 1.0),
        ("05-02-2022", None, 365, 1.0),
        ("02-12-2020", None, -30, -0.08),
        (None, "10-01-2022", 365, 1.0),
        (None, "01-01-2022", 0, 0.0),
        (None, None, 0, 0.0),
    ],
)
def test_completion(spark, revoked, next_activation, served, ratio):
    rows = [snapshot(revoked_on=revoked, snapshot_date=D(2021, 6, 1), reading=10)]
    if next_activation:
        expiry = (dt.datetime.strptime(next_activation, "%d-%m-%Y").date() + dt.timedelta(days=365)).strftime("%d-%m-%Y")
        rows.append(snapshot(activated_on=next_activation, expires_on=expiry, snapshot_date=D(2022, 2, 1), reading=20))
    first = status.completion_rows(frame(spark, rows)).orderBy("snapshot_date").first()
    assert first["served_days"] == served and first["completion_ratio"] == pytest.approx(ratio)


def _end_to_end_rows(provider="P1"):
    term_b = {"enrolled_on": "05-01-2022", "activated_on": "10-01-2022", "expires_on": "10-01-2023", "provider": provider}
    return [
        snapshot(snapshot_date=D(2021, 6, 1), reading=100, provider=provider),
        snapshot(snapshot_date=D(2021, 12, 1), reading=400, provider=provider),
        snapshot(snapshot_date=D(2022, 2, 1), reading=50, **term_b),
        snapshot(snapshot_date=D(2022, 7, 11), reading=50, revoked_on="11-07-2022", **term_b),
        snapshot(snapshot_date=D(2022, 7, 12), reading=50, revoked_on="11-07-2022", **term_b),
    ]


def test_end_to_end(spark):
    out = status.subscription_status(frame(spark, _end_to_end_rows()), D(2024, 1, 1)).orderBy("snapshot_date").collect()
    assert [r["revoked_on"] for r in out] == [None, None, None, D(2022, 7, 11), None]
    assert [r["km_increment"] for r in out] == [100, 300, 50, 0, 0]
    assert [r["km_lifetime"] for r in out] == [100, 400, 450, 450, 450]
    assert [r["completion_ratio"] for r in out] == [1.0, 1.0, 0.0, 0.5, 0.0]
    assert {r["enrolled_on"] for r in out} == {D(2020, 12, 20)}
    assert {(r["term_count"], r["revocation_count"]) for r in out} == {(2, 1)}
    assert {r["as_of"] for r in out} == {D(2024, 1, 1)}


def test_end_to_end_null_provider(spark):
    out = status.subscription_status(frame(spark, _end_to_end_rows(None)), D(2024, 1, 1)).orderBy("snapshot_date").collect()
    assert {(r["term_count"], r["revocation_count"], r["completion_ratio"]) for r in out} == {(0, 0, None)}
    assert [r["km_lifetime"] for r in out] == [100, 400, 450, 450, 450]
