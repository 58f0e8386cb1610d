"""Hot vehicles split over range chunks give exactly the rows of the one-task plan."""

from __future__ import annotations

import datetime as dt

import pytest

from odoline.model import VEHICLE
from odoline.plans import status
from odoline.sources import read_snapshots
from tests.helpers import as_multiset, spark_rows

AS_OF = dt.date(2024, 1, 1)
AUDIT_COLUMNS = ["vehicle_id", "provider", "snapshot_date", "ingest_run", "ingest_file", "revoked_text", "reported_on", "reason"]
# Every vehicle with more than 60 rows counts as hot, in chunks of 400 rows.
FORCED = status.HotKeyPolicy(max_rows_per_task=60, rows_per_chunk=400)


@pytest.fixture(scope="module")
def raw(spark, medium_dir):
    return read_snapshots(spark, medium_dir)


def test_policy_finds_hot_vehicles(raw):
    hot = status.find_hot_vehicles(raw, FORCED)
    assert len(hot) > 10
    assert all(h["_rows"] > 60 for h in hot)
    parts = status.split_by_heat(raw, policy=FORCED)
    assert len(parts) == 2 and parts[1][1].chunks > 10


def test_every_hot_key_is_found(raw):
    counts = raw.groupBy(*VEHICLE).count().where("count > 60").count()
    assert len(status.find_hot_vehicles(raw, FORCED)) == counts


def test_usage_rows_match(raw):
    cols = [*VEHICLE, "snapshot_date", "ingest_run", "ingest_file", "copy_no", "prev_km_tot", "km_increment", "km_lifetime"]
    plain = status.usage_rows(raw, policy=None).select(*cols)
    split = status.usage_rows(raw, policy=FORCED).select(*cols)
    assert as_multiset(spark_rows(split)) == as_multiset(spark_rows(plain))


def test_status_matches(raw):
    plain = status.subscription_status(raw, AS_OF, policy=None)
    split = status.subscription_status(raw, AS_OF, policy=FORCED)
    got, want = as_multiset(spark_rows(split)), as_multiset(spark_rows(plain))
    assert sum(got.values()) == sum(want.values())
    assert got == want
