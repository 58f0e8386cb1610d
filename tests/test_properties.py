"""Laws of the status job: order and partitioning do not matter; figures stay in range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from odoline.functions import day_first_date
from odoline.plans import status
from odoline.sources import read_snapshots
from tests.helpers import as_multiset, spark_rows

AS_OF = dt.date(2024, 1, 1)


def test_status_ignores_input_order_and_partitioning(spark, medium_dir):
    raw = read_snapshots(spark, medium_dir)
    shuffled = raw.repartition(13).orderBy(F.rand(7)).repartition(5)
    a = status.subscription_status(raw, AS_OF)
    b = status.subscription_status(shuffled, AS_OF)
    assert as_multiset(spark_rows(a)) == as_multiset(spark_rows(b))


def test_status_figures_in_range(spark, medium_dir):
    df = status.subscription_status(read_snapshots(spark, medium_dir), AS_OF)
    assert df.where(F.col("completion_ratio") > 1).count() == 0
    numeric = ["km_allowance", "threshold", "km_tot_eco", "km_increment", "km_lifetime", "ingest_week", "ingest_run"]
    assert df.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in numeric)).count() == 0
    assert df.where(F.col("km_increment") < 0).count() == 0


def test_lifetime_never_falls(spark, medium_dir):
    usage = status.usage_rows(read_snapshots(spark, medium_dir))
    w = Window.partitionBy("vehicle_id", "vehicle_category", "plan_type", "fuel_type", "emission_class").orderBy("snapshot_date")
    falls = usage.withColumn("_prev", F.lag("km_lifetime").over(w)).where(F.col("km_lifetime") < F.col("_prev"))
    assert falls.count() == 0


def test_revocations_only_ever_cleared(spark, medium_dir):
    raw = read_snapshots(spark, medium_dir).withColumn("revoked_text", F.col("revoked_on"))
    rows = status.history_rows(raw)
    reported = day_first_date("revoked_text")
    assert rows.where(F.col("revoked_on").isNotNull() & ~F.col("revoked_on").eqNullSafe(reported)).count() == 0
    assert rows.where(F.col("revoked_on").isNotNull()).count() > 0
