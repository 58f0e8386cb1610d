"""Status over time: the latest state of each subscription and what changed between two cuts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.model import SUBSCRIPTION
from odoline.operators.reports import latest_rows

STATE_COLUMNS = (
    "vehicle_id", "vehicle_category", "plan_type", "fuel_type", "emission_class", "provider",
    "snapshot_date", "activated_on", "expires_on", "revoked_on", "km_lifetime", "term_count",
    "revocation_count", "completion_ratio", "as_of",
)
COMPARED = ("activated_on", "revoked_on", "term_count", "revocation_count", "completion_ratio")


def latest_subscription_state(status: DataFrame, keys: Sequence[str] = SUBSCRIPTION) -> DataFrame:
    """Each subscription's most recent status row (latest extract, then run, then file)."""
    return latest_rows(status, keys, ("snapshot_date", "ingest_run", "ingest_file")).select(*STATE_COLUMNS)


def status_change_report(before: DataFrame, after: DataFrame, keys: Sequence[str] = SUBSCRIPTION) -> DataFrame:
    """Subscriptions new, gone or changed between two latest-state tables."""
    a = before.select(*keys, *[F.col(c).alias(f"{c}_before") for c in COMPARED], F.lit(True).alias("_in_a")).alias("a")
    b = after.select(*keys, *[F.col(c).alias(f"{c}_after") for c in COMPARED], F.lit(True).alias("_in_b")).alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    both = a.join(b, cond, "full_outer").select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        *[F.col(f"{c}_before") for c in COMPARED], *[F.col(f"{c}_after") for c in COMPARED], "_in_a", "_in_b",
    )
    differs = None
    for c in COMPARED:
        d = ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
        differs = d if differs is None else differs | d
    change = F.when(F.col("_in_a").isNull(), "new").when(F.col("_in_b").isNull(), "gone").when(differs, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *keys, "change",
        "term_count_before", "term_count_after",
        "revocation_count_before", "revocation_count_after",
        "completion_ratio_before", "completion_ratio_after",
        "revoked_on_before", "revoked_on_after",
    )


def cut(snapshots: DataFrame, cutoff: dt.date) -> DataFrame:
    """The snapshot rows loaded on or before ``cutoff``."""
    return snapshots.where(F.col("ingest_date") <= F.lit(cutoff))
