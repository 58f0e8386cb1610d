"""What drivers and road checks are told: monthly statements and driving permits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoline.operators.corrected import TERM

#: Most favourable first: a vehicle is judged by the first that any of its terms fits.
PERMIT_STATES = ("permitted", "used_up", "revoked", "expired", "not_started")


def monthly_statements(days: DataFrame) -> DataFrame:
    """Distance of each term by calendar month, in the month and so far.

    ``days`` are the term's report days with their increments (``term_days``).
    An increment was driven at some time since the report before it, so it is
    spread evenly over those days; the first one reaches back to activation.
    Months are cut out of each stretch directly, without a row for every day.
    """
    before = F.lag("snapshot_date").over(Window.partitionBy(*TERM).orderBy("snapshot_date"))
    since = F.coalesce(F.date_add(before, 1), F.least("activated_on", "snapshot_date"))
    stretches = days.select(*TERM, "snapshot_date", "km_day", since.alias("since"))
    months = stretches.withColumn(
        "month",
        F.explode(F.sequence(F.trunc("since", "month"), F.trunc("snapshot_date", "month"), F.expr("INTERVAL 1 MONTH"))),
    )
    inside = F.date_diff(F.least("snapshot_date", F.last_day("month")), F.greatest("since", "month")) + 1
    share = F.col("km_day") * inside / (F.date_diff("snapshot_date", "since") + 1)
    monthly = months.groupBy(*TERM, "month").agg(
        F.sum(share).alias("km_month"),
        F.count_if(F.trunc("snapshot_date", "month") == F.col("month")).alias("reports"),
    )
    return monthly.withColumn("km_to_date", F.sum("km_month").over(Window.partitionBy(*TERM).orderBy("month")))


def driving_permits(registry: DataFrame, days: DataFrame, allowed: DataFrame, day: dt.date, scale: int = 2) -> DataFrame:
    """Whether each enrolled vehicle may drive on ``day``, judged by its most favourable term.

    ``allowed`` has the ``km_allowance`` of each vehicle and activation; a term
    without one has no limit.  A revocation ends with a reactivation on or after it.
    """
    today = F.lit(day)
    used = days.where(F.col("snapshot_date") <= today).groupBy(*TERM).agg(F.round(F.sum("km_day"), scale).alias("km_used"))
    terms = registry.join(used, list(TERM), "left").join(allowed.select(*TERM, "km_allowance"), list(TERM), "left")
    terms = terms.fillna(0, ["km_used"])
    yes = lambda condition: F.coalesce(condition, F.lit(False))
    current = yes((F.col("activated_on") <= today) & (today < F.col("expires_on")))
    revoked = yes(F.col("revoked_on") <= today) & ~yes(F.col("reactivated_on").between(F.col("revoked_on"), today))
    within = F.col("km_allowance").isNull() | (F.col("km_allowance") > F.col("km_used"))
    state = (
        F.when(current & ~revoked & within, "permitted")
        .when(current & ~revoked, "used_up")
        .when(current, "revoked")
        .when(F.col("expires_on") <= today, "expired")
        .otherwise("not_started")
    )
    shown = F.struct("state", "provider", "activated_on", "expires_on", "km_used", "km_allowance")
    favour = -F.array_position(F.array(*[F.lit(s) for s in PERMIT_STATES]), F.col("state"))
    order = F.struct(favour, "activated_on", "change_id")
    best = terms.withColumn("state", state).groupBy("vehicle_id").agg(F.max_by(shown, order).alias("_best"))
    return best.select("vehicle_id", "_best.*")
