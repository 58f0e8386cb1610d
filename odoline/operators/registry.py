"""The enrolment registry, rebuilt from its change feed.

The feed delivers each change at least once and not in change order.  A
term is identified by (vehicle_id, provider, activated_on); its current
state is the change with the latest ``changed_at`` (ties: larger change id),
so a late-loaded older change never wins.  Everything here reads terms, of
which a vehicle has a handful, so per-vehicle windows stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_KEY = ("vehicle_id", "provider", "activated_on")
REGISTRY_COLUMNS = (
    "vehicle_id", "provider", "activated_on", "plan_type", "vehicle_category",
    "enrolled_on", "expires_on", "revoked_on", "reactivated_on", "change_id", "changed_at",
)


def unique_changes(changes: DataFrame) -> DataFrame:
    """Each change once: repeated deliveries of a change id are exact copies."""
    return changes.dropDuplicates(["change_id"])


def winning_changes(changes: DataFrame) -> DataFrame:
    """The latest change of every term, deletions included (one aggregate, map-side combined)."""
    payload = [c for c in changes.columns if c not in TERM_KEY]
    best = F.max_by(F.struct(*payload), F.struct("changed_at", "change_id")).alias("_w")
    return changes.groupBy(*TERM_KEY).agg(best).select(*TERM_KEY, *[F.col(f"_w.{c}").alias(c) for c in payload])


def registry_merge(changes: DataFrame) -> DataFrame:
    """Current registry: the winning change of each term unless it deletes the term.

    Repeated changes need no removal here: copies of the winning change are
    equal, so the latest-change aggregate already applies each change once.
    """
    return winning_changes(changes).where(F.col("op") != "delete").select(*REGISTRY_COLUMNS)


def registry_history(changes: DataFrame) -> DataFrame:
    """Every version of every term with the interval in which it was current."""
    versions = unique_changes(changes)
    w = Window.partitionBy(*TERM_KEY).orderBy("changed_at", "change_id")
    return versions.select(
        "vehicle_id", "provider", "activated_on", "change_id", "op", "enrolled_on", "expires_on",
        "revoked_on", "reactivated_on",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def next_activation_from(terms: DataFrame, on: str, by: str = "vehicle_id") -> DataFrame:
    """For each term, the earliest activation of the same vehicle on or after column ``on``.

    An as-of lookup without pairing terms: the terms' activations and the
    probe dates are merged into one ordered list per vehicle, and each probe
    takes the first activation that follows it.
    """
    probes = terms.select("*", F.col(on).alias("_at"), F.lit(1).alias("_kind"))
    marks = terms.select(F.col(by), F.col("activated_on").alias("_at"), F.lit(0).alias("_kind"))
    cols = probes.columns
    merged = probes.unionByName(marks, allowMissingColumns=True)
    # Newest first, so each probe's frame is everything at or after its date;
    # an activation on the probe date itself counts, so it sorts before the probe.
    w = Window.partitionBy(by).orderBy(F.col("_at").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following = F.last(F.when(F.col("_kind") == 0, F.col("_at")), ignorenulls=True).over(w)
    return (
        merged.withColumn("next_activation", following)
        .where(F.col("_kind") == 1)
        .select(*[c for c in cols if c not in ("_at", "_kind")], "next_activation")
    )


def renewal_rate(registry: DataFrame, grace_days: int = 30) -> DataFrame:
    """Share of expiring terms renewed within the grace period, per expiry month and provider."""
    nxt = next_activation_from(registry, "expires_on")
    renewed = F.coalesce(F.col("next_activation") <= F.date_add("expires_on", grace_days), F.lit(False))
    return (
        nxt.withColumn("_renewed", renewed.cast("long"))
        .groupBy(F.trunc("expires_on", "month").alias("expiry_month"), "provider")
        .agg(F.count(F.lit(1)).alias("expiring"), F.sum("_renewed").alias("renewed"))
        .withColumn("renewal_rate", F.round(F.col("renewed") / F.col("expiring"), 4))
    )


def active_on(day: Column) -> Column:
    """A term is active on ``day`` between activation (inclusive) and expiry or revocation."""
    return (
        (F.col("activated_on") <= day)
        & (day < F.col("expires_on"))
        & (F.col("revoked_on").isNull() | (F.col("revoked_on") > day))
    )


def enrolment_cohorts(registry: DataFrame) -> DataFrame:
    """Vehicles per enrolment month and how many are active 12, 24 and 36 months on."""
    cohort = F.trunc(F.min("enrolled_on").over(Window.partitionBy("vehicle_id")), "month")
    terms = registry.withColumn("cohort_month", cohort)
    flags = {f"active_{m}": active_on(F.add_months("cohort_month", m)).cast("int") for m in (12, 24, 36)}
    per_vehicle = terms.withColumns(flags).groupBy("vehicle_id", "cohort_month").agg(
        *[F.max(k).alias(k) for k in flags]
    )
    return per_vehicle.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("vehicles"), *[F.sum(k).cast("bigint").alias(k) for k in flags]
    )


def daily_active_subscriptions(
    registry: DataFrame, providers: DataFrame, start: dt.date = dt.date(2019, 1, 1), end: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Active terms per day and provider, every day and provider present, zeros included.

    Each term adds +1 on its first active day and -1 on the day it stops;
    the deltas are summed per provider and day, then accumulated over the
    calendar grid, so the work is bounded by terms plus providers times days.
    """
    stop = F.when(
        F.col("revoked_on").isNotNull() & (F.col("revoked_on") < F.col("expires_on")), F.col("revoked_on")
    ).otherwise(F.col("expires_on"))
    lo = F.lit(start)
    spans = registry.select("provider", F.col("activated_on").alias("_from"), stop.alias("_to")).where(
        (F.col("_from") < F.col("_to")) & (F.col("_to") > lo)
    )
    events = spans.select("provider", F.greatest("_from", lo).alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select("provider", F.col("_to").alias("day"), F.lit(-1).alias("d"))
    )
    deltas = events.where(F.col("day") <= F.lit(end)).groupBy("provider", "day").agg(F.sum("d").alias("delta"))
    grid = providers.select("provider").distinct().select(
        "provider", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    w = Window.partitionBy("provider").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(deltas, ["provider", "day"], "left")
        .withColumn("active", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint"))
        .select("day", "provider", "active")
    )


def renewal_chains(registry: DataFrame, grace_days: int = 30) -> DataFrame:
    """Consecutive terms of a vehicle linked into unbroken chains, with span and length."""
    w = Window.partitionBy("vehicle_id").orderBy("activated_on", "expires_on", "provider")
    prev_expiry = F.lag("expires_on").over(w)
    starts = F.when(
        prev_expiry.isNull() | (F.col("activated_on") > F.date_add(prev_expiry, grace_days)), 1
    ).otherwise(0)
    chained = registry.withColumn("_start", starts).withColumn(
        "_chain", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return chained.groupBy("vehicle_id", "_chain").agg(
        F.min("activated_on").alias("chain_start"),
        F.max("expires_on").alias("chain_end"),
        F.count(F.lit(1)).alias("terms"),
        F.count_distinct("provider").alias("providers"),
    ).drop("_chain")


def registry_snapshot_mismatch(registry: DataFrame, history: DataFrame) -> DataFrame:
    """Terms on which the registry and the snapshots disagree, with the first verdict that applies."""
    snap = (
        history.where(F.col("vehicle_id").isNotNull() & F.col("provider").isNotNull() & F.col("activated_on").isNotNull())
        .groupBy(*TERM_KEY)
        .agg(
            F.max_by("expires_on", F.struct("snapshot_date", "expires_on")).alias("snapshot_expires_on"),
            F.min("revoked_on").alias("snapshot_revoked_on"),
        )
        .withColumn("_in_snapshots", F.lit(True))
    )
    reg = registry.select(
        *TERM_KEY,
        F.col("expires_on").alias("registry_expires_on"),
        F.col("revoked_on").alias("registry_revoked_on"),
        F.lit(True).alias("_in_registry"),
    )
    both = reg.join(snap, list(TERM_KEY), "full_outer")
    verdict = (
        F.when(F.col("_in_snapshots").isNull(), "registry_only")
        .when(F.col("_in_registry").isNull(), "snapshots_only")
        .when(F.col("registry_expires_on") != F.col("snapshot_expires_on"), "expiry_differs")
        .when(~F.col("registry_revoked_on").eqNullSafe(F.col("snapshot_revoked_on")), "revocation_differs")
        .otherwise("agree")
    )
    return both.select(
        *TERM_KEY, "registry_expires_on", "snapshot_expires_on", "registry_revoked_on", "snapshot_revoked_on",
        verdict.alias("verdict"),
    )


def silent_stretches(
    registry: DataFrame,
    snapshots: DataFrame,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2023, 12, 31),
    min_days: int = 30,
) -> DataFrame:
    """Stretches of at least ``min_days`` active days of a term on which no snapshot of its vehicle is dated.

    Only the pauses between a vehicle's report days are looked at, not the
    days: what is silent for long in a term lies in one long pause of the
    vehicle.  Few pauses are that long, and they meet the vehicle's few terms.
    A vehicle that never reported has one pause from start to end.
    """
    # The first pause begins with the range and the last one ends with it.
    day_before, day_after = F.date_sub(F.lit(start), 1), F.date_add(F.lit(end), 1)
    days = snapshots.where(F.col("vehicle_id").isNotNull() & F.col("snapshot_date").between(start, end))
    days = days.select("vehicle_id", "snapshot_date").distinct()
    order = Window.partitionBy("vehicle_id").orderBy("snapshot_date")
    pause = lambda before, after: F.struct(F.date_add(before, 1).alias("first"), F.date_sub(after, 1).alias("last"))
    marked = days.withColumns({"before": F.lag("snapshot_date").over(order), "after": F.lead("snapshot_date").over(order)})
    own = pause(F.coalesce("before", day_before), F.col("snapshot_date"))
    final = F.when(F.col("after").isNull(), pause(F.col("snapshot_date"), day_after))
    pauses = marked.select("vehicle_id", F.explode(F.array(own, final)).alias("pause")).where(
        F.datediff("pause.last", "pause.first") + 1 >= min_days
    )
    active = registry.select(
        "vehicle_id", "provider", "activated_on",
        F.greatest("activated_on", F.lit(start)).alias("_from"),
        F.least(F.date_sub("expires_on", 1), F.date_sub("revoked_on", 1), F.lit(end)).alias("_to"),
    ).where(F.datediff("_to", "_from") + 1 >= min_days)
    never = active.join(days.select("vehicle_id").distinct(), "vehicle_id", "left_anti").withColumn("pause", pause(day_before, day_after))
    found = active.join(pauses, "vehicle_id").unionByName(never).select(
        "vehicle_id", "provider", "activated_on",
        F.greatest("_from", "pause.first").alias("silent_from"), F.least("_to", "pause.last").alias("silent_to"),
    )
    return found.withColumn("days", F.datediff("silent_to", "silent_from") + 1).where(F.col("days") >= min_days)
