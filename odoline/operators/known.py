"""Distances and registry states as they were known at an earlier time.

Extracts and registry changes arrive late, so a figure taken at month end, or
a model's view of a running term, must leave out what was loaded afterwards.
Each row is tagged with the day from which it was known, and then counts
towards every later cut; no cut reads the tables again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoline.model import DEFAULT_RULES, Rules
from odoline.operators.corrected import READINGS, TERM, day_increments, days_of_vehicles
from odoline.operators.registry import TERM_KEY, next_activation_from

#: A month is closed on this day of a later month.
CLOSING_DAY = 5
#: How many closings after a month are compared with its final figures.
CLOSINGS = 4


def days_by_load(raw: DataFrame, cuts: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Readings per term, report day and ``known_from``, the day from which they counted.

    That is the day of loading, or the later day on which the plate hash was
    first seen with a clear plate.  Rows without a load date are never known.
    Terms are spread so that a task can hold its days once for each of ``cuts``.
    """
    seen = raw.where(F.col("plate").isNotNull()).groupBy("vehicle_id").agg(F.min("ingest_date").alias("readable_from"))
    days = days_of_vehicles(raw, seen, raw.count() * cuts, "ingest_date", rules=rules)
    both = days.where(F.col("ingest_date").isNotNull() & F.col("readable_from").isNotNull())
    return both.withColumn("known_from", F.greatest("ingest_date", "readable_from")).drop("ingest_date", "readable_from")


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_restatements(raw: DataFrame, final_days: DataFrame, scale: int = 2) -> DataFrame:
    """Distance and vehicles of each month as known at its closings, beside the final figures.

    Only the months that a closing looks at need single days; what a term
    reported before them shrinks to one row with the last reading of each
    counter.  So a report day is shuffled about ``CLOSINGS`` times, however
    long the history.
    """
    last = F.max("snapshot_date").over(Window.partitionBy(*TERM))
    first_closing = _month(F.add_months(F.date_sub("known_from", CLOSING_DAY), 1))
    start = F.greatest(first_closing, F.add_months(_month("snapshot_date"), 1))
    spans = days_by_load(raw, CLOSINGS).withColumns({"_from": start, "_to": F.add_months(_month(last), CLOSINGS)})
    each = spans.where(F.col("_from") <= F.col("_to")).withColumn(
        "closing", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH")))
    )
    first_day = F.add_months("closing", -CLOSINGS)
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("snapshot_date", c))).getField(c).alias(c) for c in READINGS]
    known = each.groupBy(*TERM, "closing", F.greatest("snapshot_date", F.date_sub(first_day, 1)).alias("_day")).agg(*latest)
    steps = day_increments(known.withColumnRenamed("_day", "snapshot_date"), "closing").where(F.col("snapshot_date") >= first_day)
    month = _month("snapshot_date").alias("month")
    later = (F.months_between("closing", _month("snapshot_date")) - 1).cast("int").alias("months_later")
    figures = lambda kind: (
        F.round(F.sum("km_day"), scale).alias(f"km_{kind}"),
        F.count_distinct("vehicle_id").alias(f"vehicles_{kind}"),
    )
    final = final_days.groupBy(month).agg(*figures("final")).withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), F.lit(CLOSINGS - 1)))
    )
    closed_on = F.date_add(F.add_months("month", F.col("months_later") + 1), CLOSING_DAY - 1)
    return (
        final.join(steps.groupBy(month, later).agg(*figures("known")), ["month", "months_later"], "left")
        .withColumn("closed_on", closed_on)
        .fillna(0, ["km_known", "vehicles_known"])
    )


def _at_ages(rows: DataFrame, known_from: str, ages: Sequence[int]) -> DataFrame:
    """Each row once for every age of its term at which it was known."""
    aged = rows.withColumn("age", F.explode(F.array(*[F.lit(a) for a in ages])))
    return aged.where(F.col(known_from) <= F.date_add("activated_on", F.col("age")))


def distance_at_ages(raw: DataFrame, ages: Sequence[int], scale: int = 2) -> DataFrame:
    """Distance and report days of each term as known when it reached each age."""
    days = _at_ages(days_by_load(raw, len(ages)), "known_from", ages).groupBy(*TERM, "age", "snapshot_date").agg(
        *[F.max(c).alias(c) for c in READINGS]
    )
    return day_increments(days, "age").groupBy(*TERM, "age").agg(
        F.round(F.sum("km_day"), scale).alias("km_known"),
        F.count(F.lit(1)).alias("reported_days"),
        F.max("snapshot_date").alias("last_reported_on"),
    )


def revoked_at_ages(changes: DataFrame, ages: Sequence[int]) -> DataFrame:
    """Whether the registry showed a term as revoked when it reached each age."""
    latest = F.max_by(F.struct("op", "revoked_on"), F.struct("changed_at", "change_id"))
    known = _at_ages(changes.withColumn("loaded_on", F.to_date("loaded_at")), "loaded_on", ages)
    states = known.groupBy(*TERM_KEY, "age").agg(latest.alias("_s"))
    revoked = (F.col("_s.op") != "delete") & F.col("_s.revoked_on").isNotNull()
    return states.select(*TERM_KEY, "age", revoked.alias("revoked_known"))


def earlier_terms_at_ages(terms: DataFrame, changes: DataFrame, ages: Sequence[int]) -> DataFrame:
    """Add to each term and age how many earlier terms of the vehicle the registry then held.

    A term enters the registry, or leaves it, on the day a change is loaded.
    Seen from terms of one age, that step counts for all activations from one
    day on: after the step's own activation, and no more than the age before
    the load.  A running sum over activations gives the count without pairing terms.
    """
    loads = changes.groupBy(*TERM_KEY, F.to_date("loaded_at").alias("loaded_on")).agg(
        F.max(F.struct("changed_at", "change_id", "op")).alias("_last")
    ).where(F.col("loaded_on").isNotNull())
    by_load = Window.partitionBy(*TERM_KEY).orderBy("loaded_on")
    held = (F.max("_last").over(by_load).getField("op") != "delete").cast("int")
    steps = loads.withColumn("_held", held).withColumn("_step", F.col("_held") - F.lag("_held", 1, 0).over(by_load))
    every_age = F.explode(F.array(*[F.lit(a) for a in ages]))
    counts_from = F.greatest(F.date_add("activated_on", 1), F.date_sub("loaded_on", F.col("age")))
    moves = steps.where(F.col("_step") != 0).withColumn("age", every_age).select(
        "vehicle_id", "age", counts_from.alias("_at"), "_step"
    )
    probes = terms.withColumn("age", every_age).withColumn("_at", F.col("activated_on"))
    merged = probes.withColumn("_probe", F.lit(True)).unionByName(moves, allowMissingColumns=True)
    # The default frame takes in every row of the same day.
    so_far = F.sum("_step").over(Window.partitionBy("vehicle_id", "age").orderBy("_at"))
    counted = merged.withColumn("earlier_terms", F.coalesce(so_far, F.lit(0)).cast("bigint"))
    return counted.where("_probe").drop("_probe", "_at", "_step")


def terms_at_ages(terms: DataFrame, changes: DataFrame, raw: DataFrame, ages: Sequence[int]) -> DataFrame:
    """Each registry term once per age, with what was known about it when it reached that age."""
    return (
        earlier_terms_at_ages(terms, changes, ages)
        .join(distance_at_ages(raw, ages), [*TERM, "age"], "left")
        .join(revoked_at_ages(changes, ages), [*TERM_KEY, "age"], "left")
        .withColumn("known_on", F.date_add("activated_on", F.col("age")))
        .fillna(0, ["km_known", "reported_days"])
        .fillna(False, ["revoked_known"])
    )


def with_outcome(registry: DataFrame, end: dt.date, grace_days: int = 30) -> DataFrame:
    """The terms whose grace period is over by ``end``, and whether they were ``renewed`` within it."""
    renewed = F.coalesce(F.col("next_activation") <= F.date_add("expires_on", grace_days), F.lit(False))
    outcomes = next_activation_from(registry, "expires_on").withColumn("renewed", renewed).drop("next_activation")
    return outcomes.where(F.date_add("expires_on", grace_days) <= F.lit(end))
