"""Distance per term with unreadable counters repaired.

The status job reads an unreadable counter as zero, which looks like a box
reset and can count a year's distance twice.  Here a counter that can't be
read keeps the last value that could be, within its term.

Rows are moved once, spread by term: the many cars behind the hash of
unreadable plates have as many terms as there are activation days, so no
task gets them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoline.functions import read_counter
from odoline.model import COUNTER_PREFIX, COUNTERS, DEFAULT_RULES, TOTALS, Rules
from odoline.operators.cleaning import clean_snapshots
from odoline.operators.heat import partitions_for

TERM = ("vehicle_id", "activated_on")
CLASS = ("vehicle_category", "fuel_type", "emission_class")
READINGS = [COUNTER_PREFIX + c for c in COUNTERS]

#: The published parts of a distance, and the total that each one follows.
PARTS = {f"km_{ending}": f"km_tot_{ending}" for ending in ("a1", "a2", "u", "a", "e", "eco", "noeco")}


def readable_vehicles(raw: DataFrame) -> DataFrame:
    """The plate hashes with a clear plate in any row; a hash without one stands for unreadable plates."""
    return raw.where(F.col("vehicle_id").isNotNull() & F.col("plate").isNotNull()).select("vehicle_id").distinct()


def term_days(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per term and report day: the ten readings, their total and the day's increment.

    A reading is the largest of the day, or else the one before, or else 0.
    ``part_`` columns split the increment over the counters: what each one
    rose, or its reading after a reset.  They may be negative.
    """
    return day_increments(days_of_vehicles(raw, readable_vehicles(raw), raw.count(), rules=rules), rules=rules)


def days_of_vehicles(raw: DataFrame, vehicles: DataFrame, rows: int, *more: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``read_days`` of the ``vehicles``, with their other columns, spread by term over partitions for ``rows`` rows.

    Later steps on a term stay in these partitions, so ``rows`` is what they
    will have to hold.  The vehicles are first brought to their terms, which
    are few, so that the days needn't be gathered by vehicle.
    """
    clean = clean_snapshots(raw, rules)
    parts = partitions_for(raw.sparkSession, rows)
    terms = clean.select(*TERM).distinct().join(vehicles, "vehicle_id")
    days = read_days(clean.repartition(parts, *TERM), *more, rules=rules)
    return days.join(terms.repartition(parts, *TERM), list(TERM))


def read_days(clean: DataFrame, *more: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The largest reading of each counter per term and report day (and ``more`` columns), NULL where none can be read."""
    return clean.groupBy(*TERM, "snapshot_date", *more).agg(
        *[F.max(read_counter(c, rules.scale)).alias(COUNTER_PREFIX + c) for c in COUNTERS]
    )


def day_increments(days: DataFrame, *more: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fill the readings of ``read_days`` and take increments, for each term (and ``more`` columns) on its own."""
    in_order = Window.partitionBy(*TERM, *more).orderBy("snapshot_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.lit(0.0)) for c in READINGS})
    known = known.withColumn("km_total", F.round(_sum(READINGS), rules.scale))
    before = known.withColumns({f"before_{c}": F.lag(c, 1, 0.0).over(in_order) for c in [*READINGS, "km_total"]})
    rise = F.col("km_total") - F.col("before_km_total")
    split = lambda risen, reset: F.when(rise > 0, risen).when(rise < -rules.reset_drop_km, reset).otherwise(F.lit(0.0))
    parts = {f"part_{c}": split(F.col(c) - F.col(f"before_{c}"), F.col(c)) for c in READINGS}
    return before.withColumns({"km_day": split(rise, F.col("km_total")), **parts}).drop(
        *[f"before_{c}" for c in [*READINGS, "km_total"]]
    )


def _sum(columns: list[str]) -> Column:
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return total


def corrected_distance(days: DataFrame, usage: DataFrame, scale: int = 2) -> DataFrame:
    """Each term's distance from its ``term_days``, beside the increments the status job adds up for it."""
    corrected = days.groupBy(*TERM).agg(F.round(F.sum("km_day"), scale).alias("km_corrected"))
    status = usage.groupBy(*TERM).agg(F.round(F.sum("km_increment"), scale).alias("km_status"))
    return corrected.join(status, list(TERM), "left")


def term_classes(clean: DataFrame) -> DataFrame:
    """The most frequent category, fuel and emission class of each term's rows; of equals the smallest, NULLs left out."""
    return clean.groupBy(*TERM).agg(*[F.mode(c, deterministic=True).alias(c) for c in CLASS])


def distance_breakdown(days: DataFrame, classes: DataFrame, scale: int = 2) -> DataFrame:
    """Monthly distance by area, road type and driving style for each vehicle class."""
    parts = {name: _sum([f"part_{COUNTER_PREFIX}{c}" for c in TOTALS[total]]) for name, total in PARTS.items()}
    monthly = days.groupBy(*TERM, F.trunc("snapshot_date", "month").alias("month")).agg(
        F.sum("km_day").alias("km_driven"), *[F.sum(part).alias(name) for name, part in parts.items()]
    )
    return monthly.join(classes, list(TERM), "left").groupBy("month", *CLASS).agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        *[F.round(F.sum(c), scale).alias(c) for c in ("km_driven", *PARTS)],
    )


def allowance_recheck(corrected: DataFrame, term_distance: DataFrame) -> DataFrame:
    """Whether the status job's distance puts a term on the wrong side of its allowance.

    ``corrected`` has each term's ``km_corrected`` and ``km_allowance`` (NULL
    without a rule); the status distance is the largest that ``term_distance``
    gives for the vehicle and activation.
    """
    status = term_distance.groupBy(*TERM).agg(F.max("km_term").alias("km_status"))
    both = corrected.drop("km_status").join(status, list(TERM), "left")
    over = F.coalesce(F.col("km_corrected") > F.col("km_allowance"), F.lit(False))
    over_status = F.coalesce(F.col("km_status") > F.col("km_allowance"), F.lit(False))
    verdict = (
        F.when(F.col("km_allowance").isNull(), "no_rule")
        .when(over_status & ~over, "wrongly_over")
        .when(over & ~over_status, "wrongly_under")
        .otherwise("agree")
    )
    return both.withColumn("verdict", verdict)
