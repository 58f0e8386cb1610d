"""Distance from resetting odometers.

Providers send cumulative counters that restart at renewals and box
resets.  The operators here turn the ten counters into totals, then each
vehicle's series of total readings into reset-aware daily increments and a
running lifetime distance.

The per-vehicle steps are windows partitioned by ``VEHICLE``; rows of one
vehicle are ordered by extract date with the load columns as tie-breakers,
so the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoline.functions import order_names
from odoline.model import COUNTER_PREFIX, DEFAULT_RULES, ROW_TIE, TIE, TOTALS, VEHICLE, Rules
from odoline.operators.sequences import WINDOWS


def total_expressions(prefix: str = COUNTER_PREFIX, scale: int = 2) -> dict[str, Column]:
    out = {}
    for name, parts in TOTALS.items():
        expr = None
        for p in parts:
            expr = F.col(prefix + p) if expr is None else expr + F.col(prefix + p)
        out[name] = F.round(expr, scale)
    return out


def distance_totals(df: DataFrame, prefix: str = COUNTER_PREFIX, scale: int = 2) -> DataFrame:
    """Add the twelve rounded totals (style, area, road type, overall)."""
    return df.withColumns(total_expressions(prefix, scale))


def time_columns(columns: Sequence[str], value: str = "km_tot") -> list[str]:
    """Row order within a vehicle: extract date, load columns, reading, then the row itself."""
    return order_names((*TIE, value), columns, ROW_TIE)






def reading_delta(df: DataFrame, keys: Sequence[str] = VEHICLE, value: str = "km_tot", steps=WINDOWS) -> DataFrame:
    """``prev_km_tot`` (0 for a vehicle's first row) and the unrounded ``km_delta``.

    Rows tied on the whole reading order are exact copies; the same sort
    numbers them (``copy_no``), so the first copy takes the reading's delta
    and is first in every later order, without a sort of its own.
    """
    number = "copy_no" if "copy_no" not in df.columns else None
    df = steps.shifted(df, keys, time_columns(df.columns, value), {"prev_km_tot": (value, -1, 0.0)}, number)
    return df.withColumn("prev_km_tot", F.col("prev_km_tot").cast("double")).withColumn(
        "km_delta", F.col(value) - F.col("prev_km_tot")
    )


def increment_from_delta(value: str = "km_tot", rules: Rules = DEFAULT_RULES) -> Column:
    """Positive delta counts; a fall of more than the reset drop counts the whole reading."""
    delta = F.col("km_delta")
    return (
        F.when(delta > 0, delta)
        .when(delta < -rules.reset_drop_km, F.col(value))
        .otherwise(F.lit(0.0))
    )


def reset_aware_increment(
    df: DataFrame, keys: Sequence[str] = VEHICLE, value: str = "km_tot", rules: Rules = DEFAULT_RULES, steps=WINDOWS
) -> DataFrame:
    """``km_increment``: the daily distance, treating a large drop as a counter reset."""
    if "km_delta" not in df.columns:
        df = reading_delta(df, keys, value, steps)
    return df.withColumn("km_increment", increment_from_delta(value, rules))


def lifetime_distance(df: DataFrame, keys: Sequence[str] = VEHICLE, scale: int = 2, steps=WINDOWS) -> DataFrame:
    """``km_lifetime``: increments summed over all of the vehicle's rows up to this date.

    The frame is a RANGE frame on ``snapshot_date``, so rows of one day share
    one value that includes all of that day's increments.
    """
    df = steps.running(df, keys, "snapshot_date", {"km_lifetime": ("sum", "km_increment")})
    return df.withColumn("km_lifetime", F.round("km_lifetime", scale))


def vehicle_usage(df: DataFrame, keys: Sequence[str] = VEHICLE, rules: Rules = DEFAULT_RULES, steps=WINDOWS) -> DataFrame:
    """Delta, reset-aware increment and lifetime distance in one pass over each vehicle."""
    return (
        df.transform(reading_delta, keys, "km_tot", steps)
        .transform(reset_aware_increment, keys, "km_tot", rules, steps)
        .transform(lifetime_distance, keys, rules.scale, steps)
    )
