"""Statements, permits and figures as they were known earlier, over a data folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from odoline.operators import allowances, corrected, drivers, known, registry
from odoline.operators.cleaning import clean_snapshots
from odoline.sources import publish_table, read_snapshots, read_table


def _allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly allowance of every term with repaired distances."""
    raw = read_snapshots(spark, data_dir)
    classes = corrected.term_classes(clean_snapshots(raw)).join(corrected.readable_vehicles(raw), "vehicle_id", "left_semi")
    return allowances.attach_rule(classes, read_table(spark, data_dir, "allowances"))


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each driver drove in every month of a term and in the term so far, beside the yearly allowance."""
    statements = drivers.monthly_statements(corrected.term_days(read_snapshots(spark, data_dir)))
    return statements.join(_allowed(spark, data_dir), list(corrected.TERM), "left").select(
        *corrected.TERM, "month", "km_month", "km_to_date", "reports", "km_allowance"
    )


def driving_permits(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2023, 12, 31), table: str = "odoline.driving_permits"
) -> DataFrame:
    """Write the list for road checks on ``day`` as a table, replacing the last one whole, and read it back."""
    terms = registry.registry_merge(read_table(spark, data_dir, "enrolment_changes"))
    days = corrected.term_days(read_snapshots(spark, data_dir))
    permits = drivers.driving_permits(terms, days, _allowed(spark, data_dir), day)
    return spark.table(publish_table(permits, table, fmt="parquet"))


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the distance of each month still changed after the month was closed."""
    raw = read_snapshots(spark, data_dir)
    return known.month_restatements(raw, corrected.term_days(raw)).select(
        "month", "months_later", "closed_on", "km_known", "km_final", "vehicles_known", "vehicles_final"
    )


def renewal_training_table(
    spark: SparkSession, data_dir: str, ages: Sequence[int] = (90, 180, 270, 330), end: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Finished terms as they were known at fixed ages, and whether they were renewed, to learn renewals from."""
    changes = read_table(spark, data_dir, "enrolment_changes")
    finished = known.with_outcome(registry.registry_merge(changes), end)
    return known.terms_at_ages(finished, changes, read_snapshots(spark, data_dir), ages).select(
        *registry.TERM_KEY, "age", "known_on", "km_known", "reported_days", "last_reported_on",
        "earlier_terms", "revoked_known", "renewed",
    )
