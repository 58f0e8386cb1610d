"""Enrolment registry jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from odoline.model import HISTORY_COLUMNS
from odoline.operators import registry
from odoline.plans import status
from odoline.sources import publish_table, read_snapshots, read_table
from odoline.sources.tables import new_version, work_root


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_merge(read_table(spark, data_dir, "enrolment_changes"))


def registry_history(spark: SparkSession, data_dir: str, table: str = "odoline.registry_history") -> DataFrame:
    """Write every version of every term as the history table and read it back."""
    history = registry.registry_history(read_table(spark, data_dir, "enrolment_changes"))
    return spark.table(publish_table(history, table, fmt="parquet"))


def renewal_rate(spark: SparkSession, data_dir: str, grace_days: int = 30) -> DataFrame:
    return registry.renewal_rate(_registry(spark, data_dir), grace_days).select(
        "expiry_month", "provider", "expiring", "renewed", "renewal_rate"
    )


def enrolment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.enrolment_cohorts(_registry(spark, data_dir)).select(
        "cohort_month", "vehicles", "active_12", "active_24", "active_36"
    )


def daily_active_subscriptions(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2019, 1, 1), end: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    return registry.daily_active_subscriptions(_registry(spark, data_dir), read_table(spark, data_dir, "providers"), start, end)


def renewal_chains(spark: SparkSession, data_dir: str, grace_days: int = 30) -> DataFrame:
    return registry.renewal_chains(_registry(spark, data_dir), grace_days).select(
        "vehicle_id", "chain_start", "chain_end", "terms", "providers"
    )


def registry_snapshot_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    history = status.history_rows(read_snapshots(spark, data_dir), columns=HISTORY_COLUMNS)
    return registry.registry_snapshot_mismatch(_registry(spark, data_dir), history)


def silent_vehicles(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2023, 12, 31),
    min_days: int = 30,
) -> DataFrame:
    """Long stretches of active terms for which nothing was reported, so that driving may have gone uncounted."""
    return registry.silent_stretches(_registry(spark, data_dir), read_snapshots(spark, data_dir), start, end, min_days)
