"""Runnable jobs over a data folder, one per step of the status job.

Every function takes a Spark session and the folder holding the Parquet
tables (``snapshots.parquet`` and friends) and returns a lazy DataFrame with
the step's published columns.  They read the whole tables; nothing is
sampled or capped.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.model import DEFAULT_AS_OF, DEFAULT_RULES, HISTORY_COLUMNS, READING_COLUMNS, SUBSCRIPTION, TERM_STATE, VEHICLE
from odoline.operators import cleaning, revocations, terms, usage
from odoline.plans import status
from odoline.sources import read_snapshots
from odoline.sources import tables as io

IDS = ("vehicle_id", "snapshot_date", "ingest_run", "ingest_file")
SUB_IDS = ("vehicle_id", "provider", "snapshot_date", "ingest_run", "ingest_file")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, data_dir)


def _required(spark, data_dir):
    return cleaning.require_fields(_raw(spark, data_dir))


def _parsed(spark, data_dir):
    return cleaning.parse_dates(_required(spark, data_dir))


def _clean(spark, data_dir):
    return cleaning.clean_snapshots(_raw(spark, data_dir))


def _with_counters(spark, data_dir):
    return cleaning.prefix_counters(cleaning.parse_counters(_clean(spark, data_dir)))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _required(spark, data_dir).select(
        "vehicle_id", "plan_type", "enrolled_on", "activated_on", "expires_on", "snapshot_date", "ingest_run", "ingest_file"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).select(*IDS, "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on")


def stamp_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return cleaning.stamp_as_of(_raw(spark, data_dir), as_of).select(*IDS, "as_of")


def flag_annual_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flag_annual_term(_parsed(spark, data_dir)).select(*IDS, "activated_on", "expires_on", "annual_term")


def clear_same_day_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clear_same_day_revocation(_parsed(spark, data_dir)).select(*IDS, "activated_on", "revoked_on")


def clear_reactivated_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.clear_reactivated_revocation(cleaning.clear_same_day_revocation(_parsed(spark, data_dir)))
    return df.select(*IDS, "reactivated_on", "revoked_on")


def filter_valid_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select(
        "vehicle_id", "provider", "plan_type", "snapshot_date", "ingest_run", "ingest_file",
        "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on",
    )


def parse_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_counters(spark, data_dir).select(
        *IDS,
        "km_a1_u_eco", "km_a1_u_noeco", "km_a1_a_eco", "km_a1_a_noeco", "km_a1_e",
        "km_a2_u_eco", "km_a2_u_noeco", "km_a2_a_eco", "km_a2_a_noeco", "km_a2_e",
    )


def prefix_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prefix_counters(_raw(spark, data_dir)).select(
        "vehicle_id", "snapshot_date", "ingest_run",
        "km_a1_u_eco", "km_a1_u_noeco", "km_a1_a_eco", "km_a1_a_noeco", "km_a1_e",
        "km_a2_u_eco", "km_a2_u_noeco", "km_a2_a_eco", "km_a2_a_noeco", "km_a2_e",
    )


def distance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.distance_totals(_with_counters(spark, data_dir)).select(*IDS, *usage.TOTALS.keys())


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.clean_with_totals(_raw(spark, data_dir)).select(
        *IDS, "km_allowance", "threshold", "km_tot", "limit_reached_on"
    )


def reading_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    delta = lambda rows, steps: usage.reading_delta(rows, VEHICLE, "km_tot", steps)
    df = status.per_part(_raw(spark, data_dir), delta, columns=READING_COLUMNS)
    return df.select(*IDS, "km_tot", "prev_km_tot", "km_delta")


def reset_aware_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    increment = lambda rows, steps: usage.reset_aware_increment(rows, VEHICLE, "km_tot", DEFAULT_RULES, steps)
    df = status.per_part(_raw(spark, data_dir), increment, columns=READING_COLUMNS)
    return df.select(*IDS, "km_tot", "km_increment")


def lifetime_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.usage_rows(_raw(spark, data_dir), columns=READING_COLUMNS).select(*IDS, "km_increment", "km_lifetime")


def flag_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return revocations.flag_revocation(_clean(spark, data_dir)).select(*IDS, "revoked_on", "revocation_flag")


def _on_usage(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    """``fn(usage_rows, steps)`` on every part of the status job's split by vehicle heat."""
    on_part = lambda rows, steps: fn(usage.vehicle_usage(rows, VEHICLE, DEFAULT_RULES, steps), steps)
    return status.per_part(_raw(spark, data_dir), on_part, columns=HISTORY_COLUMNS)


def debounce_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _on_usage(spark, data_dir, lambda rows, steps: revocations.debounce_revocations(rows, SUBSCRIPTION, DEFAULT_RULES, steps))
    return df.select(*SUB_IDS, "revoked_on")


def clear_revocation_if_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _on_usage(spark, data_dir, lambda rows, steps: revocations.clear_revocation_if_moving(rows, SUBSCRIPTION, steps))
    return df.select(*SUB_IDS, "km_lifetime", "revoked_on")


def earliest_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    def rule(rows, steps):
        cleared = revocations.debounce_and_moving(rows, SUBSCRIPTION, DEFAULT_RULES, False, steps)
        return revocations.earliest_enrollment(cleared, SUBSCRIPTION, steps)

    return _on_usage(spark, data_dir, rule).select(*SUB_IDS, "revoked_on", "enrolled_on")


def clear_revocation_at_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.history_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS).select(*SUB_IDS, "activated_on", "revoked_on")


def served_days(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = status.completion_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS)
    uncapped = terms.served_days_from(F.col("next_activation"))
    return rows.withColumn("served_days", uncapped).select(
        *SUB_IDS, "activated_on", "expires_on", "revoked_on", "next_activation", "served_days"
    )


def cap_served_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.completion_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS).select(*SUB_IDS, "activated_on", "revoked_on", "served_days")


def completion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.completion_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS).select(*SUB_IDS, "served_days", "term_days", "completion_ratio")


def term_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_completion(status.completion_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS), TERM_STATE).select(
        *TERM_STATE, "term_days", "served_days", "completion_ratio"
    )


def count_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.count_revocations(status.history_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS), SUBSCRIPTION).select(
        *SUBSCRIPTION, "revocation_count"
    )


def count_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.count_terms(status.history_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS), SUBSCRIPTION).select(*SUBSCRIPTION, "term_count")


def _attached(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return status.attached_rows(_raw(spark, data_dir), columns=HISTORY_COLUMNS).select(*SUB_IDS, *column.split())


def attach_revocation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attached(spark, data_dir, "revocation_count")


def attach_term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attached(spark, data_dir, "term_count")


def attach_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attached(spark, data_dir, "revoked_on completion_ratio")


def select_status_columns(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return status.select_status_columns(_raw(spark, data_dir), as_of).select(
        "vehicle_id", "plan_type", "provider", "snapshot_date", "km_increment", "km_lifetime",
        "term_count", "revocation_count", "completion_ratio", "as_of", "plate", "ingest_run",
    )


def subscription_status(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the status table for ``as_of``, publish it under its dated name, and return it as published."""
    rows = status.subscription_status(_raw(spark, data_dir), as_of)
    name = io.dated_table_name("odoline", "subscription_status", as_of)
    return spark.table(io.publish_table(rows, name))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_rows(_raw(spark, data_dir)).select(*IDS, "a1_u_eco", "revoked_on")


def sort_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.sort_snapshots(
        _raw(spark, data_dir),
        F.col("snapshot_date").desc_nulls_last(),
        F.col("vehicle_id").asc_nulls_first(),
        F.col("ingest_run").asc_nulls_first(),
    )
    return df.select("snapshot_date", "vehicle_id", "ingest_run", "ingest_file")


def scan_snapshots(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Read the snapshot table through the catalog.

    A ``table`` that exists is read as it is.  One that doesn't is registered
    over the folder; without a name it gets one that belongs to the folder.
    """
    path = io.table_path(data_dir, "snapshots")
    table = table or f"odoline_source.snapshots_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    io.register_table(spark, table, path)
    return io.scan_snapshots(spark, table).select(
        "vehicle_id", "plan_type", "enrolled_on", "a1_u_eco", "snapshot_date", "km_allowance", "ingest_run"
    )


def stage_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the CLEAN rows as a stage and read them back from the files."""
    folder = folder or f"{io.work_root(spark)}/stages/clean_snapshots"
    io.write_stage(_clean(spark, data_dir), folder)
    return io.read_stage(spark, folder).select("vehicle_id", "snapshot_date", "ingest_run", "activated_on", "revoked_on")


def publish_dated_table(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, db: str = "odoline", prefix: str = "subscription_status"
) -> DataFrame:
    """Compute the status table for ``as_of`` and publish it under its dated name."""
    return io.publish_dated_table(status.subscription_status(_raw(spark, data_dir), as_of), db, prefix, as_of)
