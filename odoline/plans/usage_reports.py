"""Distance, term and allowance reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.functions import day_first_date
from odoline.model import HISTORY_COLUMNS, READING_COLUMNS, TERM, TIE, VEHICLE
from odoline.operators import allowances, approx, linking, reports
from odoline.operators.cleaning import clean_snapshots
from odoline.operators.revocations import revocation_outcomes
from odoline.plans import status
from odoline.plans.audit import revocation_audit as audit_revocations
from odoline.sources import read_snapshots, read_table

TERM_COLUMNS = list(TERM)
TERM_DATES = ("provider", "activated_on", "expires_on")


def _usage(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Usage rows with no columns but those that distances need, and ``more``."""
    return status.usage_rows(read_snapshots(spark, data_dir), columns=[*READING_COLUMNS, *more])


def vehicle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vehicle_distance(_usage(spark, data_dir)).select(
        *VEHICLE, "km_lifetime", "first_snapshot", "last_snapshot", "snapshot_rows"
    )


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_distance(_usage(spark, data_dir, "provider")).select(
        "snapshot_date", "provider", "km_driven", "snapshot_rows", "vehicles"
    )


def _term_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.term_distance(_usage(spark, data_dir, *TERM_DATES))


def term_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _term_distance(spark, data_dir).select(
        *TERM_COLUMNS, "km_term", "max_reading", "snapshot_rows", "first_snapshot", "last_snapshot"
    )


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    def resets(rows: DataFrame, steps) -> DataFrame:
        return reports.counter_resets(reports.with_previous_activation(rows, VEHICLE, "km_tot", steps))

    columns = [*READING_COLUMNS, "activated_on"]
    return status.per_part(read_snapshots(spark, data_dir), resets, columns=columns).select(
        *VEHICLE, "snapshot_date", "ingest_run", "ingest_file", "prev_km_tot", "km_tot", "renewal"
    )


def term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = status.completion_rows(read_snapshots(spark, data_dir), columns=HISTORY_COLUMNS)
    return reports.term_summary(rows).select(
        *TERM_COLUMNS, "enrolled_on", "revoked_on", "served_days", "completion_ratio", "snapshot_rows", "km_term"
    )


def allowance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_table(spark, data_dir, "allowances")
    return allowances.allowance_usage(_term_distance(spark, data_dir), rules).select(
        *TERM_COLUMNS, "km_term", "km_allowance", "threshold_pct", "used_share", "over_allowance"
    )


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return allowances.allowance_alerts(_usage(spark, data_dir, *TERM_DATES), read_table(spark, data_dir, "allowances"))


def allowance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _alerts(spark, data_dir).select(
        *TERM_COLUMNS, "km_allowance", "threshold_pct", "threshold_reached_on", "limit_reached_on"
    )


def limit_reached_check(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = status.clean_with_totals(read_snapshots(spark, data_dir))
    return allowances.limit_reached_check(_alerts(spark, data_dir), clean).select(
        *TERM_COLUMNS, "reported_on", "computed_on", "status", "days_off"
    )


def provider_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = status.clean_with_totals(read_snapshots(spark, data_dir)).select("vehicle_id", "provider", *TIE)
    return reports.provider_switches(clean).select("vehicle_id", "from_provider", "to_provider", "last_before", "first_after")


def revocation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_revocations(read_snapshots(spark, data_dir))


def approx_daily_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_vehicles(read_snapshots(spark, data_dir)).select("snapshot_date", "provider", "vehicles", "rows")


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distance_quantiles(_term_distance(spark, data_dir))


def approx_busiest_vehicles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return approx.busiest_vehicles(read_snapshots(spark, data_dir), k).select("vehicle_id", "rows")


def plate_hash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.plate_hash_groups(read_snapshots(spark, data_dir))


def unreadable_plate_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_snapshots(spark, data_dir)
    hot = linking.unreadable_hash(raw)
    clean = status.clean_with_totals(raw)
    if hot is None:
        return linking.unreadable_plate_linking(clean.where(F.lit(False)), "")
    return linking.unreadable_plate_linking(clean, hot)


def vehicle_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate hashes whose class changes over time, which splits their history into several vehicles."""
    return reports.class_changes(clean_snapshots(read_snapshots(spark, data_dir))).select(
        "vehicle_id", "changed_on", "categories", "fuels", "emission_classes", "gaps_only", "vehicles"
    )


def revocation_reactivation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surviving revocation with the reactivation that ends it, and the days without service."""
    raw = read_snapshots(spark, data_dir).withColumn("reported_revocation", day_first_date("revoked_on"))
    return revocation_outcomes(status.history_rows(raw, columns=[*HISTORY_COLUMNS, "reported_revocation"]))
