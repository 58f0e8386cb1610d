"""Delivery and data-quality jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from odoline.model import SNAPSHOT_COLUMNS
from odoline.operators import quality
from odoline.sources import publish_table, read_snapshots, read_table
from odoline.sources.tables import read_stage, work_root, write_stage

IDS = ("vehicle_id", "snapshot_date", "ingest_run", "ingest_file")


def late_rows(spark: SparkSession, data_dir: str, lag_days: int = 5) -> DataFrame:
    return quality.late_rows(read_snapshots(spark, data_dir), lag_days).select(
        "vehicle_id", "provider", "snapshot_date", "ingest_date", "ingest_run", "ingest_file", "days_late"
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(read_snapshots(spark, data_dir)).select(*IDS, "copies")


def provider_quality(spark: SparkSession, data_dir: str, lag_days: int = 5) -> DataFrame:
    return quality.provider_quality(read_snapshots(spark, data_dir), lag_days).select(
        "provider", "month", "rows", "bad_counter_rows", "bad_date_rows", "no_plate_rows", "late_rows", "repeated_rows"
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_reconciliation(read_snapshots(spark, data_dir), read_table(spark, data_dir, "deliveries"))


def provider_file_gaps(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2019, 1, 1), end: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    return quality.provider_file_gaps(
        read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "providers"), start, end
    ).select("provider", "gap_start", "gap_end", "days")


def invalid_row_quarantine(spark: SparkSession, data_dir: str, table: str = "odoline.invalid_snapshot_rows") -> DataFrame:
    """Write the rows the status job drops, with their reason, to ``table`` and read them back."""
    rows = spark.table(publish_table(quality.invalid_rows(read_snapshots(spark, data_dir)), table, fmt="parquet"))
    return rows.select(*IDS, "enrolled_on", "activated_on", "expires_on", "reason")


def snapshot_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the delivered rows into the clean history; quarantined rows go beside it.

    Both are written as new versions of stages under ``folder`` (by default
    in the shared work folder), and the returned history is read back.
    """
    kept, quarantined = quality.split_ingest(read_snapshots(spark, data_dir), read_table(spark, data_dir, "deliveries"))
    folder = folder or f"{work_root(spark)}/ingest"
    write_stage(kept.select(*SNAPSHOT_COLUMNS), f"{folder}/history")
    write_stage(quarantined, f"{folder}/quarantine")
    return read_stage(spark, f"{folder}/history").select(
        "vehicle_id", "snapshot_date", "ingest_file", "ingest_run", "ingest_date", "a1_u_eco"
    )


def provider_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the delay between extract and load date per provider and month, re-sent files apart."""
    return quality.load_delays(read_snapshots(spark, data_dir), read_table(spark, data_dir, "deliveries"))
