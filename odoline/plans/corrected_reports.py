"""Reports on repaired distances over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoline.model import READING_COLUMNS
from odoline.operators import allowances, corrected, reports
from odoline.operators.cleaning import clean_snapshots
from odoline.plans import status
from odoline.sources import read_snapshots, read_table


def corrected_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each vehicle drove in each term with unreadable counters repaired, beside the status job's figure."""
    raw = read_snapshots(spark, data_dir)
    usage = status.usage_rows(raw, columns=[*READING_COLUMNS, "activated_on"])
    return corrected.corrected_distance(corrected.term_days(raw), usage).select(
        "vehicle_id", "activated_on", "km_corrected", "km_status"
    )


def distance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distance by area, road type and driving style for each vehicle class."""
    raw = read_snapshots(spark, data_dir)
    classes = corrected.term_classes(clean_snapshots(raw))
    return corrected.distance_breakdown(corrected.term_days(raw), classes).select(
        "month", *corrected.CLASS, "vehicles", "km_driven", *corrected.PARTS
    )


def allowance_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that the status job's distances wrongly put over or under their yearly allowance."""
    raw = read_snapshots(spark, data_dir)
    usage = status.usage_rows(raw, columns=[*READING_COLUMNS, "provider", "activated_on", "expires_on"])
    terms = corrected.corrected_distance(corrected.term_days(raw), usage)
    classed = terms.join(corrected.term_classes(clean_snapshots(raw)), list(corrected.TERM), "left")
    ruled = allowances.attach_rule(classed, read_table(spark, data_dir, "allowances"))
    return corrected.allowance_recheck(ruled, reports.term_distance(usage)).select(
        *corrected.TERM, *corrected.CLASS, "km_corrected", "km_status", "km_allowance", "verdict"
    )
