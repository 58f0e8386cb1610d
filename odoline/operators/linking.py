"""Linking plate hashes to vehicles.

``plate_hash_groups`` finds the connected components of the graph whose
edges join a plate hash to a clear plate seen on the same row.

``unreadable_plate_linking`` attributes rows recorded under the
unreadable-plate hash to the readable vehicle with the same term signature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.operators.components import connected_components
from odoline.sources.tables import write_scratch


def plate_edges(snapshots: DataFrame) -> DataFrame:
    plate = F.upper(F.regexp_replace(F.col("plate"), r"^\s+|\s+$", ""))
    return (
        snapshots.where(F.col("vehicle_id").isNotNull() & F.col("plate").isNotNull())
        .select("vehicle_id", plate.alias("plate"))
        .where(F.col("plate") != "")
        .distinct()
    )


def plate_hash_groups(snapshots: DataFrame) -> DataFrame:
    """Group id (smallest hash), number of hashes and of plates of each hash's group."""
    edges = write_scratch(plate_edges(snapshots), "plates")
    # Hashes sort before plates, so a group's smallest node is its smallest hash.
    nodes = edges.select(F.concat(F.lit("h"), "vehicle_id").alias("a"), F.concat(F.lit("p"), "plate").alias("b"))
    labels = connected_components(nodes).where(F.col("node").startswith("h")).select(
        F.expr("substring(node, 2)").alias("vehicle_id"), F.expr("substring(component, 2)").alias("label")
    )
    sizes = (
        edges.join(labels, "vehicle_id")
        .groupBy("label")
        .agg(F.count_distinct("vehicle_id").alias("hashes"), F.count_distinct("plate").alias("plates"))
    )
    return labels.join(sizes, "label").select(
        "vehicle_id", F.col("label").alias("group_id"), "hashes", "plates"
    )


def unreadable_hash(snapshots: DataFrame) -> str | None:
    """The hash that never carries a clear plate and holds the most rows."""
    row = (
        snapshots.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("plate").alias("with_plate"))
        .where(F.col("with_plate") == 0)
        .agg(F.max_by("vehicle_id", "rows").alias("vehicle_id"))
        .first()
    )
    return None if row is None else row["vehicle_id"]


SIGNATURE = (
    "vehicle_category", "plan_type", "fuel_type", "emission_class", "provider",
    "enrolled_on", "activated_on", "expires_on",
)


def unreadable_plate_linking(clean: DataFrame, hot_hash: str, signature: Sequence[str] = SIGNATURE) -> DataFrame:
    """Rows under the unreadable hash with the readable vehicle they most likely belong to.

    A row links to a readable hash that reported the same vehicle class,
    provider and term dates.  Candidates are counted per signature first (an
    aggregate), so rows are never paired with candidates: a signature with
    one candidate links (``method`` 'term_signature'); with several the row
    is 'ambiguous' and with none 'unmatched', each with its candidate count.
    """
    readable = clean.where(F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != hot_hash))
    candidates = readable.groupBy(*signature).agg(
        F.count_distinct("vehicle_id").alias("candidates"),
        F.min("vehicle_id").alias("_first"),
    )
    hot = clean.where(F.col("vehicle_id") == hot_hash)
    cond = [hot[c].eqNullSafe(candidates[c]) for c in signature]
    joined = hot.join(candidates, cond, "left").select(
        hot["vehicle_id"], "snapshot_date", "ingest_run", "ingest_file",
        *[hot[c] for c in signature], "candidates", "_first",
    )
    n = F.coalesce(F.col("candidates"), F.lit(0))
    return joined.select(
        "vehicle_id", "snapshot_date", "ingest_run", "ingest_file", *signature,
        F.when(n == 1, F.col("_first")).alias("linked_vehicle_id"),
        n.cast("bigint").alias("candidates"),
        F.when(n == 1, "term_signature").when(n == 0, "unmatched").otherwise("ambiguous").alias("method"),
    )
