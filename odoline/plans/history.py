"""Status over time: latest state, change between cuts, incremental refresh, exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.model import DEFAULT_AS_OF, DEFAULT_RULES, STATUS_COLUMNS, VEHICLE, Rules
from odoline.operators import changes
from odoline.plans import status
from odoline.sources import publish_table, read_snapshots
from odoline.sources.batches import KeyedResults, ddl
from odoline.sources.tables import dated_table_name, new_version, work_root, write_scratch

DEFAULT_CUTOFF_A = dt.date(2023, 6, 30)
DEFAULT_CUTOFF_B = dt.date(2023, 12, 31)


def state_at(snapshots: DataFrame, cutoff: dt.date, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Latest state of every subscription from the rows loaded by ``cutoff``."""
    return changes.latest_subscription_state(status.subscription_states(changes.cut(snapshots, cutoff), as_of, rules))


def latest_subscription_state(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return changes.latest_subscription_state(status.subscription_states(read_snapshots(spark, data_dir), as_of))


def status_change_report(
    spark: SparkSession,
    data_dir: str,
    cutoff_a: dt.date = DEFAULT_CUTOFF_A,
    cutoff_b: dt.date = DEFAULT_CUTOFF_B,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    raw = read_snapshots(spark, data_dir)
    return changes.status_change_report(state_at(raw, cutoff_a, as_of), state_at(raw, cutoff_b, as_of))


def anonymised_status_export(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, db: str = "odoline", prefix: str = "status_export"
) -> DataFrame:
    """Publish the status table without clear plates as a dated table and read it back."""
    rows = status.subscription_status(read_snapshots(spark, data_dir), as_of).drop("plate").distinct()
    name = publish_table(rows, dated_table_name(db, prefix, as_of), fmt="orc")
    return spark.table(name).select(
        "vehicle_id", "provider", "snapshot_date", "km_increment", "km_lifetime", "term_count",
        "revocation_count", "completion_ratio", "as_of", "ingest_run",
    )


def write_status(
    table: KeyedResults, snapshots: DataFrame, as_of: dt.date, batch_id: int, touched: DataFrame | None = None, rules: Rules = DEFAULT_RULES
) -> None:
    """Add to a status table the status of the ``touched`` vehicles (all, if None), each from its whole history in ``snapshots``.

    A vehicle's status depends on its own rows alone, so the others keep what
    earlier batches stored for them.  The same batch again takes its own place.
    """
    if touched is None:
        vehicles, rows = snapshots.select(*VEHICLE).distinct(), snapshots
    else:
        vehicles = write_scratch(touched.select(*VEHICLE).distinct(), "touched_vehicles")
        rows = rows_of(snapshots, vehicles)
    table.write(status.subscription_status(rows, as_of, rules).select(*STATUS_COLUMNS), vehicles, batch_id)


def rows_of(snapshots: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The rows of some vehicles, found by a 64-bit hash of the key.

    Written hashes are so small that Spark sends them to the rows, even for
    many vehicles, and leaves the wide rows where they are.  Should two
    vehicles share a hash, the other's results are computed as well; readers
    of a status table pass over results of vehicles that a batch doesn't cover.
    """
    hashes = write_scratch(vehicles.select(F.xxhash64(*VEHICLE).alias("vehicle_hash")), "vehicle_hashes")
    return snapshots.join(hashes, F.xxhash64(*[snapshots[k] for k in VEHICLE]) == hashes["vehicle_hash"], "left_semi")


def incremental_status(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF_A, as_of: dt.date = DEFAULT_AS_OF, folder: str | None = None
) -> DataFrame:
    """Status built from the rows loaded by ``cutoff``, then brought up to date with the later rows.

    The second batch computes and writes only vehicles that received rows.
    """
    raw = read_snapshots(spark, data_dir)
    folder = folder or f"{work_root(spark)}/status_tables/{new_version()}"
    table = KeyedResults(folder, VEHICLE, ddl(status.subscription_status(raw, as_of, policy=None)))
    early = changes.cut(raw, cutoff)
    write_status(table, early, as_of, 0)
    write_status(table, raw, as_of, 1, raw.where(F.col("ingest_date") > F.lit(cutoff)))
    return table.current(spark).select(
        "vehicle_id", "provider", "snapshot_date", "ingest_run", "revoked_on", "km_lifetime",
        "term_count", "revocation_count", "completion_ratio",
    )
