"""Reading the source tables and writing stages and published tables.

Writers never delete data they did not create in the same call.  A stage
or a published table is written to a fresh versioned folder, and only then
does a pointer (the stage marker or the catalog entry) switch to it.  A
run that stops midway leaves the previous complete version readable, and a
rerun simply writes a new version.  Old versions are left for the
storage retention policy to remove.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.model import SNAPSHOT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """One Parquet table of a data folder; with ``schema`` the columns and types are enforced."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot table with its 30-column schema enforced on read."""
    return read_table(spark, data_dir, "snapshots", SNAPSHOT_SCHEMA)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job work: the session's checkpoint folder.

    It is taken from ``spark.checkpoint.dir``, or else from the Spark context.
    Only a session that runs in one process may go without: its warehouse
    folder serves then.  On a cluster the lack of a shared folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_odoline_work"
    return root.rstrip("/")


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Later steps start from the files, so nothing before them is computed
    twice, and a lost executor costs only its own tasks.
    """
    path = f"{work_root(df.sparkSession)}/scratch/{name}-{new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Expose files as a catalog table (an external table: dropping it keeps the files).

    An entry of that name that exists already stays as it is, wherever it points.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt)
    return name


def scan_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of a catalog table, schema from the catalog."""
    return spark.table(table)


def new_version() -> str:
    """A version name that sorts after every earlier one (nanosecond clock, then a random tag)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_stage(df: DataFrame, folder: str) -> str:
    """Save an intermediate result under ``folder`` as its new current version."""
    version = new_version()
    path = f"{folder.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    marker = spark.createDataFrame([(version, path)], "version string, path string")
    marker.write.mode("append").parquet(f"{folder.rstrip('/')}/_current")
    return path


def read_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of a stage, schema taken from its files."""
    marker = spark.read.parquet(f"{folder.rstrip('/')}/_current")
    latest = marker.orderBy(F.col("version").desc()).select("path").first()
    if latest is None:
        raise FileNotFoundError(f"no stage written under {folder}")
    return spark.read.parquet(latest["path"])


def dated_table_name(db: str, prefix: str, as_of: dt.date) -> str:
    return f"{db}.{prefix}_{as_of:%Y_%m_%d}".lower()


def publish_table(df: DataFrame, name: str, root: str | None = None, fmt: str = "orc") -> str:
    """Publish ``df`` as catalog table ``name``, replacing an earlier version whole.

    The rows go to a fresh folder first; the catalog entry is switched only
    once they are complete, so readers see the old or the new table, never a
    part.  A managed table of that name keeps its files: it is renamed, with
    the version that replaces it in its new name.
    """
    spark = df.sparkSession
    db, table = name.split(".", 1)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    version = new_version()
    # Not in the folder of a managed table of that name: renaming the table moves it.
    path = f"{root}/{db}.db/published/{table}/version={version}"
    df.write.mode("errorifexists").format(fmt).save(path)
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Type").first()
        if kind is not None and kind["data_type"].strip().upper() == "MANAGED":
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{version.replace('-', '_')}")
        else:
            spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    return name


def publish_dated_table(df: DataFrame, db: str, prefix: str, as_of: dt.date, root: str | None = None) -> DataFrame:
    """Publish the rows as ``db.prefix_yyyy_mm_dd`` in ORC; other dates stay untouched.

    Returns one row: the table name and the number of rows it holds when read back.
    """
    name = publish_table(df, dated_table_name(db, prefix, as_of), root, "orc")
    spark = df.sparkSession
    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count")
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set under the shared work folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{work_root(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and start a fresh plan from it.

    The files live in the shared checkpoint folder, so a lost executor does
    not force recomputation of the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
