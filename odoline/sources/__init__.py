"""Sources and sinks: Parquet tables, the catalog, stages and published tables."""

from odoline.sources.tables import (
    dated_table_name,
    publish_dated_table,
    publish_table,
    read_snapshots,
    read_stage,
    read_table,
    register_table,
    scan_snapshots,
    work_root,
    write_stage,
)

__all__ = [
    "dated_table_name",
    "publish_dated_table",
    "publish_table",
    "read_snapshots",
    "read_stage",
    "read_table",
    "register_table",
    "scan_snapshots",
    "work_root",
    "write_stage",
]
