"""The streaming jobs run over the tables of a data folder.

Each call streams the folder's table file by file into a fresh work folder
under the session's shared work folder and returns the result once every
file present has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoline.sources import read_table
from odoline.sources.tables import new_version, work_root


def _work(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/streams/{name}/{new_version()}"
