"""Looking up one value per key where a single key may hold a large part of all rows.

A plain join sends all rows of a key to one task.  Here a key with more rows
than an even share of them gets its values from a small list that every task
has, and its rows are dealt over all tasks.  No more keys than there are
shuffle partitions can exceed that share, so the list stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, found: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the other columns of ``found``; NULL where the key is NULL or not in it.

    ``found`` has one row for each key, with the number of its rows in
    ``size``.  ``total`` is how many rows there are, or somewhat more.  The
    columns of ``found`` but the key must not be in ``rows``.
    """
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new = [c for c in found.columns if c not in (key, size)]
    values = F.struct(*new)
    large = found.where(F.col(size) * shares > total).select(F.col(key).alias("large_key"), values.alias("large_values"))
    marked = rows.join(F.broadcast(large), F.col(key) == F.col("large_key"), "left")
    # Rows that need no partner get a place by their content, the others by their key.
    alone = F.col(key).isNull() | F.col("large_key").isNotNull()
    placed = marked.withColumn("row_place", F.when(alone, F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key)))
    # Asking for the size here too lets both sides share one grouping.
    others = found.where(F.col(size) > 0).select(
        F.col(key).alias("other_key"), F.xxhash64(key).alias("other_place"), values.alias("other_values")
    )
    joined = placed.join(others, (F.col(key) == F.col("other_key")) & (F.col("row_place") == F.col("other_place")), "left")
    return joined.select(*rows.columns, *[F.coalesce(f"large_values.{c}", f"other_values.{c}").alias(c) for c in new])
