"""Spreading keys over tasks that can sort their rows in memory.

Ordinary keys are clustered over as many partitions as their rows need: a
partition that outgrows its task's memory is written to disk by every sort in
turn, and the next one reads it again.

A key is hot when it has more than ``max_rows_per_task`` rows, so there are
at most as many hot keys as the table has multiples of that; their list is
shipped to every task.  Hot rows are split into range chunks of
about ``rows_per_chunk`` rows (see ``ChunkedSteps``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.operators.sequences import WINDOWS, ChunkedSteps


@dataclass(frozen=True)
class HotKeyPolicy:
    max_rows_per_task: int = 2_000_000
    rows_per_chunk: int = 1_000_000
    # A row of the status job takes about a kilobyte in each of its sorts and
    # windows, and a large vehicle comes on top of the partition's others.
    rows_per_partition: int = 30_000


DEFAULT_POLICY = HotKeyPolicy()
# Report days are narrower and take fewer sorts.
NARROW_ROWS = HotKeyPolicy(rows_per_partition=100_000)


def count_by_heat(rows: DataFrame, keys: Sequence[str], policy: HotKeyPolicy = DEFAULT_POLICY) -> tuple[int, list[dict]]:
    """How many rows there are, and the keys above the task limit with their row counts.

    A grouped count over the key columns only, combined on the map side;
    only the hot keys reach the driver.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = F.when(F.col("_rows") > policy.max_rows_per_task, F.struct(*keys, "_rows"))
    found = counts.agg(F.sum("_rows").alias("total"), F.collect_list(hot).alias("hot")).first()
    return found["total"] or 0, [key.asDict() for key in found["hot"]]


def find_hot_keys(rows: DataFrame, keys: Sequence[str], policy: HotKeyPolicy = DEFAULT_POLICY) -> list[dict]:
    """The keys above the task limit, with row counts."""
    return count_by_heat(rows, keys, policy)[1]


def partitions_for(spark: SparkSession, rows: int, policy: HotKeyPolicy = NARROW_ROWS) -> int:
    """Partitions for so many rows of ordinary keys: small enough to sort in memory, and one for every core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // policy.rows_per_partition))


def split_hot(rows: DataFrame, keys: Sequence[str], hot: list[dict]) -> tuple[DataFrame, DataFrame]:
    """(rows of ordinary keys, rows of hot keys); NULL is an ordinary key value."""
    spark = rows.sparkSession
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    table = spark.createDataFrame(
        [tuple(h[k] for k in keys) for h in hot], ", ".join(f"{k} {types[k]}" for k in keys)
    )
    table = F.broadcast(table.select(*[F.col(k).alias(f"_h_{k}") for k in keys]))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_h_{k}"))
        cond = c if cond is None else cond & c
    return rows.join(table, cond, "left_anti"), rows.join(table, cond, "left_semi")


def by_heat(
    rows: DataFrame,
    keys: Sequence[str],
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    prepare_cold: Callable[[DataFrame], DataFrame] = lambda df: df,
    prepare_hot: Callable[[DataFrame], DataFrame] = lambda df: df,
    before_move: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[tuple[DataFrame, object]]:
    """Rows as parts with the sequence steps to use: plain windows, or chunks for hot keys.

    Ordinary keys come clustered, each whole in one partition.  Without a
    ``policy`` nothing is counted and the session's settings say how many.
    ``before_move`` is for steps that leave less to shuffle; the others run
    better after it, in more tasks.
    """
    if policy is None:
        return [(prepare_cold(before_move(rows).repartition(*keys)), WINDOWS)]
    total, hot = count_by_heat(rows, keys, policy)
    in_hot = sum(h["_rows"] for h in hot)
    cold_rows, hot_rows = split_hot(rows, keys, hot) if hot else (rows, None)
    parts = partitions_for(rows.sparkSession, total - in_hot, policy)
    cold = (prepare_cold(before_move(cold_rows).repartition(parts, *keys)), WINDOWS)
    if not hot:
        return [cold]
    return [cold, (prepare_hot(before_move(hot_rows)), ChunkedSteps(max(2, -(-in_hot // policy.rows_per_chunk))))]


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
