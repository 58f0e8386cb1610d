"""Neighbours and running totals along ordered per-key sequences.

The status rules read each row's neighbour in some order within a vehicle
or subscription (``lag``/``lead``) and running totals over a date order
(RANGE frames).  Two interchangeable implementations are offered:

``WindowSteps``
    Plain Spark windows.  All rows of a key are sorted in one task, which
    is the fastest plan while every key fits comfortably in a task.

``ChunkedSteps``
    For hot keys (one plate hash can hold a large share of all rows).  The
    rows are range-partitioned on the key and the order columns, so Spark's
    sampled range bounds split one key's sequence over many tasks
    (``chunks``), and checkpointed so the chunk of every row is fixed.
    Neighbours are found inside each chunk; the first and last row of every
    chunk go into a boundary table of at most one row per key and chunk,
    which supplies the neighbours across chunk edges.  Running
    totals are first aggregated per key and range value (a map-side-combined
    aggregate with at most one row per key and day) and accumulated there.

Both give identical results whenever the order is total (the orders used by
the status job end with a copy number, so they are).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoline.sources.tables import cut_lineage


def _asc(names: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in names]


def _tie_position(w) -> Column:
    """1, 2, ... over rows tied on the whole order (1 for a row without ties)."""
    return F.row_number().over(w) - F.rank().over(w) + 1


# A neighbour: (source column, offset, default); offset -1 is the previous row, +1 the next.
Shift = tuple[str, int, object]
# A running aggregate: (function name, source column); "sum", "min" or "max".
Running = tuple[str, str]

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


class WindowSteps:
    """Neighbours and running totals with plain windows, one key per task."""

    def shifted(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str], shifts: Mapping[str, Shift], tie_number: str | None = None
    ) -> DataFrame:
        """Neighbours in ``order``; with ``tie_number`` also each row's position among rows tied on it."""
        w = Window.partitionBy(*keys).orderBy(*_asc(order))
        cols = {tie_number: _tie_position(w)} if tie_number else {}
        for name, (src, offset, default) in shifts.items():
            fn = F.lag if offset < 0 else F.lead
            cols[name] = fn(src, abs(offset), default).over(w) if default is not None else fn(src, abs(offset)).over(w)
        return df.withColumns(cols)

    def running(self, df: DataFrame, keys: Sequence[str], range_col: str, aggs: Mapping[str, Running]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(range_col).asc_nulls_first())
        return df.withColumns({name: _AGGS[fn](src).over(w) for name, (fn, src) in aggs.items()})


class ChunkedSteps:
    """Neighbours and running totals for keys too large for one task.

    ``chunks`` is the number of range partitions the rows are spread over.
    The boundary table has at most (keys + chunks) rows and the per-day
    running-total table one row per key and day; Spark picks their joins
    by their size.
    """

    def __init__(self, chunks: int):
        self.chunks = max(1, int(chunks))

    def shifted(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str], shifts: Mapping[str, Shift], tie_number: str | None = None
    ) -> DataFrame:
        """As ``WindowSteps.shifted``; rows tied on the whole order share a chunk, so ``tie_number`` is local."""
        keys, order = list(keys), list(order)
        # Chunk ids come from a sampled range partitioning, so they are fixed
        # once by a reliable checkpoint: the rows and their chunk edges must
        # see the same assignment, also when a lost task is recomputed.
        ranged = cut_lineage(
            df.repartitionByRange(self.chunks, *_asc(keys + order)).withColumn("_chunk", F.spark_partition_id())
        )
        local = Window.partitionBy(*keys, "_chunk").orderBy(*_asc(order))
        sources = sorted({src for src, _, _ in shifts.values()})
        with_local = ranged.withColumns(
            {
                **({tie_number: _tie_position(local)} if tie_number else {}),
                "_is_first": F.lag(F.lit(1)).over(local).isNull(),
                "_is_last": F.lead(F.lit(1)).over(local).isNull(),
                **{f"_local_{n}": (F.lag if off < 0 else F.lead)(src).over(local) for n, (src, off, _) in shifts.items()},
            }
        )
        position = F.struct(*order)
        values = F.struct(*sources)
        edges = ranged.groupBy(*keys, "_chunk").agg(
            F.min_by(values, position).alias("_head"), F.max_by(values, position).alias("_tail")
        )
        across = Window.partitionBy(*keys).orderBy("_chunk")
        edges = edges.select(
            *[F.col(k).alias(f"_e_{k}") for k in keys],
            F.col("_chunk").alias("_e_chunk"),
            F.lag("_tail").over(across).alias("_prev_tail"),
            F.lead("_head").over(across).alias("_next_head"),
        )
        cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in keys] + [F.col("_chunk") == F.col("_e_chunk")]
        joined = with_local.join(edges, _and(cond), "left")
        out = {}
        for name, (src, offset, default) in shifts.items():
            edge = F.col("_prev_tail")[src] if offset < 0 else F.col("_next_head")[src]
            at_edge = F.col("_is_first") if offset < 0 else F.col("_is_last")
            value = F.when(at_edge, edge).otherwise(F.col(f"_local_{name}"))
            if default is not None:
                neighbour_missing = at_edge & F.col("_prev_tail" if offset < 0 else "_next_head").isNull()
                value = F.when(neighbour_missing, F.lit(default)).otherwise(value)
            out[name] = value
        helper = ["_chunk", "_is_first", "_is_last", "_prev_tail", "_next_head", "_e_chunk"]
        helper += [f"_e_{k}" for k in keys] + [f"_local_{n}" for n in shifts]
        return joined.withColumns(out).drop(*helper)

    def running(self, df: DataFrame, keys: Sequence[str], range_col: str, aggs: Mapping[str, Running]) -> DataFrame:
        keys = list(keys)
        per_value = df.groupBy(*keys, range_col).agg(
            *[_AGGS[fn](src).alias(f"_part_{name}") for name, (fn, src) in aggs.items()]
        )
        w = Window.partitionBy(*keys).orderBy(F.col(range_col).asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = per_value.select(
            *[F.col(k).alias(f"_t_{k}") for k in keys + [range_col]],
            *[_AGGS[fn](f"_part_{name}").over(w).alias(f"_run_{name}") for name, (fn, _) in aggs.items()],
        )
        cond = _and([F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys + [range_col]])
        joined = df.join(totals, cond, "left")
        return joined.withColumns({name: F.col(f"_run_{name}") for name in aggs}).drop(
            *[f"_t_{k}" for k in keys + [range_col]], *[f"_run_{name}" for name in aggs]
        )


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


WINDOWS = WindowSteps()
