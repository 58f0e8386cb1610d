"""Packing tokenized documents into sequences of a fixed length.

How well pieces fit depends on their lengths alone, and there are at most
as many lengths as a sequence has tokens.  So the plan is made on the
count of pieces by length, in two steps:

1. Martello and Toth's reduction.  A small set of pieces that does at least
   as well as any other set holding its longest piece is fixed for good:
   a pair that fills a sequence exactly, a piece that nothing left fits
   beside, or a pair or triple where no other choice could hold more.
2. The rest is packed best fit, longest first.

Spark tokenizes, counts, numbers the pieces of each length and gives every
piece its place; only the counts and the plan, whose sizes depend on the
sequence length and not on the number of documents, pass through the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoline.llm.batches import free_name, map_texts
from odoline.llm.tokenizers_io import byte_level_ids
from odoline.sources.tables import write_scratch


@dataclass(frozen=True)
class Placement:
    """Pieces ``rank_from`` up to ``rank_to`` of one length, ``per_sequence`` in each sequence from ``offset`` on."""

    length: int
    rank_from: int
    rank_to: int
    sequence_from: int
    per_sequence: int
    offset: int


class _Plan:
    """Pieces still to place, by length, and the placements made so far."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.lengths = sorted(self.left)
        self.ranks = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.placements: list[Placement] = []

    def place(self, length: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        rank = self.ranks[length]
        self.placements.append(Placement(length, rank, rank + n, sequence, per_sequence, offset))
        self.ranks[length] += n
        self.left[length] -= n
        if not self.left[length]:
            self.lengths.remove(length)

    def fix(self, lengths: list[int]) -> None:
        """Fill as many new sequences with this set of lengths as there are pieces for."""
        times = min(self.left[n] // lengths.count(n) for n in set(lengths))
        offset = 0
        for n in lengths:
            self.place(n, times, self.sequences, 1, offset)
            offset += n
        self.sequences += times

    def longest(self, room: int, without: tuple[int, ...]) -> int | None:
        """The longest piece left that fits in ``room``, once the pieces ``without`` are taken."""
        for i in range(bisect_right(self.lengths, room) - 1, -1, -1):
            n = self.lengths[i]
            if self.left[n] > without.count(n):
                return n
        return None

    def shortest(self, how_many: int, without: tuple[int, ...], above: int = 0) -> int:
        """Total length of the shortest pieces longer than ``above``; more than fits if there are too few."""
        total = 0
        for n in self.lengths[bisect_right(self.lengths, above) :]:
            take = min(how_many, self.left[n] - without.count(n))
            total += take * n
            how_many -= take
            if not how_many:
                return total
        return self.capacity + 1


def _dominating(plan: _Plan, first: int) -> list[int] | None:
    """A set with a piece of length ``first`` that no other such set can beat, if one is known."""
    room = plan.capacity - first
    second = plan.longest(room, (first,))
    if second is None:
        return [first]
    if second == room or plan.shortest(2, (first,)) > room:
        return [first, second]
    third = plan.longest(room - second, (first, second))
    # Other pairs hold a piece no longer than ``second``, so they lose unless both are longer than ``third``.
    if third and plan.shortest(3, (first,)) > room and plan.shortest(2, (first,), above=third) > room:
        return [first, second, third]
    return None


def reduce_by_dominance(plan: _Plan) -> None:
    """Fix dominating sets, longest pieces first, until no rule applies to any length."""
    fixed = True
    while fixed:
        fixed = False
        for first in sorted(plan.lengths, reverse=True):
            while plan.left[first] and (chosen := _dominating(plan, first)):
                plan.fix(chosen)
                fixed = True


def pack_best_fit(plan: _Plan) -> None:
    """Place what is left, longest first, each piece in the open sequence with the least room for it."""
    rooms: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)

    def reopen(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_runs:
                insort(rooms, room)
            open_runs.setdefault(room, []).append((first, n))

    for length in sorted(plan.lengths, reverse=True):
        while left := plan.left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, first = plan.capacity, plan.sequences
                n = -(-left // (room // length))
                plan.sequences += n
            else:
                room = rooms[at]
                first, n = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            each = min(left, room // length)
            used = min(n, left // each)
            plan.place(length, used * each, first, each, plan.capacity - room)
            reopen(room - each * length, first, used)
            reopen(room, first + used, n - used)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Places for ``counts`` pieces by length; lengths lie between 1 and ``capacity``."""
    plan = _Plan(counts, capacity)
    reduce_by_dominance(plan)
    pack_best_fit(plan)
    return plan.placements


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, column: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, for each piece of a document: piece, start, length and ids.

    ``ids`` are the tokens as little-endian unsigned 32-bit numbers, with
    ``end_id`` after the last one.  A document of more than ``capacity``
    tokens is cut so that only its first piece may be shorter.  A NULL or
    empty text is one piece holding the end alone.
    """

    def cut(texts: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
        rows = []
        for i, text in enumerate(texts.to_pylist()):
            ids = np.array([*byte_level_ids(tokenizer, text), end_id], dtype="<u4")
            starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
            for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                rows.append((i, piece, start, stop - start, ids[start:stop].tobytes()))
        index, piece, start, length, ids = zip(*rows, strict=True)
        types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.array(index), [pa.array(c, t) for c, t in zip((piece, start, length, ids), types, strict=True)]

    return map_texts(docs, cut, {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}, column)


def numbered_by_length(pieces: DataFrame, order: list[str], rank: str = "rank") -> DataFrame:
    """``pieces`` with ``rank``: numbers from 0 without gaps among the pieces of each length.

    Each length is dealt over buckets by a hash of the ``order`` columns,
    so a length that many pieces share is numbered by many tasks.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket, base = free_name(pieces.columns, "bucket"), free_name(pieces.columns, "base")
    dealt = pieces.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("length").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", bucket).count().select(
        "length", bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base)
    )
    within = Window.partitionBy("length", bucket).orderBy(*order)
    numbered = dealt.withColumn(rank, F.row_number().over(within) - 1)
    return numbered.join(bases, ["length", bucket]).withColumn(rank, F.col(base) + F.col(rank)).drop(bucket, base)


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset: their places in as few sequences as the plan finds.

    ``pieces`` is a written table with a ``length`` of 1 to ``capacity``;
    it is read three times.  ``order`` columns decide which of equally long
    pieces goes where; full repeats of a row may take each other's place.
    An empty table gives an empty result.  Columns named like the new ones are replaced.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = [
        (p.length, p.rank_from, p.rank_to, p.sequence_from, p.per_sequence, p.offset)
        for p in plan_sequences(counts, capacity)
    ]
    places = spark.createDataFrame(
        plan, "length bigint, rank_from bigint, rank_to bigint, sequence_from bigint, per_sequence bigint, first_offset bigint"
    )
    # A plan has a few placements for each length, so at most some thousand rows.
    rank = free_name([*pieces.columns, *places.columns], "rank")
    numbered = numbered_by_length(pieces, order, rank)
    at = numbered[rank] - places["rank_from"]
    within = (at >= 0) & (numbered[rank] < places["rank_to"]) & (numbered["length"] == places["length"])
    return numbered.join(F.broadcast(places), within).select(
        *[numbered[f"`{c}`"] for c in pieces.columns if c.lower() not in ("sequence_id", "offset")],
        (places["sequence_from"] + F.floor(at / places["per_sequence"])).cast("bigint").alias("sequence_id"),
        (places["first_offset"] + (at % places["per_sequence"]) * numbered["length"]).cast("bigint").alias("offset"),
    )


def pack_documents(docs: DataFrame, key: str, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document goes: ``key``, piece, start, length, ids_crc32, sequence_id, offset.

    Token ids are checked and dropped before pieces are moved; join the
    result with ``token_pieces`` on ``key`` and piece to write sequences.
    """
    cut = token_pieces(docs.select(key, "text"), tokenizer, capacity)
    measured = cut.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(write_scratch(measured, "pieces"), [key, "piece", "ids_crc32"], capacity)
