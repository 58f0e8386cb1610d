"""Groups of documents whose sets of word shingles overlap by four fifths or more.

Candidates come from prefixes.  All documents order their shingles the same
way, rare ones first, and two similar documents must then share some of
their first shingles.  A document whose prefix holds frequent shingles would
meet many candidates; it takes a longer prefix instead, and its partners
must share correspondingly more of it before they are compared.

Texts with equal sets count as one.  Groups of near copies are joined
through one leader per shingle first, so that pairs are only formed between
documents that are still apart; those are compared one by one, all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoline.llm.batches import map_texts, pieces, whole_text
from odoline.llm.words import word_hashes
from odoline.operators.components import connected_components
from odoline.operators.lookup import look_up
from odoline.sources.tables import write_scratch

SHINGLE_WORDS = 5
LEAST_PERCENT = 80

# Frequencies are counted in this many shared counters, whatever the number of shingles.
COUNTERS = 1 << 20

# What part of a set's size its prefix usually shares with a similar one.
SHARED_PART = 10

# Comparing two whole sets costs about as much as joining this many prefix shingles.
COMPARISON_COST = 20


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; empty for a text without words.

    Letters A-Z are lower-cased.  A text with fewer words than a shingle has
    its whole sequence as the only one.
    """
    words, counts = word_hashes(texts)
    # Windows over all texts at once; those that cross into the next text are never taken.
    rolled = _windows(words, SHINGLE_WORDS)
    out, at = [], 0
    for n in counts.tolist():
        if n >= SHINGLE_WORDS:
            own = np.sort(rolled[at : at + n - SHINGLE_WORDS + 1])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            out.append(own[fresh])
        else:
            out.append(_windows(words[at : at + n], n) if n else words[:0])
        at += n
    return out


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words."""
    mixed = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _node(shingles: np.ndarray) -> int | None:
    """One number for a set; sets are taken as equal when these are."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def describe_documents(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """A table with a row per document (``doc``, ``node`` for its set, ``n_shingles``) and one per task.

    The task's row has ``counts`` alone: how many documents hold a shingle of each counter.
    """
    kind = docs.schema[key].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "node", "n_shingles", "counts"]
        counts, doc_type = np.zeros(COUNTERS, np.uint32), None
        for batch in batches:
            doc_type = batch.column("doc").type
            for piece in pieces(batch, "text_in"):
                sets = shingle_sets(piece.column("text_in"))
                counts += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS).astype(np.uint32)
                nodes, sizes = pa.array([_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([piece.column("doc"), nodes, sizes, pa.nulls(len(sets), pa.binary())], names=names)
        if doc_type is not None:
            columns = [pa.nulls(1, doc_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([counts.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(f"`{key}`").alias("doc"), whole_text(column).alias("text_in"))
    return rows.mapInArrow(describe, f"doc {kind}, node bigint, n_shingles bigint, counts binary")


def _classes(counts: np.ndarray) -> bytes:
    return np.log2(np.maximum(counts / (4 * max(1.0, counts.mean(dtype=np.float64))), 1)).astype(np.uint8).tobytes()


def frequency_classes(described: DataFrame) -> np.ndarray:
    """For each counter 0, or by how many powers of two it exceeds four times the mean.

    Tasks add the counters up in two levels; the driver gets one byte for each
    from the last of them.
    """
    parts = described.where("counts IS NOT NULL").select("counts").rdd
    adders = math.isqrt(parts.getNumPartitions()) + 1
    add = lambda i, rows: [(i % adders, sum(np.frombuffer(r[0], np.uint32).astype(np.float32) for r in rows))]
    filled = parts.mapPartitionsWithIndex(add).filter(lambda part: isinstance(part[1], np.ndarray))
    summed = filled.reduceByKey(np.add, adders).map(lambda part: (0, part[1])).reduceByKey(np.add, 1)
    found = summed.map(lambda part: _classes(part[1])).collect()
    return np.frombuffer(found[0] if found else bytes(COUNTERS), np.uint8)


def prefix(shingles: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The shingles by which a set is found, how many of them a similar set must share, and the least any may ask for.

    Sets that share ``shared`` shingles with a prefix are at most as many as
    its shingles' holders together, divided by ``shared``.  The choice that
    promises the least work is taken, for joining the holders and comparing
    the candidates, with frequencies counted above the usual: a tenth of the
    set if its rare shingles last for that, else one shingle (the shortest
    prefix) or more than a tenth.  Only sets that consist mostly of frequent
    shingles choose a single one, and what is similar to those has many
    frequent shingles as well.
    """
    n = len(shingles)
    frequency = classes[_counter(shingles)]
    ordered = np.lexsort((shingles, frequency))
    holders = np.cumsum(np.exp2(frequency[ordered]) - 1)
    overlap = -(-n * LEAST_PERCENT // 100)
    choices = (1 + n // SHARED_PART, 1, 1 + n // 5, 1 + n // 3)
    shared = min(choices, key=lambda s: holders[n - overlap + s - 1] * (1 + COMPARISON_COST / s))
    frequent = np.count_nonzero(frequency) >= 0.4 * n - 3
    return shingles[ordered[: n - overlap + shared]], shared, 1 if frequent else 1 + overlap // SHARED_PART


def shared_postings(docs: DataFrame, classes: np.ndarray, column: str = "text") -> DataFrame:
    """Prefix shingles that different sets have, for sets that share enough: node, shingle, size, needed, place, weight.

    ``place`` numbers a set's prefix in the order that all sets share.
    A set weighs more the more others have its shingles; the text that near
    copies were made from outweighs them.
    """
    sent = docs.sparkSession.sparkContext.broadcast(classes)

    def post(texts: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
        parts, places, early = [(np.empty(0, np.uint64), 0, 0, 0, 0)], [np.empty(0, np.int32)], [np.empty(0, bool)]
        for shingles in shingle_sets(texts):
            if len(shingles):
                first, shared, least = prefix(shingles, sent.value)
                # Two sets of one size overlap in this much of it if they are similar.
                overlap = -(-2 * LEAST_PERCENT * len(shingles) // (100 + LEAST_PERCENT))
                places.append(np.arange(len(first), dtype=np.int32))
                early.append(places[-1] < len(shingles) - overlap + shared)
                parts.append((first, _node(shingles), len(shingles), shared, least))
        found, *rest = zip(*parts, strict=True)
        lengths = [len(f) for f in found]
        columns = [np.concatenate(found).view(np.int64), *(np.repeat(np.array(r, np.int64), lengths) for r in rest)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
        typed = [pa.array(c).cast(k) for c, k in zip(columns, kinds, strict=True)]
        return pa.array([], pa.int32()), [*typed, pa.array(np.concatenate(places)), pa.array(np.concatenate(early))]

    new = {"shingle": "bigint", "node": "bigint", "size": "int", "needed": "int", "least": "int", "place": "int", "early": "boolean"}
    rows = map_texts(docs.select(column), post, new, column)
    same = Window.partitionBy("shingle")
    spread = {"low": F.min("node"), "high": F.max("node"), "holders": F.count(F.lit(1))}
    apart = rows.withColumns({n: f.over(same) for n, f in spread.items()}).where("low < high")
    met = write_scratch(apart.select(*new, "holders").distinct(), "met")
    nodes = met.groupBy("node", "least").agg(F.count(F.lit(1)).alias("n"), F.sum("holders").alias("weight"))
    return met.join(nodes.where("n >= least").select("node", "weight"), "node").drop("holders", "least")


def _sets_of(docs: DataFrame, key: str, described: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """node and shingles for the given nodes, worked out again from one text each."""
    holders = described.where("node IS NOT NULL").groupBy("node").agg(F.min(F.xxhash64("doc")).alias("holder")).join(nodes, "node")
    texts = docs.select(F.xxhash64(key).alias("holder"), whole_text(column).alias("text"))
    chosen = texts.join(holders.hint("shuffle_hash"), "holder").select("node", "text")

    def rebuild(batch: pa.Array) -> tuple[None, list[pa.Array]]:
        sets = shingle_sets(batch)
        nodes = pa.array([_node(s) for s in sets], pa.int64())
        return None, [nodes, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

    rebuilt = map_texts(chosen, rebuild, {"own": "bigint", "shingles": "array<bigint>"})
    # Keys may repeat with another text; such a text isn't the set's.
    return rebuilt.where("own = node").select("node", "shingles")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough."""
    left, right = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return both.where(100 * common >= LEAST_PERCENT * union).select("a", "b")


def _comparable(size: str, other: str, overlap: Column | None = None) -> Column:
    """Whether sets of these sizes can overlap enough, with ``overlap`` shingles in common at best."""
    overlap = F.least(size, other) if overlap is None else overlap
    return (100 + LEAST_PERCENT) * overlap >= LEAST_PERCENT * (F.col(size) + F.col(other))


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """Each node with the one it shares most shingles with, among the weightiest holders of its shingles."""
    same = Window.partitionBy("shingle")
    led = postings.withColumn("leader", F.max(F.struct("weight", "node", "size")).over(same))
    led = led.where(F.col("node") != F.col("leader.node")).where(_comparable("size", "leader.size"))
    shared = led.groupBy("node", F.col("leader.node").alias("leader")).agg(F.count(F.lit(1)).alias("n"))
    return shared.groupBy(F.col("node").alias("a")).agg(F.max_by("leader", F.struct("n", "leader")).alias("b"))


def _placed(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Postings with their node's component, for shingles whose holders are in several."""
    placed = postings.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    same = Window.partitionBy("shingle")
    spread = {"low": F.min("component"), "high": F.max("component"), "holders": F.count(F.lit(1))}
    return placed.withColumns({n: f.over(same) for n, f in spread.items()}).where("low < high").drop("low", "high")


def _peer_pairs(placed: DataFrame, attempts: int = 8) -> DataFrame:
    """Some pairs of nodes in different components, for shingles with so many holders that all pairs are costly.

    Every shingle names one holder by chance, and a node meets at most ``attempts`` of those.
    """
    crowded = placed.where(F.col("holders") > 4 * attempts)
    chance = F.struct(F.xxhash64("shingle", "node").alias("draw"), "node", "size", "component")
    drawn = crowded.withColumn("peer", F.max(chance).over(Window.partitionBy("shingle")))
    drawn = drawn.where("component != peer.component").where(_comparable("size", "peer.size"))
    met = drawn.groupBy("node", F.pmod("shingle", F.lit(attempts)).alias("attempt")).agg(F.max("peer").alias("peer"))
    return met.select(F.col("node").alias("a"), F.col("peer.node").alias("b")).distinct()


def _pairs_apart(placed: DataFrame) -> DataFrame:
    """All pairs of nodes in different components that share as many prefix shingles as they need to.

    The smaller set of a pair must overlap the other in more of its own
    size, so only the early part of its prefix counts.  Where two sets
    share a shingle, all they have in common before it are prefix shingles of
    both, and after it neither has more than its rest; that tells most pairs
    that are not similar.
    """
    columns = ["node", "size", "needed", "component", "before", "after"]
    before = F.row_number().over(Window.partitionBy("node").orderBy("place")) - 1
    ranked = placed.withColumns({"before": before, "after": F.col("size") - F.col("place") - 1})
    rest = write_scratch(ranked.select("shingle", "early", *columns), "apart")
    other = rest.select("shingle", *[F.col(c).alias(f"other_{c}") for c in columns])
    smaller = "size < other_size OR (size = other_size AND node < other_node)"
    met = rest.where("early").join(other, "shingle").where(f"component != other_component AND ({smaller})")
    overlap = F.least("before", "other_before") + 1 + F.least("after", "other_after")
    pairs = met.where(_comparable("size", "other_size", overlap)).groupBy(F.col("node").alias("a"), F.col("other_node").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.least("needed", "other_needed")).alias("needed")
    )
    return pairs.where("n >= needed").select("a", "b")


def similar_pairs(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of similar nodes that connect all nodes which links connect.

    Leaders and chance peers join most near copies with few comparisons;
    what they leave apart is then compared in full.
    """
    links = write_scratch(_similar(_leader_pairs(postings), sets), "links")
    for choose in (_peer_pairs, _pairs_apart):
        placed = _placed(postings, write_scratch(connected_components(links), "components"))
        links = links.union(write_scratch(_similar(choose(placed), sets), "links"))
    return links


def _with_smallest(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with component_id, the smallest ``doc`` in their node's component; NULL without a node.

    Copies are counted before anything is joined, and groups of any size are spread over all tasks.
    """
    copies = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"))
    placed = copies.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = write_scratch(placed, "placed")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("nodes"))
    labelled = look_up(placed.select("component", "node", "copies"), smallest, "component", "nodes", placed.count())
    return look_up(rows, write_scratch(labelled.drop("component"), "labelled"), "node", "copies", rows.count())


def similar_groups(docs: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id for every document.

    ``component_id`` is the smallest key that a document reaches over links,
    its own included.  A document without words has no shingles and is alone;
    repeated rows each get their result.
    """
    described = write_scratch(describe_documents(docs, key, column), "described")
    postings = write_scratch(shared_postings(docs, frequency_classes(described), column), "postings")
    sets = write_scratch(_sets_of(docs, key, described, postings.select("node").distinct(), column), "sets")
    components = connected_components(similar_pairs(postings, sets))
    rows = described.where("counts IS NULL").select("doc", "node", "n_shingles")
    return _with_smallest(rows, components).select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )
