"""Lookups where one key has most of the rows, others have few and some have none."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from odoline.operators.components import connected_components
from odoline.operators.lookup import look_up
from odoline.sources.tables import write_scratch


def test_every_row_finds_its_value_once(spark):
    keys = ["hot"] * 500 + [None] * 90 + ["warm"] * 60 + [f"k{i % 40}" for i in range(80)] + ["missing"] * 3
    rows = spark.createDataFrame([(k, i % 300) for i, k in enumerate(keys)], "key string, n int")
    counts = Counter(k for k in keys if k and k != "missing")
    found = spark.createDataFrame([(k, n, k.upper(), None) for k, n in counts.items()], "key string, held long, value string, empty int")
    got = look_up(rows, found, "key", "held", rows.count())
    assert got.columns == ["key", "n", "value", "empty"]
    want = Counter((k, i % 300, k.upper() if k in counts else None, None) for i, k in enumerate(keys))
    assert Counter(map(tuple, got.collect())) == want


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark):
    rows = write_scratch(spark.range(4000).select(F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("key"), "id"), "rows")
    held = rows.groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("held"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for name, value in zip(before, ("false", "-1")):
            spark.conf.set(name, value)
        got = look_up(rows, held, "key", "held", 4000)
        sizes = [r["count"] for r in got.where("key = 1").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 3600 and max(sizes) < 900


def test_components_with_a_hub(spark):
    pairs = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1000, 1040)] + [(299, 2000), (7, 7), (3000, 3000), (None, 1)]
    got = connected_components(write_scratch(spark.createDataFrame(pairs, "a long, b long"), "pairs"))
    want = {i: 0 for i in [*range(300), 2000]} | {i: 1000 for i in range(1000, 1041)} | {3000: 3000}
    assert {r["node"]: r["component"] for r in got.collect()} == want
