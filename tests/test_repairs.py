"""Allowance rules that overlap, contracts outside the span, and tables that are replaced."""

from __future__ import annotations

import datetime as dt
from odoline.operators.components import connected_components
from odoline.sources.tables import publish_table, write_scratch

DAY = dt.date


def test_a_managed_table_is_replaced_and_keeps_its_rows(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS repairs")
    spark.range(3).write.saveAsTable("repairs.dated_2024_01_01")
    publish_table(spark.range(5), "repairs.dated_2024_01_01")
    assert spark.table("repairs.dated_2024_01_01").count() == 5
    kept = [t.name for t in spark.catalog.listTables("repairs") if "_before_" in t.name]
    assert [spark.table(f"repairs.{t}").count() for t in kept] == [3]


def test_components_of_long_chains_and_lone_nodes(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(i + 1, i) for i in range(50, 60)] + [(99, 99), (None, 7), (3, 3)]
    got = {r["node"]: r["component"] for r in connected_components(write_scratch(spark.createDataFrame(pairs, "a long, b long"), "t")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 50 for i in range(50, 61)} | {99: 99}
