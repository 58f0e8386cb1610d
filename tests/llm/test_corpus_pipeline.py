"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline
from odoline.sources.tables import write_scratch


def test_documents_without_an_id_are_judged_like_others(spark, scratch_dir):
    prose = lambda name: " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)} the" for i in range(60))
    texts = [(1, prose("river")), (None, prose("river")), (None, prose("stone")), (None, prose("stone")), (None, prose("exam")), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts], "doc_id long, text string, lang string")
    items = spark.createDataFrame([("q", prose("exam"))], "item_id string, text string")
    items.write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = write_scratch(stage(spark, docs, scratch_dir), name.replace(" ", "-"))
    rows = docs.collect()
    assert sorted(r["text"] for r in rows) == [prose("river"), prose("stone")]
    assert {r["doc_id"] for r in rows if r["text"] == prose("river")} == {1} and all(r["doc_id"] is not None for r in rows)
