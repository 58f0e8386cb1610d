"""Toxicity scores: folding, exceptions, odd rows and accuracy on texts that were held out."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from odoline.llm import toxicity
from odoline.llm.jobs import document_toxicity
from odoline.llm.toxicity import fit_lexicon, fold, score_toxicity
from odoline.sources.tables import read_table


def made_up(n: int, seed: int) -> list[tuple]:
    """Invented texts; toxic ones hold forms of two nonsense stems, clean ones now and then 'blorg oil'."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(3, 8)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(20, 80))]
        toxic = i % 4 == 0
        for _ in range(3):
            bad = rng.choice(["blorg", "zwick"]) + rng.choice(["", "en", "ist"])
            words.insert(rng.randrange(len(words)), bad if toxic else "blorg oil" if i % 16 == 1 else word())
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_folding_reads_imitations_as_letters():
    assert fold("Blоrg, bl0rg BL@RG!") == " blorg blorg blarg "
    assert fold("in 1984 and 10.5") == " in and "
    assert fold("") == "  "


def test_made_up_stems_are_learned_with_their_exceptions(spark):
    schema = "doc_id int, text string, toxic int"
    lexicon = fit_lexicon(spark.createDataFrame(made_up(1200, 1), schema))
    assert " zwick" in lexicon.weights and " blorg oil " in lexicon.exceptions
    # A third spelling with a digit for a letter, made up for the test.
    fresh = made_up(400, 2) + [(1000, "ranor zw1ckist salem bl0rgen tiro", 1), (1001, None, 0), (1002, "", 0), (1003, "oil " * 300_000, 0)]
    scored = score_toxicity(spark.createDataFrame(fresh, schema).withColumn("Score", F.lit("x")), lexicon).collect()
    assert len(scored) == len(fresh)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert sum(r["predicted"] != r["toxic"] for r in scored) <= 4
    assert [r["predicted"] for r in scored if r["doc_id"] >= 1000] == [1, 0, 0, 0]


def test_chosen_texts_are_read_from_the_input_once(spark, monkeypatch):
    learned = []
    count = toxicity._document_counts
    monkeypatch.setattr(toxicity, "_document_counts", lambda rows, *rest: learned.append(rows) or count(rows, *rest))
    fit_lexicon(spark.createDataFrame(made_up(200, 3), "doc_id int, text string, toxic int"))
    assert learned and all(rows.inputFiles() for rows in learned)
    assert not any("Exchange" in rows._jdf.queryExecution().executedPlan().toString() for rows in learned)


def test_without_examples_every_score_is_even(spark):
    docs = spark.createDataFrame([(1, "some text", 1)], "doc_id int, text string, toxic int")
    assert score_toxicity(docs, fit_lexicon(docs.where("false"))).first()["score"] == 0.5


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    right = {r["toxic"]: r["share"] for r in scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.99 and right[1] > 0.85
