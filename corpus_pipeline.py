"""The corpus pipeline: documents in, packed training sequences out.

Each stage is a function of the session, the documents kept so far and the
data folder.  All but the last return documents of the same columns.
``run`` writes every stage as Parquet under the shared work folder and reads
it back, so a stage starts from files and never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.llm import contamination, language, packing, secrets, similar
from odoline.llm.tokenizers_io import tokenizer_file
from odoline.sources.tables import new_version, read_table, work_root, write_scratch


# Ids from here on are for documents that come without one.
FIRST_NEW_ID = 1 << 62


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: NULL texts and those without letters.

    The others leave with an id each, by which later stages find them: where
    it is NULL they get a new one, which holds once the result is written.
    """
    prototypes = language.language_prototypes(docs.select("lang", "text"))
    told = language.predict_language(docs, prototypes, keep_text=True)
    doc_id = F.coalesce("doc_id", F.lit(FIRST_NEW_ID) + F.monotonically_increasing_id())
    return told.where(F.col("lang_pred") != language.UNKNOWN).withColumn("doc_id", doc_id).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without words stay.  Rows that repeat an id stay or go together.
    """
    first = similar.similar_groups(docs).where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first.hint("shuffle_hash"), F.col("doc_id") == F.col("first_id")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages in a twentieth of their words or more.

    Their ids are written first: Spark then knows how many there are, and moves
    the texts only if the list is too long to send to every task.
    """
    found = contamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    spoiled = write_scratch(found.where("contaminated").select("doc_id").distinct(), "spoiled")
    return docs.join(spoiled, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked and its length brought up to date."""
    ledger = f"{work_root(spark)}/scratch/ledger-{new_version()}"
    masked = secrets.mask_secrets(secrets.scan_secrets(docs, "doc_id", ledger))
    changed = F.size("findings") > 0
    length = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, "doc_id", tokenizer_file("byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
