"""The corpus operators applied to the tables of a data folder, with production settings.

Each function takes the session and the folder and covers whole tables and
whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.llm import contamination, language, language_model, packing, quality, rules, secrets, similar, token_counts, toxicity
from odoline.llm.tokenizers_io import tokenizer_file
from odoline.sources.tables import new_version, read_table, work_root, write_scratch


def _bucket(key: str, buckets: int) -> Column:
    """A fixed share of the documents by a checksum of their id, to hold some out of learning."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % buckets


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held_out = _bucket("doc_id", 5) == 0
    measured = quality.with_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    measured = write_scratch(measured, "statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_discriminant(measured.where(~held_out).join(labels, "doc_id"))
    return quality.score_quality(measured.withColumn("held_out", held_out), model, threshold=0.3)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document in a model learned from six sevenths of them."""
    held_out = _bucket("doc_id", 7) == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("learned"), "text")
    return language_model.score_texts(docs, "learned").drop("learned")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document in a lower-casing word vocabulary, and whether it exceeds 2,048."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.token_counts(docs, tokenizer_file("word_bpe_49k.json"), limit=2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    held_out = _bucket("doc_id", 3) == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    prototypes = language.language_prototypes(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and spans.  Each call starts a ledger of its own."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = f"{work_root(spark)}/scratch/ledger-{new_version()}"
    found = secrets.scan_secrets(docs, "doc_id", ledger)
    base = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        _digest(listed(F.filter("findings", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by an overlap of four fifths of their five-word shingles."""
    return similar.similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, judged within their language and source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and of which items."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return contamination.contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated",
        F.array_join("near_items", ",").alias("near_items"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes in training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, "doc_id", tokenizer_file("byte_bpe_50k.json"), capacity=2048)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    held_out = _bucket("doc_id", 3) == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic IN (0, 1)")
    lexicon = toxicity.fit_lexicon(docs.where(~held_out).join(labels, "doc_id"))
    return toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), lexicon)
