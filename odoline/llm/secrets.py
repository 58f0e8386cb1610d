"""Secret scanning over a ledger of text contents.

Every version of every document is addressed by the SHA-256 of its text.
The ledger records which contents have been scanned under which rule
version, with the spans found; a scan reads only contents that the ledger
lacks, once each however many documents hold them, appends what it finds,
and joins the findings back to every document that has the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoline.llm.batches import free_name, map_texts, whole_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one group of a match (0: all of it)."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6, group=2, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)

FINDINGS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"content string, rules string, findings {FINDINGS}"


def rules_version(rules: Sequence[Rule] = RULES) -> str:
    """A short digest that changes with any rule."""
    return hashlib.sha256(repr(tuple(rules)).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: Sequence[Rule] = RULES) -> list[dict]:
    """Spans of every rule's matches: leftmost, non-overlapping per kind, by start, then rule order."""
    found = []
    for order, rule in enumerate(rules):
        flags = re.ASCII | (re.IGNORECASE if rule.any_case else 0)
        for match in re.finditer(rule.pattern, text, flags):
            if len(match[rule.group]) >= rule.least:
                found.append((match.start(), order, {"kind": rule.kind, "start": match.start(), "end": match.end()}))
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Everything scanned so far; an empty table where nothing has been."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    there = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(LEDGER).parquet(ledger) if there else spark.createDataFrame([], LEDGER)


def scan_new_contents(docs: DataFrame, key: str, ledger: str, rules: Sequence[Rule] = RULES, column: str = "text") -> None:
    """Scan the contents of ``docs`` that the ledger lacks under these rules, and append them to it.

    ``key`` names the column that tells documents apart.  One document stands
    for each unseen content, so the texts meet their marks by key and a
    content that many documents share burdens no task.  Repeated or NULL
    keys only make the work less even.
    """
    version = rules_version(rules)
    text = whole_text(column)
    known = read_ledger(docs.sparkSession, ledger).where(F.col("rules") == version).select("content")
    texts = docs.select(F.xxhash64(key).alias("holder"), F.sha2(text, 256).alias("content"), text.alias("text"))
    holders = texts.groupBy("content").agg(F.min("holder").alias("holder"))
    unseen = holders.join(known, "content", "left_anti").hint("shuffle_hash")
    marked = texts.alias("t").join(unseen.alias("u"), F.col("t.holder") == F.col("u.holder"))
    to_scan = marked.where("t.content = u.content").select("t.content", "t.text")

    def scan(batch: pa.Array) -> tuple[None, list[pa.Array]]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return None, [pa.array([find_secrets(t, rules) for t in batch.to_pylist()], spans)]

    scanned = map_texts(to_scan, scan, {"findings": FINDINGS})
    scanned.select("content", F.lit(version).alias("rules"), "findings").write.mode("append").parquet(ledger)


def scan_secrets(
    docs: DataFrame, key: str, ledger: str, rules: Sequence[Rule] = RULES, column: str = "text"
) -> DataFrame:
    """``docs`` with a column ``findings``: the secrets of every whole text, as spans in code points.

    NULL and empty texts have none.  A column called ``findings`` is
    replaced.  ``ledger`` is a folder that all executors share; a later call
    with the same folder scans only contents it has not met under the same
    rules.  A run that stops midway appends nothing.
    """
    scan_new_contents(docs, key, ledger, rules, column)
    found = read_ledger(docs.sparkSession, ledger).where((F.col("rules") == rules_version(rules)) & (F.size("findings") > 0))
    content = free_name(docs.columns, "content_of_text")
    found = found.groupBy(F.col("content").alias(content)).agg(F.first("findings").alias("findings"))
    rest = docs.drop("findings").withColumn(content, F.sha2(whole_text(column), 256))
    out = rest.join(found, content, "left").drop(content)
    return out.withColumn("findings", F.coalesce("findings", F.expr(f"CAST(array() AS {FINDINGS})")))


def mask_secrets(docs: DataFrame, column: str = "text") -> DataFrame:
    """Texts with every span of ``findings`` replaced by ``[secret]``; overlapping spans become one mark."""
    text = F.col(column)
    # The text so far, and the first code point that has not been copied yet.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state, span):
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(fresh, F.concat(state["out"], gap, F.lit("[secret]"))).otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    masked = F.aggregate(
        "findings", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return docs.withColumn(column, F.when(F.size("findings") > 0, masked).otherwise(text))
