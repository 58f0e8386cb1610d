"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs put in place of letters read as the letters they imitate, and
everything but letters is a space.  The lexicon holds word beginnings and
whole words that toxic documents hold more often than clean ones; their
weights are the log of that ratio.  Phrases around such words that clean
documents use are exceptions: a word inside one doesn't count.  One
Aho-Corasick automaton finds entries and exceptions in a single pass.

What a text's words weigh, at most, together and for its length, becomes a
probability by logistic regression.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import map_texts, whole_text
from odoline.sources.tables import write_scratch

# Look-alikes and the Latin letters they imitate: Cyrillic, Greek, then digits and signs.
IMITATIONS = "авекмнорстухіјѕ" "αβεικνορτυχ" "013457@$"
IMITATED = "abekmhopctyxijs" "abeiknoptux" "oieastas"

# Lengths of word beginnings that may enter the lexicon, besides whole words.
BEGINNINGS = range(3, 9)

_FOLD = str.maketrans(IMITATIONS, IMITATED)
_NUMBER = re.compile(r"(?<![^\W_])\d+(?![^\W_])")
_OTHER = re.compile(r"[\W\d_]+")


def fold(text: str) -> str:
    """The folded words of a text, with one space before, between and after them."""
    return f" {_OTHER.sub(' ', _NUMBER.sub(' ', text.lower()).translate(_FOLD)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Entries (word beginnings after a space, whole words between spaces) with weights, exceptions, and the regression."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    coefficients: tuple[float, ...]


@functools.lru_cache(maxsize=2)
def _automaton(entries: frozenset[tuple[str, float]], exceptions: frozenset[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in entries:
        automaton.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        automaton.add_word(phrase, (len(phrase), None))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def matches(folded: str, automaton: ahocorasick.Automaton) -> dict[int, float]:
    """The places of lexicon words outside exceptions, each with its heaviest entry's weight."""
    found, excused = {}, []
    if len(automaton):
        for end, (size, weight) in automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
    for start, end in excused:
        for place in [p for p in found if start <= p < end]:
            del found[place]
    return found


def _word_at(folded: str, place: int) -> str:
    return folded[place + 1 : folded.index(" ", place + 1)]


def text_features(text: str, automaton: ahocorasick.Automaton) -> list[float]:
    """1, the heaviest word's weight, then logarithms of the weight of different words and of all by length."""
    folded = fold(text)
    found = matches(folded, automaton)
    different = {_word_at(folded, place): weight for place, weight in found.items()}
    by_length = 100 * sum(found.values()) / max(1, folded.count(" ") - 1)
    return [1.0, max(different.values(), default=0.0), *np.log1p([sum(different.values()), by_length]).tolist()]


def _phrases(folded: str, place: int) -> list[str]:
    """The word at a place together with its neighbour before, and with the one after."""
    end = folded.index(" ", place + 1)
    found = []
    if place:
        found.append(folded[folded.rindex(" ", 0, place) : end + 1])
    if end < len(folded) - 1:
        found.append(folded[place : folded.index(" ", end + 1) + 1])
    return found


def _entries(text: str) -> set[str]:
    words = set(fold(text).split())
    found = {f" {w} " for w in words}
    for size in BEGINNINGS:
        found.update([" " + w[:size] for w in words if len(w) >= size])
    return found


def _document_counts(examples: DataFrame, label: str, listed) -> DataFrame:
    """How many toxic and clean texts hold each thing that ``listed`` finds in a text: entry, toxic, clean."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text_in").to_pylist(), batch.column("label_in").to_pylist(), strict=True):
                counts[toxic].update(listed(text))
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield from flushed(counts)
        yield from flushed(counts)

    def flushed(counts) -> Iterator[pa.RecordBatch]:
        names = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(names), 50_000):
            part = names[at : at + 50_000]
            columns = [pa.array([c[n] for n in part], pa.int64()) for c in (counts[1], counts[0])]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *columns], names=["entry", "toxic", "clean"])
        counts[0].clear()
        counts[1].clear()

    rows = examples.select(whole_text().alias("text_in"), F.col(label).cast("int").alias("label_in"))
    parts = rows.mapInArrow(count, "entry string, toxic bigint, clean bigint")
    return parts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _regression(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, ...]:
    """Logistic regression by Newton's method; the penalty keeps separable classes finite."""
    beta = np.zeros(rows.shape[1])
    penalty = ridge * len(rows) / 100 * np.eye(len(beta)) + 1e-6 * np.eye(len(beta))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (labels - p) - penalty @ beta
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(beta.tolist())


def fit_lexicon(
    examples: DataFrame,
    key: str = "doc_id",
    label: str = "toxic",
    max_examples: int = 30_000,
    least_evidence: float = 16.0,
    least_ratio: float = 3.0,
    max_entries: int = 20_000,
) -> Lexicon:
    """Learn from rows with a key, a text and a 0/1 ``label``; other labels are left out.

    At most about ``max_examples`` rows are used, chosen by a hash of the key;
    of equal texts one counts.  Three quarters of them give the entries: what
    toxic texts hold ``least_ratio`` times as often as clean ones do, if chance
    explains it ``least_evidence`` (a natural logarithm) times worse, and of
    those the ``max_entries`` most telling.  The other quarter, which the
    entries haven't seen, gives the regression.  Without examples every score
    is 0.5.
    """
    known = examples.where(F.col(label).isin(0, 1))
    share = min(1.0, max_examples / max(1, known.count()))
    chance = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    chosen = known.where(chance < int(share * 1_000_000)).withColumn("text_no", F.xxhash64(whole_text()))
    chosen = chosen.dropDuplicates(["text_no", label]).withColumn("fold_no", F.pmod(F.xxhash64("text_no"), F.lit(4)))
    # Learning reads the chosen texts four times; written once, they are found and moved once.
    chosen = write_scratch(chosen.select("text", label, "fold_no"), "toxicity_examples")
    for_words, for_scores = chosen.where("fold_no > 0"), chosen.where("fold_no = 0")
    n = {r[0]: r[1] for r in for_words.groupBy(F.col(label).cast("int")).count().collect()}
    toxic_texts, clean_texts = n.get(1, 0) + 1, n.get(0, 0) + 1
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    weight = F.log(toxic / toxic_texts) - F.log(clean / clean_texts)
    expected = toxic_texts / (toxic_texts + clean_texts)
    evidence = toxic * F.log(toxic / (toxic + clean) / expected) + clean * F.log(clean / (toxic + clean) / (1 - expected))
    counted = lambda listed: _document_counts(for_words, label, listed).withColumns({"weight": weight, "evidence": evidence})
    telling = counted(_entries).where((F.col("weight") >= float(np.log(least_ratio))) & (F.col("evidence") >= least_evidence))
    telling = telling.orderBy(F.desc("evidence"), "entry").select("entry", "weight")
    weights = {r["entry"]: r["weight"] for r in telling.limit(max_entries).collect()}
    entries = frozenset(weights.items())

    def around(text: str) -> set[str]:
        folded = fold(text)
        return {p for place in matches(folded, _automaton(entries, frozenset())) for p in _phrases(folded, place)}

    harmless = counted(around).where((F.col("weight") < 0) & (F.col("clean") >= 3))
    excused = harmless.orderBy(F.desc("clean"), "entry").select("entry").limit(max_entries)
    exceptions = frozenset(r["entry"] for r in excused.collect())
    measured = _with_features(for_scores.select(F.col(label).cast("double").alias("label"), "text"), entries, exceptions).collect()
    if not measured:
        return Lexicon(weights, exceptions, (0.0,) * 4)
    rows = np.array([r["features"] for r in measured])
    return Lexicon(weights, exceptions, _regression(rows, np.array([r["label"] for r in measured])))


def _with_features(docs: DataFrame, entries: frozenset, exceptions: frozenset) -> DataFrame:
    def measure(texts: pa.Array) -> tuple[None, list[pa.Array]]:
        automaton = _automaton(entries, exceptions)
        return None, [pa.array([text_features(t, automaton) for t in texts.to_pylist()], pa.list_(pa.float64()))]

    return map_texts(docs, measure, {"features": "array<double>"})


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on) in place of the text.

    NULL counts as the empty text, which scores like any text without lexicon words.
    """
    entries, coefficients = frozenset(lexicon.weights.items()), np.array(lexicon.coefficients)

    def score(texts: pa.Array) -> tuple[None, list[pa.Array]]:
        automaton = _automaton(entries, lexicon.exceptions)
        rows = np.array([text_features(t, automaton) for t in texts.to_pylist()]).reshape(-1, len(coefficients))
        scores = 1 / (1 + np.exp(-np.clip(rows @ coefficients, -30, 30)))
        return None, [pa.array(scores), pa.array((scores >= threshold).astype("int32"))]

    return map_texts(docs, score, {"score": "double", "predicted": "int"})
