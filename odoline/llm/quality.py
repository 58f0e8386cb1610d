"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class (good and poor texts) is a normal distribution over transformed
statistics of a text.  Its covariance is shrunk towards the pooled one and
towards a diagonal, so small classes stay well conditioned.  The Cholesky
factor of each covariance is computed once; a score is the difference of
the two log densities, a pair of Mahalanobis distances, as a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import free_name, map_texts

UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@"
MARKS = b"!?.,;:"

STATISTICS = (
    "words", "word_length", "distinct_share", "repeats_share", "upper_share", "digit_share",
    "symbol_share", "exclamation_share", "mark_share", "line_repeats_share", "words_per_line",
)


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``; all finite, also for no text.

    Shares enter as square roots, which evens out their spread; counts as logarithms.
    """
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, size = len(words), max(1, len(raw))
    share = lambda letters: (len(raw) - len(raw.translate(None, letters))) / size
    shares = (
        len(set(words)) / max(1.0, n**0.9),
        sum(map(eq, words, words[1:])) / max(1, n),
        share(UPPER), share(DIGITS), share(SYMBOLS), share(b"!"), share(MARKS),
        1 - len(set(lines)) / len(lines) if lines else 0.0,
    )
    log = np.log1p
    return [
        float(log(n)), float(log(sum(map(len, words)) / max(1, n))),
        *(s**0.5 for s in shares), float(log(n / max(1, len(lines)))),
    ]


def with_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the array ``statistics`` in place of the text."""

    def measure(texts: pa.Array) -> tuple[None, list[pa.Array]]:
        return None, [pa.array([text_statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))]

    return map_texts(docs, measure, {"statistics": "array<double>"}, column)


@dataclass(frozen=True)
class Discriminant:
    """Two classes, poor (0) and good (1): log prior, mean, inverse Cholesky factor, log determinant."""

    log_priors: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray
    log_determinants: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row."""
        density = []
        for prior, mean, inverse, determinant in zip(
            self.log_priors, self.means, self.inverse_factors, self.log_determinants, strict=True
        ):
            distance = (((statistics - mean) @ inverse.T) ** 2).sum(axis=1)
            density.append(prior - 0.5 * (distance + determinant))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(
    examples: DataFrame, label: str = "quality", to_pooled: float = 0.1, to_diagonal: float = 0.05
) -> Discriminant:
    """Fit both classes from rows with ``statistics`` and a 0/1 ``label``; other labels are left out.

    Spark sums the moments of each class, so two rows reach the driver.
    ``to_pooled`` and ``to_diagonal`` are the shrinkage weights.  A class
    without rows takes the pooled shape and half a row's weight; without
    any examples every score is 0.5.
    """
    k = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(k)]
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in upper]
    rows = examples.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")
    ).collect()
    counts, totals, squares = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for row in rows:
        at, values = row["label"], np.array(row["sums"])
        counts[at], totals[at] = row["n"], values[:k]
        for (i, j), value in zip(upper, values[k:], strict=True):
            squares[at, i, j] = squares[at, j, i] = value
    everything = max(1.0, counts.sum())
    overall = totals.sum(axis=0) / everything
    # The spread within classes, whatever lies between them.
    between = sum(np.outer(t, t) / max(1.0, n) for n, t in zip(counts, totals, strict=True))
    pooled = (squares.sum(axis=0) - between) / everything if counts.sum() else np.eye(k)
    means, inverses, determinants = [], [], []
    for n, total, square in zip(counts, totals, squares, strict=True):
        mean = total / n if n else overall
        own = square / n - np.outer(mean, mean) if n else pooled
        mixed = (1 - to_pooled) * own + to_pooled * pooled
        spread = np.diag(np.diag(mixed))
        covariance = (1 - to_diagonal) * mixed + to_diagonal * spread + 1e-4 * np.eye(k)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        inverses.append(np.linalg.inv(factor))
        determinants.append(2 * np.log(np.diag(factor)).sum())
    priors = np.log((counts + 0.5) / (counts.sum() + 1))
    return Discriminant(priors, np.array(means), np.array(inverses), np.array(determinants))


def score_quality(measured: DataFrame, model: Discriminant, threshold: float = 0.3) -> DataFrame:
    """``measured`` with score (0 to 1) and predicted (1 from ``threshold`` on) in place of the statistics."""

    def score(batches):
        for batch in batches:
            values = np.array(batch.column(place).flatten()).reshape(-1, len(STATISTICS))
            scores = model.scores(values)
            columns = [batch.column(c) for c in kept]
            columns += [pa.array(scores), pa.array((scores >= threshold).astype("int32"))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score", "predicted"])

    kept = [c for c in measured.columns if c.lower() not in ("statistics", "score", "predicted")]
    place = free_name(kept, "statistics_in")
    rows = measured.select(*[F.col(f"`{c}`") for c in kept], F.col("statistics").alias(place))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in measured.schema if f.name in kept]
    return rows.mapInArrow(score, ", ".join([*fields, "score double", "predicted int"]))
