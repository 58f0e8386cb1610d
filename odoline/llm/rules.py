"""Quality rules whose thresholds adapt to each language and source.

Five counts are taken from every text.  Their distribution within each
language and source is kept as quantile sketches that Spark merges across
tasks, and set the limits: a text in the tail of its own language and
source, and far outside their middle half, is dropped.  The tail of a few
texts is empty, so small sources lose nothing to these limits.  Fixed cutoffs
remain for texts that no source should hold (see ``BASE``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import free_name, whole_text
from odoline.sources.tables import write_scratch

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: A text fails outright below this many words, or above this percentage of words in repeated windows.
BASE = {"least_words": 20, "most_repeated": 30}

#: Share of a group's texts in a tail.
TAIL = 0.05


@dataclass(frozen=True)
class Limit:
    """A share of a text, which may be odd by being large, or also by being small."""

    name: str
    value: str
    both_sides: bool = False


LIMITS = (
    Limit("symbols", "n_symbols / greatest(word_chars, 1)"),
    Limit("dup_lines", "n_dup_lines / greatest(n_lines, 1)"),
    Limit("repeats", "n_repeat_words / greatest(n_words, 1)"),
    Limit("word_length", "word_chars / greatest(n_words, 1)", both_sides=True),
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def twins(ranked: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(ranked, j)["w"] == x["w"], F.lit(False))
            return F.filter(ranked, lambda x, j: same(x, j - 1) | same(x, j + 1))

        starts = F.sort_array(F.transform(_let(placed, twins), lambda x: x["i"]))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda s, i: F.struct(
            (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")
        )
        return F.aggregate(starts, nothing, add, lambda s: s["n"])

    def count(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
        windows = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window)
        # Most texts repeat nothing, which a set of their windows tells at once.
        repeats = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
        return F.when(last < 1, 0).otherwise(repeats)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure_texts(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` without the text, with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    A NULL or empty text has 0 of each.  Columns of these names are replaced.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c != column and c.lower() not in new]
    text = free_name([*kept, *new], "text_in")
    words, lines = free_name([*kept, *new, text], "words_in"), free_name([*kept, *new, text], "lines_in")
    quoted = [F.col(f"`{c}`") for c in kept]
    parts = docs.select(*quoted, whole_text(column).alias(text)).select(
        *quoted,
        words_of(F.col(text)).alias(words),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias(lines),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(F.col(words)),
    }
    return parts.select(*quoted, *[c.cast("bigint").alias(n) for n, c in counts.items()])


def _base_failed() -> Column:
    return (F.col("n_words") < BASE["least_words"]) | (
        100 * F.col("n_repeat_words") > BASE["most_repeated"] * F.col("n_words")
    )


def group_limits(measured: DataFrame, groups: list[str], accuracy: int = 800) -> DataFrame:
    """Lowest and highest accepted value of every limit, one row per group.

    A limit lies where the group's tail begins, or three times the spread of
    the middle half beyond it if that is further out: an even source loses
    nothing, and no limit more than ``TAIL`` of the texts on a side.  Texts
    that fail outright don't count; a group of nothing else has NULL limits.
    ``accuracy`` is the size parameter of the quantile sketches.
    """
    judged = lambda m: F.when(~_base_failed(), F.expr(m.value).cast("double"))
    sketches = measured.groupBy(*groups).agg(
        F.count_if(~_base_failed()).alias("n_judged"),
        *[F.kll_sketch_agg_double(judged(m), accuracy).alias(m.name) for m in LIMITS],
    )
    quantile = lambda m, q: F.when(F.col("n_judged") > 0, F.kll_sketch_get_quantile_double(m.name, F.lit(q)))
    bounds = []
    for m in LIMITS:
        low, high = quantile(m, 0.25), quantile(m, 0.75)
        reach = (high - low) * 3
        bounds += [
            (F.least(low - reach, quantile(m, TAIL)) if m.both_sides else F.lit(float("-inf"))).alias(f"{m.name}_low"),
            F.greatest(high + reach, quantile(m, 1 - TAIL)).alias(f"{m.name}_high"),
        ]
    return sketches.select(*groups, *bounds)


def apply_rules(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"), column: str = "text") -> DataFrame:
    """The counts of every text with base_failed and kept: false for texts that a rule drops.

    NULL is a language or source of its own.  All rows stay, so callers
    filter on ``kept``.
    """
    measured = write_scratch(measure_texts(docs, column), "measures")
    limits = group_limits(measured, list(groups))
    # Names of the limits that no column of the texts has.
    renamed = {c: free_name(measured.columns, f"limits_{c}") for c in limits.columns}
    limits = limits.select(*[F.col(c).alias(new) for c, new in renamed.items()])
    same = None
    for g in groups:
        match = F.col(g).eqNullSafe(F.col(renamed[g]))
        same = match if same is None else same & match
    failed = _base_failed()
    within = F.lit(True)
    for m in LIMITS:
        within &= F.expr(m.value).between(F.col(renamed[f"{m.name}_low"]), F.col(renamed[f"{m.name}_high"]))
    return measured.join(limits, same).select(
        *[F.col(f"`{c}`") for c in measured.columns if c not in ("base_failed", "kept")],
        failed.alias("base_failed"), (~failed & within).alias("kept"),
    )
