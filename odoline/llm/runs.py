"""Runs: stretches of a text in which the same words come round again and again.

A run has a smallest period of some words, holds it at least four times and
can't be made longer on either side.  Loops of a stuck generator look like
that, and so do pages that repeat one line.

Periods up to ``DIRECT`` words are found by comparing every word with the one
so many places before it.  Longer ones are found at scales that double in
width.  At each scale every window of neighbouring word sequences names its
least hash.  Inside a run the windows repeat, so the same least hash is named
again exactly one period further on; each such pair is a seed, and the run is
as long as the words before and after it keep agreeing at that distance.  The
sequences are at least one period long, so no other place in between has the
same hash, and no run is missed.

All texts of a batch are searched in one array, with a mark of its own between
any two of them.  Work grows with the number of words times the number of
scales, whatever the texts hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import map_texts
from odoline.llm.words import mix

DIRECT = 8
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all stretches in which each word equals the one a period before."""
    same = np.zeros(max(0, len(words) - period) + 2, bool)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    return edges[::2], edges[1::2] - edges[::2] + period


def _agreement(words: np.ndarray, place: int, period: int, forward: bool) -> int:
    """How many words from ``place`` on (or before it) equal the one a period later."""
    total, size = 0, 64
    while True:
        if forward:
            later = words[place + total + period : place + total + period + size]
            here = words[place + total : place + total + len(later)]
        else:
            end = place - total
            here = words[max(0, end - size) : end][::-1]
            later = words[max(0, end - size) + period : end + period][::-1]
        unlike = np.flatnonzero(here != later)
        if len(unlike):
            return total + int(unlike[0])
        total += len(here)
        if len(here) < size:
            return total
        size *= 2


def _window_minima(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the least (leftmost) hash of every window, each once and in order."""
    place = np.uint64((1 << len(grams).bit_length()) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    places = (least & place).astype(np.int64)
    return places[np.diff(places, prepend=-1) != 0]


def _seeds(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the least hash of a window comes again, and after how many words (over half a width)."""
    places = _window_minima(grams, width // 2)
    hashes = grams[places]
    order = np.argsort(hashes, kind="stable")
    again = hashes[order[1:]] == hashes[order[:-1]]
    first = places[order[:-1]][again]
    period = places[order[1:]][again] - first
    near = (period > width // 2) & (period <= width)
    order = np.lexsort((first[near], period[near]))
    return first[near][order], period[near][order]


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Start, length and period of every run, ordered by start and period.

    ``words`` holds a number for each word and a mark that occurs once after
    each text; ``sizes`` the words of each text.  A run has at least ``least``
    words and ``times`` periods.
    """
    found = []
    for period in range(1, DIRECT + 1):
        starts, lengths = _stretches(words, period)
        long = lengths >= max(least, times * period)
        found.append(np.stack([starts[long], lengths[long], np.full(long.sum(), period)], axis=1))
    grams, width, where = mix(words.astype(np.uint64)), 1, np.arange(len(words))
    while True:
        if width > DIRECT:
            # Only texts long enough for a period of this scale stay.
            stay = sizes >= times * (width // 2 + 1)
            if not stay.any():
                break
            if not stay.all():
                kept = np.repeat(stay, sizes + 1)
                words, where, grams, sizes = words[kept], where[kept], grams[kept[: len(grams)]], sizes[stay]
            end = last = -1
            for start, period in zip(*(a.tolist() for a in _seeds(grams, width)), strict=True):
                if period == last and start <= end - period:
                    continue
                first = start - _agreement(words, start, period, forward=False)
                end, last = start + _agreement(words, start, period, forward=True) + period, period
                if end - first >= max(least, times * period):
                    found.append(np.array([[where[first], end - first, period]]))
        grams = mix(grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + grams[width:])
        width *= 2
    runs = np.concatenate(found)
    # A stretch found with several periods has the smallest of them.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> tuple[None, list[pa.Array]]:
    """The runs of every text, and its words without the repeats."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words, offsets = split.flatten(), split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate(([0], np.cumsum(real)))[offsets]
    words = words.filter(pa.array(real))
    sizes = np.diff(offsets)
    marks = offsets[1:] + np.arange(len(sizes))
    line = np.empty(len(words) + len(sizes), np.int64)
    of_text = np.ones(len(line), bool)
    of_text[marks] = False
    line[of_text] = pc.fill_null(words.dictionary_encode().indices, 0).to_numpy(zero_copy_only=False)
    line[marks] = -1 - np.arange(len(marks))
    runs = find_runs(line, sizes)
    repeats = np.zeros(len(line) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = (np.cumsum(repeats[:-1]) == 0)[of_text]
    ends = np.concatenate(([0], np.cumsum(kept)))[offsets]
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
    text = np.searchsorted(marks, runs[:, 0])
    fields = [runs[:, 0] - (offsets[:-1] + np.arange(len(sizes)))[text], runs[:, 1], runs[:, 2]]
    records = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    borders = np.searchsorted(text, np.arange(len(sizes) + 1))
    return None, [
        pa.ListArray.from_arrays(pa.array(borders, pa.int32()), records),
        pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
    ]


def collapse_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the text.

    Words are what white space separates, numbered from 0, and differ by case.
    ``runs`` lists start, length and period of every run; ``collapsed`` keeps
    the words that no run repeats, joined by one space.  A text without words,
    or NULL, has no runs and collapses to the empty text.  Columns of those
    names are replaced; the others stay.
    """
    return map_texts(docs, _collapse, {"runs": RUNS_TYPE, "collapsed": "string"}, column)


def _more_often(a: Column, b: Column) -> Column:
    """Order of two runs: more periods first, then the earlier, then the shorter period."""
    ahead, behind = a["length"] * b["period"], b["length"] * a["period"]
    return (
        F.when(ahead > behind, -1).when(ahead < behind, 1)
        .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
        .otherwise(F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))
    )


def run_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each document the number of runs, the one with most periods, and digests of all runs and of the rest.

    ``exponent_milli`` is a thousand times its length over its period, rounded
    down.  Without a run the columns of that run are NULL.
    """
    found = collapse_runs(docs.select(key, "text"))
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))
    most = F.get(F.array_sort("runs", _more_often), F.lit(0))
    return found.withColumn("most", most).select(
        key, F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
