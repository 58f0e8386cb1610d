"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import random

from odoline.llm.runs import collapse_runs, run_report


def runs_by_search(words: list[str], least: int = 6, times: int = 4) -> tuple[list[tuple], str]:
    """Start, length and period of every run, and the words that none repeats."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > i and end + period - i >= max(least, times * period):
                found.setdefault((i, end + period - i), period)
            i = end + 1
    runs = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in repeats)


def looping_words(rng: random.Random) -> list[str]:
    """Made-up words with loops of many periods, some within others."""
    words, letters = [], rng.choice([1, 2, 3, 40])
    for _ in range(rng.randrange(6)):
        passage = [str(rng.randrange(letters)) for _ in range(rng.choice([1, 2, 3, 8, 9, 15, 16, 17, 31, 33, 64, 65]))]
        words += (passage * 7)[: int(len(passage) * rng.uniform(0.5, 6))]
        if rng.random() < 0.2:
            words = words * rng.choice([2, 4, 5])
    return words[:3000]


def test_runs_equal_a_full_search(spark):
    rng = random.Random(11)
    texts = {i: looping_words(rng) for i in range(150)}
    rows = [(i, "  \n".join(w)) for i, w in texts.items()]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string").repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        runs, rest = runs_by_search(texts[row["doc_id"]])
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == rest


def test_odd_rows(spark):
    # Made-up texts: none, blank, differing case, a loop of 200,000 words, and a repeated row.
    long = "so it goes on " * 50_000
    rows = [(1, None, "x"), (2, " \n\t", "x"), (3, "a A a A a", "x"), (4, long, None), (4, long, None), (5, "é é é é é é", "x")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, Runs string"))
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect())
    loop = (4, [(0, 200_000, 4)], "so it goes on")
    assert got == [(1, [], ""), (2, [], ""), (3, [], "a A a A a"), loop, loop, (5, [(0, 6, 1)], "é")]
    assert collapse_runs(found.selectExpr("doc_id", "collapsed AS text").where("false")).collect() == []


def test_report_names_the_run_with_most_periods(spark):
    # Seven thirds of "a b c" (7), then nine of "x" (9); and a tie of two runs of six.
    rows = [(1, "a b c " * 7 + "x " * 9), (2, "y " * 6 + "z " * 6), (3, "nothing here")]
    report = {r["doc_id"]: r for r in run_report(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [report[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 21, 9, 1, 9000]
    assert report[2]["start"] == 0
    assert (report[3]["n_runs"], report[3]["start"], report[3]["exponent_milli"]) == (0, None, None)
    assert report[3]["runs_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
