"""Text probabilities against a plain bigram model with absolute discounting, and the packed number lists behind them."""

from __future__ import annotations

import io
import math
from collections import Counter

import numpy as np
import pytest

from odoline.llm.elias_fano import BigramTrie, SortedNumbers, _Reader, dequantise, quantise
from odoline.llm.language_model import DISCOUNT, score_texts
from odoline.sources.tables import read_table
from tests.llm.brute import LOWER, WORD


def tokens(text: str | None) -> list[str | None]:
    """Lower-cased words, then the end."""
    return [*WORD.findall((text or "").translate(LOWER)), None]


def plain_scores(rows: list[tuple]) -> dict:
    """Model and base log10 probability of each (key, learned, text)."""
    alone, pairs = Counter(), Counter()
    for _, learned, text in rows:
        if learned:
            words = tokens(text)
            alone.update(words)
            pairs.update(zip([None, *words], words, strict=False))
    n, followers = sum(alone.values()), Counter(a for a, _ in pairs)
    unseen = (sum(c == 1 for c in alone.values()) + 1) / (n + 2)

    def probability(before, word):
        p = (1 - unseen) * alone[word] / n if alone[word] else unseen
        if not alone[before]:
            return p
        return (max(0, pairs[before, word] - DISCOUNT) + DISCOUNT * followers[before] * p) / alone[before]

    base = lambda word: (alone[word] + 1) / (n + len(alone) + 1)
    return {
        key: (
            sum(math.log10(probability(a, b)) for a, b in zip([None, *tokens(text)], tokens(text), strict=False)),
            sum(math.log10(base(w)) for w in tokens(text)),
        )
        for key, _, text in rows
    }


@pytest.mark.parametrize("shard_bytes", [1 << 14, 8 << 20])
def test_scores_equal_a_plain_model(spark, small_dir, shard_bytes):
    rows = [(r["doc_id"], r["doc_id"] % 7 != 2, r["text"]) for r in read_table(spark, small_dir, "documents").collect()]
    rows += [(-1, True, None), (-2, False, "Qqq never qqq"), (-3, None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, learned boolean, text string").repartition(4)
    got = {r["doc_id"]: r for r in score_texts(docs, "learned", shard_bytes=shard_bytes).collect()}
    wanted = plain_scores(rows)
    assert got.keys() == wanted.keys()
    for key, _, text in rows:
        # Codes of one byte blur each token's probability by a few hundredths at most.
        assert abs(got[key]["score"] - wanted[key][0]) <= 0.05 * len(tokens(text))
        assert got[key]["base_score"] == pytest.approx(wanted[key][1])


def test_sorted_numbers_find_successors():
    rng = np.random.default_rng(4)
    for n, top in ((0, 1), (1, 2**40), (1000, 1500), (5000, 2**63)):
        numbers = np.sort(rng.integers(0, top, n, dtype=np.uint64))
        out = io.BytesIO()
        SortedNumbers.encode(out, numbers)
        packed = SortedNumbers(_Reader(np.frombuffer(out.getvalue(), np.uint8)))
        wanted = np.concatenate([numbers, rng.integers(0, top, 300, dtype=np.uint64), np.array([top], np.uint64)])
        assert (packed.successor(wanted) == np.searchsorted(numbers, wanted)).all()
        assert (packed.at(np.arange(n)) == numbers).all()


def test_rare_pairs_keep_their_probability():
    codes, least = quantise(np.array([2e-14, 1e-10, 0.5]))
    assert np.allclose(np.log10(dequantise(codes, least)), np.log10([2e-14, 1e-10, 0.5]), atol=0.03)
    trie = BigramTrie(np.array([5, 9], np.uint64), np.array([2, 1]), np.array([1, 7, 7], np.uint64), np.array([0.2, 2e-14, 0.9]))
    found = trie.find(np.array([5, 5, 9, 9, 6], np.uint64), np.array([7, 2, 7, 1, 7], np.uint32))
    assert (found > 0).tolist() == [True, False, True, False, False]
