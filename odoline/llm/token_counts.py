"""Token counts of whole texts from word lengths looked up in two tiers.

A tokenizer that drops white space encodes every word on its own, so a
text's token count is the sum of its words' counts.  The counts of frequent
words are worked out once and broadcast as a compact hash table; any other
word is encoded where it occurs and kept in a cache of the Python worker.
No word is ever shuffled: the frequent words come from a frequent-items
sketch over all texts, combined on the map side.

Words are looked up in lower case, which keeps the tables small.  Special
strings only count as written, so a word that holds one in any case is
looked up as it stands.
"""

from __future__ import annotations

import functools
import json
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import map_texts, whole_text
from odoline.llm.tokenizers_io import word_tokenizer

# Words are what ASCII white space separates; every tokenizer that drops white space splits there.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Longest word held in the broadcast table, in characters: with the number of words it bounds the size.
LONGEST_SHARED_WORD = 40

# Groups in which sketches of frequent words are merged first, however many tasks there are.
SKETCH_GROUPS = 64

# What a word takes in a worker's cache besides its own bytes.
ENTRY_BYTES = 120


class _Cache:
    """The word lengths that a Python worker has at hand, and about how many bytes they take."""

    def __init__(self):
        self.lengths: dict[bytes, int] = {}
        self.size = 0

    def add(self, lengths: dict[bytes, int]) -> None:
        self.lengths.update(lengths)
        self.size += sum(map(len, lengths)) + ENTRY_BYTES * len(lengths)

    def clear(self) -> None:
        self.lengths.clear()
        self.size = 0


@functools.lru_cache(maxsize=2)
def _cache(tokenizer: str) -> _Cache:
    return _Cache()


def frequent_words(docs: DataFrame, n_words: int, column: str = "text") -> list[str]:
    """About the ``n_words`` most frequent lower-cased words of all texts (at most that many)."""
    words = docs.select(F.explode(F.split(F.lower(whole_text(column)), WHITE_SPACE)).alias("word"))
    words = words.where(F.length("word").between(1, LONGEST_SHARED_WORD))
    grouped = words.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
    sketches = grouped.agg(F.expr(f"approx_top_k_accumulate(word, {n_words * 4})").alias("sketch"))
    # Grouped by a constant, no sketches merge to no row instead of failing.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {n_words * 4})").alias("sketch"))
    row = merged.select(F.expr(f"approx_top_k_estimate(sketch, {n_words})").alias("top")).first()
    return [item["item"] for item in (row["top"] if row else None) or []]


def word_lengths(words: list[str], tokenizer: str) -> dict[bytes, int]:
    """Tokens in each word, keyed by the word's bytes."""
    encodings = word_tokenizer(tokenizer).encode_batch_fast(words, add_special_tokens=False)
    return {w.encode(): len(e) for w, e in zip(words, encodings, strict=True)}


def _words_of(text: bytes, special: list[bytes]) -> list[bytes]:
    """The words of a text in lower case, but as written where they hold a special string in any case."""
    lowered = text.lower()
    if not any(s in lowered for s in special):
        return lowered.split()
    return [w if any(s in w.lower() for s in special) else w.lower() for w in text.split()]


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    limit: int = 2048,
    column: str = "text",
    shared_words: int = 16_384,
    cached_bytes: int = 64 << 20,
) -> DataFrame:
    """The columns of ``docs`` other than the text, with n_bytes, n_tokens and over_limit.

    ``tokenizer`` is the content of a tokenizer file whose tokens never
    hold white space.  Special strings inside texts are encoded as the
    tokenizer does by default; begin and end tokens are not counted.  A NULL
    or empty text has 0 bytes and 0 tokens.  Columns named like the new ones
    are replaced.  ``shared_words`` bounds the broadcast table,
    ``cached_bytes`` each worker's cache; neither changes a count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        word_lengths(frequent_words(docs, shared_words, column), tokenizer)
    )

    special = [t["content"].encode().lower() for t in json.loads(tokenizer)["added_tokens"]]

    def count(texts: pa.Array) -> tuple[None, list[pa.Array]]:
        cache = _cache(tokenizer)
        if cache.size > cached_bytes:
            cache.clear()
        if not cache.size:
            cache.add(shared.value)
        known = cache.lengths
        encoded = texts.cast(pa.binary()).to_pylist()
        words = [_words_of(t, special) for t in encoded]
        missing = [w.decode() for w in set(chain.from_iterable(words)).difference(known)]
        cache.add(word_lengths(missing, tokenizer))
        totals = [sum(map(known.__getitem__, w)) for w in words]
        return None, [
            pa.array([len(t) for t in encoded], pa.int64()),
            pa.array(totals, pa.int64()),
            pa.array([n > limit for n in totals], pa.bool_()),
        ]

    new = {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"}
    return map_texts(docs, count, new, column)
