"""Hashes of the words of many texts at once, without a Python object for any word.

Every byte adds a random number times a power that depends on its place; a
word's hash is what was added between its ends, moved back to place 0.
So whole arrays of texts are hashed with running sums.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

STRETCH = 1 << 19
BASE = 0x9E3779B97F4A7C15
UPPER = slice(ord("A"), ord("Z") + 1)
LOWER = slice(ord("a"), ord("z") + 1)

#: What separates words: ASCII white space.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@functools.cache
def _byte_numbers() -> np.ndarray:
    numbers = np.random.default_rng(9001).integers(1, 2**64, 256, dtype=np.uint64)
    numbers[UPPER] = numbers[LOWER]
    return numbers


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, modulo 2^64."""
    powers = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return powers[0], powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in turn, A-Z as a-z, and how many each text has."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    borders = offsets - offsets[0]
    # Words begin and end at white space and where a text does.
    letters = ~SPACES[whole]
    apart = np.ones(len(whole) + 1, bool)
    apart[1:-1] = ~(letters[1:] & letters[:-1])
    apart[borders] = True
    starts = np.flatnonzero(letters & apart[:-1])
    ends = np.flatnonzero(letters & apart[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    numbers = _byte_numbers()
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + STRETCH, side="right")))
        part = whole[begin : ends[upto - 1]]
        powers, inverses = _powers(1 << max(19, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(numbers[part] * powers[: len(part)], out=sums[1:])
        first, last = starts[done:upto] - begin, ends[done:upto] - begin
        hashes[done:upto] = (sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)
        done = upto
    return mix(hashes), np.diff(np.searchsorted(starts, borders))


def hash_of(word: str) -> int:
    return int(word_hashes(pa.array([word]))[0][0])
