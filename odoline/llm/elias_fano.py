"""Sorted numbers in little space, and a two-level n-gram trie made of them.

An Elias-Fano sequence splits each number into low bits, kept as they are,
and a high part, kept as gaps in a bit string.  The trie has one level for
words and one for the words that follow them; monotone pointers give each
word's successors.  Everything lies in one byte string, so a trie can be
written to a file and memory-mapped.
"""

from __future__ import annotations

import io
import tempfile

import numpy as np

CODES = 256


def _write(out: io.BytesIO, array: np.ndarray) -> None:
    """An array with its length in bytes before it, and padding so that the next one is aligned."""
    out.write(np.int64(array.nbytes).tobytes())
    out.write(array.tobytes())
    out.write(bytes(-array.nbytes % 8))


class _Reader:
    def __init__(self, data: np.ndarray):
        self.data, self.at = data, 0

    def read(self, kind) -> np.ndarray:
        size = int(self.data[self.at : self.at + 8].view(np.int64)[0])
        found = self.data[self.at + 8 : self.at + 8 + size].view(kind)
        self.at += 8 + size + -size % 8
        return found


def _selected(bits: np.ndarray, before: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the wanted ones (numbered from 0) lie in 64-bit words, given how many lie before each word."""
    word = np.searchsorted(before, wanted, side="right") - 1
    left = (wanted - before[word]).astype(np.int64)
    rest, place = bits[word], np.zeros(len(wanted), np.uint64)
    for half in (32, 16, 8, 4, 2, 1):
        lower = np.bitwise_count(rest & np.uint64((1 << half) - 1)).astype(np.int64)
        above = left >= lower
        left -= np.where(above, lower, 0)
        step = np.where(above, half, 0).astype(np.uint64)
        rest, place = rest >> step, place + step
    return word * 64 + place.astype(np.int64)


class SortedNumbers:
    """An Elias-Fano sequence of ascending 64-bit numbers, read from bytes that ``encode`` wrote.

    The high parts stay packed: one bit for each number and one for each high
    part, with a count for every 64 of them.
    """

    def __init__(self, reader: _Reader):
        self.n, self.low_bytes, self.highs = (int(x) for x in reader.read(np.int64))
        self.low_bits = 8 * self.low_bytes
        self.bytes = reader.read(np.uint8).reshape(self.n, self.low_bytes)
        self.bits, self.ones, self.zeros = reader.read(np.uint64), reader.read(np.int64), reader.read(np.int64)

    @staticmethod
    def encode(out: io.BytesIO, numbers: np.ndarray) -> None:
        n = len(numbers)
        top = int(numbers[-1]) if n else 0
        # The fewest whole bytes of low bits that leave few high parts for each number.
        low_bytes = next(b for b in range(1, 8) if top >> (8 * b) <= 64 * max(n, 4))
        highs = (numbers >> np.uint64(8 * low_bytes)).astype(np.int64)
        # Each number is a one; each high part ends with a zero.
        n_highs = (top >> (8 * low_bytes)) + 1
        bits = np.zeros(-(-(n + n_highs) // 64) * 64, np.uint8)
        bits[highs + np.arange(n)] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))[:-1]
        _write(out, np.array([n, low_bytes, n_highs]))
        _write(out, np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(n, 8)[:, :low_bytes]))
        for array in (words, ones, np.arange(len(words)) * 64 - ones):
            _write(out, array)

    def _start(self, highs: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part: the ones before the zero that ends the one before."""
        starts = np.zeros(len(highs), np.int64)
        later = highs > 0
        starts[later] = _selected(~self.bits, self.zeros, highs[later] - 1) - (highs[later] - 1)
        return starts

    def _lows(self, places: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(places), 8), np.uint8)
        whole[:, : self.low_bytes] = self.bytes[places]
        return whole.view("<u8").ravel()

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """The place of the first number that isn't smaller, for each wanted one; ``n`` if there is none."""
        highs = np.minimum(wanted >> np.uint64(self.low_bits), np.uint64(self.highs)).astype(np.int64)
        lows = wanted & np.uint64((1 << self.low_bits) - 1)
        left = self._start(highs)
        right = self._start(np.minimum(highs + 1, self.highs))
        while True:  # binary search within the numbers that share the high part
            open_ = left < right
            if not open_.any():
                return left
            middle = (left + right) >> 1
            smaller = open_.copy()
            smaller[open_] = self._lows(middle[open_]) < lows[open_]
            left = np.where(smaller, middle + 1, left)
            right = np.where(open_ & ~smaller, middle, right)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        highs = _selected(self.bits, self.ones, places) - places
        return (highs.astype(np.uint64) << np.uint64(self.low_bits)) | self._lows(places)


def quantise(probabilities: np.ndarray) -> tuple[np.ndarray, float]:
    """Codes 1 to 255, even in the logarithm from the least probability to 1, and that least one; 0 stands for none."""
    least = float(probabilities.min(initial=0.5))
    return (1 + np.rint((1 - np.log(probabilities) / np.log(least)) * (CODES - 2))).astype(np.uint8), least


def dequantise(codes: np.ndarray, least: float) -> np.ndarray:
    table = least ** (1 - (np.arange(CODES) - 1) / (CODES - 2))
    table[0] = 0
    return table[codes]


class BigramTrie:
    """Words and their successors with quantised probabilities, memory-mapped from a temporary file.

    The file has no name, so nothing is left behind when the trie goes.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, successors: np.ndarray, probabilities: np.ndarray):
        """``words`` ascend; word i has the next ``sizes[i]`` of the ``successors`` (32-bit, ascending within a word).

        ``least`` is what the smallest code stands for.
        """
        out = io.BytesIO()
        SortedNumbers.encode(out, words)
        SortedNumbers.encode(out, np.append(0, np.cumsum(sizes)).astype(np.uint64))
        # With its word's number above it, a successor is larger than those of all words before.
        owners = np.repeat(np.arange(len(words), dtype=np.uint64), sizes)
        SortedNumbers.encode(out, (owners << np.uint64(32)) | successors.astype(np.uint64))
        codes, self.least = quantise(probabilities)
        _write(out, codes)
        with tempfile.TemporaryFile() as file:
            file.write(out.getbuffer())
            file.flush()
            reader = _Reader(np.memmap(file, np.uint8, "r"))
        self.words, self.pointers, self.successors = (SortedNumbers(reader) for _ in range(3))
        self.codes = reader.read(np.uint8)

    def find(self, words: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The code of each successor after its word; 0 where the trie lacks the pair."""
        codes = np.zeros(len(words), np.uint8)
        if not self.successors.n:
            return codes
        owner = self.words.successor(words)
        known = owner < self.words.n
        known[known] = self.words.at(owner[known]) == words[known]
        owner, wanted = owner[known], successors[known].astype(np.uint64)
        place = self.successors.successor((owner.astype(np.uint64) << np.uint64(32)) | wanted)
        inside = place < self.pointers.at(owner + 1).astype(np.int64)
        inside[inside] = (self.successors.at(place[inside]) & np.uint64(0xFFFFFFFF)) == wanted[inside]
        found = np.zeros(len(owner), np.uint8)
        found[inside] = self.codes[place[inside]]
        codes[known] = found
        return codes
