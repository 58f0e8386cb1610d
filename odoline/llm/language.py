"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector
binds those of its letters: it multiplies them after rotating each by its
place.  Bundling, which is adding, gives the vector of a text, and of each
language from the texts known to be in it.  A text is in the language whose
prototype is closest to it by cosine.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import PIECE_BYTES, map_texts, pieces, whole_text

DIMENSIONS = 1024

# Trigram vectors held at once: 4 bytes times dimensions each, and as much again to make them.
TRIGRAMS_AT_ONCE = 8_192

# Letters share this many vectors; code points are spread over them, and 0 stands for gaps between words.
LETTER_VECTORS = 1024

UNKNOWN = "und"


@functools.cache
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(20240229).integers(0, 2, (LETTER_VECTORS, DIMENSIONS), dtype=np.int8)
    return (signs * 2 - 1).astype(np.float32)


@functools.cache
def _letter_numbers() -> np.ndarray:
    """The vector number of every code point: letters in lower case, anything else 0."""
    numbers = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = ord(unicodedata.normalize("NFC", letter.lower())[0])
            numbers[code] = 1 + (lower * 2654435761 % 2**32) % (LETTER_VECTORS - 1)
    return numbers


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    letters = _letter_vectors()
    first, rest = np.divmod(trigrams, LETTER_VECTORS**2)
    second, third = np.divmod(rest, LETTER_VECTORS)
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bundled trigram vector of each text, and whether it has letters.

    Gaps between words count as one letter, so word starts and ends are told
    apart from the same letters inside words.  Trigrams weigh by the square
    root of their count in the text, so that repeated words don't drown the rest.
    """
    joined = "\n".join(["", *texts, ""])
    numbers = _letter_numbers()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    lengths = np.array([len(t) + 1 for t in texts])
    owner = np.concatenate([[0], np.repeat(np.arange(len(texts)), lengths)])
    kept = (numbers != 0) | (np.append(1, numbers[:-1]) != 0)
    kept[0] = True
    numbers, owner = numbers[kept].astype(np.int64), owner[kept]
    trigrams = (numbers[:-2] * LETTER_VECTORS + numbers[1:-1]) * LETTER_VECTORS + numbers[2:]
    middle = owner[1:-1]
    real = numbers[1:-1] != 0
    known, column = np.unique(trigrams[real], return_inverse=True)
    of_text = middle[real]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    # A script with many letters has many different trigrams, so their vectors are added up in slices.
    for start in range(0, len(known), TRIGRAMS_AT_ONCE):
        part = known[start : start + TRIGRAMS_AT_ONCE]
        inside = (column >= start) & (column < start + len(part))
        cells = of_text[inside] * len(part) + column[inside] - start
        counts = np.bincount(cells, minlength=len(texts) * len(part)).reshape(len(texts), len(part))
        vectors += np.sqrt(counts, dtype=np.float32) @ _trigram_vectors(part)
    return vectors, np.bincount(of_text, minlength=len(texts)) > 0


def _in_blocks(texts: list[str], size: int = 64) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    for i in range(0, len(texts), size):
        block = texts[i : i + size]
        yield block, *text_vectors(block)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def language_prototypes(examples: DataFrame, lang: str = "lang", column: str = "text") -> dict[str, np.ndarray]:
    """The unit prototype of each language, bundled from the unit vectors of all its texts.

    Rows without a language, and texts without letters, teach nothing.  Each
    partition sends one vector per language; the driver gets one per language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                names = np.array(piece.column("lang").to_pylist(), dtype=object)
                at = 0
                for block, vectors, _ in _in_blocks(piece.column("text").to_pylist()):
                    own = names[at : at + len(block)]
                    at += len(block)
                    for name in set(own):
                        sums[name] = sums.get(name, 0) + _unit(vectors[own == name]).sum(axis=0, dtype=np.float64)
        if sums:
            vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), vectors], names=["lang", "vector"])

    known = examples.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), whole_text(column).alias("text"))
    parts = known.mapInArrow(bundle, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vector")).collect()
    return {r["lang"]: _unit(np.array([v["value"] for v in r["vector"]])) for r in sorted(rows, key=lambda r: r["lang"])}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], column: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with lang_pred, the closest language, and score, its cosine (negative ones as 0).

    A NULL text, one without letters, or any text when no language is known
    gets ``und`` and score 0.  Of equally close languages the first by name
    is taken.  Columns called like the new ones are replaced.
    """
    names = sorted(prototypes)
    known = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def predict(texts: pa.Array) -> tuple[None, list[pa.Array]]:
        langs, scores = [], []
        for block, vectors, lettered in _in_blocks(texts.to_pylist()):
            if not names:
                langs += [UNKNOWN] * len(block)
                scores += [0.0] * len(block)
                continue
            cosines = _unit(vectors) @ known.T
            best = cosines.argmax(axis=1)
            langs += [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            scores += np.where(lettered, cosines.max(axis=1).clip(0, 1), 0).tolist()
        return None, [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(docs, predict, {"lang_pred": "string", "score": "double"}, column, keep_text)
