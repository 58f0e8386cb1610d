"""Running vectorised Python over the texts of a DataFrame in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes handled at once inside a task; a single longer text is handled alone.
PIECE_BYTES = 4 << 20


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column is called so (in any case)."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name


def fields_of(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """DDL of some columns, for the schema of a Python stage."""
    wanted = set(columns)
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in wanted]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``limit`` bytes each."""
    sizes = pc.binary_length(batch.column(column)).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], tuple[pa.Array | None, list[pa.Array]]],
    new: dict[str, str],
    column: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """The columns of ``docs`` with ``new`` ones (name to type) worked out from the whole texts.

    ``function`` gets an array of texts (NULL as empty) and returns the new
    columns; before them, None, or the index of the text each new row
    belongs to, where texts give several rows or none.  Columns named like
    new ones are replaced; the text itself goes unless ``keep_text`` is set.
    Rows stay in their partition.
    """
    lowered = {n.lower() for n in new}
    kept = [c for c in docs.columns if (keep_text or c != column) and c.lower() not in lowered]
    text = free_name([*docs.columns, *new], "text_in")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                index, columns = function(piece.column(text))
                old = [piece.column(c) for c in kept]
                if index is not None:
                    old = [c.take(index) for c in old]
                yield pa.RecordBatch.from_arrays([*old, *columns], names=[*kept, *new])

    schema = ", ".join([*fields_of(docs, kept), *(f"`{n}` {t}" for n, t in new.items())])
    quoted = [F.col(f"`{c}`") for c in kept]
    return docs.select(*quoted, whole_text(column).alias(text)).mapInArrow(run, schema)
