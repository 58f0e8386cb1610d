"""Chunked neighbours and running totals equal plain windows, also across chunk edges."""

from __future__ import annotations

import datetime as dt

from odoline.operators.sequences import WINDOWS, ChunkedSteps
from tests.helpers import as_multiset, spark_rows


def _rows(spark):
    """One key with 60 rows over 12 days (five rows a day) and a second, small key (made up for the test)."""
    data = [("k1", dt.date(2021, 1, 1) + dt.timedelta(days=i // 5), i, float((i * 37) % 23)) for i in range(60)]
    data += [("k2", dt.date(2021, 1, 1), i, float(i)) for i in range(3)]
    return spark.createDataFrame(data, "key string, day date, seq int, value double")


def _apply(df, steps):
    shifted = steps.shifted(
        df, ["key"], ["day", "seq"], {"prev": ("value", -1, 0.0), "next": ("value", 1, None)}, tie_number="tie"
    )
    return steps.running(shifted, ["key"], "day", {"total": ("sum", "value"), "low": ("min", "value")})


def test_chunked_steps_match_windows(spark):
    df = _rows(spark)
    cols = ["key", "day", "seq", "value", "prev", "next", "tie", "total", "low"]
    plain = _apply(df, WINDOWS).select(*cols)
    for chunks in (2, 7, 40):
        chunked = _apply(df, ChunkedSteps(chunks)).select(*cols)
        assert as_multiset(spark_rows(chunked)) == as_multiset(spark_rows(plain))
