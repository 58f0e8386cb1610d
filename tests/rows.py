"""Small hand-built snapshot rows for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools

from odoline.model import COUNTERS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

_run = itertools.count(1)


def km_text(value: float) -> str:
    """A reading as decimal-comma text."""
    return f"{value:.2f}".replace(".", ",")


def snapshot(**values) -> dict:
    """One raw snapshot row: term A (enrolled 2020-12-20, activated 2021-01-01) unless overridden.

    ``reading`` puts that many km in the first counter and zero in the others.
    """
    n = next(_run)
    row = {
        "vehicle_id": "V1",
        "vehicle_category": "M1",
        "plan_type": "private",
        "fuel_type": "diesel",
        "emission_class": "E6",
        "provider": "P1",
        "enrolled_on": "20-12-2020",
        "activated_on": "01-01-2021",
        "expires_on": "01-01-2022",
        "revoked_on": None,
        "reactivated_on": None,
        "snapshot_date": dt.date(2021, 6, 1),
        "limit_reached_on": None,
        "km_allowance": 5000,
        "threshold": 80,
        "plate": "PL1",
        "ingest_file": f"f{n:05d}",
        "ingest_week": 22,
        "ingest_date": dt.date(2021, 6, 2),
        "ingest_run": n,
    }
    for c in COUNTERS:
        row[c] = "0,00"
    reading = values.pop("reading", None)
    if reading is not None:
        row["a1_u_eco"] = km_text(reading)
    row.update(values)
    return row


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in SNAPSHOT_COLUMNS) for r in rows], SNAPSHOT_SCHEMA)
