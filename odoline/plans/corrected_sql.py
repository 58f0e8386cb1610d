"""Repaired distances, coverage and outcomes restated as plain SQL (DuckDB dialect), for tests.

They take the long way round where the jobs take a short one: silent days are
counted one by one, delays are sorted as lists, and classes are compared at
every row.
"""

from __future__ import annotations

from odoline.plans.report_sql import _COUNTERS, _REGISTRY, _SUB, _VEH, _date
from odoline.plans.status_sql import with_chain


def _number(c: str) -> str:
    """The text with its last mark as the point and no other, as a rounded number or NULL."""
    text = rf"replace(regexp_replace(regexp_replace({c}, '[,.]([^,.]*)$', '#\1'), '[,.]', '', 'g'), '#', '.')"
    return rf"CASE WHEN regexp_matches({text}, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN round(trim({text})::DECIMAL(38, 10), 2)::DOUBLE END"


_TERM = "PARTITION BY vehicle_id, activated_on ORDER BY snapshot_date"
_SPLIT = "CASE WHEN total - total_0 > 0 THEN {up} WHEN total - total_0 < -100 THEN {new} ELSE 0 END"
_DAYS = (
    ", readings AS (SELECT vehicle_id, activated_on, snapshot_date, "
    + ", ".join(f"max({_number(c)}) AS {c}" for c in _COUNTERS)
    + " FROM clean WHERE vehicle_id IN (SELECT vehicle_id FROM snapshots WHERE plate IS NOT NULL) GROUP BY ALL), "
    "filled AS (SELECT vehicle_id, activated_on, snapshot_date, "
    + ", ".join(f"coalesce(last_value({c} IGNORE NULLS) OVER ({_TERM} ROWS UNBOUNDED PRECEDING), 0) AS {c}" for c in _COUNTERS)
    + " FROM readings), "
    f"summed AS (SELECT *, round({' + '.join(_COUNTERS)}, 2) AS total FROM filled), "
    f"steps AS (SELECT *, {', '.join(f'lag({c}, 1, 0) OVER ({_TERM}) AS {c}_0' for c in [*_COUNTERS, 'total'])} FROM summed), "
    f"days AS (SELECT vehicle_id, activated_on, snapshot_date, {_SPLIT.format(up='total - total_0', new='total')} AS km, "
    + ", ".join(f"{_SPLIT.format(up=f'{c} - {c}_0', new=c)} AS {c}" for c in _COUNTERS)
    + " FROM steps), "
    "corrected AS (SELECT vehicle_id, activated_on, round(sum(km), 2) AS km_corrected FROM days GROUP BY ALL)"
)


def _most_frequent(c: str) -> str:
    return (
        f"(SELECT x.{c} FROM clean x WHERE x.vehicle_id = t.vehicle_id AND x.activated_on = t.activated_on AND x.{c} IS NOT NULL "
        f"GROUP BY x.{c} ORDER BY count(*) DESC, x.{c} LIMIT 1) AS {c}"
    )


_CLASSED = (
    ", classed AS (SELECT t.*, "
    + ", ".join(_most_frequent(c) for c in ("vehicle_category", "fuel_type", "emission_class"))
    + " FROM corrected t)"
)

CORRECTED_DISTANCE = with_chain(
    f"{_DAYS} SELECT c.*, (SELECT round(sum(km_increment), 2) FROM usage u WHERE u.vehicle_id = c.vehicle_id "
    "AND u.activated_on = c.activated_on) AS km_status FROM corrected c"
)

_PARTS = {
    "km_a1": "a1_", "km_a2": "a2_", "km_u": "_u_", "km_a": "_a_", "km_e": "_e", "km_eco": "_eco", "km_noeco": "_noeco",
}


def _parts(mark: str) -> str:
    chosen = [c for c in _COUNTERS if mark in c and (mark != "_e" or c.endswith("_e"))]
    return " + ".join(f"d.{c}" for c in chosen)


DISTANCE_BREAKDOWN = with_chain(
    f"{_DAYS}{_CLASSED} SELECT date_trunc('month', snapshot_date)::DATE AS month, vehicle_category, fuel_type, emission_class, "
    "count(DISTINCT d.vehicle_id) AS vehicles, round(sum(km), 2) AS km_driven, "
    + ", ".join(f"round(sum({_parts(mark)}), 2) AS {name}" for name, mark in _PARTS.items())
    + " FROM days d JOIN classed USING (vehicle_id, activated_on) GROUP BY 1, 2, 3, 4"
)

ALLOWANCE_RECHECK = with_chain(
    f"{_DAYS}{_CLASSED}, ruled AS (SELECT c.*, (SELECT km_allowance FROM allowances a WHERE a.vehicle_category = c.vehicle_category "
    "AND a.fuel_type = c.fuel_type AND (a.emission_class IS NULL OR a.emission_class = c.emission_class) "
    "AND c.activated_on BETWEEN a.valid_from AND coalesce(a.valid_to, DATE '9999-01-01') "
    "ORDER BY a.emission_class IS NULL, a.valid_from DESC, a.rule_id LIMIT 1) AS km_allowance, "
    "(SELECT max(km) FROM (SELECT round(sum(km_increment), 2) AS km FROM usage u WHERE u.vehicle_id = c.vehicle_id "
    f"AND u.activated_on = c.activated_on GROUP BY {_SUB}, expires_on)) AS km_status FROM classed c) "
    "SELECT *, CASE WHEN km_allowance IS NULL THEN 'no_rule' "
    "WHEN km_status > km_allowance AND NOT km_corrected > km_allowance THEN 'wrongly_over' "
    "WHEN km_corrected > km_allowance AND NOT km_status > km_allowance THEN 'wrongly_under' ELSE 'agree' END AS verdict FROM ruled"
)

SILENT_VEHICLES = (
    f"WITH {_REGISTRY}, active AS (SELECT vehicle_id, provider, activated_on, expires_on, revoked_on, "
    "unnest(generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day FROM registry), "
    "silent AS (SELECT vehicle_id, provider, activated_on, day FROM active a WHERE activated_on <= day AND day < expires_on "
    "AND (revoked_on IS NULL OR revoked_on > day) "
    "AND NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.vehicle_id = a.vehicle_id AND s.snapshot_date = a.day)), "
    "numbered AS (SELECT *, day - row_number() OVER (PARTITION BY vehicle_id, provider, activated_on ORDER BY day)::INTEGER AS run FROM silent) "
    "SELECT vehicle_id, provider, activated_on, min(day) AS silent_from, max(day) AS silent_to, count(*)::INTEGER AS days "
    "FROM numbered GROUP BY vehicle_id, provider, activated_on, run HAVING count(*) >= 30"
)

PROVIDER_LOAD_DELAYS = (
    "WITH rows AS (SELECT provider, date_trunc('month', snapshot_date)::DATE AS month, ingest_run, "
    "ingest_run IN (SELECT ingest_run FROM deliveries WHERE attempt > 1) AS resent, "
    "date_diff('day', snapshot_date, ingest_date)::INTEGER AS delay FROM snapshots), "
    "lists AS (SELECT provider, month, resent, count(*) AS rows, count(DISTINCT ingest_run) AS loads, "
    "list_sort(list(delay)) AS l FROM rows GROUP BY 1, 2, 3) "
    "SELECT provider, month, resent, rows, loads, l[1] AS min_delay, l[(rows * 25 + 99) // 100] AS p25, "
    "l[(rows * 50 + 99) // 100] AS p50, l[(rows * 75 + 99) // 100] AS p75, l[(rows * 95 + 99) // 100] AS p95, "
    "l[rows] AS max_delay FROM lists"
)

VEHICLE_CLASS_CHANGES = with_chain(
    ", classes AS (SELECT *, (vehicle_category, fuel_type, emission_class)::VARCHAR AS class FROM clean WHERE vehicle_id IS NOT NULL), "
    "known AS (SELECT *, count(DISTINCT class) OVER (PARTITION BY vehicle_id ORDER BY snapshot_date "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far FROM classes) "
    "SELECT vehicle_id, min(snapshot_date) FILTER (so_far > 1) AS changed_on, count(DISTINCT vehicle_category) AS categories, "
    "count(DISTINCT fuel_type) AS fuels, count(DISTINCT emission_class) AS emission_classes, "
    "greatest(count(DISTINCT vehicle_category), count(DISTINCT fuel_type), count(DISTINCT emission_class)) <= 1 AS gaps_only, "
    f"count(DISTINCT ({_VEH})::VARCHAR) AS vehicles FROM known GROUP BY vehicle_id HAVING max(so_far) > 1"
)

_SAME = " AND ".join(f"k.{c} IS NOT DISTINCT FROM r.{c}" for c in _SUB.split(", "))
REVOCATION_REACTIVATION_PAIRS = with_chain(
    f", revoked AS (SELECT DISTINCT {_SUB}, revoked_on FROM history WHERE revoked_on IS NOT NULL), "
    f"kept AS (SELECT {_SUB}, {_date('revoked_text')} AS reported, reactivated_on FROM clean), "
    f"paired AS (SELECT r.*, (SELECT min(reactivated_on) FROM kept k WHERE {_SAME} AND k.reported = r.revoked_on "
    "AND k.reactivated_on >= r.revoked_on) AS reactivated_on FROM revoked r) "
    "SELECT *, date_diff('day', revoked_on, reactivated_on)::INTEGER AS days_without_service FROM paired"
)
