"""The reports restated as plain SQL (DuckDB dialect), for tests.

Queries over snapshots read the steps of the status chain (``usage``,
``history``, ``completion``, ``status_rows``); the registry queries read
``enrolment_changes``.  Ordered windows spell out ``NULLS FIRST``.
"""

from __future__ import annotations

from odoline.plans.status_sql import TIME_ORDER, with_chain

_VEH = "vehicle_id, vehicle_category, plan_type, fuel_type, emission_class"
_SUB = _VEH + ", provider"
_TERM = _SUB + ", activated_on, expires_on"
_RAW = (
    "vehicle_id, vehicle_category, plan_type, fuel_type, emission_class, provider, enrolled_on, activated_on, "
    "expires_on, revoked_on, reactivated_on, a1_u_eco, a1_u_noeco, a1_a_eco, a1_a_noeco, a1_e, a2_u_eco, "
    "a2_u_noeco, a2_a_eco, a2_a_noeco, a2_e, snapshot_date, limit_reached_on, km_allowance, threshold, plate, "
    "ingest_file, ingest_week, ingest_date, ingest_run"
)
_COUNTERS = ["a1_u_eco", "a1_u_noeco", "a1_a_eco", "a1_a_noeco", "a1_e", "a2_u_eco", "a2_u_noeco", "a2_a_eco", "a2_a_noeco", "a2_e"]
_DATE = r"try_strptime(nullif(regexp_extract({c}, '^\s*(\d{{1,2}}-\d{{1,2}}-\d{{4}})', 1), ''), '%d-%m-%Y')::DATE"


def _date(c: str) -> str:
    return _DATE.format(c=c)


VEHICLE_DISTANCE = with_chain(
    f"SELECT {_VEH}, round(sum(km_increment), 2) AS km_lifetime, min(snapshot_date) AS first_snapshot, "
    f"max(snapshot_date) AS last_snapshot, count(*) AS snapshot_rows FROM usage GROUP BY {_VEH}"
)

DAILY_DISTANCE = with_chain(
    "SELECT snapshot_date, provider, round(sum(km_increment), 2) AS km_driven, count(*) AS snapshot_rows, "
    "count(DISTINCT vehicle_id) AS vehicles FROM usage GROUP BY snapshot_date, provider"
)

TERM_DISTANCE = with_chain(
    f"SELECT {_TERM}, round(sum(km_increment), 2) AS km_term, max(km_tot) AS max_reading, count(*) AS snapshot_rows, "
    f"min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot FROM usage GROUP BY {_TERM}"
)

COUNTER_RESETS = with_chain(
    f"SELECT {_VEH}, snapshot_date, ingest_run, ingest_file, prev_km_tot, km_tot, "
    "coalesce(activated_on <> prev_activated_on, false) AS renewal "
    f"FROM (SELECT *, lag(activated_on) OVER (PARTITION BY {_VEH} ORDER BY {TIME_ORDER}) AS prev_activated_on "
    "FROM increments) WHERE km_delta < -100"
)

TERM_SUMMARY = with_chain(
    f"SELECT {_TERM}, min(enrolled_on) AS enrolled_on, min(revoked_on) AS revoked_on, max(served_days) AS served_days, "
    "max(completion_ratio) AS completion_ratio, count(*) AS snapshot_rows, round(sum(km_increment), 2) AS km_term "
    f"FROM completion GROUP BY {_TERM}"
)

_STATUS = [
    "vehicle_id", "plan_type", "vehicle_category", "fuel_type", "emission_class", "provider",
    "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on",
    "limit_reached_on", "km_allowance", "threshold",
    "km_a1_u_noeco", "km_a1_u_eco", "km_a1_a_noeco", "km_a1_a_eco", "km_a1_e",
    "km_a2_e", "km_a2_u_eco", "km_a2_u_noeco", "km_a2_a_noeco", "km_a2_a_eco",
    "snapshot_date",
    "km_tot_eco", "km_tot_noeco", "km_tot_a1", "km_tot_a2", "km_tot_u", "km_tot_a", "km_tot_e",
    "km_tot_a1_u", "km_tot_a1_a", "km_tot_a2_u", "km_tot_a2_a",
    "km_increment", "km_lifetime", "term_count", "revocation_count", "completion_ratio",
    "as_of", "ingest_file", "ingest_week", "plate", "ingest_date", "ingest_run",
]
_LATEST_ORDER = ["snapshot_date", "ingest_run", "ingest_file"] + [
    c for c in _STATUS if c not in _SUB.split(", ") and c not in ("snapshot_date", "ingest_run", "ingest_file")
]

LATEST_SUBSCRIPTION_STATE = with_chain(
    f"SELECT {_SUB}, snapshot_date, activated_on, expires_on, revoked_on, km_lifetime, term_count, revocation_count, "
    "completion_ratio, as_of FROM ("
    f"  SELECT *, row_number() OVER (PARTITION BY {_SUB} ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _LATEST_ORDER)
    + ") AS rn FROM (SELECT DISTINCT * FROM status_rows)"
    ") WHERE rn = 1"
)

PROVIDER_SWITCHES = with_chain(
    "SELECT vehicle_id, from_provider, provider AS to_provider, last_before, snapshot_date AS first_after FROM ("
    "  SELECT *, lag(provider) OVER w AS from_provider, lag(snapshot_date) OVER w AS last_before "
    "  FROM totals WHERE vehicle_id IS NOT NULL AND provider IS NOT NULL "
    "  WINDOW w AS (PARTITION BY vehicle_id ORDER BY snapshot_date NULLS FIRST, ingest_run NULLS FIRST, "
    "ingest_file NULLS FIRST, provider NULLS FIRST, plate NULLS FIRST, enrolled_on NULLS FIRST, "
    "activated_on NULLS FIRST, expires_on NULLS FIRST, revoked_on NULLS FIRST, reactivated_on NULLS FIRST, "
    + ", ".join(f"km_{c} NULLS FIRST" for c in _COUNTERS)
    + ", limit_reached_on NULLS FIRST, km_allowance NULLS FIRST, threshold NULLS FIRST, ingest_week NULLS FIRST, "
    "ingest_date NULLS FIRST)"
    ") WHERE from_provider <> provider"
)

LATE_ROWS = (
    "SELECT vehicle_id, provider, snapshot_date, ingest_date, ingest_run, ingest_file, "
    "CAST(date_diff('day', snapshot_date, ingest_date) AS INTEGER) AS days_late "
    "FROM snapshots WHERE date_diff('day', snapshot_date, ingest_date) > 5"
)

DUPLICATE_ROWS = (
    f"SELECT vehicle_id, snapshot_date, ingest_run, ingest_file, count(*) AS copies FROM snapshots GROUP BY {_RAW} "
    "HAVING count(*) > 1"
)

_BAD_COUNTER = " OR ".join(
    rf"{c} IS NULL OR NOT regexp_matches(replace({c}, ',', '.'), '^\s*[+-]?\d+(\.\d+)?\s*$')" for c in _COUNTERS
)
_BAD_DATE = " OR ".join(f"{_date(c)} IS NULL" for c in ("enrolled_on", "activated_on", "expires_on"))

PROVIDER_QUALITY = (
    "WITH copies AS ("
    f"  SELECT provider, snapshot_date, plate, ingest_date, ({_BAD_COUNTER}) AS bad_counter, ({_BAD_DATE}) AS bad_date, "
    f"  count(*) AS n FROM snapshots GROUP BY {_RAW}"
    ") SELECT provider, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, sum(n) AS rows, "
    "sum(CASE WHEN bad_counter THEN n ELSE 0 END) AS bad_counter_rows, "
    "sum(CASE WHEN bad_date THEN n ELSE 0 END) AS bad_date_rows, "
    "sum(CASE WHEN plate IS NULL THEN n ELSE 0 END) AS no_plate_rows, "
    "sum(CASE WHEN date_diff('day', snapshot_date, ingest_date) > 5 THEN n ELSE 0 END) AS late_rows, "
    "sum(n) - count(*) AS repeated_rows FROM copies GROUP BY 1, 2"
)

DELIVERY_RECONCILIATION = (
    "WITH loaded AS ("
    "  SELECT ingest_run, sum(n) AS loaded_rows, count(*) AS distinct_rows, max(ingest_file) AS loaded_file FROM ("
    f"    SELECT ingest_run, ingest_file, count(*) AS n FROM snapshots GROUP BY {_RAW}"
    "  ) GROUP BY ingest_run"
    ") SELECT coalesce(d.ingest_run, l.ingest_run) AS ingest_run, coalesce(d.ingest_file, l.loaded_file) AS ingest_file, "
    "d.provider, d.file_date, d.declared_rows, coalesce(l.loaded_rows, 0) AS loaded_rows, "
    "coalesce(l.distinct_rows, 0) AS distinct_rows, "
    "CASE WHEN d.status IS NULL THEN 'orphan' "
    "WHEN d.status = 'missing' AND coalesce(l.loaded_rows, 0) = 0 THEN 'missing' "
    "WHEN d.status = 'rejected' AND coalesce(l.loaded_rows, 0) > 0 THEN 'rejected_loaded' "
    "WHEN coalesce(l.loaded_rows, 0) = d.declared_rows THEN 'match' "
    "WHEN coalesce(l.loaded_rows, 0) < d.declared_rows THEN 'short' ELSE 'excess' END AS verdict "
    "FROM deliveries d FULL OUTER JOIN loaded l ON d.ingest_run = l.ingest_run"
)

INVALID_ROW_QUARANTINE = (
    "SELECT vehicle_id, snapshot_date, ingest_run, ingest_file, enrolled_on, activated_on, expires_on, reason FROM ("
    "  SELECT *, CASE "
    "    WHEN plan_type IS NULL OR enrolled_on IS NULL OR activated_on IS NULL OR expires_on IS NULL THEN 'missing_field' "
    f"    WHEN {_date('enrolled_on')} IS NULL OR {_date('activated_on')} IS NULL OR {_date('expires_on')} IS NULL "
    "THEN 'bad_date' "
    f"    WHEN {_date('enrolled_on')} > {_date('activated_on')} THEN 'enrolled_after_activation' "
    f"    WHEN date_diff('day', {_date('activated_on')}, {_date('expires_on')}) NOT IN (365, 366) THEN 'not_annual' "
    "  END AS reason FROM snapshots"
    ") WHERE reason IS NOT NULL"
)

_REGISTRY = (
    "registry AS ("
    "  SELECT vehicle_id, provider, activated_on, plan_type, vehicle_category, enrolled_on, expires_on, revoked_on, "
    "  reactivated_on, change_id, changed_at FROM ("
    "    SELECT *, row_number() OVER (PARTITION BY vehicle_id, provider, activated_on "
    "    ORDER BY changed_at DESC, change_id DESC) AS rn FROM (SELECT DISTINCT * FROM enrolment_changes)"
    "  ) WHERE rn = 1 AND op <> 'delete'"
    ")"
)

REGISTRY_MERGE = f"WITH {_REGISTRY} SELECT * FROM registry"

REGISTRY_HISTORY = (
    "SELECT vehicle_id, provider, activated_on, change_id, op, enrolled_on, expires_on, revoked_on, reactivated_on, "
    "changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current "
    "FROM (SELECT DISTINCT * FROM enrolment_changes) "
    "WINDOW w AS (PARTITION BY vehicle_id, provider, activated_on ORDER BY changed_at, change_id)"
)

RENEWAL_RATE = (
    f"WITH {_REGISTRY}, flagged AS ("
    "  SELECT t.*, EXISTS (SELECT 1 FROM registry o WHERE o.vehicle_id = t.vehicle_id "
    "  AND o.activated_on BETWEEN t.expires_on AND t.expires_on + 30) AS renewed FROM registry t"
    ") SELECT CAST(date_trunc('month', expires_on) AS DATE) AS expiry_month, provider, count(*) AS expiring, "
    "sum(CAST(renewed AS BIGINT)) AS renewed, round(sum(CAST(renewed AS BIGINT)) / count(*), 4) AS renewal_rate "
    "FROM flagged GROUP BY 1, 2"
)

ENROLMENT_COHORTS = (
    f"WITH {_REGISTRY}, cohort AS ("
    "  SELECT vehicle_id, CAST(date_trunc('month', min(enrolled_on)) AS DATE) AS cohort_month FROM registry GROUP BY 1"
    "), flags AS ("
    "  SELECT c.vehicle_id, c.cohort_month, "
    + ", ".join(
        f"bool_or(r.activated_on <= c.cohort_month + INTERVAL {m} MONTH AND c.cohort_month + INTERVAL {m} MONTH "
        f"< r.expires_on AND (r.revoked_on IS NULL OR r.revoked_on > c.cohort_month + INTERVAL {m} MONTH)) AS a{m}"
        for m in (12, 24, 36)
    )
    + "  FROM cohort c JOIN registry r USING (vehicle_id) GROUP BY 1, 2"
    ") SELECT cohort_month, count(*) AS vehicles, sum(CAST(a12 AS BIGINT)) AS active_12, "
    "sum(CAST(a24 AS BIGINT)) AS active_24, sum(CAST(a36 AS BIGINT)) AS active_36 FROM flags GROUP BY 1"
)

DAILY_ACTIVE_SUBSCRIPTIONS = (
    f"WITH {_REGISTRY}, days AS ("
    "  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) t(d)"
    ") SELECT g.day, g.provider, count(r.vehicle_id) AS active FROM ("
    "  SELECT day, provider FROM days CROSS JOIN (SELECT DISTINCT provider FROM providers)"
    ") g LEFT JOIN registry r ON r.provider = g.provider AND r.activated_on <= g.day AND g.day < r.expires_on "
    "AND (r.revoked_on IS NULL OR r.revoked_on > g.day) GROUP BY 1, 2"
)

RENEWAL_CHAINS = (
    f"WITH {_REGISTRY}, marked AS ("
    "  SELECT *, CASE WHEN lag(expires_on) OVER w IS NULL OR activated_on > lag(expires_on) OVER w + 30 "
    "  THEN 1 ELSE 0 END AS starts FROM registry "
    "  WINDOW w AS (PARTITION BY vehicle_id ORDER BY activated_on, expires_on, provider)"
    "), chained AS ("
    "  SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY activated_on, expires_on, provider "
    "  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM marked"
    ") SELECT vehicle_id, min(activated_on) AS chain_start, max(expires_on) AS chain_end, count(*) AS terms, "
    "count(DISTINCT provider) AS providers FROM chained GROUP BY vehicle_id, chain"
)

PROVIDER_FILE_GAPS = (
    "WITH active AS ("
    "  SELECT provider, CAST(d AS DATE) AS day FROM providers, "
    "  generate_series(greatest(onboarded_on, DATE '2019-01-01'), least(coalesce(retired_on, DATE '2023-12-31'), "
    "DATE '2023-12-31'), INTERVAL 1 DAY) t(d)"
    "), gaps AS ("
    "  SELECT a.* FROM active a WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.provider = a.provider "
    "  AND d.file_date = a.day AND d.status IN ('loaded', 'reloaded'))"
    ") SELECT provider, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days FROM ("
    "  SELECT *, day - CAST(row_number() OVER (PARTITION BY provider ORDER BY day) AS INTEGER) AS island FROM gaps"
    ") GROUP BY provider, island"
)

_RULE = (
    "rules AS (SELECT * FROM allowances), "
    "ruled AS ("
    "  SELECT t.*, coalesce(s.km_allowance, g.km_allowance) AS km_allowance, "
    "  CASE WHEN s.km_allowance IS NOT NULL THEN s.threshold_pct ELSE g.threshold_pct END AS threshold_pct "
    "  FROM terms t "
    "  LEFT JOIN rules s ON s.emission_class IS NOT NULL AND s.vehicle_category = t.vehicle_category "
    "  AND s.fuel_type = t.fuel_type AND s.emission_class = t.emission_class AND s.valid_from <= t.activated_on "
    "  AND (s.valid_to IS NULL OR t.activated_on <= s.valid_to) "
    "  LEFT JOIN rules g ON g.emission_class IS NULL AND g.vehicle_category = t.vehicle_category "
    "  AND g.fuel_type = t.fuel_type AND g.valid_from <= t.activated_on AND (g.valid_to IS NULL OR t.activated_on <= g.valid_to)"
    ")"
)

ALLOWANCE_USAGE = with_chain(
    f", terms AS (SELECT {_TERM}, round(sum(km_increment), 2) AS km_term FROM usage GROUP BY {_TERM}), {_RULE} "
    f"SELECT {_TERM}, km_term, km_allowance, threshold_pct, round(km_term / km_allowance, 4) AS used_share, "
    "CASE WHEN km_allowance IS NOT NULL THEN km_term > km_allowance END AS over_allowance FROM ruled"
).replace("\n, terms AS", ", terms AS")

ALLOWANCE_ALERTS = with_chain(
    f", terms AS (SELECT DISTINCT {_TERM} FROM usage), {_RULE}, "
    f"days AS (SELECT {_TERM}, snapshot_date, sum(km_increment) AS km FROM usage GROUP BY ALL), "
    "running AS ("
    f"  SELECT d.*, sum(km) OVER (PARTITION BY {_TERM} ORDER BY snapshot_date "
    "  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM days d"
    ") "
    f"SELECT {', '.join('r.' + c for c in _TERM.split(', '))}, r.km_allowance, r.threshold_pct, "
    "min(CASE WHEN x.run >= r.km_allowance * r.threshold_pct / 100.0 THEN x.snapshot_date END) AS threshold_reached_on, "
    "min(CASE WHEN x.run >= r.km_allowance THEN x.snapshot_date END) AS limit_reached_on "
    "FROM ruled r JOIN running x ON "
    + " AND ".join(f"r.{c} IS NOT DISTINCT FROM x.{c}" for c in _TERM.split(", "))
    + " WHERE r.km_allowance IS NOT NULL GROUP BY ALL"
).replace("\n, terms AS", ", terms AS")

REGISTRY_SNAPSHOT_MISMATCH = with_chain(
    f", {_REGISTRY}, snap AS ("
    "  SELECT vehicle_id, provider, activated_on, "
    "  arg_max(expires_on, (snapshot_date, expires_on)) AS snapshot_expires_on, min(revoked_on) AS snapshot_revoked_on "
    "  FROM history WHERE vehicle_id IS NOT NULL AND provider IS NOT NULL AND activated_on IS NOT NULL GROUP BY ALL"
    ") SELECT coalesce(r.vehicle_id, s.vehicle_id) AS vehicle_id, coalesce(r.provider, s.provider) AS provider, "
    "coalesce(r.activated_on, s.activated_on) AS activated_on, r.expires_on AS registry_expires_on, "
    "s.snapshot_expires_on, r.revoked_on AS registry_revoked_on, s.snapshot_revoked_on, "
    "CASE WHEN s.vehicle_id IS NULL THEN 'registry_only' WHEN r.vehicle_id IS NULL THEN 'snapshots_only' "
    "WHEN r.expires_on <> s.snapshot_expires_on THEN 'expiry_differs' "
    "WHEN r.revoked_on IS DISTINCT FROM s.snapshot_revoked_on THEN 'revocation_differs' ELSE 'agree' END AS verdict "
    "FROM registry r FULL OUTER JOIN snap s ON r.vehicle_id = s.vehicle_id AND r.provider = s.provider "
    "AND r.activated_on = s.activated_on"
).replace("\n, registry AS", ", registry AS")

REVOCATION_AUDIT = with_chain(
    "SELECT vehicle_id, provider, snapshot_date, ingest_run, ingest_file, revoked_text, reported AS revoked_on, "
    "CASE WHEN reported IS NULL THEN 'unreadable' "
    "WHEN reported = activated_on THEN 'same_day' "
    "WHEN date_diff('day', reported, reactivated_on) BETWEEN 0 AND 90 THEN 'reactivated' "
    "WHEN debounce_fired THEN 'debounce' WHEN moving_fired THEN 'moving' "
    "WHEN revoked_on IS NULL THEN 'renewal' ELSE 'kept' END AS reason "
    f"FROM (SELECT *, {_date('revoked_text')} AS reported FROM history) WHERE revoked_text IS NOT NULL"
)
