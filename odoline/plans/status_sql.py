"""The status job restated as plain SQL (DuckDB dialect) over ``snapshots``.

Used as an independent statement of each step's result: the counts and the
completion ratio are written with aggregates and left joins, not with the
window forms of the Spark job.  Ordered windows spell out ``NULLS FIRST``,
as Spark sorts NULLs first and DuckDB last.
"""

from __future__ import annotations

# Day-first date as the DATE RULE reads it; {c} is the text column.
_DATE = (
    r"try_strptime(nullif(regexp_extract({c}, '^\s*(\d{{1,2}}-\d{{1,2}}-\d{{4}})', 1), ''), '%d-%m-%Y')::DATE"
)
# Counter text to a double rounded half up; unreadable text gives 0.
_COUNTER = (
    r"CASE WHEN regexp_matches(replace({c}, ',', '.'), '^\s*[+-]?\d+(\.\d+)?\s*$') "
    r"THEN round(CAST(trim(replace({c}, ',', '.')) AS DECIMAL(38, 10)), 2)::DOUBLE ELSE 0.0 END"
)

_COUNTERS = [
    "a1_u_eco", "a1_u_noeco", "a1_a_eco", "a1_a_noeco", "a1_e",
    "a2_u_eco", "a2_u_noeco", "a2_a_eco", "a2_a_noeco", "a2_e",
]

_VEH = "vehicle_id, vehicle_category, plan_type, fuel_type, emission_class"
_SUB = _VEH + ", provider"
_TIE = "snapshot_date NULLS FIRST, ingest_run NULLS FIRST, ingest_file NULLS FIRST"
_ROW_TIE = [
    "provider", "plate", "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on",
    "km_a1_u_eco", "km_a1_u_noeco", "km_a1_a_eco", "km_a1_a_noeco", "km_a1_e",
    "km_a2_u_eco", "km_a2_u_noeco", "km_a2_a_eco", "km_a2_a_noeco", "km_a2_e",
    "limit_reached_on", "km_allowance", "threshold", "ingest_week", "ingest_date", "copy_no",
]


def _tail(*leading: str) -> str:
    """Last tie-breakers of an ordered window, after the ``leading`` columns."""
    return ", ".join(f"{c} NULLS FIRST" for c in _ROW_TIE if c not in leading)


def _dates() -> str:
    cols = ["enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on"]
    return ",\n    ".join(f"{_DATE.format(c=c)} AS {c}" for c in cols)


def _counters() -> str:
    return ",\n    ".join(f"{_COUNTER.format(c=c)} AS km_{c}" for c in _COUNTERS)


def _sum(parts: list[str]) -> str:
    return "round(" + " + ".join(f"km_{p}" for p in parts) + ", 2)"


_TOTALS = {
    "km_tot_eco": ["a1_u_eco", "a1_a_eco", "a2_u_eco", "a2_a_eco"],
    "km_tot_noeco": ["a1_u_noeco", "a1_a_noeco", "a2_u_noeco", "a2_a_noeco"],
    "km_tot_a1": ["a1_u_eco", "a1_u_noeco", "a1_a_eco", "a1_a_noeco", "a1_e"],
    "km_tot_a2": ["a2_u_eco", "a2_u_noeco", "a2_a_eco", "a2_a_noeco", "a2_e"],
    "km_tot_u": ["a1_u_eco", "a1_u_noeco", "a2_u_eco", "a2_u_noeco"],
    "km_tot_a": ["a1_a_eco", "a1_a_noeco", "a2_a_eco", "a2_a_noeco"],
    "km_tot_e": ["a1_e", "a2_e"],
    "km_tot_a1_u": ["a1_u_eco", "a1_u_noeco"],
    "km_tot_a1_a": ["a1_a_eco", "a1_a_noeco"],
    "km_tot_a2_u": ["a2_u_eco", "a2_u_noeco"],
    "km_tot_a2_a": ["a2_a_eco", "a2_a_noeco"],
    "km_tot": _COUNTERS,
}

_PASS = (
    "vehicle_id, vehicle_category, plan_type, fuel_type, emission_class, provider, snapshot_date, "
    "limit_reached_on, plate, ingest_file, ingest_date"
)

STATUS_CHAIN = f"""
required AS (
  SELECT *, revoked_on AS revoked_text FROM snapshots
  WHERE plan_type IS NOT NULL AND enrolled_on IS NOT NULL
    AND activated_on IS NOT NULL AND expires_on IS NOT NULL
),
parsed AS (
  SELECT * REPLACE (
    {_dates()}
  ) FROM required
),
same_day AS (
  SELECT * REPLACE (CASE WHEN revoked_on = activated_on THEN NULL ELSE revoked_on END AS revoked_on)
  FROM parsed
),
reactivated AS (
  SELECT * REPLACE (
    CASE WHEN date_diff('day', revoked_on, reactivated_on) BETWEEN 0 AND 90 THEN NULL ELSE revoked_on END AS revoked_on)
  FROM same_day
),
clean AS (
  SELECT * FROM reactivated
  WHERE enrolled_on <= activated_on AND date_diff('day', activated_on, expires_on) IN (365, 366)
),
counters AS (
  SELECT {_PASS}, enrolled_on, activated_on, expires_on, revoked_on, reactivated_on, revoked_text,
    {_counters()},
    coalesce(km_allowance, 0) AS km_allowance, coalesce(threshold, 0) AS threshold,
    coalesce(ingest_week, 0) AS ingest_week, coalesce(ingest_run, 0) AS ingest_run
  FROM clean
),
numbered AS (
  SELECT *, {", ".join(f"{_sum(v)} AS {k}" for k, v in _TOTALS.items())}
  FROM counters
),
totals AS (
  SELECT *, row_number() OVER (PARTITION BY {_PASS}, enrolled_on, activated_on, expires_on, revoked_on,
      reactivated_on, {", ".join("km_" + c for c in _COUNTERS)}, km_allowance, threshold, ingest_week, ingest_run
  ) AS copy_no
  FROM numbered
),
delta AS (
  SELECT *,
    lag(km_tot, 1, 0.0) OVER (PARTITION BY {_VEH} ORDER BY {_TIE}, km_tot NULLS FIRST, {_tail()}) AS prev_km_tot
  FROM totals
),
increments AS (
  SELECT *, km_tot - prev_km_tot AS km_delta,
    CASE WHEN km_tot - prev_km_tot > 0 THEN km_tot - prev_km_tot
         WHEN km_tot - prev_km_tot < -100 THEN km_tot ELSE 0.0 END AS km_increment
  FROM delta
),
usage AS (
  SELECT *, round(sum(km_increment) OVER (PARTITION BY {_VEH} ORDER BY snapshot_date NULLS FIRST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS km_lifetime
  FROM increments
),
prev_rev AS (
  SELECT *,
    lag(revoked_on) OVER w AS prev_revoked_on,
    lag(km_lifetime) OVER w AS prev_km_lifetime
  FROM usage
  WINDOW w AS (PARTITION BY {_SUB} ORDER BY revoked_on NULLS FIRST, {_TIE}, {_tail('revoked_on')})
),
fired AS (
  SELECT *,
    coalesce(revoked_on IS NOT NULL AND date_diff('day', prev_revoked_on, revoked_on) <= 90, false) AS debounce_fired,
    coalesce(revoked_on IS NOT NULL AND km_lifetime > prev_km_lifetime, false) AS moving_fired
  FROM prev_rev
),
debounced AS (
  SELECT * EXCLUDE (prev_revoked_on, prev_km_lifetime) REPLACE (
    CASE WHEN debounce_fired OR moving_fired THEN NULL ELSE revoked_on END AS revoked_on)
  FROM fired
),
enrolment AS (
  SELECT * REPLACE (min(enrolled_on) OVER (PARTITION BY {_SUB} ORDER BY revoked_on NULLS FIRST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS enrolled_on)
  FROM debounced
),
renewal AS (
  SELECT *, lead(activated_on) OVER (PARTITION BY {_SUB}
      ORDER BY activated_on NULLS FIRST, revoked_on NULLS FIRST, {_TIE}, {_tail('activated_on', 'revoked_on')}) AS next_term_activation
  FROM enrolment
),
history AS (
  SELECT * EXCLUDE (next_term_activation) REPLACE (
    CASE WHEN revoked_on = next_term_activation THEN NULL ELSE revoked_on END AS revoked_on)
  FROM renewal
),
served AS (
  SELECT *,
    lead(activated_on) OVER (PARTITION BY {_SUB}
      ORDER BY revoked_on NULLS FIRST, activated_on NULLS FIRST, {_TIE}, {_tail('activated_on', 'revoked_on')}) AS next_activation
  FROM history
),
served_raw AS (
  SELECT *,
    CAST(CASE
      WHEN revoked_on IS NOT NULL THEN
        CASE WHEN date_diff('day', activated_on, revoked_on) >= date_diff('day', activated_on, expires_on)
              AND date_diff('day', activated_on, revoked_on) <= 379
             THEN date_diff('day', activated_on, expires_on)
             ELSE date_diff('day', activated_on, revoked_on) END
      WHEN next_activation > expires_on THEN date_diff('day', activated_on, expires_on)
    END AS INTEGER) AS served_days
  FROM served
),
capped AS (
  SELECT * REPLACE (
    CAST(least(coalesce(served_days, 0), date_diff('day', activated_on, expires_on)) AS INTEGER) AS served_days)
  FROM served_raw
),
completion AS (
  SELECT *,
    CAST(CASE WHEN date_diff('day', activated_on, expires_on) IN (365, 366)
         THEN date_diff('day', activated_on, expires_on) END AS INTEGER) AS term_days,
    round(served_days / CASE WHEN date_diff('day', activated_on, expires_on) IN (365, 366)
         THEN date_diff('day', activated_on, expires_on) END, 2) + 0.0 AS completion_ratio
  FROM capped
),
term_completion AS (
  SELECT {_SUB}, enrolled_on, activated_on, expires_on, revoked_on,
    max(term_days) AS term_days, max(served_days) AS served_days, max(completion_ratio) AS completion_ratio
  FROM completion
  GROUP BY ALL
),
revocation_counts AS (
  SELECT {_SUB}, CAST(count(DISTINCT revoked_on) AS BIGINT) AS revocation_count
  FROM history WHERE revoked_on IS NOT NULL GROUP BY ALL
),
term_counts AS (
  SELECT {_SUB}, CAST(CASE WHEN vehicle_id IS NULL THEN 0 ELSE count(*) END AS BIGINT) AS term_count
  FROM (SELECT DISTINCT {_SUB}, enrolled_on, activated_on, expires_on FROM history WHERE revoked_on IS NULL)
  GROUP BY {_SUB}
),
attached AS (
  SELECT h.*,
    CAST(coalesce(r.revocation_count, 0) AS BIGINT) AS revocation_count,
    CAST(coalesce(t.term_count, 0) AS INTEGER) AS term_count,
    c.completion_ratio
  FROM history h
  LEFT JOIN revocation_counts r USING ({_SUB})
  LEFT JOIN term_counts t USING ({_SUB})
  LEFT JOIN term_completion c
    ON h.vehicle_id = c.vehicle_id AND h.vehicle_category = c.vehicle_category AND h.plan_type = c.plan_type
   AND h.fuel_type = c.fuel_type AND h.emission_class = c.emission_class AND h.provider = c.provider
   AND h.enrolled_on = c.enrolled_on AND h.activated_on = c.activated_on AND h.expires_on = c.expires_on
   AND h.revoked_on IS NOT DISTINCT FROM c.revoked_on
),
status_rows AS (
  SELECT vehicle_id, plan_type, vehicle_category, fuel_type, emission_class, provider,
    enrolled_on, activated_on, expires_on, revoked_on, reactivated_on,
    limit_reached_on, km_allowance, threshold,
    km_a1_u_noeco, km_a1_u_eco, km_a1_a_noeco, km_a1_a_eco, km_a1_e,
    km_a2_e, km_a2_u_eco, km_a2_u_noeco, km_a2_a_noeco, km_a2_a_eco,
    snapshot_date,
    km_tot_eco, km_tot_noeco, km_tot_a1, km_tot_a2, km_tot_u, km_tot_a, km_tot_e,
    km_tot_a1_u, km_tot_a1_a, km_tot_a2_u, km_tot_a2_a,
    km_increment, km_lifetime, term_count, revocation_count, completion_ratio,
    DATE '{{as_of}}' AS as_of, ingest_file, ingest_week, plate, ingest_date, ingest_run
  FROM attached
)
"""

_IDS = "vehicle_id, snapshot_date, ingest_run, ingest_file"
_SUB_IDS = "vehicle_id, provider, snapshot_date, ingest_run, ingest_file"


# Row order within a vehicle, as used for the reading delta.
TIME_ORDER = f"{_TIE}, km_tot NULLS FIRST, {_tail()}"


def with_chain(select: str, as_of: str = "2024-01-01") -> str:
    """``select`` preceded by the status chain, so it can read any of its steps."""
    return "WITH " + STATUS_CHAIN.replace("{as_of}", as_of).strip() + "\n" + select


_q = with_chain


# Each step of the status job, as the SQL of its result.
REQUIRE_FIELDS = _q(
    "SELECT vehicle_id, plan_type, enrolled_on, activated_on, expires_on, snapshot_date, ingest_run, ingest_file FROM required"
)
PARSE_DATES = _q(f"SELECT {_IDS}, enrolled_on, activated_on, expires_on, revoked_on, reactivated_on FROM parsed")
FLAG_ANNUAL_TERM = _q(
    f"SELECT {_IDS}, activated_on, expires_on, "
    "coalesce(date_diff('day', activated_on, expires_on) IN (365, 366), false) AS annual_term FROM parsed"
)
CLEAR_SAME_DAY_REVOCATION = _q(f"SELECT {_IDS}, activated_on, revoked_on FROM same_day")
CLEAR_REACTIVATED_REVOCATION = _q(f"SELECT {_IDS}, reactivated_on, revoked_on FROM reactivated")
FILTER_VALID_TERMS = _q(
    "SELECT vehicle_id, provider, plan_type, snapshot_date, ingest_run, ingest_file, "
    "enrolled_on, activated_on, expires_on, revoked_on, reactivated_on FROM clean"
)
PARSE_COUNTERS = _q(f"SELECT {_IDS}, " + ", ".join(f"km_{c}" for c in _COUNTERS) + " FROM counters")
DISTANCE_TOTALS = _q(f"SELECT {_IDS}, " + ", ".join(_TOTALS) + " FROM totals")
FILL_NUMERIC_NULLS = _q(f"SELECT {_IDS}, km_allowance, threshold, km_tot, limit_reached_on FROM totals")
READING_DELTA = _q(f"SELECT {_IDS}, km_tot, prev_km_tot, km_delta FROM increments")
RESET_AWARE_INCREMENT = _q(f"SELECT {_IDS}, km_tot, km_increment FROM increments")
LIFETIME_DISTANCE = _q(f"SELECT {_IDS}, km_increment, km_lifetime FROM usage")
FLAG_REVOCATION = _q(f"SELECT {_IDS}, revoked_on, CAST(revoked_on IS NOT NULL AS INTEGER) AS revocation_flag FROM clean")
EARLIEST_ENROLLMENT = _q(f"SELECT {_SUB_IDS}, revoked_on, enrolled_on FROM enrolment")
CLEAR_REVOCATION_AT_RENEWAL = _q(f"SELECT {_SUB_IDS}, activated_on, revoked_on FROM history")
SERVED_DAYS = _q(f"SELECT {_SUB_IDS}, activated_on, expires_on, revoked_on, next_activation, served_days FROM served_raw")
CAP_SERVED_DAYS = _q(f"SELECT {_SUB_IDS}, activated_on, revoked_on, served_days FROM capped")
COMPLETION_RATIO = _q(f"SELECT {_SUB_IDS}, served_days, term_days, completion_ratio FROM completion")
TERM_COMPLETION = _q("SELECT * FROM term_completion")
COUNT_REVOCATIONS = _q("SELECT * FROM revocation_counts")
COUNT_TERMS = _q("SELECT * FROM term_counts")
ATTACH_REVOCATION_COUNT = _q(f"SELECT {_SUB_IDS}, revocation_count FROM attached")
ATTACH_TERM_COUNT = _q(f"SELECT {_SUB_IDS}, term_count FROM attached")
ATTACH_COMPLETION = _q(f"SELECT {_SUB_IDS}, revoked_on, completion_ratio FROM attached")
SELECT_STATUS_COLUMNS = _q(
    "SELECT vehicle_id, plan_type, provider, snapshot_date, km_increment, km_lifetime, term_count, "
    "revocation_count, completion_ratio, as_of, plate, ingest_run FROM status_rows"
)
SUBSCRIPTION_STATUS = _q("SELECT DISTINCT * FROM status_rows")
DEBOUNCE_REVOCATIONS = _q(
    f"SELECT {_SUB_IDS}, CASE WHEN revoked_on IS NOT NULL AND date_diff('day', prev_revoked_on, revoked_on) <= 90 "
    "THEN NULL ELSE revoked_on END AS revoked_on FROM prev_rev"
)
CLEAR_REVOCATION_IF_MOVING = _q(
    f"SELECT {_SUB_IDS}, km_lifetime, CASE WHEN revoked_on IS NOT NULL AND km_lifetime > prev_km_lifetime "
    "THEN NULL ELSE revoked_on END AS revoked_on FROM prev_rev"
)
