"""Monthly statements and driving permits restated as plain SQL (DuckDB dialect), for tests.

Distances are spread over single days here, where the job cuts out whole months.
"""

from __future__ import annotations

from odoline.plans.corrected_sql import _DAYS, ALLOWANCE_RECHECK
from odoline.plans.report_sql import _REGISTRY
from odoline.plans.status_sql import with_chain

_SAME_TERM = "{0}.vehicle_id = t.vehicle_id AND {0}.activated_on = t.activated_on"
_ALLOWANCE = f"(SELECT km_allowance FROM allowed a WHERE {_SAME_TERM.format('a')}) AS km_allowance"

MONTHLY_STATEMENTS = with_chain(
    f"{_DAYS}, allowed AS ({ALLOWANCE_RECHECK}), "
    "stretches AS (SELECT *, coalesce(lag(snapshot_date) OVER (PARTITION BY vehicle_id, activated_on ORDER BY snapshot_date) + 1, "
    "least(activated_on, snapshot_date)) AS since FROM days), "
    "shares AS (SELECT vehicle_id, activated_on, snapshot_date, km / (snapshot_date - since + 1) AS share, "
    "unnest(generate_series(since, snapshot_date, INTERVAL 1 DAY))::DATE AS day FROM stretches), "
    "months AS (SELECT vehicle_id, activated_on, date_trunc('month', day)::DATE AS month, sum(share) AS km_month, "
    "count(*) FILTER (day = snapshot_date) AS reports FROM shares GROUP BY 1, 2, 3) "
    "SELECT t.*, sum(km_month) OVER (PARTITION BY vehicle_id, activated_on ORDER BY month) AS km_to_date, "
    f"{_ALLOWANCE} FROM months t"
)

_DAY = "DATE '2023-12-31'"
DRIVING_PERMITS = with_chain(
    f"{_DAYS}, allowed AS ({ALLOWANCE_RECHECK}), {_REGISTRY}, "
    f"terms AS (SELECT t.*, coalesce((SELECT round(sum(km), 2) FROM days d WHERE {_SAME_TERM.format('d')} "
    f"AND snapshot_date <= {_DAY}), 0) AS km_used, {_ALLOWANCE}, activated_on <= {_DAY} AND {_DAY} < expires_on AS running, "
    f"coalesce(revoked_on <= {_DAY}, false) AND NOT coalesce(reactivated_on BETWEEN revoked_on AND {_DAY}, false) AS revoked "
    "FROM registry t), "
    "judged AS (SELECT *, CASE WHEN running AND NOT revoked AND (km_allowance IS NULL OR km_allowance > km_used) THEN 1 "
    f"WHEN running AND NOT revoked THEN 2 WHEN running THEN 3 WHEN expires_on <= {_DAY} THEN 4 ELSE 5 END AS place FROM terms) "
    "SELECT *, ['permitted', 'used_up', 'revoked', 'expired', 'not_started'][place] AS state FROM judged "
    "QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY place, activated_on DESC, change_id DESC) = 1"
)
