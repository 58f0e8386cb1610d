"""Keys, column lists and business rules of the subscription snapshot data.

A *snapshot* is one row of a provider's daily extract for one enrolled
vehicle: the term dates of its subscription, ten cumulative distance
counters and load metadata.  The grouping keys below nest: every
``SUBSCRIPTION`` is a ``VEHICLE`` plus the box provider, and every
``TERM_STATE`` is a ``SUBSCRIPTION`` plus the term dates, so data
clustered by ``VEHICLE`` is already clustered for the wider keys.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# A vehicle as the scheme identifies it: plate hash plus vehicle class.
VEHICLE = ("vehicle_id", "vehicle_category", "plan_type", "fuel_type", "emission_class")

# A vehicle with one box provider.
SUBSCRIPTION = VEHICLE + ("provider",)

# One state of one term of a subscription.
TERM_STATE = SUBSCRIPTION + ("enrolled_on", "activated_on", "expires_on", "revoked_on")

# A term of a subscription, as reported by the snapshots.
TERM = SUBSCRIPTION + ("activated_on", "expires_on")

# Columns that break ties between snapshots of one vehicle taken on one day.
TIE = ("snapshot_date", "ingest_run", "ingest_file")

# What distances are worked out from.  Jobs that need no more than this, and
# perhaps a few columns, keep only these, so that scan, shuffle and sort are narrow.
READING_COLUMNS = (*VEHICLE, *TIE, "km_tot")

# What the repair of revocations and the counts of terms are worked out from.
HISTORY_COLUMNS = (
    *READING_COLUMNS, "provider", "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on",
)

# Last tie-breakers of ordered windows, used where present: rows equal in
# all of them are exact copies, so ``lag``/``lead`` results are repeatable.
ROW_TIE = (
    "provider", "plate", "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on",
    "km_a1_u_eco", "km_a1_u_noeco", "km_a1_a_eco", "km_a1_a_noeco", "km_a1_e",
    "km_a2_u_eco", "km_a2_u_noeco", "km_a2_a_eco", "km_a2_a_noeco", "km_a2_e",
    "limit_reached_on", "km_allowance", "threshold", "ingest_week", "ingest_date", "copy_no",
)

# The five text dates of a snapshot, day first.
TEXT_DATES = ("enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on")

# Text fields that must be present for a row to describe a term.
REQUIRED_FIELDS = ("plan_type", "enrolled_on", "activated_on", "expires_on")

# The ten cumulative distance counters: area 1 or 2; urban, motorway or
# extra-urban road; eco or non-eco driving (extra-urban has no eco split).
COUNTERS = (
    "a1_u_eco", "a1_u_noeco", "a1_a_eco", "a1_a_noeco", "a1_e",
    "a2_u_eco", "a2_u_noeco", "a2_a_eco", "a2_a_noeco", "a2_e",
)

COUNTER_PREFIX = "km_"

# Distance totals and the counters each one sums.
TOTALS = {
    "km_tot_eco": ("a1_u_eco", "a1_a_eco", "a2_u_eco", "a2_a_eco"),
    "km_tot_noeco": ("a1_u_noeco", "a1_a_noeco", "a2_u_noeco", "a2_a_noeco"),
    "km_tot_a1": ("a1_u_eco", "a1_u_noeco", "a1_a_eco", "a1_a_noeco", "a1_e"),
    "km_tot_a2": ("a2_u_eco", "a2_u_noeco", "a2_a_eco", "a2_a_noeco", "a2_e"),
    "km_tot_u": ("a1_u_eco", "a1_u_noeco", "a2_u_eco", "a2_u_noeco"),
    "km_tot_a": ("a1_a_eco", "a1_a_noeco", "a2_a_eco", "a2_a_noeco"),
    "km_tot_e": ("a1_e", "a2_e"),
    "km_tot_a1_u": ("a1_u_eco", "a1_u_noeco"),
    "km_tot_a1_a": ("a1_a_eco", "a1_a_noeco"),
    "km_tot_a2_u": ("a2_u_eco", "a2_u_noeco"),
    "km_tot_a2_a": ("a2_a_eco", "a2_a_noeco"),
    "km_tot": COUNTERS,
}

# The raw snapshot table, in stored order.
SNAPSHOT_COLUMNS = (
    "vehicle_id", "vehicle_category", "plan_type", "fuel_type", "emission_class", "provider",
    "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on",
    *COUNTERS,
    "snapshot_date", "limit_reached_on", "km_allowance", "threshold", "plate",
    "ingest_file", "ingest_week", "ingest_date", "ingest_run",
)

SNAPSHOT_SCHEMA = (
    "vehicle_id string, vehicle_category string, plan_type string, fuel_type string, "
    "emission_class string, provider string, enrolled_on string, activated_on string, "
    "expires_on string, revoked_on string, reactivated_on string, "
    + ", ".join(f"{c} string" for c in COUNTERS)
    + ", snapshot_date date, limit_reached_on string, km_allowance int, threshold int, "
    "plate string, ingest_file string, ingest_week int, ingest_date date, ingest_run bigint"
)

# The published status table, in order.
STATUS_COLUMNS = (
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
)

# The published columns that tell the state of a subscription, in order.
STATE_OF_SUBSCRIPTION = (
    *SUBSCRIPTION, "enrolled_on", "activated_on", "expires_on", "revoked_on", "reactivated_on", "snapshot_date",
    "km_lifetime", "term_count", "revocation_count", "completion_ratio", "as_of", "ingest_file", "ingest_run",
)


@dataclass(frozen=True)
class Rules:
    """Thresholds of the scheme's business rules."""

    # Accepted term lengths in days (a leap-year term lasts 366).
    term_lengths: tuple[int, ...] = (365, 366)
    # A revocation followed by a reactivation within this many days is void.
    reactivation_grace_days: int = 90
    # Decimal places kept for counters, totals, distances and ratios.
    scale: int = 2
    # A fall of the total reading by more than this many km is a counter reset.
    reset_drop_km: float = 100.0
    # A revocation this many days or less after the previous one is a repeat.
    debounce_days: int = 90
    # Latest day after activation a revocation may be reported and still
    # count as a served term.
    late_report_days: int = 379


DEFAULT_RULES = Rules()

# Run date used when a caller needs a repeatable default.
DEFAULT_AS_OF = _dt.date(2024, 1, 1)
