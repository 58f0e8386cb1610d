"""Each step of the status job equals its plain-SQL statement on the sample tables."""

from __future__ import annotations

import pytest

from odoline.plans import jobs, status_sql
from tests.helpers import assert_same_rows

STEPS = [
    "require_fields",
    "parse_dates",
    "flag_annual_term",
    "clear_same_day_revocation",
    "clear_reactivated_revocation",
    "filter_valid_terms",
    "parse_counters",
    "distance_totals",
    "fill_numeric_nulls",
    "reading_delta",
    "reset_aware_increment",
    "lifetime_distance",
    "flag_revocation",
    "debounce_revocations",
    "clear_revocation_if_moving",
    "earliest_enrollment",
    "clear_revocation_at_renewal",
    "served_days",
    "cap_served_days",
    "completion_ratio",
    "term_completion",
    "count_revocations",
    "count_terms",
    "attach_revocation_count",
    "attach_term_count",
    "attach_completion",
    "select_status_columns",
    "subscription_status",
]


@pytest.mark.parametrize("step", STEPS)
def test_step_matches_sql(spark, medium_dir, step):
    df = getattr(jobs, step)(spark, medium_dir)
    assert_same_rows(df, medium_dir, getattr(status_sql, step.upper()))
