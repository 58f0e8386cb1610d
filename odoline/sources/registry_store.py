"""The enrolment registry as a table of changes that batches add to.

Each batch stores its latest change of every term, deletions included, so a
late older change can never bring a deleted or newer term back.  Readers see
the terms whose latest change of all batches is not a deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoline.operators.registry import registry_merge, winning_changes

CHANGE_SCHEMA = (
    "change_id bigint, vehicle_id string, provider string, plan_type string, vehicle_category string, "
    "enrolled_on date, activated_on date, expires_on date, revoked_on date, reactivated_on date, op string, "
    "changed_at timestamp_ntz, loaded_at timestamp_ntz, note string"
)
