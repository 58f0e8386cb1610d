"""The subscription status job: raw daily snapshots to the dated status table.

Plan shape: one scan, narrow cleaning steps, then every per-vehicle and
per-subscription step as windows whose partition keys nest (``VEHICLE`` is
contained in ``SUBSCRIPTION``, which is contained in ``TERM_STATE``).  One
hash exchange on the vehicle columns therefore serves all windows and the
final duplicate removal; there is no global sort and no intermediate write.

A vehicle that is too large for one task (a single plate hash, such as
the hash of unreadable plates, can hold a large share of all rows) takes
another path: ``split_by_heat`` finds such vehicles with a bounded top-k
count and runs their rows through ``ChunkedSteps``, which spreads each hot
vehicle over many range chunks and stitches neighbours and running totals
back together.  Both paths give the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from odoline.model import (
    DEFAULT_RULES,
    HISTORY_COLUMNS,
    STATE_OF_SUBSCRIPTION,
    STATUS_COLUMNS,
    SUBSCRIPTION,
    TERM_STATE,
    VEHICLE,
    Rules,
)
from odoline.operators.cleaning import (
    clean_snapshots,
    fill_numeric_nulls,
    parse_counters,
    prefix_counters,
    require_fields,
    stamp_as_of,
)
from odoline.operators.heat import DEFAULT_POLICY, HotKeyPolicy, by_heat, find_hot_keys, union_all
from odoline.operators.revocations import repair_history
from odoline.operators.sequences import WINDOWS
from odoline.operators.terms import (
    attach_counts_by_join,
    attach_counts_by_window,
    cap_served_days,
    completion_ratio,
    served_days,
)
from odoline.operators.usage import distance_totals, vehicle_usage


def clean_with_totals(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """CLEAN rows with parsed, prefixed counters, the twelve totals and numeric NULLs filled."""
    return (
        raw.transform(clean_snapshots, rules)
        .transform(parse_counters, scale=rules.scale)
        .transform(prefix_counters)
        .transform(distance_totals, scale=rules.scale)
        .transform(fill_numeric_nulls)
    )


def split_by_heat(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    columns: Sequence[str] | None = None,
):
    """CLEAN rows as parts: (rows, steps) per part.

    The one hash exchange comes right after the scan, so the row parsing
    runs in every post-shuffle task whatever the file layout, and every
    later window and the final duplicate removal reuse the clustering.

    With ``columns`` only these are kept.  Ordered steps break ties by all
    columns present, so fewer columns make a narrower scan, shuffle and sort;
    rows that are equal in them can stand for each other.

    Ordinary vehicles are clustered by vehicle once and use plain windows;
    hot vehicles use range chunks (``ChunkedSteps``).  With ``policy`` None
    everything takes the plain path.
    """
    clean = lambda rows: rows.transform(clean_with_totals, rules).select(*(columns or ["*"]))
    return by_heat(require_fields(raw), VEHICLE, policy, clean, clean)


def per_part(
    raw: DataFrame,
    fn,
    rules: Rules = DEFAULT_RULES,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``fn(clean_rows, steps)`` on every part, put together; ``columns`` as in ``split_by_heat``."""
    return union_all([fn(p, s) for p, s in split_by_heat(raw, rules, policy, columns)])


def _usage(part: DataFrame, steps, rules: Rules) -> DataFrame:
    return part.transform(vehicle_usage, VEHICLE, rules, steps)


def _history(part: DataFrame, steps, rules: Rules, keep_flags: bool = False) -> DataFrame:
    return _usage(part, steps, rules).transform(repair_history, SUBSCRIPTION, rules, keep_flags, steps)


def _completion(part: DataFrame, steps, rules: Rules) -> DataFrame:
    return (
        _history(part, steps, rules)
        .transform(served_days, SUBSCRIPTION, rules, steps)
        .transform(cap_served_days)
        .transform(completion_ratio, rules)
    )


def _attached(part: DataFrame, steps, rules: Rules) -> DataFrame:
    attach = attach_counts_by_window if steps is WINDOWS else attach_counts_by_join
    return _completion(part, steps, rules).transform(attach, SUBSCRIPTION, TERM_STATE)


def _status(part: DataFrame, steps, as_of: dt.date, rules: Rules, published: Sequence[str] = STATUS_COLUMNS) -> DataFrame:
    return _attached(part, steps, rules).transform(stamp_as_of, as_of).select(*published)


def usage_rows(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """CLEAN rows with ``prev_km_tot``, ``km_delta``, ``km_increment`` and ``km_lifetime``."""
    return union_all([_usage(p, s, rules) for p, s in split_by_heat(raw, rules, policy, columns)])


def history_rows(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    keep_flags: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """HISTORY rows: usage rows with revocations repaired and enrolment rewritten.

    With ``keep_flags`` the rows also say which history rule fired
    (``debounce_fired``, ``moving_fired``).
    """
    return union_all([_history(p, s, rules, keep_flags) for p, s in split_by_heat(raw, rules, policy, columns)])


def completion_rows(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """HISTORY rows with capped ``served_days``, ``term_days`` and ``completion_ratio``."""
    return union_all([_completion(p, s, rules) for p, s in split_by_heat(raw, rules, policy, columns)])


def attached_rows(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """HISTORY rows with the counts and the completion of their subscription and term state attached."""
    return union_all([_attached(p, s, rules) for p, s in split_by_heat(raw, rules, policy, columns)])


def select_status_columns(
    raw: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES, policy: HotKeyPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """Every HISTORY row projected to the published columns; repeats kept."""
    return union_all([_status(p, s, as_of, rules) for p, s in split_by_heat(raw, rules, policy)])


def subscription_status(
    raw: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES, policy: HotKeyPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """Raw snapshots to the status table for ``as_of`` (whole-row duplicates removed).

    Duplicates can only occur within one vehicle, and a vehicle is in one
    part, so each part removes its own duplicates (reusing its clustering)
    before the parts are put together.
    """
    return union_all([_status(p, s, as_of, rules).distinct() for p, s in split_by_heat(raw, rules, policy)])


def subscription_states(
    raw: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES, policy: HotKeyPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """The status table without the columns that say nothing about a subscription's state.

    Rows are parsed before the exchange, so one total moves in place of ten
    counters, and none of the other columns.  The plate does, as it comes
    before the dates where ordered steps break ties.
    """
    narrow = lambda rows: rows.transform(clean_with_totals, rules).select(*HISTORY_COLUMNS, "plate")
    parts = by_heat(require_fields(raw), VEHICLE, policy, before_move=narrow)
    return union_all([_status(p, s, as_of, rules, STATE_OF_SUBSCRIPTION).distinct() for p, s in parts])


def find_hot_vehicles(rows: DataFrame, policy: HotKeyPolicy = DEFAULT_POLICY) -> list[dict]:
    """The vehicles too large for one task, with their row counts."""
    return find_hot_keys(rows, VEHICLE, policy)
