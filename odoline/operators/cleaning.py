"""Row-level cleaning of raw snapshots.

Each operator is a narrow ``DataFrame -> DataFrame`` transformation: no
shuffle, and filters are plain predicates that Catalyst pushes into the
Parquet scan where the source allows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from odoline.functions import day_first_date, days_between, parse_decimal_text
from odoline.model import COUNTER_PREFIX, COUNTERS, DEFAULT_RULES, REQUIRED_FIELDS, TEXT_DATES, Rules


def require_fields(df: DataFrame, cols: Iterable[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose required raw fields are present (blank text counts as present)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def parse_dates(df: DataFrame, cols: Iterable[str] = TEXT_DATES) -> DataFrame:
    """Turn day-first text dates into dates; text that is no valid date gives NULL."""
    return df.withColumns({c: day_first_date(c) for c in cols})


def stamp_as_of(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Label every row with the run date chosen by the caller."""
    return df.withColumn("as_of", F.lit(as_of))


def annual_term(rules: Rules = DEFAULT_RULES) -> Column:
    """True when expiry minus activation is an accepted term length; never NULL."""
    length = days_between("expires_on", "activated_on")
    return F.coalesce(length.isin(*rules.term_lengths), F.lit(False))


def flag_annual_term(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("annual_term", annual_term(rules))


def clear_same_day_revocation(df: DataFrame) -> DataFrame:
    """A revocation on the activation day itself is void."""
    return df.withColumn(
        "revoked_on",
        F.when(F.col("revoked_on") == F.col("activated_on"), F.lit(None).cast("date"))
        .otherwise(F.col("revoked_on")),
    )


def reactivated_within(rules: Rules = DEFAULT_RULES, revoked: Column | None = None) -> Column:
    """True when a reactivation follows the revocation within the grace period."""
    gap = days_between("reactivated_on", F.col("revoked_on") if revoked is None else revoked)
    return F.coalesce(gap.between(0, rules.reactivation_grace_days), F.lit(False))


def clear_reactivated_revocation(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A revocation followed by a reactivation within the grace period is void."""
    return df.withColumn(
        "revoked_on",
        F.when(reactivated_within(rules), F.lit(None).cast("date")).otherwise(F.col("revoked_on")),
    )




def filter_valid_terms(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows with a valid one-year term, on frames whose dates are parsed."""
    return df.where(
        F.coalesce(F.col("enrolled_on") <= F.col("activated_on"), F.lit(False)) & annual_term(rules)
    )


def clean_snapshots(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw snapshots to CLEAN rows.

    Required fields present, the five dates parsed, void revocations of the
    row cleared (same day, reactivated), and only valid one-year terms kept.
    Every other column passes through unchanged.
    """
    return (
        df.transform(require_fields)
        .transform(parse_dates)
        .transform(clear_same_day_revocation)
        .transform(clear_reactivated_revocation, rules)
        .transform(filter_valid_terms, rules)
    )


def parse_counters(df: DataFrame, cols: Iterable[str] = COUNTERS, scale: int = 2) -> DataFrame:
    """Counter text to doubles rounded to ``scale`` places; unreadable gives 0."""
    return df.withColumns({c: parse_decimal_text(c, scale) for c in cols})


def prefix_counters(df: DataFrame, cols: Iterable[str] = COUNTERS, prefix: str = COUNTER_PREFIX) -> DataFrame:
    """Rename the counters to carry the ``km_`` prefix; values are untouched."""
    return df.withColumnsRenamed({c: prefix + c for c in cols})


def fill_numeric_nulls(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace NULL and NaN by ``value`` in every numeric column."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.na.fill(value, subset=numeric) if numeric else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULLs compare equal."""
    return df.distinct()


def sort_snapshots(df: DataFrame, *order: Column) -> DataFrame:
    """A global sort; pass ``F.col(c).asc_nulls_first()`` or ``desc_nulls_last()`` per column."""
    return df.orderBy(*order)
