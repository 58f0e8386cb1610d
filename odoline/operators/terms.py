"""Terms, counts and completion.

How many terms and revocations a subscription has, and how much of each
yearly term was served.  The aggregate-and-join operators are the
standalone forms; ``attach_counts_by_window`` computes the same figures with
windows so that the whole status job reuses one partitioning by vehicle
instead of three aggregate-and-join pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoline.functions import all_not_null, days_between, order_names
from odoline.model import DEFAULT_RULES, ROW_TIE, SUBSCRIPTION, TERM_STATE, TIE, Rules
from odoline.operators.sequences import WINDOWS


def term_length() -> Column:
    return days_between("expires_on", "activated_on")


def served_columns(columns: Sequence[str]) -> list[str]:
    return order_names(("revoked_on", "activated_on", *TIE), columns, ROW_TIE)


def served_days_from(next_activation: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Uncapped served days given the next row's activation."""
    length = term_length()
    d = days_between("revoked_on", "activated_on")
    revoked = F.when((d >= length) & (d <= rules.late_report_days), length).otherwise(d)
    unrevoked = F.when(next_activation > F.col("expires_on"), length)
    return F.when(F.col("revoked_on").isNotNull(), revoked).otherwise(unrevoked)


def served_days(
    df: DataFrame, keys: Sequence[str] = SUBSCRIPTION, rules: Rules = DEFAULT_RULES, steps=WINDOWS
) -> DataFrame:
    """``next_activation`` and uncapped ``served_days`` per history row.

    Revoked: revocation minus activation, snapped to the term length when
    reported late (up to ``late_report_days``).  Unrevoked: the full term when
    the next row's activation is strictly after expiry, else NULL.
    """
    df = steps.shifted(df, keys, served_columns(df.columns), {"next_activation": ("activated_on", 1, None)})
    return df.withColumn(
        "served_days", served_days_from(F.col("next_activation"), rules)
    )


def cap_served_days(df: DataFrame) -> DataFrame:
    """Unknown served days become 0; more than the term length is capped; no lower bound."""
    return df.withColumn("served_days", F.least(F.coalesce(F.col("served_days"), F.lit(0)), term_length()))


def completion_ratio(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``term_days`` (NULL unless an accepted length) and the served fraction, rounded."""
    length = term_length()
    return df.withColumn("term_days", F.when(length.isin(*rules.term_lengths), length)).withColumn(
        "completion_ratio", F.round(F.col("served_days") / F.col("term_days"), rules.scale)
    )


def term_completion(df: DataFrame, keys: Sequence[str] = TERM_STATE) -> DataFrame:
    """One row per term state: the largest served days and ratio of its rows."""
    return df.groupBy(*keys).agg(
        F.max("term_days").alias("term_days"),
        F.max("served_days").alias("served_days"),
        F.max("completion_ratio").alias("completion_ratio"),
    )


def count_revocations(df: DataFrame, keys: Sequence[str] = SUBSCRIPTION) -> DataFrame:
    """Distinct surviving revocation dates per subscription (revoked ones only)."""
    return df.where(F.col("revoked_on").isNotNull()).groupBy(*keys).agg(
        F.count_distinct("revoked_on").alias("revocation_count")
    )


def count_terms(df: DataFrame, keys: Sequence[str] = SUBSCRIPTION) -> DataFrame:
    """Distinct (enrolled, activated, expires) among unrevoked rows per subscription.

    A group without a plate hash counts 0 terms, as the scheme counts terms
    by plate.
    """
    n = F.count_distinct("enrolled_on", "activated_on", "expires_on")
    return (
        df.where(F.col("revoked_on").isNull())
        .groupBy(*keys)
        .agg(F.when(F.col(keys[0]).isNull(), F.lit(0)).otherwise(n).cast("bigint").alias("term_count"))
    )


def _attach(df: DataFrame, table: DataFrame, keys: Sequence[str], value: str, null_safe: Sequence[str] = ()) -> DataFrame:
    """Left join that never adds rows: ``table`` is unique on ``keys``."""
    right = table.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(value).alias(f"_r_{value}"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}")) if k in null_safe else F.col(k) == F.col(f"_r_{k}")
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys]).withColumnRenamed(f"_r_{value}", f"_attached_{value}")


def attach_revocation_count(df: DataFrame, counts: DataFrame, keys: Sequence[str] = SUBSCRIPTION) -> DataFrame:
    """Revocation count of the row's subscription; 0 for no match or a NULL key column."""
    out = _attach(df, counts, keys, "revocation_count")
    return out.withColumn("revocation_count", F.coalesce("_attached_revocation_count", F.lit(0)).cast("bigint")).drop(
        "_attached_revocation_count"
    )


def attach_term_count(df: DataFrame, counts: DataFrame, keys: Sequence[str] = SUBSCRIPTION) -> DataFrame:
    """Term count of the row's subscription as an int; 0 for no match or a NULL key column."""
    out = _attach(df, counts, keys, "term_count")
    return out.withColumn("term_count", F.coalesce("_attached_term_count", F.lit(0)).cast("int")).drop(
        "_attached_term_count"
    )


def attach_completion(df: DataFrame, completion: DataFrame, keys: Sequence[str] = TERM_STATE) -> DataFrame:
    """Completion ratio of the row's term state; NULL ``revoked_on`` matches NULL."""
    out = _attach(df, completion, keys, "completion_ratio", null_safe=("revoked_on",))
    return out.withColumn("completion_ratio", F.col("_attached_completion_ratio")).drop("_attached_completion_ratio")


def attach_counts_by_join(df: DataFrame, sub_keys: Sequence[str] = SUBSCRIPTION, state_keys: Sequence[str] = TERM_STATE) -> DataFrame:
    """The three attachments as aggregates joined back (the per-row work never groups a hot key)."""
    out = attach_revocation_count(df, count_revocations(df, sub_keys), sub_keys)
    out = attach_term_count(out, count_terms(df, sub_keys), sub_keys)
    completion = term_completion(df, state_keys)
    return attach_completion(out.drop("completion_ratio"), completion, state_keys)


def attach_counts_by_window(df: DataFrame, sub_keys: Sequence[str] = SUBSCRIPTION, state_keys: Sequence[str] = TERM_STATE) -> DataFrame:
    """The three attachments as windows, all of them over one order of each subscription's rows.

    Same values as the join forms: a NULL in any key column (other than
    ``revoked_on``) gives counts 0 and a NULL ratio, as an equi-join would.
    Distinct values are counted by their place in the order.  Sets of them would
    go with every row into the next sort, and the hash of unreadable plates has
    more terms the larger the table is.
    """
    other_state = [k for k in state_keys if k != "revoked_on"]
    term = [k for k in other_state if k not in sub_keys]
    sub = Window.partitionBy(*sub_keys)
    state = Window.partitionBy(*sub_keys, "revoked_on", *term)
    matchable = all_not_null(sub_keys)
    unrevoked = F.col("revoked_on").isNull()
    # Unrevoked rows come first, so their terms are numbered from 1 and they are one place among the dates.
    placed = df.withColumns(
        {
            "_term_place": F.dense_rank().over(sub.orderBy("revoked_on", *term)),
            "_date_place": F.dense_rank().over(sub.orderBy("revoked_on")),
            "completion_ratio": F.when(all_not_null(other_state), F.max("completion_ratio").over(state)),
        }
    )
    terms = F.coalesce(F.max(F.when(unrevoked, F.col("_term_place"))).over(sub), F.lit(0))
    revocations = (F.max("_date_place").over(sub) - F.max(unrevoked.cast("int")).over(sub)).cast("bigint")
    return placed.withColumns(
        {
            "revocation_count": F.when(matchable, revocations).otherwise(F.lit(0).cast("bigint")),
            "term_count": F.when(matchable, terms).otherwise(F.lit(0)),
        }
    ).drop("_term_place", "_date_place")


__all__ = [
    "attach_completion",
    "attach_counts_by_join",
    "attach_counts_by_window",
    "attach_revocation_count",
    "attach_term_count",
    "cap_served_days",
    "completion_ratio",
    "count_revocations",
    "count_terms",
    "served_days",
    "term_completion",
]
