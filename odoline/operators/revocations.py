"""Repair of false revocations.

Boxes report spurious revocations: repeats of one real revocation on every
later row of a term, bursts while the vehicle keeps moving, and revocations
that are really renewals.  The rules below clear them per subscription.
Each rule only ever turns ``revoked_on`` into NULL.

Rows of a subscription are ordered by revocation date (NULLs first) with
the load columns as tie-breakers; ``lag``/``lead`` therefore pick a
repeatable neighbour, while the RANGE-frame aggregate of
``earliest_enrollment`` deliberately includes ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoline.functions import days_between, order_names
from odoline.model import DEFAULT_RULES, ROW_TIE, SUBSCRIPTION, TIE, Rules
from odoline.operators.sequences import WINDOWS


def _null_date() -> Column:
    return F.lit(None).cast("date")


def flag_revocation(df: DataFrame) -> DataFrame:
    """``revocation_flag`` 1 when the row is revoked, else 0."""
    return df.withColumn("revocation_flag", F.col("revoked_on").isNotNull().cast("int"))


def revocation_columns(columns: Sequence[str]) -> list[str]:
    return order_names(("revoked_on", *TIE), columns, ROW_TIE)






def _debounced(prev_revoked: Column, rules: Rules) -> Column:
    return F.col("revoked_on").isNotNull() & (days_between("revoked_on", prev_revoked) <= rules.debounce_days)


def _moving(prev_lifetime: Column) -> Column:
    return F.col("revoked_on").isNotNull() & (F.col("km_lifetime") > prev_lifetime)


def debounce_revocations(
    df: DataFrame, keys: Sequence[str] = SUBSCRIPTION, rules: Rules = DEFAULT_RULES, steps=WINDOWS
) -> DataFrame:
    """Clear a revocation at most ``debounce_days`` after the previous row's revocation."""
    df = steps.shifted(df, keys, revocation_columns(df.columns), {"_prev_revoked_on": ("revoked_on", -1, None)})
    cleared = F.coalesce(_debounced(F.col("_prev_revoked_on"), rules), F.lit(False))
    return df.withColumn("revoked_on", F.when(cleared, _null_date()).otherwise(F.col("revoked_on"))).drop(
        "_prev_revoked_on"
    )


def clear_revocation_if_moving(df: DataFrame, keys: Sequence[str] = SUBSCRIPTION, steps=WINDOWS) -> DataFrame:
    """Clear a revocation when lifetime distance grew since the previous row."""
    df = steps.shifted(df, keys, revocation_columns(df.columns), {"_prev_km_lifetime": ("km_lifetime", -1, None)})
    cleared = F.coalesce(_moving(F.col("_prev_km_lifetime")), F.lit(False))
    return df.withColumn("revoked_on", F.when(cleared, _null_date()).otherwise(F.col("revoked_on"))).drop(
        "_prev_km_lifetime"
    )


def debounce_and_moving(
    df: DataFrame,
    keys: Sequence[str] = SUBSCRIPTION,
    rules: Rules = DEFAULT_RULES,
    keep_flags: bool = False,
    steps=WINDOWS,
) -> DataFrame:
    """Both rules in one projection, each reading the uncleared previous row.

    Applying them one after the other would re-sort on a column the first
    one changed and give another answer.  With ``keep_flags`` the result also
    says which rule fired (``debounce_fired``, ``moving_fired``).
    """
    prev = {"_prev_revoked_on": ("revoked_on", -1, None), "_prev_km_lifetime": ("km_lifetime", -1, None)}
    flagged = steps.shifted(df, keys, revocation_columns(df.columns), prev).withColumns(
        {
            "debounce_fired": F.coalesce(_debounced(F.col("_prev_revoked_on"), rules), F.lit(False)),
            "moving_fired": F.coalesce(_moving(F.col("_prev_km_lifetime")), F.lit(False)),
        }
    )
    cleared = F.col("debounce_fired") | F.col("moving_fired")
    out = flagged.withColumn("revoked_on", F.when(cleared, _null_date()).otherwise(F.col("revoked_on")))
    out = out.drop("_prev_revoked_on", "_prev_km_lifetime")
    return out if keep_flags else out.drop("debounce_fired", "moving_fired")


def earliest_enrollment(df: DataFrame, keys: Sequence[str] = SUBSCRIPTION, steps=WINDOWS) -> DataFrame:
    """Replace ``enrolled_on`` by its running minimum in revocation order.

    The RANGE frame makes every unrevoked row see all unrevoked rows, and a
    revoked row additionally see rows revoked on or before its date.
    """
    return steps.running(df, keys, "revoked_on", {"enrolled_on": ("min", "enrolled_on")})


def term_columns(columns: Sequence[str]) -> list[str]:
    return order_names(("activated_on", "revoked_on", *TIE), columns, ROW_TIE)


def clear_revocation_at_renewal(df: DataFrame, keys: Sequence[str] = SUBSCRIPTION, steps=WINDOWS) -> DataFrame:
    """Clear a revocation dated on the next row's activation: a renewal, not a revocation."""
    df = steps.shifted(df, keys, term_columns(df.columns), {"_next_activated_on": ("activated_on", 1, None)})
    cleared = F.col("revoked_on") == F.col("_next_activated_on")
    return df.withColumn("revoked_on", F.when(cleared, _null_date()).otherwise(F.col("revoked_on"))).drop(
        "_next_activated_on"
    )


def repair_history(
    df: DataFrame, keys: Sequence[str] = SUBSCRIPTION, rules: Rules = DEFAULT_RULES, keep_flags: bool = False, steps=WINDOWS
) -> DataFrame:
    """Clean rows with ``km_lifetime`` to HISTORY rows, rules applied in order."""
    return (
        df.transform(debounce_and_moving, keys, rules, keep_flags, steps)
        .transform(earliest_enrollment, keys, steps)
        .transform(clear_revocation_at_renewal, keys, steps)
    )


def revocation_outcomes(history: DataFrame, reported: str = "reported_revocation", keys: Sequence[str] = SUBSCRIPTION) -> DataFrame:
    """Each surviving revocation of a subscription with the first reactivation reported along with it.

    ``history`` has repaired rows that still carry the revocation as it was
    ``reported``.  A row tells two things: that its repaired revocation
    stands, and that the reported one was followed by a reactivation.  Both
    are brought together by the date alone, in one grouping.
    """
    nothing = _null_date()
    followed = F.when(F.col("reactivated_on") >= F.col(reported), F.col("reactivated_on"))
    told = F.array(
        F.struct(F.col("revoked_on").alias("on"), F.lit(True).alias("stands"), nothing.alias("until")),
        F.struct(F.col(reported).alias("on"), F.lit(False).alias("stands"), followed.alias("until")),
    )
    facts = history.select(*keys, F.explode(told).alias("fact")).where(F.col("fact.on").isNotNull())
    pairs = facts.groupBy(*keys, F.col("fact.on").alias("revoked_on")).agg(
        F.max("fact.stands").alias("stands"), F.min("fact.until").alias("reactivated_on")
    )
    return pairs.where("stands").drop("stands").withColumn("days_without_service", days_between("reactivated_on", "revoked_on"))
