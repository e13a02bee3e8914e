"""Data-quality checks. Each returns the violating rows, so an empty result means the check passed.

All checks are single-pass filters or aggregates; the referential check pre-aggregates the child
table per key before the anti join, so a key holding a large share of rows is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values (all key columns non-NULL) that occur on more than one row, with ``n_rows``."""
    cols = list(cols)
    keyed = df.select(*cols)
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def count_nulls(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of rows whose ``col`` is NULL (0 when there are none)."""
    return df.agg(F.sum(F.when(F.col(col).isNull(), 1).otherwise(0)).cast("bigint").alias("n_null")) \
        .select(F.coalesce("n_null", F.lit(0).cast("bigint")).alias("n_null"))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def not_allowed(col: str, allowed: Sequence[str]) -> Column:
    """Whether a value is outside ``allowed`` (exact comparison; NULL passes)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(allowed))


def outside(ts: str, start: str, end: str) -> Column:
    """Whether a time lies outside [start, end)."""
    return (F.col(ts) < F.lit(start).cast("timestamp_ntz")) | (F.col(ts) >= F.lit(end).cast("timestamp_ntz"))


def check_values(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Values outside ``allowed`` (exact comparison; NULL passes), with ``n_rows``."""
    return (df.filter(not_allowed(col, allowed))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))


def check_references(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows carrying each."""
    parent_key = parent_key or key
    counts = (child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull())
    return counts.join(parents, key, "left_anti")


def check_window(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Rows whose ``ts`` lies outside [start, end)."""
    return df.filter(outside(ts, start, end))


def balance_statistic(subjects: DataFrame, arm: str = "variant", treated: str = "treatment",
                      control: str = "control") -> DataFrame:
    """One row: arm sizes, the balance statistic abs(n_t - n_c) / sqrt(0.25 n) (twice the usual
    z) and the usual z abs(n_t - n_c) / sqrt(n)."""
    a = F.col(arm)
    counts = subjects.agg(F.sum(F.when(a == treated, 1).otherwise(0)).cast("bigint").alias("n_t"),
                          F.sum(F.when(a == control, 1).otherwise(0)).cast("bigint").alias("n_c"))
    diff = F.abs(F.col("n_t") - F.col("n_c")).cast("double")
    n = (F.col("n_t") + F.col("n_c")).cast("double")
    return counts.select(
        F.coalesce("n_t", F.lit(0).cast("bigint")).alias("n_t"), F.coalesce("n_c", F.lit(0).cast("bigint")).alias("n_c"),
        F.try_divide(diff, F.sqrt(0.25 * n)).alias("statistic"), F.try_divide(diff, F.sqrt(n)).alias("z"))


def check_balance(subjects: DataFrame, limit: float = 4.0, arm: str = "variant") -> DataFrame:
    """The balance row when its statistic exceeds ``limit``; no row otherwise."""
    return balance_statistic(subjects, arm).filter(F.col("statistic") > F.lit(limit))


def check_monotonic(funnel: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Rows where some stage count is strictly greater than the stage before it."""
    conds: list[Column] = [F.col(b) > F.col(a) for a, b in zip(stages, stages[1:])]
    bad = conds[0]
    for c in conds[1:]:
        bad = bad | c
    return funnel.filter(F.coalesce(bad, F.lit(False)))


def check_order(df: DataFrame, earlier: str, later: str, key: str = "user_id") -> DataFrame:
    """Rows with ``later`` set whose ``earlier`` is NULL or strictly after it."""
    e, lt = F.col(earlier), F.col(later)
    return df.filter(lt.isNotNull() & (e.isNull() | (lt < e))).select(key, later, earlier)


def check_eligibility(payouts: DataFrame, assignments: DataFrame, arm: str = "variant",
                      eligible: str = "treatment", key: str = "user_id") -> DataFrame:
    """Payout rows whose user is unassigned or assigned to any arm other than ``eligible``."""
    arms = assignments.select(key, arm)
    joined = payouts.join(arms, key, "left")
    return joined.filter(~F.col(arm).eqNullSafe(F.lit(eligible)))
