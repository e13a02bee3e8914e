"""Experiment subjects: one row per assignment with covariates, conversion and 60-day outcomes.

Window edges (kept deliberately):
- conversion: first top-up strictly before assignment + 14 days, with no lower bound;
- card transactions: [assigned_ts, assigned_ts + 60 days), repeated ``txn_id`` once;
- subscriptions: months from the assignment's month start and before assigned_ts + 60 days;
- bonus: payouts before assigned_ts + 60 days, no lower bound; redemption is lifetime.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import broadcast_if_small, days, month_start
from .ledger import DEFAULT_RATES, Rates


def _time_bounds(assignments: DataFrame, window_days: int):
    """Earliest assignment and latest assignment + ``window_days``: one scalar aggregate."""
    b = assignments.agg(F.min("assigned_ts").alias("lo"), F.max("assigned_ts").alias("hi")).first()
    if b is None or b["lo"] is None:
        return None
    return b["lo"], b["hi"] + dt.timedelta(days=window_days)


def subject_outcomes(assignments: DataFrame, profile: DataFrame, txns: DataFrame, subs: DataFrame,
                     payouts: DataFrame, conversion_days: int = 14, margin_days: int = 60,
                     rates: Rates = DEFAULT_RATES, key: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per subject: covariates, 14-day conversion, redemption, 60-day usage, bonus and margin.

    ``key`` tells subjects apart. With users in several experiments it is the user and the experiment,
    and each subject has windows of its own.

    The overall assignment time range is read once and pushed into the transaction scan as a
    literal filter, so only the months around the experiment are read. The per-subject window is
    an equi-join on user with a residual time predicate: the subject keys are broadcast when a
    count proves them small, so the transaction table is never shuffled; otherwise a sort-merge
    join runs and AQE splits a hot user. Repeated ``txn_id`` rows are identical copies, so they
    are removed after the join, over the subjects' rows only.
    """
    prof = profile.select("user_id", "channel", "country", "device", "age_band", "signup_month",
                          "first_topup_amount", "first_topup_ts", "bonus_paid_eur")
    subj = assignments.select("user_id", "experiment_id", "variant", "assigned_ts").join(prof, "user_id", "inner")
    end = F.col("assigned_ts") + days(margin_days)

    bounds = _time_bounds(assignments, margin_days)
    if bounds is not None and "txn_month" in txns.columns:  # stored by month: other months' folders are not read
        txns = txns.where(F.col("txn_month").between(*[b.date().replace(day=1) for b in bounds]))
    t = txns.select("txn_id", "user_id", "txn_ts", "amount_eur", "is_fx")
    if bounds is not None:
        t = t.filter((F.col("txn_ts") >= F.lit(bounds[0])) & (F.col("txn_ts") < F.lit(bounds[1])))
    key = list(key)
    keys = broadcast_if_small(subj.select(*key, "assigned_ts"))
    in_win = (t.join(keys, "user_id", "inner")
              .filter((F.col("txn_ts") >= F.col("assigned_ts")) & (F.col("txn_ts") < end))
              .dropDuplicates(["txn_id", *key]))
    card = (in_win.groupBy(*key, month_start("txn_ts").alias("_m"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_eur").alias("_s"),
                 F.sum(F.when(F.col("is_fx"), F.col("amount_eur")).otherwise(0.0)).alias("_fx"))
            .groupBy(*key)
            .agg(F.sum("_n").cast("bigint").alias("n_txns_60d"), F.sum("_s").alias("spend_60d"),
                 F.sum("_fx").alias("fx_60d"), F.count(F.lit(1)).cast("bigint").alias("active_months")))

    s = (subs.select("user_id", "month", "mrr_eur").join(keys, "user_id", "inner")
         .filter((F.to_date("month") >= month_start("assigned_ts")) & (F.col("month") < end))
         .groupBy(*key).agg(F.sum("mrr_eur").alias("sub_60d")))
    p = (payouts.select("user_id", "payout_ts", "amount_eur").join(keys, "user_id", "inner")
         .filter(F.col("payout_ts") < end)
         .groupBy(*key).agg(F.sum("amount_eur").alias("bonus_cost_eur")))

    out = subj.join(card, key, "left").join(s, key, "left").join(p, key, "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    margin = (F.lit(rates.interchange) * z("spend_60d") + F.lit(rates.fx_fee) * z("fx_60d")
              + F.lit(rates.other_fees - rates.variable_cost) * F.coalesce(F.col("active_months"), F.lit(0))
              + z("sub_60d") - z("bonus_cost_eur"))
    return out.select(
        "user_id", "experiment_id", "variant", "assigned_ts", F.to_date("assigned_ts").alias("assigned_date"),
        "channel", "country", "device", "age_band", "signup_month",
        F.coalesce(F.col("first_topup_ts") < F.col("assigned_ts") + days(conversion_days), F.lit(False)).alias("conv_14d"),
        "first_topup_amount",
        (F.col("bonus_paid_eur") > 0).alias("redeemed"),
        F.coalesce(F.col("n_txns_60d"), F.lit(0)).cast("bigint").alias("n_txns_60d"),
        z("spend_60d").alias("spend_60d"),
        margin.alias("margin_60d_eur"),
        z("bonus_cost_eur").alias("bonus_cost_eur"),
    )


def daily_enrolment(subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Subjects assigned and converted per assignment day and arm, within each group of ``by``."""
    return subjects.groupBy(*by, "assigned_date", "variant").agg(
        F.count(F.lit(1)).alias("n_assigned"),
        F.sum(F.when(F.col("conv_14d"), 1).otherwise(0)).cast("bigint").alias("n_converted_14d"))


def conversion_from_facts(assignments: DataFrame, topups: DataFrame, users: DataFrame,
                          deadline_days: int = 14) -> DataFrame:
    """Conversion by arm (every assignment) and by channel and arm (assignments of known users),
    from raw top-ups with an inclusive deadline."""
    first = topups.groupBy("user_id").agg(F.min("topup_ts").alias("_first"))
    a = assignments.select("user_id", "variant", "assigned_ts").join(first, "user_id", "left")
    a = a.withColumn("_conv", F.coalesce(F.col("_first") <= F.col("assigned_ts") + days(deadline_days), F.lit(False)))
    conv = F.avg(F.col("_conv").cast("double")).alias("conv_rate")
    by_arm = a.groupBy("variant").agg(F.count(F.lit(1)).alias("n"), conv) \
        .select(F.lit(None).cast("string").alias("channel"), "variant", "n", "conv_rate")
    by_ch = a.join(users.select("user_id", "channel"), "user_id", "inner") \
        .groupBy("channel", "variant").agg(F.count(F.lit(1)).alias("n"), conv)
    return by_arm.unionByName(by_ch)
