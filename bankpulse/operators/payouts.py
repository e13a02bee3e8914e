"""Bonuses paid against bonuses due under an offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_payouts(assignments: DataFrame, topups: DataFrame, payouts: DataFrame, bonus: float = 10.0,
                      least_topup: float = 20.0, days: int = 14) -> DataFrame:
    """One row per user with a payout or a bonus due, with what to claw back or to pay.

    The offer: ``bonus`` if a treated user's first top-up is at least ``least_topup`` and comes less than
    ``days`` days after the assignment. Reversals count as top-ups; users outside the experiment have no variant.
    """
    first = topups.groupBy("user_id").agg(F.min(F.struct("topup_ts", "topup_id", "amount_eur")).alias("f")).select(
        "user_id", F.col("f.topup_ts").alias("first_topup_ts"), F.col("f.amount_eur").alias("first_topup_eur"))
    paid = payouts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_payouts"), F.sum("amount_eur").alias("paid_eur"))
    earned = ((F.col("variant") == "treatment") & (F.col("first_topup_eur") >= least_topup)
              & (F.col("first_topup_ts") < F.col("assigned_ts") + F.make_dt_interval(F.lit(days))))
    due, given = F.col("due_eur"), F.col("paid_eur")
    status = (F.when(F.round(given * 100) == F.round(due * 100), "settled").when(due == 0, "not_due")
              .when(F.col("n_payouts") == 0, "unpaid").when(given > due, "overpaid").otherwise("underpaid"))
    return (assignments.select("user_id", "variant", "assigned_ts").join(paid, "user_id", "full").join(first, "user_id", "left")
            .select("user_id", "variant", "first_topup_ts", "first_topup_eur",
                    F.when(F.coalesce(earned, F.lit(False)), F.lit(float(bonus))).otherwise(F.lit(0.0)).alias("due_eur"),
                    F.coalesce("n_payouts", F.lit(0)).cast("bigint").alias("n_payouts"), F.coalesce("paid_eur", F.lit(0.0)).alias("paid_eur"))
            .where("n_payouts > 0 or due_eur > 0").withColumn("status", status))
