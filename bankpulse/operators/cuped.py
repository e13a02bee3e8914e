"""Variance reduction with a control variate (CUPED / CUPAC).

The covariate is a model score learned on users who were approved before the experiment began and
never assigned; subjects are scored with it and the score adjusts the outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import days, month_start, with_scalars
from ..functions.ranking import global_rank
from ..functions.stats import Z95, uniform
from . import models

TREATED, CONTROL = "treatment", "control"


def pre_experiment_cohort(profile: DataFrame, ledger: DataFrame, subjects: DataFrame, embargo_days: int = 0,
                          conversion_days: int = 14, margin_days: int = 60) -> DataFrame:
    """Unassigned users approved before the first assignment (minus an embargo), with their own
    14-day conversion and a margin proxy over months in [approval month, approval + 60 days)."""
    first = subjects.agg(F.min("assigned_ts").alias("_first"))
    users = (with_scalars(profile.filter(F.col("is_kyc_approved") & F.col("assigned_ts").isNull()), first)
             .filter(F.col("kyc_approved_ts") < F.col("_first") - days(embargo_days))
             .select("user_id", "channel", "country", "device", "age_band", "kyc_approved_ts", "first_topup_ts"))
    window = ledger.select("user_id", "month", "contribution_margin_eur").join(
        users.select("user_id", "kyc_approved_ts"), "user_id", "inner")
    in_win = window.filter((F.col("month") >= month_start("kyc_approved_ts"))
                           & (F.col("month").cast("timestamp_ntz") < F.col("kyc_approved_ts") + days(margin_days)))
    margin = in_win.groupBy("user_id").agg(F.sum("contribution_margin_eur").alias("_m"))
    out = users.join(margin, "user_id", "left")
    conv = F.coalesce(F.col("first_topup_ts") < F.col("kyc_approved_ts") + days(conversion_days), F.lit(False))
    return out.select("user_id", "channel", "country", "device", "age_band", "kyc_approved_ts", conv.alias("conv_14d"),
                      F.coalesce("_m", F.lit(0.0)).alias("margin_60d_proxy"))


def covariate_scores(history: DataFrame, subjects: DataFrame, features: Sequence[str] = models.FEATURES,
                     seed: int = 7) -> DataFrame:
    """Conversion probability and margin predicted for every subject by models fit on history."""
    clf = models.fit_classifier(history, "conv_14d", features, seed=seed)
    reg = models.fit_regressor(history, "margin_60d_proxy", features, seed=seed)
    base = subjects.select("user_id", *features)
    scored = models.predict_probability(clf, base, "x_conv", features)
    scored = models.predict_value(reg, scored, "x_margin", features)
    return scored.select("user_id", "x_conv", "x_margin")


def holdout_split(df: DataFrame, key: str = "user_id", test_share: float = 0.25, seed: int = 7) -> DataFrame:
    """Adds ``is_test``: the first ceil(share x N) rows in a seeded hash order of ``key``."""
    n = df.count()
    n_test = int(-(-n * test_share // 1))
    ranked = global_rank(df.withColumn("_u", uniform(seed, F.col(key))), [F.col("_u"), F.col(key)], rank_col="_rk")
    return ranked.withColumn("is_test", F.col("_rk") <= n_test).drop("_u", "_rk")


def auc_by_score(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Area under the ROC curve, ties counted half, from counts per distinct score."""
    per = scored.groupBy(score).agg(F.sum(F.col(label).cast("int")).alias("_pos"),
                                    F.sum(1 - F.col(label).cast("int")).alias("_neg"))
    ranked = global_rank(per, [F.col(score)], running_sums={"_negcum": F.col("_neg")}, rank_col="_r")
    tot = per.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    contrib = ranked.select((F.col("_pos") * (F.col("_negcum") - F.col("_neg") + 0.5 * F.col("_neg"))).alias("_c"))
    s = contrib.agg(F.sum("_c").alias("_s"))
    return with_scalars(s, tot).select(F.try_divide(F.col("_s"), F.col("_P") * F.col("_N")).alias("auc"))


def r_squared(scored: DataFrame, label: str, pred: str) -> DataFrame:
    y, p = F.col(label).cast("double"), F.col(pred)
    m = scored.agg(F.sum((y - p) * (y - p)).alias("_sse"), F.var_pop(y).alias("_v"), F.count(F.lit(1)).alias("_n"))
    return m.select((1.0 - F.try_divide(F.col("_sse"), F.col("_v") * F.col("_n"))).alias("r2"))


def cuped(subjects: DataFrame, y: str, x: str, arm: str = "variant", outcome: str | None = None,
          z: float = Z95) -> DataFrame:
    """Control-variate adjusted difference in means.

    theta = sample cov(y, x) / population var(x), pooled over arms (0 for constant x);
    y' = y - theta (x - mean x). Raw and adjusted differences with SEs from per-arm sample
    variances over n, interval, correlation and variance reduction.
    """
    rows = subjects.filter(F.col(arm).isin(TREATED, CONTROL)).select(
        F.col(arm), F.col(y).cast("double").alias("_y"), F.col(x).cast("double").alias("_x"))
    pooled = rows.agg(F.covar_samp("_y", "_x").alias("_cov"), F.var_pop("_x").alias("_vx"), F.avg("_x").alias("_mx"),
                      F.stddev_samp("_y").alias("_sy"), F.stddev_samp("_x").alias("_sx"))
    pooled = pooled.select("*", F.when(F.col("_vx") > 0, F.col("_cov") / F.col("_vx")).otherwise(F.lit(0.0)).alias("theta"),
                           F.try_divide(F.col("_cov"), F.col("_sy") * F.col("_sx")).alias("rho"))
    adj = with_scalars(rows, pooled.select("theta", "_mx")).withColumn(
        "_ya", F.col("_y") - F.col("theta") * (F.col("_x") - F.col("_mx")))
    t, c = F.col(arm) == TREATED, F.col(arm) == CONTROL
    per = adj.agg(*[f(F.when(cond, F.col(v))).alias(f"_{name}{v}{tag}")
                    for v in ("_y", "_ya") for tag, cond in (("1", t), ("0", c))
                    for name, f in (("m", F.avg), ("v", F.var_samp))],
                  F.sum(F.when(t, 1).otherwise(0)).alias("_n1"), F.sum(F.when(c, 1).otherwise(0)).alias("_n0"))

    def se(v: str):
        return F.sqrt(F.try_divide(F.col(f"_v{v}1"), F.col("_n1")) + F.try_divide(F.col(f"_v{v}0"), F.col("_n0")))

    out = with_scalars(per, pooled.select("theta", "rho"))
    d_raw, d_adj = F.col("_m_y1") - F.col("_m_y0"), F.col("_m_ya1") - F.col("_m_ya0")
    return out.select(F.lit(outcome or y).alias("outcome"), "theta", "rho", d_raw.alias("delta_raw"), se("_y").alias("se_raw"),
                      d_adj.alias("delta_cuped"), se("_ya").alias("se_cuped"), (d_adj - z * se("_ya")).alias("ci_low"),
                      (d_adj + z * se("_ya")).alias("ci_high"),
                      (1.0 - F.try_divide(se("_ya") * se("_ya"), se("_y") * se("_y"))).alias("variance_reduction"))
