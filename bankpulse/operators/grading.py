"""Grading estimates against known effects and expected values.

Each check joins an estimate to a table of known values (per-subject outcome probabilities,
latent user traits, or any expected result table) and reports pass or fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import with_scalars
from ..functions.ranking import global_rank

TREATED = "treatment"


def effect_recovery(effects: DataFrame, truth: DataFrame, users: DataFrame, segment: str = "channel",
                    tol: float = 0.035) -> DataFrame:
    """True mean effect per segment; passes when the estimate is within ``tol`` and its interval
    covers the truth."""
    true = (truth.join(users.select("user_id", segment), "user_id", "inner")
            .groupBy(segment).agg(F.avg(F.col("p_treatment") - F.col("p_control")).alias("true_effect")))
    est = effects.select(segment, F.col("delta").alias("estimate"), "ci_low", "ci_high")
    out = est.join(true, segment, "left")
    ok = ((F.abs(F.col("estimate") - F.col("true_effect")) <= tol)
          & (F.col("ci_low") <= F.col("true_effect")) & (F.col("true_effect") <= F.col("ci_high")))
    return out.select(segment, "true_effect", "estimate", "ci_low", "ci_high", F.coalesce(ok, F.lit(False)).alias("passed"))


def churn_recovery(churn: DataFrame, traits: DataFrame, users: DataFrame, segment: str = "channel",
                   tol: float = 0.02) -> DataFrame:
    """Fitted monthly churn against the mean true base churn of the segment's spending users."""
    true = (traits.filter(F.col("churn_base").isNotNull()).join(users.select("user_id", segment), "user_id", "inner")
            .groupBy(segment).agg(F.avg("churn_base").alias("true_churn")))
    out = churn.select(segment, F.col("implied_monthly_churn").alias("estimate")).join(true, segment, "left")
    ok = F.abs(F.col("estimate") - F.col("true_churn")) <= tol
    return out.select(segment, "true_churn", "estimate", F.coalesce(ok, F.lit(False)).alias("passed"))


def responder_contrast(truth: DataFrame, traits: DataFrame, value: str = "lambda_effective",
                       ratio: float = 0.85) -> DataFrame:
    """Mean engagement of treated incremental users against everyone the bonus could not move."""
    j = truth.join(traits.select("user_id", value), "user_id", "inner").filter(F.col(value).isNotNull())
    inc = F.col("incremental_potential") & (F.col("variant") == TREATED)
    a = j.agg(F.avg(F.when(inc, F.col(value))).alias("incremental_mean"),
              F.avg(F.when(~F.col("incremental_potential"), F.col(value))).alias("rest_mean"))
    return a.select("incremental_mean", "rest_mean", F.try_divide(F.col("incremental_mean"), F.col("rest_mean")).alias("ratio"),
                    F.coalesce(F.col("incremental_mean") < ratio * F.col("rest_mean"), F.lit(False)).alias("passed"))


def uplift_calibration(scores: DataFrame, truth: DataFrame, tol: float = 0.015) -> DataFrame:
    """Mean predicted against mean true effect over held-out rows."""
    j = scores.filter(F.col("is_eval")).select("user_id", "tau_hat").join(
        truth.select("user_id", (F.col("p_treatment") - F.col("p_control")).alias("_tau")), "user_id", "inner")
    a = j.agg(F.count(F.lit(1)).alias("n"), F.avg("tau_hat").alias("mean_predicted"), F.avg("_tau").alias("mean_true"))
    ok = F.abs(F.col("mean_predicted") - F.col("mean_true")) <= tol
    return a.select("n", "mean_predicted", "mean_true", F.coalesce(ok, F.lit(False)).alias("passed"))


def best_case_profit(profit: DataFrame, truth: DataFrame, policy: DataFrame, points: int = 100) -> DataFrame:
    """Cumulative true profit when treating subjects in order of true profit, at ``points`` even
    shares plus the origin; the best prefix; the share individually profitable; and whether the
    targeting policy agrees that nothing is worth treating."""
    j = profit.select("user_id", "ltv36_eur", "expected_cost").join(
        truth.select("user_id", (F.col("p_treatment") - F.col("p_control")).alias("_tau")), "user_id", "inner")
    j = j.withColumn("_p", F.col("_tau") * F.col("ltv36_eur") - F.col("expected_cost"))
    n = j.count()
    ranked = global_rank(j, [F.desc_nulls_last("_p"), F.col("user_id")], running_sums={"_cum": F.col("_p")},
                         rank_col="_rk")
    spark = j.sparkSession
    grid = spark.createDataFrame([(q / points,) for q in range(points + 1)], "frac double").withColumn(
        "_at", F.when(F.col("frac") == 0, F.lit(0)).otherwise(
            F.greatest(F.lit(1), F.bround(F.col("frac") * F.lit(float(n)), 0).cast("bigint"))))
    at = grid.join(ranked.select("_rk", "_cum"), grid["_at"] == ranked["_rk"], "left").select(
        "frac", F.when(F.col("frac") == 0, F.lit(0.0)).otherwise(F.col("_cum")).alias("cum_profit_eur"))
    summary = ranked.agg(F.max("_cum").alias("best_eur"), F.avg(F.coalesce(F.col("_p") > 0, F.lit(False)).cast("double")).alias("share_profitable"))
    none_positive = policy.agg(F.coalesce(F.max("best_profit_eur") <= 0, F.lit(True)).alias("_np"))
    summary = with_scalars(summary, none_positive).select(
        "best_eur", "share_profitable", ((F.col("best_eur") <= 0) & F.col("_np")).alias("agrees"))
    return with_scalars(at, summary).select("frac", "cum_profit_eur", "best_eur", "share_profitable", "agrees")


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str], column: str, rule: str = "exact",
              tolerance: float = 0.0) -> DataFrame:
    """Compare ``column`` of two tables by key: exact (NULL equals NULL), date within
    ``tolerance`` days, or numeric within an absolute ``tolerance``. One row per matched pair or
    unmatched key, with status pass, fail, missing_actual or missing_expected."""
    keys = list(keys)
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col(column).alias("_av"), F.lit(True).alias("_ina"))
    e = expected.select(*[F.col(k).alias(f"_e_{k}") for k in keys], F.col(column).alias("_ev"), F.lit(True).alias("_ine"))
    cond = None
    for k in keys:
        c = F.col(f"_a_{k}").eqNullSafe(F.col(f"_e_{k}"))
        cond = c if cond is None else cond & c
    j = a.join(e, cond, "full")
    key_vals = [F.coalesce(F.col(f"_a_{k}").cast("string"), F.col(f"_e_{k}").cast("string"), F.lit("")) for k in keys]
    av, ev = F.col("_av"), F.col("_ev")
    if rule == "exact":
        same = av.eqNullSafe(ev)
    elif rule == "date":
        same = F.abs(F.datediff(av.cast("date"), ev.cast("date"))) <= tolerance
    elif rule == "numeric":
        same = F.abs(av.cast("double") - ev.cast("double")) <= tolerance
    else:
        raise ValueError(f"unknown rule {rule!r}")
    status = (F.when(F.col("_ina").isNull(), F.lit("missing_actual")).when(F.col("_ine").isNull(), F.lit("missing_expected"))
              .when(F.coalesce(same, F.lit(False)), F.lit("pass")).otherwise(F.lit("fail")))
    return j.select(F.concat_ws("|", *key_vals).alias("key_text"), av.cast("string").alias("actual_text"),
                    ev.cast("string").alias("expected_text"), status.alias("status"))


def incident_recovery(detected: DataFrame, known: DataFrame, keys: Sequence[str] = ("platform", "doc_type"),
                      max_days: int = 4, max_gap: float = 0.03) -> DataFrame:
    """Match detected incidents with known ones by segment (NULL equals NULL) and grade dates and levels.

    ``known`` has ``keys``, start, end, level_during and level_after. A missed incident and a false alarm
    fail, as does a gap that can't be told.
    """
    keys = list(keys)
    same = reduce(lambda a, b: a & b, [F.col(f"d.{k}").eqNullSafe(F.col(f"k.{k}")) for k in keys])
    j = detected.withColumn("_d", F.lit(True)).alias("d").join(known.withColumn("_k", F.lit(True)).alias("k"), same, "full")
    out = j.select(*[F.when(F.col("_k").isNotNull(), F.col(f"k.{k}")).otherwise(F.col(f"d.{k}")).alias(k) for k in keys],
                   F.col("_k").isNotNull().alias("is_known"), F.col("_d").isNotNull().alias("is_detected"),
                   F.datediff("d.break_date", "k.start").alias("break_gap_days"), F.datediff("d.recovery_date", "k.end").alias("recovery_gap_days"),
                   (F.col("d.level_during") - F.col("k.level_during")).alias("during_gap"),
                   (F.col("d.level_after") - F.col("k.level_after")).alias("after_gap"))
    within = [F.abs(c) <= most for c, most in (("break_gap_days", max_days), ("recovery_gap_days", max_days), ("during_gap", max_gap), ("after_gap", max_gap))]
    return out.withColumn("passed", F.coalesce(reduce(lambda a, b: a & b, within, F.col("is_known") & F.col("is_detected")), F.lit(False)))
