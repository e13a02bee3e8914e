"""Uplift modelling and targeting: stratified split, T-learner, profit scores, ranked groups,
Qini curve, best policy and top-slice economics.

Every global ordering (groups, Qini points, top slice) uses the range-partitioned rank of
``functions.ranking`` instead of an unpartitioned window, so no step gathers the subjects into a
single task; what is aggregated per bucket is bounded by the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import broadcast_if_small, with_scalars
from ..functions.ranking import equal_groups, global_rank
from ..functions.stats import uniform
from . import models

TREATED, CONTROL = "treatment", "control"


def stratified_split(subjects: DataFrame, strata: Sequence[str] = ("variant", "conv_14d"), key: str = "user_id",
                     fraction: float = 0.5, seed: int = 7) -> DataFrame:
    """Repeatable split within strata: each stratum of size m holds out floor(m f) or one more,
    with the total held out ceil(N f) when f = 1/2; membership follows a seeded hash order of
    ``key``, so reruns and input order give the same split."""
    strata = list(strata)
    sizes = subjects.groupBy(*strata).agg(F.count(F.lit(1)).alias("_m")).orderBy(*strata).collect()
    # Per stratum: rows before it in the global order, and how many of its rows are held out.
    n_total = sum(r["_m"] for r in sizes)
    base = {tuple(r[s] for s in strata): int(r["_m"] * fraction) for r in sizes}
    extra = int(-(-n_total * fraction // 1)) - sum(base.values())
    offsets, start = [], 0
    for r in sizes:
        key_vals = tuple(r[s] for s in strata)
        quota = base[key_vals]
        if extra > 0 and r["_m"] * fraction > quota:
            quota += 1
            extra -= 1
        offsets.append((*key_vals, start, quota))
        start += r["_m"]
    spark = subjects.sparkSession
    schema = subjects.select(*strata).schema.add("_start", "long").add("_quota", "long")
    plan = F.broadcast(spark.createDataFrame(offsets, schema))
    order = [F.col(s) for s in strata] + [uniform(seed, F.col(key)), F.col(key)]
    ranked = global_rank(subjects.select(key, *strata), order, rank_col="_rk")
    plan = plan.select(*[F.col(s).alias(f"_s_{s}") for s in strata], "_start", "_quota")
    cond = None
    for s in strata:
        e = F.col(s).eqNullSafe(F.col(f"_s_{s}"))
        cond = e if cond is None else cond & e
    j = ranked.join(plan, cond, "inner")
    within = F.col("_rk") - F.col("_start")
    return j.select(key, *strata, (within <= F.col("_quota")).alias("is_eval"))


def t_learner(subjects: DataFrame, split: DataFrame, arm: str = "variant", y: str = "conv_14d",
              features: Sequence[str] = models.FEATURES, seed: int = 7) -> DataFrame:
    """One boosted classifier per arm on the training rows; tau_hat = p1 - p0 for every subject."""
    base = subjects.select("user_id", *features).join(split.select("user_id", "is_eval"), "user_id", "inner")
    scored = predict_uplift(fit_arms(subjects, split, arm, y, features, seed), base, features)
    return scored.select("user_id", "is_eval", "p1", "p0", "tau_hat")


def fit_arms(subjects: DataFrame, split: DataFrame, arm: str = "variant", y: str = "conv_14d",
             features: Sequence[str] = models.FEATURES, seed: int = 7) -> tuple[PipelineModel, PipelineModel]:
    """Classifiers of the treated and of the control subjects that are not held out."""
    train = subjects.select("user_id", arm, y, *features).join(split.filter(~F.col("is_eval")).select("user_id"), "user_id", "inner")
    return tuple(models.fit_classifier(train.filter(F.col(arm) == a), y, features, seed=seed) for a in (TREATED, CONTROL))


def predict_uplift(arms: tuple[PipelineModel, PipelineModel], users: DataFrame, features: Sequence[str] = models.FEATURES) -> DataFrame:
    """``users`` with p1, p0 and tau_hat = p1 - p0."""
    scored = models.predict_probability(arms[1], models.predict_probability(arms[0], users, "p1", features), "p0", features)
    return scored.withColumn("tau_hat", F.col("p1") - F.col("p0"))


def profit_scores(scores: DataFrame, subjects: DataFrame, ltv: DataFrame, bonus: float = 10.0,
                  segment: str = "channel", arm: str = "variant") -> DataFrame:
    """tau_hat x segment LTV - bonus x segment redemption among treated subjects (both halves)."""
    base = scores.select("user_id", "tau_hat", "is_eval").join(subjects.select("user_id", segment), "user_id", "inner")
    return _with_profit(base, subjects, ltv, bonus, segment, arm).select(
        "user_id", segment, "tau_hat", "ltv36_eur", "expected_cost", "profit_score", "is_eval")


def _with_profit(scored: DataFrame, subjects: DataFrame, ltv: DataFrame, bonus: float, segment: str, arm: str) -> DataFrame:
    cost = subjects.groupBy(segment).agg(
        (F.lit(bonus) * F.avg(F.when(F.col(arm) == TREATED, F.col("redeemed").cast("double")))).alias("expected_cost"))
    out = scored.join(broadcast_if_small(cost), segment, "left").join(
        broadcast_if_small(ltv.select(segment, "ltv36_eur")), segment, "left")
    return out.withColumn("profit_score", F.col("tau_hat") * F.col("ltv36_eur") - F.col("expected_cost"))


def campaign_targets(profile: DataFrame, arms: tuple[PipelineModel, PipelineModel], subjects: DataFrame, ltv: DataFrame,
                     bonus: float = 10.0, segment: str = "channel", arm: str = "variant") -> DataFrame:
    """Approved users who never topped up and were in no experiment, scored with the models of an experiment;
    ``is_target`` marks those whose expected value exceeds the expected bonus."""
    users = profile.filter(F.col("is_kyc_approved") & ~F.col("has_topup") & F.col("assigned_ts").isNull())
    scored = predict_uplift(arms, users.select("user_id", *models.FEATURES))
    return _with_profit(scored, subjects, ltv, bonus, segment, arm).select(
        "user_id", segment, "tau_hat", "ltv36_eur", "expected_cost", "profit_score",
        F.coalesce(F.col("profit_score") > 0, F.lit(False)).alias("is_target"))


def campaign_summary(targets: DataFrame, segment: str = "channel") -> DataFrame:
    """Candidates, targets, and the targets' expected cost and profit per channel."""
    total = lambda c: F.coalesce(F.sum(F.when(F.col("is_target"), F.col(c))), F.lit(0.0))
    return targets.groupBy(segment).agg(
        F.count("*").alias("n_candidates"), F.sum(F.col("is_target").cast("long")).alias("n_targets"),
        total("expected_cost").alias("expected_cost_eur"), total("profit_score").alias("expected_profit_eur"))


def _lift_aggs(arm: str, y: str) -> list[Column]:
    t, c = F.col(arm) == TREATED, F.col(arm) == CONTROL
    yv = F.col(y).cast("int") == 1

    def cnt(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return [cnt(t).alias("n_treatment"), cnt(t & yv).alias("_k1"), cnt(c).alias("n_control"), cnt(c & yv).alias("_k0")]


def _lift(n1: Column, k1: Column, n0: Column, k0: Column) -> tuple[Column, Column]:
    n1d, n0d = n1.cast("double"), n0.cast("double")
    p1, p0 = k1 / n1d, k0 / n0d
    both = (n1 > 0) & (n0 > 0)
    return F.when(both, p1 - p0), F.when(both, F.sqrt(p1 * (1 - p1) / n1d + p0 * (1 - p0) / n0d))


def uplift_groups(scored: DataFrame, subjects: DataFrame, ranking: str, groups: int = 10, bonus: float = 10.0,
                  arm: str = "variant", y: str = "conv_14d", segment: str = "channel") -> DataFrame:
    """Held-out subjects cut into ``groups`` equal groups by descending ``ranking`` score (ties to
    the smaller user id), with observed lift, redemption, LTV and profit per group."""
    rows = scored.filter(F.col("is_eval")).select("user_id", "tau_hat", "ltv36_eur", F.col(ranking).alias("_score")) \
        .join(subjects.select("user_id", arm, y, "redeemed", segment), "user_id", "inner")
    n = rows.count()
    ranked = global_rank(rows, [F.desc_nulls_last("_score"), F.col("user_id")], rank_col="_rk")
    g = ranked.withColumn("grp", equal_groups(F.col("_rk"), max(n, 1), groups))
    t = F.col(arm) == TREATED
    agg = g.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), *_lift_aggs(arm, y), F.avg("tau_hat").alias("tau_hat_mean"),
                               F.avg(F.when(t, F.col("redeemed").cast("double"))).alias("redemption"),
                               F.avg("ltv36_eur").alias("avg_ltv36_eur"))
    uplift, se = _lift(F.col("n_treatment"), F.col("_k1"), F.col("n_control"), F.col("_k0"))
    agg = agg.withColumn("uplift", uplift).withColumn("se", se)
    profit = F.when(F.col("uplift").isNotNull(),
                    F.col("uplift") * F.col("avg_ltv36_eur") - F.lit(bonus) * F.coalesce(F.col("redemption"), F.lit(0.0)))
    counts = g.groupBy("grp", segment).agg(F.count(F.lit(1)).alias("_c"))
    pick = Window.partitionBy("grp").orderBy(F.desc("_c"), F.asc_nulls_last(segment))
    top = counts.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1).select(
        "grp", F.col(segment).alias("top_channel"))
    out = agg.join(top, "grp", "left")
    return out.select(F.lit(ranking).alias("ranking"), F.col("grp").cast("int").alias("grp"), "n", "n_treatment",
                      "n_control", "tau_hat_mean", "uplift", "se", "redemption", "avg_ltv36_eur",
                      profit.alias("profit_per_user_eur"), "top_channel")


def qini(scored: DataFrame, subjects: DataFrame, step: float = 0.05, arm: str = "variant", y: str = "conv_14d",
         score: str = "tau_hat") -> DataFrame:
    """Incremental conversions in the top m = round(qN) held-out rows against random targeting."""
    rows = scored.filter(F.col("is_eval")).select("user_id", F.col(score).alias("_score")) \
        .join(subjects.select("user_id", arm, y), "user_id", "inner")
    n = rows.count()
    n_points = int(round(1.0 / step))
    qs = [round(step * (i + 1), 10) for i in range(n_points)]
    spark = rows.sparkSession
    grid = spark.createDataFrame([(i, q) for i, q in enumerate(qs)], "i int, q double").withColumn(
        "m", F.bround(F.col("q") * F.lit(float(n)), 0).cast("bigint"))
    ms = [r["m"] for r in grid.orderBy("i").collect()]
    ranked = global_rank(rows, [F.desc_nulls_last("_score"), F.col("user_id")], rank_col="_rk")
    thresholds = F.array(*[F.lit(m) for m in ms])
    bucket = F.size(F.filter(thresholds, lambda m: m < F.col("_rk")))
    per = ranked.withColumn("i", bucket.cast("int")).groupBy("i").agg(*_lift_aggs(arm, y))
    cum_w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = grid.join(per, "i", "left").na.fill(0, ["n_treatment", "_k1", "n_control", "_k0"])
    for c in ("n_treatment", "_k1", "n_control", "_k0"):
        j = j.withColumn(f"c{c}", F.sum(c).over(cum_w))
    total = per.agg(*[F.sum(c).alias(f"t{c}") for c in ("n_treatment", "_k1", "n_control", "_k0")])
    j = with_scalars(j, total)
    up_top, _ = _lift(F.col("cn_treatment"), F.col("c_k1"), F.col("cn_control"), F.col("c_k0"))
    up_all, _ = _lift(F.col("tn_treatment"), F.col("t_k1"), F.col("tn_control"), F.col("t_k0"))
    j = j.select("i", "q", "m", (up_top * F.col("m")).alias("incremental"), (up_all * F.col("m")).alias("baseline"))
    j = j.withColumn("gap", F.col("incremental") - F.col("baseline"))
    trap = (F.col("gap") + F.lag("gap").over(Window.orderBy("i"))) / 2.0 * F.lit(step)
    area = F.sum(trap).over(Window.partitionBy())
    return j.withColumn("qini_area", area).select("q", "m", "incremental", "baseline", "gap", "qini_area")


def best_policy(groups: DataFrame) -> DataFrame:
    """Per ranking: the first group prefix with the strictly highest positive cumulative profit."""
    g = groups.filter(F.col("profit_per_user_eur").isNotNull())
    w = Window.partitionBy("ranking").orderBy("grp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("_cum", F.sum(F.col("profit_per_user_eur") * F.col("n")).over(w))
    best = g.filter(F.col("_cum") > 0).groupBy("ranking").agg(
        F.max(F.struct(F.col("_cum"), (-F.col("grp")).alias("_ng"))).alias("_b"))
    rankings = groups.select("ranking").distinct()
    anyp = groups.agg(F.coalesce(F.bool_or(F.col("profit_per_user_eur") > 0), F.lit(False)).alias("any_profitable_group"))
    out = with_scalars(rankings.join(best, "ranking", "left"), anyp)
    return out.select("ranking", F.coalesce(-F.col("_b._ng") / 10.0, F.lit(0.0)).alias("best_frac"),
                      F.coalesce(F.col("_b._cum"), F.lit(0.0)).alias("best_profit_eur"), "any_profitable_group")


def top_slice_economics(scored: DataFrame, subjects: DataFrame, fraction: float = 0.3, bonus: float = 10.0,
                        arm: str = "variant", y: str = "conv_14d") -> DataFrame:
    """Lift, SE, value and cost per user in the top share by tau_hat, beside all held-out rows."""
    rows = scored.filter(F.col("is_eval")).select("user_id", "tau_hat", "ltv36_eur") \
        .join(subjects.select("user_id", arm, y, "redeemed"), "user_id", "inner")
    n = rows.count()
    top_n = rows.sparkSession.range(1).select(F.bround(F.lit(fraction * n), 0).cast("bigint").alias("m")).first()["m"]
    ranked = global_rank(rows, [F.desc_nulls_last("tau_hat"), F.col("user_id")], rank_col="_rk")
    tagged = ranked.withColumn("_top", F.col("_rk") <= F.lit(top_n))
    t = F.col(arm) == TREATED

    def summary(df: DataFrame, label: str) -> DataFrame:
        a = df.agg(F.count(F.lit(1)).alias("n"), *_lift_aggs(arm, y), F.avg("ltv36_eur").alias("_ltv"),
                   F.avg(F.when(t, F.col("redeemed").cast("double"))).alias("_red"))
        up, se = _lift(F.col("n_treatment"), F.col("_k1"), F.col("n_control"), F.col("_k0"))
        return a.select(F.lit(label).alias("slice"), "n", up.alias("uplift"), se.alias("se"),
                        (up * F.col("_ltv")).alias("value_per_user_eur"), (F.lit(bonus) * F.col("_red")).alias("cost_per_user_eur"))

    return summary(tagged.filter(F.col("_top")), "top").unionByName(summary(tagged, "all"))
