"""Cohort retention, churn fits and unit economics (margin by tenure, LTV, payback).

Work on user rows happens once, in grouped aggregates keyed by cohort and tenure; everything
after that runs on per-(channel, tenure) rows, whose number is bounded by channels x months, so
those windows are small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import broadcast_if_small, month_start
from .changepoint import join_segments

K = "months_since_activation"


def _end(end_month: str):
    return F.lit(end_month).cast("date")


def cohort_sizes(profile: DataFrame, by: str = "channel") -> DataFrame:
    """Activated users per (activation_month, channel)."""
    return (profile.filter(F.col("is_activated"))
            .groupBy("activation_month", by).agg(F.count(F.lit(1)).alias("cohort_size")))


def retention_triangle(profile: DataFrame, ledger: DataFrame, end_month: str = "2026-05-01",
                       by: str = "channel") -> DataFrame:
    """Card-active users over cohort size per cohort and tenure k >= 0 up to ``end_month``.

    The ledger has one row per (user, month), so counting its rows counts distinct users. Cells
    without an active user are absent.
    """
    sizes = cohort_sizes(profile, by)
    active = (ledger.filter((F.col("n_card_txns") > 0) & (F.col(K) >= 0) & F.col("activation_month").isNotNull()
                            & (F.add_months(F.col("activation_month"), F.col(K)) <= _end(end_month)))
              .groupBy("activation_month", by, F.col(K).cast("bigint").alias(K))
              .agg(F.count(F.lit(1)).alias("n_active")))
    out = active.join(sizes, ["activation_month", by], "inner")
    return out.select("activation_month", by, K, "cohort_size", "n_active",
                      (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def retention_curve(triangle: DataFrame, min_cohort: int = 200, max_k: int = 24, by: str = "channel") -> DataFrame:
    """Size-weighted retention per channel and k over cells with cohort_size >= ``min_cohort``."""
    cells = triangle.filter((F.col("cohort_size") >= min_cohort) & (F.col(K) <= max_k))
    active = cells.groupBy(by, F.col(K).alias("k")).agg(F.sum("n_active").cast("bigint").alias("active"),
                                                       F.sum("cohort_size").cast("bigint").alias("total"))
    return active.select(by, "k", "active", "total", (F.col("active") / F.col("total")).alias("retention"))


def retention_curve_filled(triangle: DataFrame, cohorts: DataFrame, min_cohort: int = 200, max_k: int = 24,
                           end_month: str = "2026-05-01", by: str = "channel") -> DataFrame:
    """Retention per channel and k over all cohorts observable at k, those without active users too.

    ``cohorts`` has activation_month, ``by`` and cohort_size. The curve keeps its full denominator
    where a cohort has nobody left, so it is never above that of :func:`retention_curve`.
    """
    cells = (cohorts.filter(F.col("cohort_size") >= min_cohort)
             .withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max_k).cast("bigint"))))
             .filter(F.add_months("activation_month", F.col("k").cast("int")) <= _end(end_month)).alias("c"))
    active = triangle.select("activation_month", by, F.col(K).alias("k"), "n_active").alias("t")
    same = (F.col("c.activation_month") == F.col("t.activation_month")) & F.col(f"c.{by}").eqNullSafe(F.col(f"t.{by}")) & (F.col("c.k") == F.col("t.k"))
    return (cells.join(active, same, "left").groupBy(f"c.{by}", "c.k")
            .agg(F.count(F.lit(1)).alias("n_cohorts"), F.coalesce(F.sum("n_active"), F.lit(0)).cast("bigint").alias("active"),
                 F.sum("cohort_size").cast("bigint").alias("total"))
            .withColumn("retention", F.col("active") / F.col("total")))


def churn_fit(curve: DataFrame, min_k: int = 3, max_k: int = 24, by: str = "channel") -> DataFrame:
    """Per channel: fit ln(retention) = a + b k over min_k <= k <= max_k, retention > 0.

    survival = exp(b), churn = 1 - survival; NULL with fewer than two points or one distinct k.
    """
    pts = curve.filter((F.col("k") >= min_k) & (F.col("k") <= max_k) & (F.col("retention") > 0))
    fit = pts.groupBy(by).agg(F.count(F.lit(1)).alias("n_points"),
                              F.regr_slope(F.log(F.col("retention")), F.col("k").cast("double")).alias("b"),
                              F.count_distinct("k").alias("_nk"))
    chans = curve.select(by).distinct()
    out = chans.join(fit, by, "left")
    ok = (F.col("n_points") >= 2) & (F.col("_nk") >= 2) & F.col("b").isNotNull()
    return out.select(by, F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
                      F.when(ok, F.exp("b")).alias("monthly_survival"),
                      F.when(ok, 1.0 - F.exp("b")).alias("implied_monthly_churn"))


def cohort_heatmap(triangle: DataFrame, min_cohort: int = 200, max_k: int = 24) -> DataFrame:
    """Retention per (activation_month, k) pooled over channels; floor applied after pooling."""
    pooled = (triangle.filter(F.col(K) <= max_k)
              .groupBy("activation_month", F.col(K).alias("k"))
              .agg(F.sum("cohort_size").cast("bigint").alias("cohort_size"), F.sum("n_active").alias("_a")))
    return (pooled.filter(F.col("cohort_size") >= min_cohort)
            .select("activation_month", "k", "cohort_size", (F.col("_a") / F.col("cohort_size")).alias("retention")))


def margin_by_tenure(profile: DataFrame, ledger: DataFrame, costs: DataFrame, end_month: str = "2026-05-01",
                     max_k: int = 29, by: str = "channel") -> DataFrame:
    """Margin per channel and tenure k = 0..max_k over all activated users observable at k.

    Cohorts are counted first (channels x months rows) and only then expanded over k, so the
    spine never grows with the number of users. Margins come from one grouped scan of the ledger.
    """
    sizes = cohort_sizes(profile, by)
    spine = (sizes.withColumn(K, F.explode(F.sequence(F.lit(0), F.lit(max_k))))
             .filter(F.add_months("activation_month", F.col(K)) <= _end(end_month)))
    observable = spine.groupBy(by, F.col(K).cast("bigint").alias(K)).agg(
        F.sum("cohort_size").cast("bigint").alias("n_observable"))
    margins = (ledger.filter((F.col(K) >= 0) & (F.col(K) <= max_k) & (F.col("month") <= _end(end_month)))
               .groupBy(by, F.col(K).cast("bigint").alias(K))
               .agg(F.sum("contribution_margin_eur").alias("margin_sum_eur")))
    cost = broadcast_if_small(costs.select(F.col("channel").alias(by), "cac_eur"))
    out = observable.join(margins, [by, K], "left").join(cost, by, "left")
    out = out.withColumn("margin_sum_eur", F.coalesce("margin_sum_eur", F.lit(0.0)))
    return out.filter(F.col("n_observable") > 0).select(
        by, K, "n_observable", "margin_sum_eur",
        (F.col("margin_sum_eur") / F.col("n_observable")).alias("avg_margin_eur"), "cac_eur")


def cost_per_activation(profile: DataFrame, by: str = "channel") -> DataFrame:
    """Cost per sign-up divided by the activation rate, per channel as stored."""
    g = profile.groupBy(by).agg(F.count(F.lit(1)).alias("n_signups"),
                                F.avg(F.col("is_activated").cast("double")).alias("activation_rate"),
                                F.max("cac_eur").alias("cac_per_signup_eur"))
    return g.withColumn("cac_per_activated_eur", F.try_divide(F.col("cac_per_signup_eur"), F.col("activation_rate")))


def project_ltv(margins: DataFrame, max_k: int = 24, horizon: int = 36, fit_min_k: int = 6,
                by: str = "channel") -> DataFrame:
    """Cumulative margin per activated user to ``max_k``, extended to ``horizon`` by a fitted
    geometric tail ln(m_k) = a + b k over k >= fit_min_k with m_k > 0."""
    obs = margins.filter(F.col(K) <= max_k).select(by, F.col(K).alias("k"), F.col("avg_margin_eur").alias("m"))
    fit_pts = obs.filter((F.col("k") >= fit_min_k) & (F.col("m") > 0))
    fit = fit_pts.groupBy(by).agg(
        F.count(F.lit(1)).alias("_nfit"), F.count_distinct("k").alias("_nk"),
        F.regr_slope(F.log("m"), F.col("k").cast("double")).alias("_b"),
        F.regr_intercept(F.log("m"), F.col("k").cast("double")).alias("_a"),
        F.avg("m").alias("_steady"))
    last = obs.groupBy(by).agg(F.max("k").alias("_last"))
    chans = last.join(fit, by, "left")
    spine = chans.withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(horizon).cast("bigint"))))
    rows = spine.join(obs, [by, "k"], "left")
    good = (F.col("_nfit") >= 2) & (F.col("_nk") >= 2) & F.col("_b").isNotNull()
    projected = F.col("k") > F.col("_last")
    rows = rows.withColumn("margin_eur", F.when(~projected, F.col("m"))
                           .when(good, F.exp(F.col("_a") + F.col("_b") * F.col("k"))))
    w = Window.partitionBy(by).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_cum", F.sum("margin_eur").over(w)).withColumn("_cnt", F.count("margin_eur").over(w))
    rows = rows.withColumn("cum_margin_eur", F.when(F.col("_cnt") == F.col("k") + 1, F.col("_cum")))
    whole = Window.partitionBy(by)
    rows = rows.withColumn("ltv_36m_eur", F.max(F.when(F.col("k") == horizon, F.col("cum_margin_eur"))).over(whole))
    return rows.select(by, "k", "margin_eur", "cum_margin_eur", projected.alias("is_projected"), "ltv_36m_eur",
                       F.when(good, F.col("_steady")).alias("steady_margin_eur"))


def payback(ltv: DataFrame, cpa: DataFrame, by: str = "channel") -> DataFrame:
    """First zero-based k with cumulative margin >= cost per activation; NULL if none."""
    per = ltv.join(cpa.select(by, "cac_per_activated_eur"), by, "left")
    hit = F.when(F.col("cac_per_activated_eur").isNotNull() & (F.col("cum_margin_eur") >= F.col("cac_per_activated_eur")),
                 F.col("k"))
    return per.groupBy(by).agg(F.max("cac_per_activated_eur").alias("cac_per_activated_eur"),
                               F.max("ltv_36m_eur").alias("ltv_36m_eur"),
                               F.min(hit).cast("bigint").alias("payback_month"))


def blended_margin(margins: DataFrame, months: int = 12) -> DataFrame:
    """Sum over k < ``months`` of the pooled margin per observable user."""
    per_k = (margins.filter((F.col(K) >= 0) & (F.col(K) < months)).groupBy(K)
             .agg((F.sum("margin_sum_eur") / F.sum("n_observable")).alias("_avg")))
    return per_k.agg(F.sum("_avg").alias("margin_12m_eur"), F.count(F.lit(1)).cast("bigint").alias("n_months"))


def anchored_retention(txns: DataFrame, users: DataFrame, cohort_start: str = "2025-01-01 00:00:00",
                       cohort_end: str = "2025-07-01 00:00:00", offsets: tuple[int, ...] = (3, 9),
                       by: str = "channel") -> DataFrame:
    """Share of users with a card transaction in [a + m months, a + m + 1 months] (both ends
    inclusive), a being the user's first transaction, for each offset m.

    Transactions are first reduced to one row per (user, day) with that day's first and last
    time. A window spanning whole days holds a transaction iff an interior day has one, the
    start day's last time is >= the start, or the end day's first time is <= the end, so the test
    stays exact while the heaviest user shrinks to one row per active day.
    """
    daily = (txns.groupBy("user_id", F.to_date("txn_ts").alias("_d"))
             .agg(F.min("txn_ts").alias("_lo_ts"), F.max("txn_ts").alias("_hi_ts")))
    first = daily.groupBy("user_id").agg(F.min("_lo_ts").alias("_a"))
    lo_c, hi_c = F.lit(cohort_start).cast("timestamp_ntz"), F.lit(cohort_end).cast("timestamp_ntz")
    cohort = (first.filter((F.col("_a") >= lo_c) & (F.col("_a") <= hi_c))
              .join(users.select("user_id", by), "user_id", "inner"))
    joined = daily.join(cohort.select("user_id", "_a"), "user_id", "inner")
    flags = []
    for m in offsets:
        lo = F.col("_a") + F.make_ym_interval(F.lit(0), F.lit(m))
        hi = F.col("_a") + F.make_ym_interval(F.lit(0), F.lit(m + 1))
        d, dlo, dhi = F.col("_d"), F.to_date(lo), F.to_date(hi)
        hit = (((d > dlo) & (d < dhi)) | ((d == dlo) & (F.col("_hi_ts") >= lo) & (F.col("_lo_ts") <= hi))
               | ((d == dhi) & (F.col("_lo_ts") <= hi) & (F.col("_hi_ts") >= lo)))
        flags.append(F.bool_or(hit).alias(f"_r{m}"))
    per_user = joined.groupBy("user_id").agg(*flags)
    out = cohort.join(per_user, "user_id", "left")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.coalesce(F.col(f"_r{m}"), F.lit(False)).cast("double")).alias(f"ret_m{m}") for m in offsets]
    return out.groupBy(by).agg(*aggs)


def acquisition_profit(profile: DataFrame, ledger: DataFrame, costs: DataFrame, end_month: str) -> DataFrame:
    """What each month's sign-ups per channel cost, what they earned up to ``end_month``, and when that first
    covered the cost (NULL if it has not, or if the channel has no cost)."""
    cohort = ["signup_month", "channel"]
    users = profile.select("user_id", month_start("signup_ts").alias("signup_month"), "channel")
    price = broadcast_if_small(costs.groupBy("channel").agg(F.max("cac_eur").alias("cac_eur")))
    spent = (users.groupBy(*cohort).agg(F.count("*").alias("n_signups")).join(price, "channel", "left")
             .select(*cohort, "n_signups", (F.col("n_signups") * F.col("cac_eur")).alias("cost_eur")))
    earned = (ledger.where(F.col("month") <= F.lit(end_month).cast("date")).select("user_id", "month", "contribution_margin_eur")
              .join(users, "user_id").groupBy(*cohort, "month").agg(F.sum("contribution_margin_eur").alias("earned")))
    so_far = F.sum("earned").over(Window.partitionBy(*cohort).orderBy("month"))
    margin = F.coalesce(F.sum("earned"), F.lit(0.0))
    return (join_segments(spent, earned.withColumn("so_far", so_far), cohort, "left").groupBy(*cohort, "n_signups", "cost_eur")
            .agg(margin.alias("margin_eur"), (margin - F.col("cost_eur")).alias("net_eur"),
                 F.min(F.when(F.col("so_far") >= F.col("cost_eur"), F.col("month"))).alias("break_even_month"))
            .select(*cohort, "n_signups", "cost_eur", "margin_eur", "net_eur", "break_even_month"))
