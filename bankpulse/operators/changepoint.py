"""Changepoints in daily approval rates, and the incident analysis built on them.

Segments are scanned in parallel: every step is a grouped aggregate or a window partitioned by
segment over days. A series has one row per calendar day, so its length is bounded by the
calendar, not by the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import broadcast_if_small, with_scalars
from ..functions.stats import binomial_loglik, wilson_bounds
from ..session import cut_lineage

SEGMENT = ["platform", "doc_type"]


def join_segments(left: DataFrame, right: DataFrame, keys: Sequence[str] = SEGMENT, how: str = "inner") -> DataFrame:
    """Join on segment keys where NULL matches NULL; the result carries the left keys once.

    The right side's keys are renamed first, so frames derived from the same source join without
    ambiguous column references.
    """
    keys = list(keys)
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_rk{i}" for i in range(len(keys))])


def fill_days(daily: DataFrame, keys: Sequence[str] = SEGMENT, day: str = "decision_date",
              values: Sequence[str] = ("n_decisions", "n_approved")) -> DataFrame:
    """One row per segment and calendar day from its first to its last day, zeros where missing,
    plus ``day_index`` (days since the segment's first day).

    The zero rows are unioned with the observed rows and summed, so NULL segment values group
    together without a null-safe join.
    """
    keys = list(keys)
    bounds = daily.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    zeros = bounds.select(*keys, F.explode(F.sequence("_first", "_last")).alias(day),
                          *[F.lit(0).cast("bigint").alias(v) for v in values])
    both = zeros.unionByName(daily.select(*keys, day, *[F.col(v).cast("bigint").alias(v) for v in values]))
    out = both.groupBy(*keys, day).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
    first = F.min(day).over(Window.partitionBy(*keys))
    return out.withColumn("day_index", F.datediff(F.col(day), first).cast("bigint")).select(
        *keys, day, "day_index", *values)


def scan_changepoint(series: DataFrame, keys: Sequence[str] = SEGMENT, day: str = "decision_date",
                     n: str = "n_decisions", k: str = "n_approved", min_side: int = 21) -> DataFrame:
    """Best single split of each segment's binomial series by likelihood ratio.

    For split t (first day of the new regime), min_side <= t <= L - min_side - 1, the score is
    l(left) + l(right) - l(all). The best split has the highest score, the earliest on ties, and
    must score above 0. Returns keys, n_days, break_date (NULL if none) and score (0 if none).
    The series must be contiguous days with a 0-based ``day_index``.
    """
    keys = list(keys)
    seg = Window.partitionBy(*keys)
    before = Window.partitionBy(*keys).orderBy("day_index").rowsBetween(Window.unboundedPreceding, -1)
    s = (series.withColumn("_len", F.count(F.lit(1)).over(seg))
         .withColumn("_k_all", F.sum(k).over(seg)).withColumn("_n_all", F.sum(n).over(seg))
         .withColumn("_k_pre", F.coalesce(F.sum(k).over(before), F.lit(0)))
         .withColumn("_n_pre", F.coalesce(F.sum(n).over(before), F.lit(0))))
    t = F.col("day_index")
    valid = (t >= min_side) & (t <= F.col("_len") - min_side - 1)
    k_pre, n_pre, k_all, n_all = F.col("_k_pre"), F.col("_n_pre"), F.col("_k_all"), F.col("_n_all")
    score = (binomial_loglik(k_pre, n_pre) + binomial_loglik(k_all - k_pre, n_all - n_pre)
             - binomial_loglik(k_all, n_all))
    s = s.withColumn("_score", F.when(valid, score))
    best = s.groupBy(*keys).agg(
        F.max("_len").cast("bigint").alias("n_days"),
        F.max(F.when(F.col("_score").isNotNull(), F.struct(F.col("_score"), (-t).alias("_neg_t"), F.col(day).alias("_d"))))
        .alias("_best"))
    found = F.col("_best").isNotNull() & (F.col("_best._score") > 0)
    return best.select(*keys, "n_days", F.when(found, F.col("_best._d")).alias("break_date"),
                       F.when(found, F.col("_best._score")).otherwise(F.lit(0.0)).alias("score"))


def _pooled(series: DataFrame, cond: Column, name: str, keys: Sequence[str], n: str, k: str) -> Column:
    return F.try_divide(F.sum(F.when(cond, F.col(k))).cast("double"), F.sum(F.when(cond, F.col(n)))).alias(name)


def all_breaks(series: DataFrame, threshold: float = 25.0, keys: Sequence[str] = SEGMENT, day: str = "decision_date",
               n: str = "n_decisions", k: str = "n_approved", min_side: int = 21) -> DataFrame:
    """Every break of each segment: the days on either side of a break are scanned again until no part
    scores above ``threshold``. Returns keys, break_date, score, the pooled levels between the breaks
    before and after, and the direction. The work is on one row per segment and day."""
    keys = list(keys)
    first = F.min(day).over(Window.partitionBy(*keys))
    parts = cut_lineage(series.select(*keys, day, n, k).withColumn("_from", first))
    breaks = None
    while True:
        days = parts.withColumn("day_index", F.datediff(F.col(day), F.col("_from")).cast("bigint"))
        found = cut_lineage(scan_changepoint(days, [*keys, "_from"], day, n, k, min_side)
                            .filter(F.col("score") > threshold).select(*keys, "_from", "break_date", "score"))
        breaks = found if breaks is None else breaks.unionByName(found)
        if found.isEmpty():
            break
        parts = cut_lineage(join_segments(parts, found.drop("score"), [*keys, "_from"]).withColumn(
            "_from", F.when(F.col(day) >= F.col("break_date"), F.col("break_date")).otherwise(F.col("_from"))).drop("break_date"))
    breaks = breaks.drop("_from")
    dates = breaks.groupBy(*keys).agg(F.sort_array(F.collect_list("break_date")).alias("_dates"))
    period = F.size(F.filter("_dates", lambda x: x <= F.col(day)))
    levels = (join_segments(series.select(*keys, day, n, k), dates, keys).groupBy(*keys, period.alias("_period"), "_dates")
              .agg(F.try_divide(F.sum(k).cast("double"), F.sum(n)).alias("level_after")))
    levels = (levels.withColumn("level_before", F.lag("level_after").over(Window.partitionBy(*keys).orderBy("_period")))
              .filter(F.col("_period") > 0).withColumn("break_date", F.element_at("_dates", F.col("_period"))))
    return join_segments(breaks, levels.select(*keys, "break_date", "level_before", "level_after"), [*keys, "break_date"]).select(
        *keys, "break_date", "score", "level_before", "level_after",
        F.when(F.col("level_after") > F.col("level_before"), F.lit("rise")).otherwise(F.lit("drop")).alias("direction"))


def detect_incidents(series: DataFrame, threshold: float = 25.0, keys: Sequence[str] = SEGMENT,
                     day: str = "decision_date", n: str = "n_decisions", k: str = "n_approved",
                     min_side: int = 21) -> DataFrame:
    """Segments whose best split scores above ``threshold``, with a recovery found by rescanning
    from the break, pooled rates before, during and after, and the direction of the break."""
    keys = list(keys)
    scans = scan_changepoint(series, keys, day, n, k, min_side)
    flagged = scans.filter(F.col("score") > threshold).select(*keys, "break_date", "score")
    flagged = broadcast_if_small(flagged)
    tail = join_segments(series.select(*keys, day, n, k), flagged.select(*keys, "break_date"), keys)
    tail = tail.filter(F.col(day) >= F.col("break_date"))
    tail = tail.withColumn("day_index", F.datediff(F.col(day), F.col("break_date")).cast("bigint")).drop("break_date")
    rescan = (scan_changepoint(tail, keys, day, n, k, min_side)
              .select(*keys, F.col("break_date").alias("_rec"), F.col("score").alias("_rec_score")))
    inc = join_segments(flagged, rescan, keys, "left").select(
        *keys, "break_date", "score",
        F.when(F.col("_rec_score") > threshold, F.col("_rec")).alias("recovery_date"),
        F.when(F.col("_rec_score") > threshold, F.col("_rec_score")).alias("recovery_score"))
    inc = broadcast_if_small(inc)
    j = join_segments(series.select(*keys, day, n, k), inc, keys)
    d, brk, rec = F.col(day), F.col("break_date"), F.col("recovery_date")
    during = (d >= brk) & (rec.isNull() | (d < rec))
    out = j.groupBy(*keys, "break_date", "score", "recovery_date", "recovery_score").agg(
        _pooled(j, d < brk, "level_before", keys, n, k),
        _pooled(j, during, "level_during", keys, n, k),
        _pooled(j, rec.isNotNull() & (d >= rec), "level_after", keys, n, k))
    return out.select(*keys, "break_date", "score", "level_before", "recovery_date", "recovery_score",
                      "level_during", "level_after",
                      F.when(F.col("level_during") < F.col("level_before"), F.lit("drop")).otherwise(F.lit("rise"))
                      .alias("direction"))


def shortfall(series: DataFrame, incidents: DataFrame, keys: Sequence[str] = SEGMENT, day: str = "decision_date",
              n: str = "n_decisions", k: str = "n_approved") -> DataFrame:
    """Approvals lost from the break to the end of the series against the earlier rate:
    the sum of max(level_before x n - k, 0) per day, and the unclipped sum."""
    keys = list(keys)
    inc = broadcast_if_small(incidents.select(*keys, "break_date", "level_before"))
    j = join_segments(series.select(*keys, day, n, k), inc, keys)
    j = j.filter(F.col(day) >= F.col("break_date"))
    gap = F.col("level_before") * F.col(n) - F.col(k)
    return j.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_days"),
                                F.sum(F.greatest(gap, F.lit(0.0))).alias("lost_approvals"),
                                F.sum(gap).alias("net_shortfall"))


def incident_impact(short: DataFrame, profile: DataFrame, margin_12m: DataFrame) -> DataFrame:
    """Lost activations = lost approvals x P(top-up | approved) x P(activated | topped up) among
    the segment's approved users; lost margin = that x the blended twelve-month margin."""
    seg = broadcast_if_small(short.select(*SEGMENT, "lost_approvals"))
    approved = profile.filter(F.col("is_kyc_approved")).select(
        F.col("device").alias("platform"), "doc_type", "has_topup", "is_activated")
    rates = join_segments(approved, seg.select(*SEGMENT), SEGMENT, "left_semi") \
        .groupBy(*SEGMENT).agg(F.avg(F.col("has_topup").cast("double")).alias("p_topup"),
                               F.avg(F.when(F.col("has_topup"), F.col("is_activated").cast("double"))).alias("p_activate"))
    out = join_segments(seg, rates, SEGMENT, "left").select(*SEGMENT, "lost_approvals", "p_topup", "p_activate")
    out = with_scalars(out, margin_12m.select("margin_12m_eur"))
    lost = F.col("lost_approvals") * F.col("p_topup") * F.col("p_activate")
    return out.select(*SEGMENT, "lost_approvals", "p_topup", "p_activate", lost.alias("lost_activations"),
                      "margin_12m_eur", (lost * F.col("margin_12m_eur")).alias("lost_margin_eur"))


def _calendar(releases: DataFrame) -> DataFrame:
    """A row per platform: its dated releases in order, and the steps by which a search halves their range."""
    dated = releases.where(F.col("release_date").isNotNull())
    steps = "reverse(transform(sequence(0, length(bin(size(_releases))) - 1), i -> shiftleft(1, i)))"
    calendar = (dated.groupBy(F.col("platform").alias("_platform"))
                .agg(F.sort_array(F.collect_list(F.struct("release_date", "version"))).alias("_releases"))
                .withColumn("_steps", F.expr(steps)))
    return broadcast_if_small(calendar, counted=dated)


def _released_by(day: Column) -> Column:
    """How many of ``_releases`` came out on or before ``day``."""
    def further(n: Column, step: Column) -> Column:
        return F.when(F.get("_releases", n + step - 1)["release_date"] <= day, n + step).otherwise(n)
    return F.aggregate("_steps", F.lit(0), further)


def attribute_release(incidents: DataFrame, releases: DataFrame) -> DataFrame:
    """Latest same-platform release on or before the break and the recovery, with gaps in days."""
    def latest(event: str) -> list[Column]:
        day = F.col(f"{event}_date")
        release = F.get("_releases", _released_by(day) - 1)
        return [day, release["version"].alias(f"{event}_version"),
                F.datediff(day, release["release_date"]).alias(f"{event}_gap_days")]

    return (incidents.select(*SEGMENT, "break_date", "recovery_date")
            .join(_calendar(releases), F.col("platform") == F.col("_platform"), "left")
            .select(*SEGMENT, *latest("break"), *latest("recovery")))


def reason_shift(reasons: DataFrame, incidents: DataFrame) -> DataFrame:
    """Rejections by reason before and after each break; a month whose first day precedes the
    break counts as before."""
    inc = broadcast_if_small(incidents.select(*SEGMENT, "break_date"))
    j = join_segments(reasons.select(*SEGMENT, "month", "reject_reason", "n_rejections"), inc, SEGMENT)
    period = F.when(F.col("month") < F.col("break_date"), F.lit("before")).otherwise(F.lit("after"))
    return j.groupBy(*SEGMENT, period.alias("period"), "reject_reason").agg(
        F.sum("n_rejections").cast("bigint").alias("n_rejections"))


def rate_series(daily: DataFrame, focus_platform: str = "android", focus_doc: str = "national_id",
                cutoff: str = "2026-05-31", z: float = 1.96, focus_label: str = "android_national_id",
                rest_label: str = "all_other") -> DataFrame:
    """Weekly approval rate of the focus segment against all others, with Wilson bounds."""
    focus = F.coalesce((F.col("platform") == focus_platform) & (F.col("doc_type") == focus_doc), F.lit(False))
    rows = daily.filter(F.col("decision_date") <= F.lit(cutoff).cast("date"))
    g = rows.groupBy(F.trunc("decision_date", "week").alias("week"),
                     F.when(focus, F.lit(focus_label)).otherwise(F.lit(rest_label)).alias("segment")) \
        .agg(F.sum("n_decisions").cast("bigint").alias("n"), F.sum("n_approved").cast("bigint").alias("k"))
    lo, hi = wilson_bounds("k", "n", z)
    return g.select("week", "segment", "n", "k", F.try_divide(F.col("k").cast("double"), F.col("n")).alias("rate"),
                    lo.alias("lo"), hi.alias("hi"))


def version_at(events: DataFrame, releases: DataFrame, behind: int = 0, platform: str = "platform",
               ts: str = "event_ts") -> DataFrame:
    """Tag each event with the release of its platform in force at its date, or ``behind``
    releases earlier, clamped to the first release.

    Each event meets one row, its platform's sorted calendar, and finds its release there by halving, so neither
    rows nor comparisons grow with the length of the calendar. Releases without a date are never in force; an
    event without a date gets the first release.
    """
    release = F.get("_releases", F.greatest(_released_by(F.to_date(F.col(ts))) - 1 - F.lit(behind), F.lit(0)))
    return (events.join(_calendar(releases), F.col(platform) == F.col("_platform"), "left")
            .withColumns({"release_version": release["version"], "release_date": release["release_date"]})
            .drop("_platform", "_releases", "_steps"))


def _loglik(k: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``binomial_loglik`` of whole arrays."""
    p = k / np.maximum(n, 1)
    inner = (k > 0) & (k < n)
    p = np.where(inner, p, 0.5)
    return np.where(inner, k * np.log(p) + (n - k) * np.log1p(-p), 0.0)


def first_alarm(series: DataFrame, threshold: float = 25.0, keys: Sequence[str] = SEGMENT, day: str = "decision_date",
                n: str = "n_decisions", k: str = "n_approved", min_side: int = 21) -> DataFrame:
    """The first day on which ``scan_changepoint``, run over the days known by then, scores above ``threshold``.

    One row per segment with such a day: the break and score found then, pooled rates before and since the break,
    and the approvals missing after the alarm, day by day and net. A segment's days, at most one row per
    calendar day, are replayed in one task.
    """
    keys = list(keys)

    def replay(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values(day, ignore_index=True)
        ks, ns = (np.concatenate([[0], days[c].to_numpy("int64").cumsum()]) for c in (k, n))
        for length in range(2 * min_side + 1, len(days) + 1):
            t = np.arange(min_side, length - min_side)
            scores = (_loglik(ks[t], ns[t]) + _loglik(ks[length] - ks[t], ns[length] - ns[t]) - _loglik(ks[length], ns[length]))
            if scores.max() > threshold:
                best = t[scores.argmax()]
                rate = lambda a, b: (ks[b] - ks[a]) / (ns[b] - ns[a]) if ns[b] > ns[a] else None
                before, after = rate(0, best), days.iloc[length:]
                gap = (before or 0.0) * after[n] - after[k]
                return pd.DataFrame([[*days.loc[0, keys], days.loc[length - 1, day], days.loc[best, day], scores.max(), before,
                                      rate(best, length), gap.clip(lower=0).sum(), gap.sum()]], columns=columns)
        return pd.DataFrame(columns=columns)

    columns = [*keys, "alarm_date", "break_date", "score", "level_before", "level_since", "lost_after", "net_after"]
    types = ["string"] * len(keys) + ["date"] * 2 + ["double"] * 5
    return series.select(*keys, day, n, k).groupBy(*keys).applyInPandas(replay, ", ".join(f"{c} {t}" for c, t in zip(columns, types)))
