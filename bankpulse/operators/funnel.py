"""Onboarding funnel: per-user milestones, the wide user table, submissions and funnel exports.

Stages are independent first occurrences: a later stage may exist without an earlier one, so the
order of stages is never enforced. Repeated event rows (same ``event_id``) are copies; first/last
times and lexical maxima are unaffected by copies, and counts use distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import broadcast_if_small, count_if, month_start

# Event types of the onboarding log, mapped to the milestone column each one sets.
STAGE_EVENTS = [
    ("signup_start", "signup_ts"),
    ("email_verified", "email_verified_ts"),
    ("kyc_start", "kyc_start_ts"),
    ("kyc_doc_submitted", "first_doc_submitted_ts"),
    ("kyc_approved", "kyc_approved_ts"),
    ("kyc_rejected", "kyc_rejected_ts"),
]
SUBMITTED, APPROVED, REJECTED = "kyc_doc_submitted", "kyc_approved", "kyc_rejected"

# Funnel stages in order with the user-table flag each one counts.
FUNNEL_STAGES = [
    ("n_signups", None),
    ("n_email_verified", "is_email_verified"),
    ("n_kyc_started", "is_kyc_started"),
    ("n_doc_submitted", "is_doc_submitted"),
    ("n_kyc_approved", "is_kyc_approved"),
    ("n_first_topup", "has_topup"),
    ("n_activated", "is_activated"),
]


def milestones(events: DataFrame, key: str = "user_id", ts: str = "event_ts", kind: str = "event_type",
               event_id: str = "event_id") -> DataFrame:
    """Per user: first time of each event type, distinct submissions, latest submitted version,
    greatest document type and reject reason.

    One partial+final aggregate keyed by user; event types compare exactly.
    """
    k, t = F.col(kind), F.col(ts)
    aggs = [F.min(F.when(k == name, t)).alias(col) for name, col in STAGE_EVENTS]
    version_order = F.when((k == SUBMITTED) & F.col("app_version").isNotNull(), F.struct(t, F.col(event_id)))
    aggs += [
        F.count_distinct(F.when(k == SUBMITTED, F.col(event_id))).cast("bigint").alias("n_kyc_attempts"),
        F.max("doc_type").alias("doc_type"),
        F.max_by(F.col("app_version"), version_order).alias("app_version"),
        F.max("reject_reason").alias("reject_reason"),
    ]
    return events.groupBy(key).agg(*aggs)


def first_event(facts: DataFrame, key: str, ts: str, out_ts: str, carry: str | None = None,
                out_carry: str | None = None, tiebreak: str | None = None) -> DataFrame:
    """Earliest fact per key, optionally carrying one value of that earliest row (ties to the
    smaller ``tiebreak``)."""
    aggs = [F.min(ts).alias(out_ts)]
    if carry:
        order = F.struct(F.col(ts), F.col(tiebreak)) if tiebreak else F.col(ts)
        aggs.append(F.min_by(F.col(carry), order).alias(out_carry or carry))
    return facts.groupBy(key).agg(*aggs)


def funnel_stages(events: DataFrame, topups: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per user present in the event log: milestones plus first top-up and first card
    transaction. Users without events are absent even if they have money rows."""
    stages = milestones(events)
    first_topup = first_event(topups, "user_id", "topup_ts", "first_topup_ts", "amount_eur",
                              "first_topup_amount", "topup_id")
    first_txn = first_event(txns, "user_id", "txn_ts", "first_card_txn_ts")
    out = stages.join(first_topup, "user_id", "left").join(first_txn, "user_id", "left")
    return out.select(
        "user_id", "signup_ts", "email_verified_ts", "kyc_start_ts", "first_doc_submitted_ts",
        "n_kyc_attempts", "doc_type", "app_version", "kyc_approved_ts", "kyc_rejected_ts", "reject_reason",
        F.col("kyc_approved_ts").isNotNull().alias("is_kyc_approved"),
        "first_topup_ts", "first_topup_amount", "first_card_txn_ts",
    )


def user_profile(users: DataFrame, stages: DataFrame, assignments: DataFrame, payouts: DataFrame,
                 costs: DataFrame) -> DataFrame:
    """One wide row per sign-up: acquisition context, onboarding flags, activation, arm, cost, bonus.

    Money facts are pre-aggregated per user before the joins; the cost lookup is broadcast after
    a size check.
    """
    bonus = payouts.groupBy("user_id").agg(F.sum("amount_eur").alias("bonus_paid_eur"))
    arm = assignments.select("user_id", "experiment_id", "variant", "assigned_ts")
    cost = broadcast_if_small(costs.select("channel", "cac_eur"))
    u = users.select("user_id", "signup_ts", "channel", "country", "device", "age_band")
    joined = (u.join(stages.drop("signup_ts"), "user_id", "left")
              .join(arm, "user_id", "left")
              .join(bonus, "user_id", "left")
              .join(cost, "channel", "left"))
    return joined.select(
        "user_id", "signup_ts",
        F.to_date("signup_ts").alias("signup_date"), month_start("signup_ts").alias("signup_month"),
        "channel", "country", "device", "age_band", "cac_eur",
        F.col("email_verified_ts").isNotNull().alias("is_email_verified"),
        F.col("kyc_start_ts").isNotNull().alias("is_kyc_started"),
        F.col("first_doc_submitted_ts").isNotNull().alias("is_doc_submitted"),
        "is_kyc_approved", "kyc_approved_ts", "kyc_rejected_ts", "n_kyc_attempts", "doc_type",
        F.col("app_version").alias("kyc_app_version"), "reject_reason",
        "first_topup_ts", "first_topup_amount",
        F.col("first_topup_ts").isNotNull().alias("has_topup"),
        F.col("first_card_txn_ts").alias("activation_ts"),
        F.col("first_card_txn_ts").isNotNull().alias("is_activated"),
        month_start("first_card_txn_ts").alias("activation_month"),
        "experiment_id", "variant", "assigned_ts",
        F.coalesce(F.col("bonus_paid_eur"), F.lit(0.0)).alias("bonus_paid_eur"),
    )


def user_outcomes(events: DataFrame) -> DataFrame:
    """The user's final onboarding outcome: any approval, greatest reject reason, decision time."""
    k, t = F.col("event_type"), F.col("event_ts")
    agg = events.groupBy("user_id").agg(
        F.bool_or(k == APPROVED).alias("is_kyc_approved"),
        F.max("reject_reason").alias("reject_reason"),
        F.min(F.when(k == APPROVED, t)).alias("_approved"),
        F.min(F.when(k == REJECTED, t)).alias("_rejected"),
    )
    return agg.select("user_id", "is_kyc_approved", "reject_reason",
                      F.coalesce("_approved", "_rejected").alias("decision_ts"))


def attempt_facts(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per distinct submission event of a known user, with the user's context and final
    outcome. Copies share their ``event_id``, so submissions are de-duplicated on it alone: that
    exchange is balanced even when one user holds a large share of the rows, and the joins on
    ``user_id`` that follow are left to adaptive execution, which splits a skewed partition."""
    subs = (events.filter(F.col("event_type") == SUBMITTED)
            .select("event_id", "user_id", "event_ts", "attempt", "doc_type", "app_version")
            .dropDuplicates(["event_id"]))
    ctx = users.select("user_id", F.col("device").alias("platform"), "channel", "country")
    out = subs.join(ctx, "user_id", "inner").join(user_outcomes(events), "user_id", "left")
    return out.select("event_id", "user_id", "event_ts", F.to_date("event_ts").alias("event_date"), "attempt",
                      "doc_type", "app_version", "platform", "channel", "country",
                      F.coalesce("is_kyc_approved", F.lit(False)).alias("is_kyc_approved"),
                      "reject_reason", "decision_ts")


def funnel_counts(profile: DataFrame, by: tuple[str, ...] = ("signup_month", "channel", "device")) -> DataFrame:
    """Users reaching each of the seven stages per group (groups exactly as stored)."""
    aggs = [F.count(F.lit(1)).alias("n_signups")]
    aggs += [count_if(F.col(flag)).alias(name) for name, flag in FUNNEL_STAGES[1:]]
    return profile.groupBy(*by).agg(*aggs)


def decision_counts(profile: DataFrame) -> DataFrame:
    """Decisions and approvals per decision day, platform and document type; undecided users are
    left out and each user counts once, on the day of the final decision."""
    decided = (profile.filter(F.col("is_doc_submitted"))
               .withColumn("_d", F.coalesce("kyc_approved_ts", "kyc_rejected_ts"))
               .filter(F.col("_d").isNotNull()))
    return decided.groupBy(F.to_date("_d").alias("decision_date"), F.col("device").alias("platform"),
                           "doc_type").agg(F.count(F.lit(1)).alias("n_decisions"),
                                           count_if(F.col("is_kyc_approved")).alias("n_approved"))


def reason_counts(profile: DataFrame) -> DataFrame:
    """Rejected users per month of first rejection, platform, document type and reason."""
    rej = profile.filter(F.col("kyc_rejected_ts").isNotNull())
    return rej.groupBy(month_start("kyc_rejected_ts").alias("month"), F.col("device").alias("platform"),
                       "doc_type", "reject_reason").agg(F.count(F.lit(1)).alias("n_rejections"))


def last_attempt_rates(events: DataFrame, users: DataFrame, focus_device: str = "android",
                       focus_doc: str = "national_id", since: str = "2025-08-01") -> DataFrame:
    """Approval rate of a focus segment against the rest, by month of each user's last submission.

    Counts users with a decision event and a users row; the last submission's document type
    (ties to the larger event id) defines the segment.
    """
    k, t = F.col("event_type"), F.col("event_ts")
    per_user = events.groupBy("user_id").agg(
        F.max(F.when(k == SUBMITTED, t)).alias("last_ts"),
        F.max_by(F.col("doc_type"), F.when(k == SUBMITTED, F.struct(t, F.col("event_id")))).alias("last_doc"),
        F.bool_or(k == APPROVED).alias("approved"),
        F.bool_or(k.isin(APPROVED, REJECTED)).alias("decided"),
    ).filter(F.col("decided") & (F.col("last_ts") >= F.lit(since).cast("timestamp_ntz")))
    joined = per_user.join(users.select("user_id", "device"), "user_id", "inner")
    focus = (F.col("device") == focus_device) & (F.col("last_doc") == focus_doc)
    focus = F.coalesce(focus, F.lit(False))
    appr = F.col("approved").cast("double")
    return joined.groupBy(month_start("last_ts").alias("month")).agg(
        F.avg(F.when(focus, appr)).alias("focus_rate"),
        F.avg(F.when(~focus, appr)).alias("rest_rate"),
    )


def rank_reasons(events: DataFrame, users: DataFrame, focus_device: str = "android", focus_doc: str = "national_id",
                 start: str = "2025-11-10 00:00:00", end: str = "2026-01-08 00:00:00") -> DataFrame:
    """Reject reasons of a focus segment in an inclusive time window, most frequent first.

    The window runs over the handful of reason groups, never over raw events.
    """
    rej = (events.filter((F.col("event_type") == REJECTED)
                         & F.col("event_ts").between(F.lit(start).cast("timestamp_ntz"),
                                                     F.lit(end).cast("timestamp_ntz"))
                         & (F.col("doc_type") == focus_doc))
           .select("event_id", "user_id", "reject_reason").dropDuplicates(["event_id"]))
    dev = users.filter(F.col("device") == focus_device).select("user_id")
    counts = rej.join(dev, "user_id", "left_semi").groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n"))).cast("int"))
