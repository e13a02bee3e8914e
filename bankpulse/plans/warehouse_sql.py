"""Reference SQL (DuckDB dialect) for the warehouse marts, used by the tests as an independent
statement of what each mart returns. Raw tables are views under their own names.

Each constant is a complete query; the ``*_CTE`` pieces are shared ``WITH`` bodies.
"""

# First occurrence of each onboarding event, attempts, greatest text values, money milestones.
FUNNEL_STAGES_CTE = """
ev AS (SELECT DISTINCT * FROM funnel_events),
ms AS (
  SELECT user_id,
    min(event_ts) FILTER (WHERE event_type = 'signup_start') AS signup_ts,
    min(event_ts) FILTER (WHERE event_type = 'email_verified') AS email_verified_ts,
    min(event_ts) FILTER (WHERE event_type = 'kyc_start') AS kyc_start_ts,
    min(event_ts) FILTER (WHERE event_type = 'kyc_doc_submitted') AS first_doc_submitted_ts,
    count(*) FILTER (WHERE event_type = 'kyc_doc_submitted')::BIGINT AS n_kyc_attempts,
    max(doc_type) AS doc_type,
    arg_max(app_version, struct_pack(t := event_ts, i := event_id))
      FILTER (WHERE event_type = 'kyc_doc_submitted' AND app_version IS NOT NULL) AS app_version,
    min(event_ts) FILTER (WHERE event_type = 'kyc_approved') AS kyc_approved_ts,
    min(event_ts) FILTER (WHERE event_type = 'kyc_rejected') AS kyc_rejected_ts,
    max(reject_reason) AS reject_reason
  FROM ev GROUP BY user_id),
ft AS (
  SELECT user_id, min(topup_ts) AS first_topup_ts,
    arg_min(amount_eur, struct_pack(t := topup_ts, i := topup_id)) AS first_topup_amount
  FROM topups GROUP BY user_id),
fc AS (SELECT user_id, min(txn_ts) AS first_card_txn_ts FROM card_transactions GROUP BY user_id),
stages AS (
  SELECT ms.user_id, signup_ts, email_verified_ts, kyc_start_ts, first_doc_submitted_ts, n_kyc_attempts,
    doc_type, app_version, kyc_approved_ts, kyc_rejected_ts, reject_reason,
    kyc_approved_ts IS NOT NULL AS is_kyc_approved, first_topup_ts, first_topup_amount, first_card_txn_ts
  FROM ms LEFT JOIN ft USING (user_id) LEFT JOIN fc USING (user_id))
"""

FUNNEL_STAGES_SQL = f"WITH {FUNNEL_STAGES_CTE} SELECT * FROM stages"

# One row per sign-up with onboarding flags, activation, arm, cost and total bonus.
USER_PROFILE_CTE = FUNNEL_STAGES_CTE + """,
bonus AS (SELECT user_id, sum(amount_eur) AS bonus FROM incentive_payouts GROUP BY user_id),
profile AS (
  SELECT u.user_id, u.signup_ts, u.signup_ts::DATE AS signup_date,
    date_trunc('month', u.signup_ts)::DATE AS signup_month,
    u.channel, u.country, u.device, u.age_band, c.cac_eur,
    coalesce(s.email_verified_ts IS NOT NULL, false) AS is_email_verified,
    coalesce(s.kyc_start_ts IS NOT NULL, false) AS is_kyc_started,
    coalesce(s.first_doc_submitted_ts IS NOT NULL, false) AS is_doc_submitted,
    s.is_kyc_approved, s.kyc_approved_ts, s.kyc_rejected_ts, s.n_kyc_attempts, s.doc_type,
    s.app_version AS kyc_app_version, s.reject_reason, s.first_topup_ts, s.first_topup_amount,
    s.first_topup_ts IS NOT NULL AS has_topup,
    s.first_card_txn_ts AS activation_ts, s.first_card_txn_ts IS NOT NULL AS is_activated,
    date_trunc('month', s.first_card_txn_ts)::DATE AS activation_month,
    a.experiment_id, a.variant, a.assigned_ts, coalesce(b.bonus, 0.0) AS bonus_paid_eur
  FROM users u
  LEFT JOIN stages s USING (user_id)
  LEFT JOIN experiment_assignments a USING (user_id)
  LEFT JOIN bonus b USING (user_id)
  LEFT JOIN channel_costs c ON c.channel = u.channel)
"""

USER_PROFILE_SQL = f"WITH {USER_PROFILE_CTE} SELECT * FROM profile"

# Each distinct submission of a known user with the user's final outcome.
KYC_ATTEMPTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM funnel_events),
outcome AS (
  SELECT user_id, bool_or(event_type = 'kyc_approved') AS approved, max(reject_reason) AS reject_reason,
    coalesce(min(event_ts) FILTER (WHERE event_type = 'kyc_approved'),
             min(event_ts) FILTER (WHERE event_type = 'kyc_rejected')) AS decision_ts
  FROM ev GROUP BY user_id)
SELECT e.event_id, e.user_id, e.event_ts, e.event_ts::DATE AS event_date, e.attempt, e.doc_type, e.app_version,
  u.device AS platform, u.channel, u.country, coalesce(o.approved, false) AS is_kyc_approved,
  o.reject_reason, o.decision_ts
FROM ev e JOIN users u USING (user_id) LEFT JOIN outcome o USING (user_id)
WHERE e.event_type = 'kyc_doc_submitted'
"""

# Monthly ledger: four money sources per user-month, tenure and contribution margin.
ACTIVITY_MONTHLY_CTE = USER_PROFILE_CTE + """,
tx AS (SELECT DISTINCT * FROM card_transactions),
card AS (SELECT user_id, date_trunc('month', txn_ts)::DATE AS month, count(*) AS n_card_txns,
    sum(amount_eur) AS card_spend_eur, sum(CASE WHEN is_fx THEN amount_eur ELSE 0 END) AS fx_spend_eur
  FROM tx GROUP BY ALL),
top AS (SELECT user_id, date_trunc('month', topup_ts)::DATE AS month, count(*) AS n_topups,
    sum(amount_eur) AS topup_volume_eur FROM topups GROUP BY ALL),
sub AS (SELECT user_id, date_trunc('month', month)::DATE AS month, sum(mrr_eur) AS subscription_eur,
    max(plan) AS plan FROM subscriptions GROUP BY ALL),
pay AS (SELECT user_id, date_trunc('month', payout_ts)::DATE AS month, sum(amount_eur) AS bonus_cost_eur
  FROM incentive_payouts GROUP BY ALL),
keys AS (SELECT user_id, month FROM card UNION SELECT user_id, month FROM top
  UNION SELECT user_id, month FROM sub UNION SELECT user_id, month FROM pay),
base AS (
  SELECT k.user_id, k.month, coalesce(c.n_card_txns, 0)::BIGINT AS n_card_txns,
    coalesce(c.card_spend_eur, 0.0) AS card_spend_eur, coalesce(c.fx_spend_eur, 0.0) AS fx_spend_eur,
    coalesce(t.n_topups, 0)::BIGINT AS n_topups, coalesce(t.topup_volume_eur, 0.0) AS topup_volume_eur,
    s.plan, coalesce(s.subscription_eur, 0.0) AS subscription_eur, coalesce(p.bonus_cost_eur, 0.0) AS bonus_cost_eur,
    (coalesce(c.n_card_txns, 0) > 0 OR coalesce(t.n_topups, 0) > 0) AS is_active,
    pr.channel, pr.activation_month,
    ((year(k.month) * 12 + month(k.month)) - (year(pr.activation_month) * 12 + month(pr.activation_month)))::INTEGER
      AS months_since_activation
  FROM keys k LEFT JOIN card c USING (user_id, month) LEFT JOIN top t USING (user_id, month)
  LEFT JOIN sub s USING (user_id, month) LEFT JOIN pay p USING (user_id, month)
  LEFT JOIN profile pr USING (user_id)),
ledger AS (
  SELECT *, 0.002 * card_spend_eur AS interchange_rev_eur, 0.007 * fx_spend_eur AS fx_rev_eur,
    CASE WHEN is_active THEN 0.35 ELSE 0.0 END AS other_fees_eur,
    0.002 * card_spend_eur + 0.007 * fx_spend_eur + CASE WHEN is_active THEN 0.35 ELSE 0.0 END
      + subscription_eur AS revenue_eur,
    CASE WHEN is_active THEN 0.45 ELSE 0.0 END AS variable_cost_eur,
    0.002 * card_spend_eur + 0.007 * fx_spend_eur + CASE WHEN is_active THEN 0.35 ELSE 0.0 END
      + subscription_eur - CASE WHEN is_active THEN 0.45 ELSE 0.0 END - bonus_cost_eur AS contribution_margin_eur
  FROM base)
"""

ACTIVITY_MONTHLY_SQL = f"WITH {ACTIVITY_MONTHLY_CTE} SELECT * FROM ledger"

# Experiment subjects with windowed outcomes.
EXPERIMENT_SUBJECTS_CTE = USER_PROFILE_CTE + """,
subj AS (SELECT a.user_id, a.experiment_id, a.variant, a.assigned_ts FROM experiment_assignments a
  JOIN users USING (user_id)),
tx60 AS (SELECT DISTINCT t.* , s.assigned_ts FROM card_transactions t JOIN subj s USING (user_id)
  WHERE t.txn_ts >= s.assigned_ts AND t.txn_ts < s.assigned_ts + INTERVAL 60 DAY),
card60 AS (SELECT user_id, count(*) AS n, sum(amount_eur) AS spend,
    sum(CASE WHEN is_fx THEN amount_eur ELSE 0 END) AS fx,
    count(DISTINCT date_trunc('month', txn_ts)) AS months FROM tx60 GROUP BY user_id),
sub60 AS (SELECT s.user_id, sum(x.mrr_eur) AS mrr FROM subscriptions x JOIN subj s USING (user_id)
  WHERE x.month::DATE >= date_trunc('month', s.assigned_ts)::DATE AND x.month < s.assigned_ts + INTERVAL 60 DAY
  GROUP BY s.user_id),
pay60 AS (SELECT s.user_id, sum(p.amount_eur) AS bonus FROM incentive_payouts p JOIN subj s USING (user_id)
  WHERE p.payout_ts < s.assigned_ts + INTERVAL 60 DAY GROUP BY s.user_id),
subjects AS (
  SELECT s.user_id, s.experiment_id, s.variant, s.assigned_ts, s.assigned_ts::DATE AS assigned_date,
    p.channel, p.country, p.device, p.age_band, p.signup_month,
    coalesce(p.first_topup_ts < s.assigned_ts + INTERVAL 14 DAY, false) AS conv_14d,
    p.first_topup_amount, p.bonus_paid_eur > 0 AS redeemed,
    coalesce(c.n, 0)::BIGINT AS n_txns_60d, coalesce(c.spend, 0.0) AS spend_60d,
    0.002 * coalesce(c.spend, 0.0) + 0.007 * coalesce(c.fx, 0.0) - 0.10 * coalesce(c.months, 0)
      + coalesce(m.mrr, 0.0) - coalesce(b.bonus, 0.0) AS margin_60d_eur,
    coalesce(b.bonus, 0.0) AS bonus_cost_eur
  FROM subj s JOIN profile p USING (user_id) LEFT JOIN card60 c USING (user_id)
  LEFT JOIN sub60 m USING (user_id) LEFT JOIN pay60 b USING (user_id))
"""

EXPERIMENT_SUBJECTS_SQL = f"WITH {EXPERIMENT_SUBJECTS_CTE} SELECT * FROM subjects"

# Funnel counts per sign-up month, channel and device.
FUNNEL_MONTHLY_SQL = f"""WITH {USER_PROFILE_CTE}
SELECT signup_month, channel, device, count(*)::BIGINT AS n_signups,
  count(*) FILTER (WHERE is_email_verified)::BIGINT AS n_email_verified,
  count(*) FILTER (WHERE is_kyc_started)::BIGINT AS n_kyc_started,
  count(*) FILTER (WHERE is_doc_submitted)::BIGINT AS n_doc_submitted,
  count(*) FILTER (WHERE is_kyc_approved)::BIGINT AS n_kyc_approved,
  count(*) FILTER (WHERE has_topup)::BIGINT AS n_first_topup,
  count(*) FILTER (WHERE is_activated)::BIGINT AS n_activated
FROM profile GROUP BY ALL"""

# Final decisions per day and segment.
KYC_DAILY_CTE = USER_PROFILE_CTE + """,
kyc_daily AS (
  SELECT coalesce(kyc_approved_ts, kyc_rejected_ts)::DATE AS decision_date, device AS platform, doc_type,
    count(*)::BIGINT AS n_decisions, count(*) FILTER (WHERE is_kyc_approved)::BIGINT AS n_approved
  FROM profile WHERE is_doc_submitted AND coalesce(kyc_approved_ts, kyc_rejected_ts) IS NOT NULL
  GROUP BY ALL)
"""

KYC_DAILY_SQL = f"WITH {KYC_DAILY_CTE} SELECT * FROM kyc_daily"

# Rejected users per month of first rejection, segment and reason.
REJECT_REASONS_CTE = USER_PROFILE_CTE + """,
reasons AS (
  SELECT date_trunc('month', kyc_rejected_ts)::DATE AS month, device AS platform, doc_type, reject_reason,
    count(*)::BIGINT AS n_rejections
  FROM profile WHERE kyc_rejected_ts IS NOT NULL GROUP BY ALL)
"""

REJECT_REASONS_MONTHLY_SQL = f"WITH {REJECT_REASONS_CTE} SELECT * FROM reasons"

# Assigned and converted subjects per day and arm.
EXPERIMENT_DAILY_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE}
SELECT assigned_date, variant, count(*)::BIGINT AS n_assigned,
  count(*) FILTER (WHERE conv_14d)::BIGINT AS n_converted_14d
FROM subjects GROUP BY ALL"""
