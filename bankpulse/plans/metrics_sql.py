"""Reference SQL (DuckDB dialect) for the named metrics at their default dimensions."""

from .warehouse_sql import ACTIVITY_MONTHLY_CTE, EXPERIMENT_SUBJECTS_CTE, KYC_ATTEMPTS_SQL, USER_PROFILE_CTE

USER_METRICS_SQL = f"""WITH {USER_PROFILE_CTE}
SELECT channel, count(*)::BIGINT AS n_signups, avg(cac_eur) AS avg_cac,
  avg(coalesce(is_kyc_approved, false)::INT)::DOUBLE AS kyc_approval_rate,
  avg(coalesce(is_activated, false)::INT)::DOUBLE AS activation_rate
FROM profile GROUP BY channel"""

ACTIVITY_METRICS_SQL = f"""WITH {ACTIVITY_MONTHLY_CTE}
SELECT month, channel, count(DISTINCT user_id) FILTER (WHERE is_active)::BIGINT AS active_users,
  sum(contribution_margin_eur) AS total_contribution_margin, sum(revenue_eur) AS total_revenue,
  sum(card_spend_eur) AS total_card_spend, avg(contribution_margin_eur) AS margin_per_user_month
FROM ledger GROUP BY month, channel"""

ATTEMPT_METRICS_SQL = f"""WITH att AS ({KYC_ATTEMPTS_SQL})
SELECT platform, doc_type, count(*)::BIGINT AS n_attempts, avg(is_kyc_approved::INT)::DOUBLE AS approval_rate
FROM att GROUP BY platform, doc_type"""

SUBJECT_METRICS_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE}
SELECT variant, channel, count(*)::BIGINT AS n_subjects, avg(conv_14d::INT)::DOUBLE AS conversion_rate_14d,
  avg(coalesce(redeemed, false)::INT)::DOUBLE AS redemption_rate, avg(margin_60d_eur) AS avg_margin_60d,
  sum(bonus_cost_eur) AS total_bonus_cost
FROM subjects GROUP BY variant, channel"""

# Observed lift per channel and device.
SLICE_UPLIFT_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE},
g AS (SELECT channel, device, count(*) FILTER (WHERE variant = 'treatment')::BIGINT AS n_treatment,
    count(*) FILTER (WHERE variant = 'control')::BIGINT AS n_control,
    count(*) FILTER (WHERE variant = 'treatment' AND conv_14d) AS k1, count(*) FILTER (WHERE variant = 'control' AND conv_14d) AS k0
  FROM subjects GROUP BY ALL)
SELECT channel, device, n_treatment, n_control,
  CASE WHEN n_treatment > 0 AND n_control > 0 THEN k1 / n_treatment - k0 / n_control END AS uplift,
  CASE WHEN n_treatment > 0 AND n_control > 0 THEN sqrt((k1 / n_treatment) * (1 - k1 / n_treatment) / n_treatment
    + (k0 / n_control) * (1 - k0 / n_control) / n_control) END AS se
FROM g"""
