"""Reference SQL (DuckDB dialect) for the data tests and the quarantine."""

from .warehouse_sql import EXPERIMENT_SUBJECTS_CTE, USER_PROFILE_CTE, KYC_ATTEMPTS_SQL, FUNNEL_MONTHLY_SQL

# Repeated non-NULL keys per declared key column.
CHECK_UNIQUE_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE},
att AS ({KYC_ATTEMPTS_SQL}),
keys AS (
  SELECT 'users.user_id' AS target, user_id AS k FROM users
  UNION ALL SELECT 'funnel_events.event_id', event_id FROM funnel_events
  UNION ALL SELECT 'card_transactions.txn_id', txn_id FROM card_transactions
  UNION ALL SELECT 'topups.topup_id', topup_id FROM topups
  UNION ALL SELECT 'experiment_assignments.user_id', user_id FROM experiment_assignments
  UNION ALL SELECT 'user_profile.user_id', user_id FROM profile
  UNION ALL SELECT 'kyc_attempts.event_id', event_id FROM att
  UNION ALL SELECT 'experiment_subjects.user_id', user_id FROM subjects)
SELECT target, k::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM keys WHERE k IS NOT NULL
GROUP BY target, k HAVING count(*) > 1"""

# NULL counts per declared column.
CHECK_NOT_NULL_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE}
SELECT 'users.channel' AS target, count(*) FILTER (WHERE channel IS NULL)::BIGINT AS n_null FROM users
UNION ALL SELECT 'funnel_events.user_id', count(*) FILTER (WHERE user_id IS NULL)::BIGINT FROM funnel_events
UNION ALL SELECT 'card_transactions.user_id', count(*) FILTER (WHERE user_id IS NULL)::BIGINT FROM card_transactions
UNION ALL SELECT 'experiment_assignments.variant', count(*) FILTER (WHERE variant IS NULL)::BIGINT
  FROM experiment_assignments
UNION ALL SELECT 'experiment_subjects.variant', count(*) FILTER (WHERE variant IS NULL)::BIGINT FROM subjects"""

# Values outside the declared vocabularies.
CHECK_VALUES_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE},
att AS ({KYC_ATTEMPTS_SQL}),
vals AS (
  SELECT 'users.channel' AS target, channel AS v, channel IN ('organic', 'referral', 'paid_social', 'influencer') AS ok
    FROM users
  UNION ALL SELECT 'users.device', device, device IN ('ios', 'android') FROM users
  UNION ALL SELECT 'users.country', country, country IN ('FR', 'ES', 'PT', 'PL', 'RO') FROM users
  UNION ALL SELECT 'users.age_band', age_band, age_band IN ('18-24', '25-34', '35-44', '45+') FROM users
  UNION ALL SELECT 'funnel_events.event_type', event_type, event_type IN ('signup_start', 'email_verified',
    'kyc_start', 'kyc_doc_submitted', 'kyc_approved', 'kyc_rejected') FROM funnel_events
  UNION ALL SELECT 'subscriptions.plan', plan, plan IN ('plus', 'premium') FROM subscriptions
  UNION ALL SELECT 'experiment_assignments.variant', variant, variant IN ('control', 'treatment')
    FROM experiment_assignments
  UNION ALL SELECT 'user_profile.variant', variant, variant IN ('control', 'treatment') FROM profile
  UNION ALL SELECT 'experiment_subjects.variant', variant, variant IN ('control', 'treatment') FROM subjects
  UNION ALL SELECT 'kyc_attempts.platform', platform, platform IN ('ios', 'android') FROM att)
SELECT target, v AS value, count(*)::BIGINT AS n_rows FROM vals WHERE v IS NOT NULL AND NOT ok GROUP BY ALL"""

# Child user ids with no users row.
CHECK_REFERENCES_SQL = """
SELECT 'funnel_events.user_id' AS target, user_id, count(*)::BIGINT AS n_rows FROM funnel_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'card_transactions.user_id', user_id, count(*)::BIGINT FROM card_transactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY ALL"""

# Assignments outside [2025-10-01, 2025-11-15).
CHECK_WINDOW_SQL = """
SELECT * FROM experiment_assignments
WHERE NOT (assigned_ts >= TIMESTAMP '2025-10-01 00:00:00' AND assigned_ts < TIMESTAMP '2025-11-15 00:00:00')"""

# Arm balance, flagged above a statistic of 4.
CHECK_BALANCE_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE},
c AS (SELECT count(*) FILTER (WHERE variant = 'treatment')::BIGINT AS n_t,
             count(*) FILTER (WHERE variant = 'control')::BIGINT AS n_c FROM subjects)
SELECT n_t, n_c, abs(n_t - n_c) / sqrt(0.25 * (n_t + n_c)) AS statistic, abs(n_t - n_c) / sqrt(n_t + n_c) AS z
FROM c WHERE abs(n_t - n_c) / sqrt(0.25 * (n_t + n_c)) > 4"""

# Funnel rows where a later stage exceeds an earlier one.
CHECK_MONOTONIC_SQL = f"""WITH f AS ({FUNNEL_MONTHLY_SQL})
SELECT * FROM f WHERE n_email_verified > n_signups OR n_kyc_started > n_email_verified
  OR n_doc_submitted > n_kyc_started OR n_kyc_approved > n_doc_submitted
  OR n_first_topup > n_kyc_approved OR n_activated > n_first_topup"""

# Activated users with no top-up, or spending strictly before the first top-up.
CHECK_ORDER_SQL = f"""WITH {USER_PROFILE_CTE}
SELECT user_id, activation_ts, first_topup_ts FROM profile
WHERE activation_ts IS NOT NULL AND (first_topup_ts IS NULL OR activation_ts < first_topup_ts)"""

# Payouts to users outside the treatment arm.
CHECK_ELIGIBILITY_SQL = """
SELECT p.*, a.variant FROM incentive_payouts p LEFT JOIN experiment_assignments a USING (user_id)
WHERE a.variant IS DISTINCT FROM 'treatment'"""

# Quarantined raw rows with the first failing rule.
RAW_QUARANTINE_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM users)
SELECT 'funnel_events' AS table_name, event_id::BIGINT AS row_id,
  CASE WHEN u.user_id IS NULL THEN 'orphan' WHEN event_type NOT IN ('signup_start', 'email_verified', 'kyc_start',
    'kyc_doc_submitted', 'kyc_approved', 'kyc_rejected') THEN 'bad_type' END AS reason
FROM funnel_events e LEFT JOIN u USING (user_id)
WHERE u.user_id IS NULL OR event_type NOT IN ('signup_start', 'email_verified', 'kyc_start', 'kyc_doc_submitted',
  'kyc_approved', 'kyc_rejected')
UNION ALL
SELECT 'card_transactions', txn_id, CASE WHEN u.user_id IS NULL THEN 'orphan' ELSE 'after_close' END
FROM card_transactions t LEFT JOIN u USING (user_id)
WHERE u.user_id IS NULL OR txn_ts >= TIMESTAMP '2026-06-01 00:00:00'
UNION ALL
SELECT 'topups', topup_id, CASE WHEN u.user_id IS NULL THEN 'orphan'
  WHEN topup_ts >= TIMESTAMP '2026-06-01 00:00:00' THEN 'after_close' ELSE 'non_positive' END
FROM topups t LEFT JOIN u USING (user_id)
WHERE u.user_id IS NULL OR topup_ts >= TIMESTAMP '2026-06-01 00:00:00' OR amount_eur <= 0"""
