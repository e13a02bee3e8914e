"""Reference SQL (DuckDB dialect) for the retention and unit-economics jobs."""

from .warehouse_sql import ACTIVITY_MONTHLY_CTE

# Retention triangle (end month 2026-05-01).
TRIANGLE_CTE = ACTIVITY_MONTHLY_CTE + """,
sizes AS (SELECT activation_month, channel, count(*)::BIGINT AS cohort_size FROM profile WHERE is_activated
  GROUP BY ALL),
act AS (SELECT activation_month, channel, months_since_activation::BIGINT AS months_since_activation,
    count(DISTINCT user_id)::BIGINT AS n_active
  FROM ledger WHERE n_card_txns > 0 AND months_since_activation >= 0
    AND activation_month + to_months(months_since_activation) <= DATE '2026-05-01' GROUP BY ALL),
triangle AS (SELECT a.activation_month, a.channel, a.months_since_activation, s.cohort_size, a.n_active,
    a.n_active / s.cohort_size AS retention FROM act a JOIN sizes s USING (activation_month, channel))
"""

RETENTION_COHORTS_SQL = f"WITH {TRIANGLE_CTE} SELECT * FROM triangle"

CURVE_CTE = TRIANGLE_CTE + """,
curve AS (SELECT channel, months_since_activation AS k, sum(n_active)::BIGINT AS active,
    sum(cohort_size)::BIGINT AS total, sum(n_active) / sum(cohort_size) AS retention
  FROM triangle WHERE cohort_size >= 200 AND months_since_activation <= 24 GROUP BY ALL)
"""

RETENTION_CURVE_SQL = f"WITH {CURVE_CTE} SELECT * FROM curve"

CHURN_FIT_SQL = f"""WITH {CURVE_CTE},
fit AS (SELECT channel, count(*) AS n, count(DISTINCT k) AS nk, regr_slope(ln(retention), k) AS b
  FROM curve WHERE k BETWEEN 3 AND 24 AND retention > 0 GROUP BY channel)
SELECT c.channel, coalesce(f.n, 0)::BIGINT AS n_points,
  CASE WHEN f.n >= 2 AND f.nk >= 2 THEN exp(f.b) END AS monthly_survival,
  CASE WHEN f.n >= 2 AND f.nk >= 2 THEN 1 - exp(f.b) END AS implied_monthly_churn
FROM (SELECT DISTINCT channel FROM curve) c LEFT JOIN fit f USING (channel)"""

COHORT_HEATMAP_SQL = f"""WITH {TRIANGLE_CTE}
SELECT activation_month, months_since_activation AS k, sum(cohort_size)::BIGINT AS cohort_size,
  sum(n_active) / sum(cohort_size) AS retention
FROM triangle WHERE months_since_activation <= 24 GROUP BY ALL HAVING sum(cohort_size) >= 200"""

# Margin by channel and tenure over observable activated users (k = 0..29).
UNIT_ECONOMICS_CTE = ACTIVITY_MONTHLY_CTE + """,
obs AS (SELECT p.channel, k.k::BIGINT AS months_since_activation, count(*)::BIGINT AS n_observable
  FROM profile p, range(0, 30) k(k)
  WHERE p.is_activated AND p.activation_month + to_months(k.k::INTEGER) <= DATE '2026-05-01' GROUP BY ALL),
mg AS (SELECT channel, months_since_activation::BIGINT AS months_since_activation,
    sum(contribution_margin_eur) AS margin_sum_eur
  FROM ledger WHERE months_since_activation BETWEEN 0 AND 29 AND month <= DATE '2026-05-01' GROUP BY ALL),
unit_econ AS (SELECT o.channel, o.months_since_activation, o.n_observable,
    coalesce(m.margin_sum_eur, 0.0) AS margin_sum_eur, coalesce(m.margin_sum_eur, 0.0) / o.n_observable AS avg_margin_eur,
    c.cac_eur
  FROM obs o LEFT JOIN mg m ON m.channel = o.channel AND m.months_since_activation = o.months_since_activation
  LEFT JOIN channel_costs c ON c.channel = o.channel)
"""

UNIT_ECONOMICS_SQL = f"WITH {UNIT_ECONOMICS_CTE} SELECT * FROM unit_econ"

COST_PER_ACTIVATION_CTE = ACTIVITY_MONTHLY_CTE + """,
cpa AS (SELECT channel, count(*)::BIGINT AS n_signups, avg(is_activated::INT)::DOUBLE AS activation_rate,
    max(cac_eur) AS cac_per_signup_eur,
    max(cac_eur) / nullif(avg(is_activated::INT)::DOUBLE, 0) AS cac_per_activated_eur
  FROM profile GROUP BY channel)
"""

COST_PER_ACTIVATION_SQL = f"WITH {COST_PER_ACTIVATION_CTE} SELECT * FROM cpa"

LTV_CTE = UNIT_ECONOMICS_CTE + """,
m AS (SELECT channel, months_since_activation AS k, avg_margin_eur AS m FROM unit_econ
  WHERE months_since_activation <= 24),
fit AS (SELECT channel, count(*) AS nfit, count(DISTINCT k) AS nk, regr_slope(ln(m), k) AS b,
    regr_intercept(ln(m), k) AS a, avg(m) AS steady FROM m WHERE k >= 6 AND m > 0 GROUP BY channel),
ch AS (SELECT channel, max(k) AS last FROM m GROUP BY channel),
sp AS (SELECT ch.channel, s.k::BIGINT AS k, ch.last, f.nfit >= 2 AND f.nk >= 2 AS good, f.a, f.b, f.steady
  FROM ch LEFT JOIN fit f USING (channel), range(0, 37) s(k)),
vals AS (SELECT sp.*, CASE WHEN sp.k <= sp.last THEN m.m WHEN sp.good THEN exp(sp.a + sp.b * sp.k) END AS margin_eur
  FROM sp LEFT JOIN m ON m.channel = sp.channel AND m.k = sp.k),
cum AS (SELECT *, sum(margin_eur) OVER w AS s, count(margin_eur) OVER w AS c FROM vals
  WINDOW w AS (PARTITION BY channel ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ltv AS (SELECT channel, k, margin_eur, CASE WHEN c = k + 1 THEN s END AS cum_margin_eur, k > last AS is_projected,
    max(CASE WHEN k = 36 AND c = 37 THEN s END) OVER (PARTITION BY channel) AS ltv_36m_eur,
    CASE WHEN good THEN steady END AS steady_margin_eur FROM cum)
"""

LTV_PROJECTION_SQL = f"WITH {LTV_CTE} SELECT * FROM ltv"

PAYBACK_MONTH_SQL = f"""WITH {LTV_CTE.replace('unit_econ AS', 'unit_econ AS', 1)},
cpa AS (SELECT channel, max(cac_eur) / nullif(avg(is_activated::INT)::DOUBLE, 0) AS cac FROM profile GROUP BY channel)
SELECT l.channel, max(c.cac) AS cac_per_activated_eur, max(l.ltv_36m_eur) AS ltv_36m_eur,
  min(CASE WHEN c.cac IS NOT NULL AND l.cum_margin_eur >= c.cac THEN l.k END)::BIGINT AS payback_month
FROM ltv l LEFT JOIN cpa c USING (channel) GROUP BY l.channel"""

BLENDED_MARGIN_CTE = UNIT_ECONOMICS_CTE + """,
blended AS (SELECT sum(a) AS margin_12m_eur, count(*)::BIGINT AS n_months FROM (
  SELECT months_since_activation, sum(margin_sum_eur) / sum(n_observable) AS a FROM unit_econ
  WHERE months_since_activation < 12 GROUP BY ALL))
"""

BLENDED_MARGIN_SQL = f"WITH {BLENDED_MARGIN_CTE} SELECT * FROM blended"

ARPU_SQL = f"""WITH {ACTIVITY_MONTHLY_CTE}
SELECT channel, count(*)::BIGINT AS n_user_months, avg(revenue_eur) AS arpu_eur FROM ledger WHERE is_active GROUP BY channel
UNION ALL SELECT 'ALL', count(*)::BIGINT, avg(revenue_eur) FROM ledger WHERE is_active"""

ARPU_CROSS_CHECK_SQL = """
WITH tx AS (SELECT DISTINCT * FROM card_transactions),
card AS (SELECT date_trunc('month', txn_ts)::DATE AS month, user_id,
    0.002 * sum(amount_eur) + 0.007 * sum(CASE WHEN is_fx THEN amount_eur ELSE 0 END) + 0.35 AS rev
  FROM tx GROUP BY ALL),
sub AS (SELECT date_trunc('month', month)::DATE AS month, user_id, mrr_eur FROM subscriptions)
SELECT count(*)::BIGINT AS n_rows, avg(coalesce(rev, 0) + coalesce(mrr_eur, 0))::DOUBLE AS arpu_eur
FROM card FULL JOIN sub USING (month, user_id)"""

ANCHORED_RETENTION_SQL = """
WITH f AS (SELECT user_id, min(txn_ts) AS a FROM card_transactions GROUP BY user_id),
c AS (SELECT f.user_id, f.a, u.channel FROM f JOIN users u USING (user_id)
  WHERE f.a BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'),
r AS (SELECT c.user_id,
    bool_or(t.txn_ts BETWEEN c.a + INTERVAL 3 MONTH AND c.a + INTERVAL 4 MONTH) AS r3,
    bool_or(t.txn_ts BETWEEN c.a + INTERVAL 9 MONTH AND c.a + INTERVAL 10 MONTH) AS r9
  FROM c JOIN card_transactions t USING (user_id) GROUP BY c.user_id)
SELECT c.channel, count(*)::BIGINT AS n, avg(coalesce(r.r3, false)::INT)::DOUBLE AS ret_m3,
  avg(coalesce(r.r9, false)::INT)::DOUBLE AS ret_m9
FROM c LEFT JOIN r USING (user_id) GROUP BY c.channel"""

ACQUISITION_PROFIT_SQL = f"""WITH {ACTIVITY_MONTHLY_CTE},
joined AS (SELECT user_id, date_trunc('month', signup_ts)::DATE AS signup_month, channel FROM profile),
spent AS (SELECT signup_month, channel, count(*)::BIGINT AS n_signups,
    count(*) * (SELECT max(cac_eur) FROM channel_costs c WHERE c.channel = j.channel) AS cost_eur
  FROM joined j GROUP BY signup_month, channel),
earned AS (SELECT j.signup_month, j.channel, l.month, sum(l.contribution_margin_eur) AS eur
  FROM ledger l JOIN joined j USING (user_id) WHERE l.month <= DATE '2026-05-01' GROUP BY ALL),
sums AS (SELECT *, sum(eur) OVER (PARTITION BY signup_month, channel ORDER BY month) AS so_far FROM earned)
SELECT s.signup_month, s.channel, s.n_signups, s.cost_eur, coalesce(sum(e.eur), 0.0) AS margin_eur,
  coalesce(sum(e.eur), 0.0) - s.cost_eur AS net_eur, min(e.month) FILTER (e.so_far >= s.cost_eur) AS break_even_month
FROM spent s LEFT JOIN sums e ON e.signup_month IS NOT DISTINCT FROM s.signup_month AND e.channel IS NOT DISTINCT FROM s.channel
GROUP BY s.signup_month, s.channel, s.n_signups, s.cost_eur"""
