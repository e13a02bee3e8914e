"""Reference SQL (DuckDB dialect) for the incident analysis."""

from .warehouse_sql import KYC_DAILY_CTE


def _ll(k: str, n: str) -> str:
    """Binomial log-likelihood at the pooled rate, 0 at the edges."""
    return (f"(CASE WHEN ({n}) <= 0 OR ({k}) <= 0 OR ({k}) >= ({n}) THEN 0.0 ELSE "
            f"({k}) * ln(({k}) / ({n})) + (({n}) - ({k})) * ln(1 - ({k}) / ({n})) END)")


def _scan(src: str, out: str) -> str:
    """Best likelihood-ratio split of each segment of ``src`` (contiguous days, day_index)."""
    return f"""
{out}_s AS (SELECT *, count(*) OVER seg AS len_all, sum(n_approved) OVER seg AS k_all, sum(n_decisions) OVER seg AS n_all,
    coalesce(sum(n_approved) OVER pre, 0) AS k_pre, coalesce(sum(n_decisions) OVER pre, 0) AS n_pre
  FROM {src} WINDOW seg AS (PARTITION BY platform, doc_type),
    pre AS (PARTITION BY platform, doc_type ORDER BY day_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
{out}_c AS (SELECT *, CASE WHEN day_index >= 21 AND day_index <= len_all - 22 THEN
    {_ll('k_pre', 'n_pre')} + {_ll('k_all - k_pre', 'n_all - n_pre')} - {_ll('k_all', 'n_all')} END AS sc FROM {out}_s),
{out}_b AS (SELECT platform, doc_type, max(len_all) AS n_days, max(sc) AS ms,
    arg_max(decision_date, struct_pack(s := sc, t := -day_index)) FILTER (WHERE sc IS NOT NULL) AS bd
  FROM {out}_c GROUP BY ALL),
{out} AS (SELECT platform, doc_type, n_days::BIGINT AS n_days, CASE WHEN ms > 0 THEN bd END AS break_date,
    CASE WHEN ms > 0 THEN ms ELSE 0.0 END AS score FROM {out}_b)"""


SERIES_CTE = KYC_DAILY_CTE + """,
bounds AS (SELECT platform, doc_type, min(decision_date) AS f, max(decision_date) AS l FROM kyc_daily GROUP BY ALL),
spine AS (SELECT platform, doc_type, f, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS decision_date FROM bounds),
series AS (SELECT s.platform, s.doc_type, s.decision_date, datediff('day', s.f, s.decision_date)::BIGINT AS day_index,
    coalesce(d.n_decisions, 0)::BIGINT AS n_decisions, coalesce(d.n_approved, 0)::BIGINT AS n_approved
  FROM spine s LEFT JOIN kyc_daily d ON d.platform IS NOT DISTINCT FROM s.platform
    AND d.doc_type IS NOT DISTINCT FROM s.doc_type AND d.decision_date = s.decision_date)"""

DAILY_APPROVAL_SERIES_SQL = f"WITH {SERIES_CTE} SELECT * FROM series"

CHANGEPOINT_SCAN_SQL = f"WITH {SERIES_CTE}, {_scan('series', 'scan')} SELECT * FROM scan"

SEG_EQ = "{a}.platform IS NOT DISTINCT FROM {b}.platform AND {a}.doc_type IS NOT DISTINCT FROM {b}.doc_type"

DETECTION_CTE = SERIES_CTE + "," + _scan("series", "scan") + f""",
flagged AS (SELECT platform, doc_type, break_date, score FROM scan WHERE score > 25),
tail AS (SELECT s.platform, s.doc_type, s.decision_date, datediff('day', f.break_date, s.decision_date)::BIGINT AS day_index,
    s.n_decisions, s.n_approved FROM series s JOIN flagged f ON {SEG_EQ.format(a='s', b='f')}
  WHERE s.decision_date >= f.break_date),
{_scan('tail', 'rescan')},
inc AS (SELECT f.*, CASE WHEN r.score > 25 THEN r.break_date END AS recovery_date,
    CASE WHEN r.score > 25 THEN r.score END AS recovery_score
  FROM flagged f LEFT JOIN rescan r ON {SEG_EQ.format(a='f', b='r')}),
detected AS (SELECT i.platform, i.doc_type, i.break_date, i.score,
    sum(s.n_approved) FILTER (WHERE s.decision_date < i.break_date)
      / nullif(sum(s.n_decisions) FILTER (WHERE s.decision_date < i.break_date), 0) AS level_before,
    i.recovery_date, i.recovery_score,
    sum(s.n_approved) FILTER (WHERE s.decision_date >= i.break_date AND (i.recovery_date IS NULL OR s.decision_date < i.recovery_date))
      / nullif(sum(s.n_decisions) FILTER (WHERE s.decision_date >= i.break_date
        AND (i.recovery_date IS NULL OR s.decision_date < i.recovery_date)), 0) AS level_during,
    sum(s.n_approved) FILTER (WHERE s.decision_date >= i.recovery_date)
      / nullif(sum(s.n_decisions) FILTER (WHERE s.decision_date >= i.recovery_date), 0) AS level_after
  FROM inc i JOIN series s ON {SEG_EQ.format(a='i', b='s')}
  GROUP BY i.platform, i.doc_type, i.break_date, i.score, i.recovery_date, i.recovery_score)"""

INCIDENT_DETECTION_SQL = f"""WITH {DETECTION_CTE}
SELECT *, CASE WHEN level_during < level_before THEN 'drop' ELSE 'rise' END AS direction FROM detected"""

SHORTFALL_CTE = DETECTION_CTE + f""",
shortfall AS (SELECT d.platform, d.doc_type, count(*)::BIGINT AS n_days,
    sum(greatest(d.level_before * s.n_decisions - s.n_approved, 0.0)) AS lost_approvals,
    sum(d.level_before * s.n_decisions - s.n_approved) AS net_shortfall
  FROM detected d JOIN series s ON {SEG_EQ.format(a='d', b='s')} WHERE s.decision_date >= d.break_date
  GROUP BY ALL)"""

APPROVAL_SHORTFALL_SQL = f"WITH {SHORTFALL_CTE} SELECT * FROM shortfall"

RELEASE_ATTRIBUTION_SQL = f"""WITH {DETECTION_CTE},
b AS (SELECT d.platform, d.doc_type, arg_max(r.version, struct_pack(a := r.release_date, b := r.version)) AS v,
    max(r.release_date) AS rd
  FROM detected d JOIN app_releases r ON r.platform = d.platform AND r.release_date <= d.break_date GROUP BY ALL),
c AS (SELECT d.platform, d.doc_type, arg_max(r.version, struct_pack(a := r.release_date, b := r.version)) AS v,
    max(r.release_date) AS rd
  FROM detected d JOIN app_releases r ON r.platform = d.platform AND r.release_date <= d.recovery_date GROUP BY ALL)
SELECT d.platform, d.doc_type, d.break_date, b.v AS break_version, datediff('day', b.rd, d.break_date)::INTEGER AS break_gap_days,
  d.recovery_date, c.v AS recovery_version, datediff('day', c.rd, d.recovery_date)::INTEGER AS recovery_gap_days
FROM detected d LEFT JOIN b ON {SEG_EQ.format(a='d', b='b')} LEFT JOIN c ON {SEG_EQ.format(a='d', b='c')}"""

REASON_SHIFT_SQL = f"""WITH {DETECTION_CTE},
reasons AS (SELECT date_trunc('month', kyc_rejected_ts)::DATE AS month, device AS platform, doc_type, reject_reason,
    count(*)::BIGINT AS n_rejections FROM profile WHERE kyc_rejected_ts IS NOT NULL GROUP BY ALL)
SELECT d.platform, d.doc_type, CASE WHEN r.month < d.break_date THEN 'before' ELSE 'after' END AS period,
  r.reject_reason, sum(r.n_rejections)::BIGINT AS n_rejections
FROM detected d JOIN reasons r ON {SEG_EQ.format(a='d', b='r')} GROUP BY ALL"""

WEEKLY_APPROVAL_RATES_SQL = f"""WITH {KYC_DAILY_CTE},
g AS (SELECT date_trunc('week', decision_date)::DATE AS week,
    CASE WHEN coalesce(platform = 'android' AND doc_type = 'national_id', false) THEN 'android_national_id'
      ELSE 'all_other' END AS segment,
    sum(n_decisions)::BIGINT AS n, sum(n_approved)::BIGINT AS k
  FROM kyc_daily WHERE decision_date <= DATE '2026-05-31' GROUP BY ALL)
SELECT week, segment, n, k, k / nullif(n, 0) AS rate,
  CASE WHEN n > 0 THEN (k / n + 1.96 ^ 2 / (2 * n) - 1.96 * sqrt((k / n) * (1 - k / n) / n + 1.96 ^ 2 / (4 * n * n)))
    / (1 + 1.96 ^ 2 / n) ELSE 0.0 END AS lo,
  CASE WHEN n > 0 THEN (k / n + 1.96 ^ 2 / (2 * n) + 1.96 * sqrt((k / n) * (1 - k / n) / n + 1.96 ^ 2 / (4 * n * n)))
    / (1 + 1.96 ^ 2 / n) ELSE 1.0 END AS hi
FROM g"""

# The last submission's document type is taken even when NULL: it is wrapped in a struct because
# arg_max skips NULL values.
LAST_ATTEMPT_APPROVAL_SQL = """
WITH ev AS (SELECT DISTINCT * FROM funnel_events),
pu AS (SELECT user_id, max(event_ts) FILTER (WHERE event_type = 'kyc_doc_submitted') AS last_ts,
    arg_max(struct_pack(d := doc_type), struct_pack(t := event_ts, i := event_id))
      FILTER (WHERE event_type = 'kyc_doc_submitted').d AS last_doc,
    bool_or(event_type = 'kyc_approved') AS approved,
    bool_or(event_type IN ('kyc_approved', 'kyc_rejected')) AS decided
  FROM ev GROUP BY user_id),
j AS (SELECT pu.*, coalesce(u.device = 'android' AND pu.last_doc = 'national_id', false) AS focus
  FROM pu JOIN users u USING (user_id) WHERE decided AND last_ts >= TIMESTAMP '2025-08-01 00:00:00')
SELECT date_trunc('month', last_ts)::DATE AS month, avg(approved::INT) FILTER (WHERE focus)::DOUBLE AS focus_rate,
  avg(approved::INT) FILTER (WHERE NOT focus)::DOUBLE AS rest_rate
FROM j GROUP BY ALL"""

RANK_REJECT_REASONS_SQL = """
WITH r AS (SELECT DISTINCT e.event_id, e.reject_reason FROM funnel_events e JOIN users u USING (user_id)
  WHERE e.event_type = 'kyc_rejected' AND u.device = 'android' AND e.doc_type = 'national_id'
    AND e.event_ts BETWEEN TIMESTAMP '2025-11-10 00:00:00' AND TIMESTAMP '2026-01-08 00:00:00'),
c AS (SELECT reject_reason, count(*)::BIGINT AS n FROM r GROUP BY ALL)
SELECT reject_reason, n, (rank() OVER (ORDER BY n DESC))::INTEGER AS rank FROM c"""

VERSION_AT_EVENT_SQL = """
WITH sub AS (SELECT DISTINCT e.event_id, e.event_ts, u.device AS platform FROM funnel_events e
  LEFT JOIN users u USING (user_id) WHERE e.event_type = 'kyc_doc_submitted'),
rel AS (SELECT platform, version, release_date,
    row_number() OVER (PARTITION BY platform ORDER BY release_date, version) - 1 AS idx FROM app_releases),
pick AS (SELECT s.event_id, s.event_ts, s.platform,
    CASE WHEN max(r.idx) FILTER (WHERE r.release_date <= s.event_ts::DATE) IS NULL AND count(r.idx) > 0 THEN 0
      ELSE max(r.idx) FILTER (WHERE r.release_date <= s.event_ts::DATE) END AS idx
  FROM sub s LEFT JOIN rel r ON r.platform = s.platform GROUP BY ALL)
SELECT p.event_id, p.platform, p.event_ts, r.version AS release_version, r.release_date
FROM pick p LEFT JOIN rel r ON r.platform = p.platform AND r.idx = p.idx"""
