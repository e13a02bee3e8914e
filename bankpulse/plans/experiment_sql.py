"""Reference SQL (DuckDB dialect) for the experiment jobs that need no distribution tail."""

from .warehouse_sql import EXPERIMENT_SUBJECTS_CTE

# Daily looks with cumulative counts per arm, pooled z and information fraction.
SEQUENTIAL_Z_SQL = f"""WITH {EXPERIMENT_SUBJECTS_CTE},
d AS (SELECT assigned_date,
    count(*) FILTER (WHERE variant = 'treatment') AS dn1, count(*) FILTER (WHERE variant = 'treatment' AND conv_14d) AS dk1,
    count(*) FILTER (WHERE variant = 'control') AS dn0, count(*) FILTER (WHERE variant = 'control' AND conv_14d) AS dk0
  FROM subjects GROUP BY assigned_date),
c AS (SELECT (row_number() OVER (ORDER BY assigned_date) - 1)::BIGINT AS look, assigned_date,
    (sum(dn1) OVER w)::BIGINT AS n1, (sum(dk1) OVER w)::BIGINT AS k1, (sum(dn0) OVER w)::BIGINT AS n0,
    (sum(dk0) OVER w)::BIGINT AS k0, sum(dn1 + dn0) OVER () AS total
  FROM d WINDOW w AS (ORDER BY assigned_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT look, assigned_date, n1, k1, n0, k0,
  CASE WHEN n1 > 0 AND n0 > 0 THEN (k1 / n1 - k0 / n0)
    / sqrt(greatest(((k1 + k0) / (n1 + n0)) * (1 - (k1 + k0) / (n1 + n0)), 1e-12) * (1 / n1 + 1 / n0)) END AS z,
  (n1 + n0) / total AS information
FROM c"""

# Conversion by arm and by channel and arm with an inclusive 14-day deadline.
CONVERSION_CROSS_CHECK_SQL = """
WITH f AS (SELECT user_id, min(topup_ts) AS first_ts FROM topups GROUP BY user_id),
a AS (SELECT a.user_id, a.variant, coalesce(f.first_ts <= a.assigned_ts + INTERVAL 14 DAY, false) AS conv
  FROM experiment_assignments a LEFT JOIN f USING (user_id))
SELECT NULL::VARCHAR AS channel, variant, count(*)::BIGINT AS n, avg(conv::INT)::DOUBLE AS conv_rate FROM a GROUP BY variant
UNION ALL
SELECT u.channel, a.variant, count(*)::BIGINT, avg(conv::INT)::DOUBLE FROM a JOIN users u USING (user_id) GROUP BY ALL"""
