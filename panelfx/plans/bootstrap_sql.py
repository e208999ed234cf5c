"""Reference SQL (DuckDB dialect) for the bootstrap jobs over ``panel_cells``.
Unlike the jobs, it expands every draw into copies explicitly."""

from panelfx.plans.panel_sql import VALID_PANEL_CTE

DRAWS_CTE = VALID_PANEL_CTE + """
, idx AS (SELECT unit_id, row_number() OVER (ORDER BY unit_id) - 1 AS pos FROM units),
n AS (SELECT count(*) AS n FROM units),
draws AS (
  SELECT CAST(r.rep AS INTEGER) AS rep, CAST(d.d AS INTEGER) AS boot_unit, idx.unit_id
  FROM range(50) r(rep), n, range((SELECT n FROM n)) d(d),
       LATERAL (SELECT CAST(('0x' || substr(md5('42:' || CAST(r.rep AS VARCHAR) || ':' || CAST(d.d AS VARCHAR)), 1, 15)) AS BIGINT) % n.n AS pos) h
  JOIN idx ON idx.pos = h.pos
), reprows AS (
  SELECT draws.rep, draws.boot_unit, vt.unit_id, vt.time, vt.outcome, vt.treat_time, vt.region,
         vt.digital_index, vt.treated_post
  FROM draws JOIN vt USING (unit_id)
), rstats AS (
  SELECT rep, time, avg(outcome) AS mean FROM reprows WHERE NOT treated_post GROUP BY rep, time
), rtau AS (
  SELECT r.rep, r.region, r.digital_index, r.outcome - coalesce(s.mean, 0.0) AS tau
  FROM reprows r LEFT JOIN rstats s ON s.rep = r.rep AND s.time = r.time
  WHERE r.treated_post
), est AS (
  SELECT rep, 'overall' AS dimension, CAST(NULL AS VARCHAR) AS level, avg(tau) AS att, count(*) AS n_cells
  FROM rtau GROUP BY rep
  UNION ALL
  SELECT rep, 'region', region, avg(tau), count(*) FROM rtau WHERE region IS NOT NULL GROUP BY rep, region
  UNION ALL
  SELECT rep, 'digital_side', side, avg(tau), count(*) FROM (
    SELECT rep, tau, CASE WHEN digital_index > (SELECT m FROM dmed) THEN 'high'
                          WHEN digital_index <= (SELECT m FROM dmed) THEN 'low' END AS side FROM rtau)
  WHERE side IS NOT NULL GROUP BY rep, side
)
"""

BOOTSTRAP_UNIT_DRAWS = DRAWS_CTE + """
SELECT rep, boot_unit, unit_id FROM draws
"""

BOOTSTRAP_REPLICATE_ROWS = DRAWS_CTE + """
SELECT * FROM reprows
"""

BOOTSTRAP_BASELINE_ESTIMATES = DRAWS_CTE + """
SELECT * FROM est
"""

BOOTSTRAP_BASELINE_INTERVALS = DRAWS_CTE + """
, groups AS (
  SELECT 'overall' AS dimension, CAST(NULL AS VARCHAR) AS level
  UNION ALL SELECT 'digital_side', 'high' UNION ALL SELECT 'digital_side', 'low'
  UNION ALL SELECT DISTINCT 'region', region FROM units WHERE region IS NOT NULL
), q AS (
  SELECT dimension, level, quantile_cont(att, 0.025) AS lo, quantile_cont(att, 0.975) AS hi, count(*) AS n_reps
  FROM est GROUP BY dimension, level
)
SELECT g.dimension, g.level, q.lo, q.hi, coalesce(q.n_reps, 0) AS n_reps
FROM groups g LEFT JOIN q ON q.dimension = g.dimension AND q.level IS NOT DISTINCT FROM g.level
"""

BOOTSTRAP_BASELINE_EVENT_TIME_INTERVALS = DRAWS_CTE + """
, ev AS (
  SELECT d.rep, v.event_time, v.outcome - coalesce(s.mean, 0.0) AS tau
  FROM draws d JOIN vt v USING (unit_id) LEFT JOIN rstats s ON s.rep = d.rep AND s.time = v.time
  WHERE v.treated_post AND v.event_time >= 0
), est_ev AS (SELECT rep, event_time, avg(tau) AS att FROM ev GROUP BY rep, event_time),
groups AS (SELECT DISTINCT event_time FROM vt WHERE treated_post AND event_time >= 0)
SELECT 'event_time' AS dimension, CAST(g.event_time AS VARCHAR) AS level,
       quantile_cont(e.att, 0.025) AS lo, quantile_cont(e.att, 0.975) AS hi, count(e.att) AS n_reps
FROM groups g LEFT JOIN est_ev e ON e.event_time = g.event_time
GROUP BY g.event_time
"""
