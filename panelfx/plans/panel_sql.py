"""Reference SQL (DuckDB dialect) for the panel jobs, over a view named
``panel_cells``. Each constant states what the job of the same name returns;
tests run both and compare. The shared prefix defines the valid panel."""

# NaN is tested by value and by its text form, which also catches NaN bit
# patterns that isnan misses. Valid panel: distinct rows (NaN read as NULL) of units whose distinct rows
# cover each period 1..24 exactly once, with no NULL outcome and a single
# value (NULL counting as one) of every unit attribute.
VALID_PANEL_CTE = """
WITH cells AS (
  SELECT unit_id, time,
         CASE WHEN isnan(outcome) OR CAST(outcome AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE outcome END AS outcome,
         ever_treated, treat_time, event_time, region, sector,
         CASE WHEN isnan(size) OR CAST(size AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE size END AS size,
         CASE WHEN isnan(digital_index) OR CAST(digital_index AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE digital_index END AS digital_index,
         CASE WHEN isnan(productivity_index) OR CAST(productivity_index AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE productivity_index END AS productivity_index,
         CASE WHEN isnan(credit_score) OR CAST(credit_score AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE credit_score END AS credit_score
  FROM panel_cells
), drows AS (
  SELECT DISTINCT * FROM cells
), unit_check AS (
  SELECT unit_id,
         count(*) AS n_distinct_rows,
         count(DISTINCT time) AS n_periods,
         min(time) AS min_time, max(time) AS max_time,
         count(*) FILTER (WHERE outcome IS NULL) AS null_outcomes,
         (count(DISTINCT ever_treated) + max(CASE WHEN ever_treated IS NULL THEN 1 ELSE 0 END)) <= 1
         AND (count(DISTINCT treat_time) + max(CASE WHEN treat_time IS NULL THEN 1 ELSE 0 END)) <= 1
         AND (count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END)) <= 1
         AND (count(DISTINCT sector) + max(CASE WHEN sector IS NULL THEN 1 ELSE 0 END)) <= 1
         AND (count(DISTINCT size) + max(CASE WHEN size IS NULL THEN 1 ELSE 0 END)) <= 1
         AND (count(DISTINCT digital_index) + max(CASE WHEN digital_index IS NULL THEN 1 ELSE 0 END)) <= 1
         AND (count(DISTINCT productivity_index) + max(CASE WHEN productivity_index IS NULL THEN 1 ELSE 0 END)) <= 1
         AND (count(DISTINCT credit_score) + max(CASE WHEN credit_score IS NULL THEN 1 ELSE 0 END)) <= 1
           AS attributes_ok
  FROM drows GROUP BY unit_id
), valid_units AS (
  SELECT unit_id FROM unit_check
  WHERE n_periods = 24 AND min_time = 1 AND max_time = 24 AND n_distinct_rows = 24
    AND null_outcomes = 0 AND attributes_ok
), valid AS (
  SELECT d.* FROM drows d JOIN valid_units USING (unit_id)
), vt AS (
  SELECT *, coalesce(time >= treat_time, false) AS treated_post,
         CASE WHEN coalesce(time >= treat_time, false) THEN 0 ELSE 1 END AS mask
  FROM valid
), units AS (
  SELECT DISTINCT unit_id, ever_treated, treat_time, region, sector, size, digital_index,
         productivity_index, credit_score FROM valid
), pstats AS (
  SELECT p.time,
         CAST(coalesce(count(v.outcome) FILTER (WHERE NOT v.treated_post), 0) AS BIGINT) AS n_observed,
         coalesce(avg(v.outcome) FILTER (WHERE NOT v.treated_post), 0.0) AS mean,
         CASE WHEN coalesce(stddev_pop(v.outcome) FILTER (WHERE NOT v.treated_post), 0.0) <= 1e-6 THEN 1.0
              ELSE stddev_pop(v.outcome) FILTER (WHERE NOT v.treated_post) END AS std
  FROM range(1, 25) p(time) LEFT JOIN vt v ON v.time = p.time
  GROUP BY p.time
), effects AS (
  SELECT vt.unit_id, vt.time, vt.outcome, vt.treat_time, vt.event_time, vt.region, vt.sector,
         vt.digital_index, s.mean AS pred0, vt.treated_post,
         CASE WHEN vt.treated_post THEN vt.outcome - s.mean END AS tau
  FROM vt JOIN pstats s ON s.time = vt.time
), dmed AS (
  SELECT quantile_cont(digital_index, 0.5) AS m FROM units
)
"""

PANEL_VALIDATION_REPORT = VALID_PANEL_CTE + """
, per_unit_rows AS (
  SELECT unit_id, count(*) AS n_rows FROM cells GROUP BY unit_id
), conflicts AS (
  SELECT unit_id, count(*) AS conflicting_keys FROM (
    SELECT unit_id, time FROM drows GROUP BY unit_id, time HAVING count(*) >= 2) GROUP BY unit_id
), mism AS (
  SELECT unit_id, bool_or((ever_treated = 1 AND treat_time IS NULL)
                          OR (ever_treated = 0 AND treat_time IS NOT NULL)) AS flag_mismatch
  FROM drows GROUP BY unit_id
)
SELECT u.unit_id, r.n_rows, u.n_distinct_rows, u.n_periods,
       (u.n_periods = 24 AND u.min_time = 1 AND u.max_time = 24) AS periods_ok,
       coalesce(c.conflicting_keys, 0) AS conflicting_keys, u.null_outcomes, u.attributes_ok,
       coalesce(m.flag_mismatch, false) AS flag_mismatch,
       (u.n_periods = 24 AND u.min_time = 1 AND u.max_time = 24 AND coalesce(c.conflicting_keys, 0) = 0
        AND u.null_outcomes = 0 AND u.attributes_ok) AS valid
FROM unit_check u JOIN per_unit_rows r USING (unit_id)
LEFT JOIN conflicts c USING (unit_id) LEFT JOIN mism m USING (unit_id)
"""

UNIT_BALANCE_CHECK = """
SELECT unit_id, count(DISTINCT time) AS n_periods, min(time) AS min_time, max(time) AS max_time,
       (count(DISTINCT time) = 24 AND min(time) = 1 AND max(time) = 24) AS ok
FROM panel_cells GROUP BY unit_id
"""

TREATMENT_MASK_CELLS = VALID_PANEL_CTE + """
SELECT unit_id, time, treat_time, treated_post, mask FROM vt
"""

PANEL_SHAPE_SUMMARY = VALID_PANEL_CTE + """
SELECT (SELECT count(DISTINCT unit_id) FROM panel_cells) AS n_units_input,
       (SELECT count(*) FROM units) AS n_units,
       (SELECT count(DISTINCT time) FROM valid) AS n_periods,
       (SELECT avg(ever_treated) FROM units) AS ever_treated_share,
       (SELECT count(*) FROM vt WHERE treated_post) AS n_treated_cells,
       (SELECT count(DISTINCT unit_id) FROM vt WHERE treated_post) AS n_treated_units
"""

UNIT_ATTRIBUTE_TABLE = VALID_PANEL_CTE + """
SELECT * FROM units
"""

CATEGORY_VOCABULARY = VALID_PANEL_CTE + """
, lv AS (
  SELECT 'region' AS dimension, region AS level, count(*) AS n_units FROM units WHERE region IS NOT NULL GROUP BY region
  UNION ALL
  SELECT 'sector', sector, count(*) FROM units WHERE sector IS NOT NULL GROUP BY sector
)
SELECT dimension, level,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY level COLLATE "binary") AS INTEGER) AS position,
       dimension || '_' || level AS indicator, n_units
FROM lv
"""

ONE_HOT_UNIT_INDICATORS = CATEGORY_VOCABULARY.replace("""SELECT dimension, level,
       CAST(row_number()""", """, vocab AS (SELECT dimension, level,
       CAST(row_number()""").replace("""AS indicator, n_units
FROM lv
""", """AS indicator, n_units
FROM lv)
SELECT u.unit_id, v.dimension, v.level, v.position,
       CASE WHEN (v.dimension = 'region' AND u.region = v.level)
              OR (v.dimension = 'sector' AND u.sector = v.level) THEN 1 ELSE 0 END AS value
FROM units u, vocab v
""")

COVARIATE_SCALER_FIT = VALID_PANEL_CTE + """
, s AS (
  SELECT 'size' AS column_name, avg(size) AS mean, stddev_pop(size) AS std, count(*) AS n_units FROM units
  UNION ALL SELECT 'digital_index', avg(digital_index), stddev_pop(digital_index), count(*) FROM units
  UNION ALL SELECT 'productivity_index', avg(productivity_index), stddev_pop(productivity_index), count(*) FROM units
  UNION ALL SELECT 'credit_score', avg(credit_score), stddev_pop(credit_score), count(*) FROM units
)
SELECT column_name, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale, n_units FROM s
"""

SCALED_UNIT_COVARIATES = VALID_PANEL_CTE + """
, s AS (
  SELECT avg(size) AS m1, stddev_pop(size) AS s1, avg(digital_index) AS m2, stddev_pop(digital_index) AS s2,
         avg(productivity_index) AS m3, stddev_pop(productivity_index) AS s3,
         avg(credit_score) AS m4, stddev_pop(credit_score) AS s4 FROM units
)
SELECT unit_id,
       (size - m1) / CASE WHEN s1 = 0 THEN 1.0 ELSE s1 END AS size_z,
       (digital_index - m2) / CASE WHEN s2 = 0 THEN 1.0 ELSE s2 END AS digital_index_z,
       (productivity_index - m3) / CASE WHEN s3 = 0 THEN 1.0 ELSE s3 END AS productivity_index_z,
       (credit_score - m4) / CASE WHEN s4 = 0 THEN 1.0 ELSE s4 END AS credit_score_z
FROM units, s
"""

PERIOD_OUTCOME_STATS = VALID_PANEL_CTE + """
SELECT CAST(time AS INTEGER) AS time, mean, std, n_observed FROM pstats
"""

STANDARDIZED_OUTCOMES = VALID_PANEL_CTE + """
SELECT vt.unit_id, vt.time,
       CASE WHEN s.n_observed > 0 THEN (vt.outcome - s.mean) / s.std ELSE 0.0 END AS z,
       CASE WHEN vt.treated_post THEN 0.0
            WHEN s.n_observed > 0 THEN (vt.outcome - s.mean) / s.std ELSE 0.0 END AS z_input,
       vt.mask
FROM vt JOIN pstats s ON s.time = vt.time
"""

MASKED_LOSS_OF_BASELINE = VALID_PANEL_CTE + """
, so AS (
  SELECT vt.mask, CASE WHEN s.n_observed > 0 THEN (vt.outcome - s.mean) / s.std ELSE 0.0 END AS z
  FROM vt JOIN pstats s ON s.time = vt.time
)
SELECT coalesce(sum(mask * z * z), 0.0) / (coalesce(sum(mask), 0) + 1e-8) AS loss,
       CAST(coalesce(sum(mask), 0) AS BIGINT) AS n_observed_cells
FROM so
"""

BASELINE_EFFECTS_TABLE = VALID_PANEL_CTE + """
SELECT * FROM effects
"""

BASELINE_ATT_OVERALL = VALID_PANEL_CTE + """
SELECT avg(tau) AS att, count(*) AS n_cells, count(DISTINCT unit_id) AS n_units
FROM effects WHERE treated_post
"""

BASELINE_ATT_BY_EVENT_TIME = VALID_PANEL_CTE + """
SELECT event_time, avg(tau) AS att, count(tau) AS n_cells
FROM effects WHERE event_time >= 0 AND tau IS NOT NULL GROUP BY event_time
"""

BASELINE_ATT_BY_REGION = VALID_PANEL_CTE + """
SELECT region, avg(tau) AS att, count(*) AS n_cells
FROM effects WHERE treated_post AND region IS NOT NULL GROUP BY region
"""

BASELINE_ATT_BY_SECTOR = VALID_PANEL_CTE + """
SELECT sector, avg(tau) AS att, count(*) AS n_cells
FROM effects WHERE treated_post AND sector IS NOT NULL GROUP BY sector
"""

BASELINE_ATT_BY_DIGITAL_SPLIT = VALID_PANEL_CTE + """
, sides AS (SELECT 'high' AS side UNION ALL SELECT 'low')
SELECT sides.side,
       avg(e.tau) AS att, count(e.tau) AS n_cells, (SELECT m FROM dmed) AS median
FROM sides LEFT JOIN (
  SELECT tau, CASE WHEN digital_index > (SELECT m FROM dmed) THEN 'high'
                   WHEN digital_index <= (SELECT m FROM dmed) THEN 'low' END AS side
  FROM effects WHERE treated_post) e ON e.side = sides.side
GROUP BY sides.side
"""

BASELINE_UNIT_EFFECT_LABELS = VALID_PANEL_CTE + """
, ue AS (SELECT unit_id, avg(tau) AS tau_i FROM effects WHERE treated_post GROUP BY unit_id)
SELECT unit_id, tau_i, CASE WHEN tau_i > (SELECT quantile_cont(tau_i, 0.5) FROM ue) THEN 1 ELSE 0 END AS H_i
FROM ue
"""

BASELINE_ATT_GROUPING_SETS = VALID_PANEL_CTE + """
SELECT CASE WHEN grouping(region) = 1 AND grouping(sector) = 1 THEN 'total'
            WHEN grouping(sector) = 1 THEN 'region'
            WHEN grouping(region) = 1 THEN 'sector' ELSE 'region_sector' END AS grouping_set,
       region, sector, avg(tau) AS att, count(*) AS n_cells
FROM effects WHERE treated_post
GROUP BY GROUPING SETS ((), (region), (sector), (region, sector))
"""

BASELINE_ATT_SUMMARY = VALID_PANEL_CTE + """
, t AS (SELECT * FROM effects WHERE treated_post),
sides AS (SELECT 'high' AS side UNION ALL SELECT 'low')
SELECT 'overall' AS dimension, CAST(NULL AS VARCHAR) AS level, avg(tau) AS att, count(*) AS n_cells FROM t
UNION ALL
SELECT 'event_time', CAST(event_time AS VARCHAR), avg(tau), count(*)
FROM effects WHERE event_time >= 0 AND tau IS NOT NULL GROUP BY event_time
UNION ALL
SELECT 'region', region, avg(tau), count(*) FROM t WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'sector', sector, avg(tau), count(*) FROM t WHERE sector IS NOT NULL GROUP BY sector
UNION ALL
SELECT 'digital_side', sides.side, avg(x.tau), count(x.tau)
FROM sides LEFT JOIN (
  SELECT tau, CASE WHEN digital_index > (SELECT m FROM dmed) THEN 'high'
                   WHEN digital_index <= (SELECT m FROM dmed) THEN 'low' END AS side FROM t) x
  ON x.side = sides.side
GROUP BY sides.side
"""

OUTCOME_TRENDS_BY_COHORT = VALID_PANEL_CTE + """
SELECT time, ever_treated, avg(outcome) AS mean_outcome, count(*) AS n_units
FROM valid GROUP BY time, ever_treated
"""

TREATED_UNIT_PATHS = VALID_PANEL_CTE + """
, chosen AS (SELECT unit_id FROM units WHERE ever_treated = 1 ORDER BY unit_id LIMIT 4)
SELECT e.unit_id, e.time, e.outcome, e.pred0, e.treat_time
FROM effects e JOIN chosen USING (unit_id)
"""

OUTCOME_WIDE_MATRIX = VALID_PANEL_CTE + """
SELECT unit_id, list(outcome ORDER BY time) AS outcomes, list(mask ORDER BY time) AS mask
FROM vt GROUP BY unit_id
"""
