"""Reference SQL (DuckDB dialect) for the transaction jobs, over a view named
``card_txns``. The shared prefix defines the clean transactions and the
seeded train/test split."""

CLEAN_TXN_CTE = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM card_txns
), clean AS (
  SELECT txn_id, customer_id, ts, ingested_at, age,
         nullif(lower(regexp_replace(income_band, '^\s+|\s+$', '', 'g')), '') AS income_band,
         tenure, past_txn_count,
         CASE WHEN isnan(amount) OR CAST(amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE amount END AS amount,
         nullif(lower(regexp_replace(merchant_type, '^\s+|\s+$', '', 'g')), '') AS merchant_type,
         nullif(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '') AS channel,
         nullif(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), '') AS region,
         hour, day_of_week, week, is_foreign, card_present, high_risk_merchant, is_night, is_weekend,
         CASE WHEN isnan(risk_score) OR CAST(risk_score AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE risk_score END AS risk_score, fraud,
         CASE WHEN isnan(loss_amount) OR CAST(loss_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE loss_amount END AS loss_amount
  FROM ranked WHERE rn = 1
), split AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
                 THEN 'test' ELSE 'train' END AS split
  FROM clean
)
"""

TXN_DEDUP_BY_ID = CLEAN_TXN_CTE + """
SELECT * FROM clean
"""

TXN_TRAIN_TEST_SPLIT = CLEAN_TXN_CTE + """
SELECT txn_id, split FROM split
"""

TXN_QUALITY_REPORT = r"""
WITH t AS (SELECT * FROM card_txns),
d AS (SELECT DISTINCT * FROM t),
ids AS (SELECT txn_id, count(*) AS versions FROM d GROUP BY txn_id)
SELECT 'rows' AS check_name, (SELECT count(*) FROM t) AS value
UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM d)
UNION ALL SELECT 'distinct_txn_id', (SELECT count(*) FROM ids)
UNION ALL SELECT 'redelivered_txn_id', (SELECT count(*) FROM ids WHERE versions >= 2)
UNION ALL SELECT 'late_rows', (SELECT count(*) FROM t WHERE ingested_at > ts + INTERVAL 1 HOUR)
UNION ALL SELECT 'negative_amount', (SELECT count(*) FROM t WHERE amount < 0)
UNION ALL SELECT 'zero_amount', (SELECT count(*) FROM t WHERE amount = 0)
UNION ALL SELECT 'text_not_canonical', (SELECT count(*) FROM t WHERE
     coalesce(merchant_type <> lower(regexp_replace(merchant_type, '^\s+|\s+$', '', 'g')), false)
  OR coalesce(channel <> lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), false)
  OR coalesce(region <> lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), false)
  OR coalesce(income_band <> lower(regexp_replace(income_band, '^\s+|\s+$', '', 'g')), false))
""" + "".join(
    f"UNION ALL SELECT 'null_{c}', (SELECT count(*) FROM t WHERE {c} IS NULL{' OR isnan(' + c + ') OR CAST(' + c + " AS VARCHAR) IN ('nan', '-nan')" if c in ('amount', 'risk_score', 'loss_amount') else ''})\n"
    for c in ["txn_id", "customer_id", "ts", "ingested_at", "age", "income_band", "tenure", "past_txn_count",
              "amount", "merchant_type", "channel", "region", "hour", "day_of_week", "week", "is_foreign",
              "card_present", "high_risk_merchant", "is_night", "is_weekend", "risk_score", "fraud", "loss_amount"])

TXN_IMPUTE_MISSING = CLEAN_TXN_CTE + """
, tr AS (SELECT * FROM split WHERE split = 'train'),
m AS (SELECT income_band AS v FROM tr WHERE income_band IS NOT NULL GROUP BY income_band
      ORDER BY count(*) DESC, income_band LIMIT 1),
q AS (SELECT quantile_cont(tenure, 0.5) AS tm, quantile_cont(risk_score, 0.5) AS rm FROM tr)
SELECT txn_id, coalesce(income_band, (SELECT v FROM m)) AS income_band, income_band IS NULL AS income_band_imputed,
       coalesce(CAST(tenure AS DOUBLE), (SELECT tm FROM q)) AS tenure, tenure IS NULL AS tenure_imputed,
       coalesce(risk_score, (SELECT rm FROM q)) AS risk_score, risk_score IS NULL AS risk_score_imputed
FROM split
"""

TXN_ENCODE_CATEGORICALS = CLEAN_TXN_CTE + """
, long AS (
  SELECT txn_id, 'merchant_type' AS dimension, merchant_type AS level FROM clean
  UNION ALL SELECT txn_id, 'channel', channel FROM clean
  UNION ALL SELECT txn_id, 'region', region FROM clean
  UNION ALL SELECT txn_id, 'income_band', income_band FROM clean
), vocab AS (
  SELECT dimension, level, CAST(row_number() OVER (PARTITION BY dimension ORDER BY level) - 1 AS INTEGER) AS level_index
  FROM (SELECT DISTINCT dimension, level FROM long WHERE level IS NOT NULL)
), sizes AS (SELECT dimension, CAST(count(*) AS INTEGER) AS n_levels FROM vocab GROUP BY dimension)
SELECT l.txn_id, l.dimension, l.level, v.level_index, s.n_levels
FROM long l LEFT JOIN vocab v ON v.dimension = l.dimension AND v.level = l.level
JOIN sizes s ON s.dimension = l.dimension
"""

TXN_SCALE_NUMERIC = CLEAN_TXN_CTE + """
, st AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(tenure) mt, stddev_pop(tenure) st_,
                avg(past_txn_count) mp, stddev_pop(past_txn_count) sp, avg(amount) mam, stddev_pop(amount) sam,
                avg(risk_score) mr, stddev_pop(risk_score) sr FROM split WHERE split = 'train')
SELECT txn_id,
       (age - ma) / CASE WHEN coalesce(sa, 0) = 0 THEN 1 ELSE sa END AS age_z,
       (tenure - mt) / CASE WHEN coalesce(st_, 0) = 0 THEN 1 ELSE st_ END AS tenure_z,
       (past_txn_count - mp) / CASE WHEN coalesce(sp, 0) = 0 THEN 1 ELSE sp END AS past_txn_count_z,
       (amount - mam) / CASE WHEN coalesce(sam, 0) = 0 THEN 1 ELSE sam END AS amount_z,
       (risk_score - mr) / CASE WHEN coalesce(sr, 0) = 0 THEN 1 ELSE sr END AS risk_score_z
FROM split, st
"""

TXN_SUMMARY_STATS = CLEAN_TXN_CTE + "".join([
    (" UNION ALL " if i else "") + f"""
SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS n_null,
       avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM clean"""
    for i, c in enumerate(["age", "tenure", "past_txn_count", "amount", "hour", "risk_score", "loss_amount"])])

TXN_AMOUNT_HISTOGRAM = CLEAN_TXN_CTE + "".join([
    (" UNION ALL " if i else "") + f"""
SELECT * FROM (
  WITH ext AS (SELECT CAST(min({c}) AS DOUBLE) AS a, CAST(max({c}) AS DOUBLE) AS b FROM clean),
  bins AS (SELECT CAST(k AS INTEGER) AS bin,
                  CASE WHEN a = b THEN a ELSE a + (k - 1) * (b - a) / 10 END AS lo,
                  CASE WHEN a = b THEN a ELSE a + k * (b - a) / 10 END AS hi, a, b
           FROM range(1, 11) r(k), ext WHERE a IS NOT NULL)
  SELECT '{c}' AS column_name, bins.bin, bins.lo, bins.hi,
         (SELECT count(*) FROM clean WHERE {c} IS NOT NULL AND (
            CASE WHEN bins.a = bins.b THEN bins.bin = 1
                 ELSE {c} >= bins.lo AND ({c} < bins.hi OR (bins.bin = 10 AND {c} = bins.b)) END)) AS n
  FROM bins)"""
    for i, c in enumerate(["amount", "age", "risk_score"])])

FRAUD_RATE_BREAKDOWNS = CLEAN_TXN_CTE + "".join([
    (" UNION ALL " if i else "") + f"""
SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS level, count(*) AS n, count(*) FILTER (WHERE fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE fraud = 1)) / count(*) AS rate
FROM clean WHERE {d} IS NOT NULL GROUP BY {d}"""
    for i, d in enumerate(["merchant_type", "channel", "region", "income_band", "hour", "day_of_week",
                           "is_foreign", "card_present", "high_risk_merchant", "is_night", "is_weekend"])])

_CORR = ["age", "tenure", "past_txn_count", "amount", "hour", "day_of_week", "is_foreign", "card_present",
         "high_risk_merchant", "is_night", "is_weekend", "risk_score", "fraud"]
TXN_CORRELATION_MATRIX = CLEAN_TXN_CTE + "".join([
    (" UNION ALL " if k else "") + f"""
SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r
FROM clean"""
    for k, (a, b) in enumerate([(a, b) for i, a in enumerate(_CORR) for b in _CORR[i + 1:]])])

FRAUD_RATE_BY_CUSTOMER = CLEAN_TXN_CTE + """
SELECT customer_id, count(*) AS n_txns, count(*) FILTER (WHERE fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE fraud = 1)) / count(*) AS fraud_rate,
       sum(amount) AS total_amount, sum(loss_amount) AS total_loss, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean GROUP BY customer_id
"""

WEEKLY_FRAUD_LOSS_TREND = CLEAN_TXN_CTE + """
SELECT week, count(*) AS n, count(*) FILTER (WHERE fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE fraud = 1)) / count(*) AS rate,
       sum(amount) AS total_amount, sum(loss_amount) AS total_loss
FROM clean GROUP BY week
"""

RISK_SCORE_CALIBRATION = CLEAN_TXN_CTE + """
, b AS (SELECT *, CAST(least(floor(10 * risk_score), 9) AS INTEGER) AS band FROM clean WHERE risk_score IS NOT NULL)
SELECT band, band / 10.0 AS lo, (band + 1) / 10.0 AS hi, count(*) AS n,
       count(*) FILTER (WHERE fraud = 1) AS n_fraud, (count(*) FILTER (WHERE fraud = 1)) / count(*) AS rate,
       avg(risk_score) AS mean_score
FROM b GROUP BY band
"""

FRAUD_CLASSIFICATION_METRICS = CLEAN_TXN_CTE + """
, c AS (SELECT count(*) FILTER (WHERE risk_score >= 0.5 AND fraud = 1) AS tp,
               count(*) FILTER (WHERE risk_score >= 0.5 AND fraud <> 1) AS fp,
               count(*) FILTER (WHERE risk_score < 0.5 AND fraud = 1) AS fn,
               count(*) FILTER (WHERE risk_score < 0.5 AND fraud <> 1) AS tn
        FROM clean WHERE risk_score IS NOT NULL)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp > 0 THEN 2.0 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM c
"""

# Mann-Whitney form: average ranks of the positives, ties sharing their mean rank.
FRAUD_ROC_AUC = CLEAN_TXN_CTE + """
, s AS (SELECT risk_score, CASE WHEN fraud = 1 THEN 1 ELSE 0 END AS pos FROM clean WHERE risk_score IS NOT NULL),
r AS (SELECT pos, rank() OVER (ORDER BY risk_score) + (count(*) OVER (PARTITION BY risk_score) - 1) / 2.0 AS avg_rank
      FROM s),
c AS (SELECT sum(pos) AS n_pos, count(*) - sum(pos) AS n_neg, sum(avg_rank * pos) AS rank_sum FROM r)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
       coalesce(CAST(n_pos AS BIGINT), 0) AS n_pos, coalesce(CAST(n_neg AS BIGINT), 0) AS n_neg
FROM c
"""

APPROX_DISTINCT_CUSTOMERS_EXACT = CLEAN_TXN_CTE + """
SELECT region, count(*) AS n_txns, count(DISTINCT customer_id) AS exact_customers
FROM clean WHERE region IS NOT NULL GROUP BY region
"""

CUSTOMER_VELOCITY_FEATURES = CLEAN_TXN_CTE + """
SELECT txn_id,
       count(*) OVER (earlier RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS n_hour,
       count(*) OVER (earlier RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS n_day,
       count(*) OVER (earlier RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS n_week,
       round(sum(amount) OVER (earlier RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), 2) AS amount_week,
       (epoch_us(ts) - epoch_us(max(ts) OVER (earlier RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))) // 1000000 AS seconds_since_last
FROM clean WINDOW earlier AS (PARTITION BY customer_id ORDER BY ts)
"""
