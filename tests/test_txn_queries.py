"""Transaction jobs against their reference SQL, plus the bounds stated for
the approximate and seeded jobs."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from panelfx.operators.transactions import canonical_text
from panelfx.plans import txn_jobs as J
from panelfx.plans import txn_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("txn_dedup_by_id", S.TXN_DEDUP_BY_ID),
    ("txn_quality_report", S.TXN_QUALITY_REPORT),
    ("txn_train_test_split", S.TXN_TRAIN_TEST_SPLIT),
    ("txn_impute_missing", S.TXN_IMPUTE_MISSING),
    ("txn_encode_categoricals", S.TXN_ENCODE_CATEGORICALS),
    ("txn_scale_numeric", S.TXN_SCALE_NUMERIC),
    ("txn_summary_stats", S.TXN_SUMMARY_STATS),
    ("txn_amount_histogram", S.TXN_AMOUNT_HISTOGRAM),
    ("fraud_rate_breakdowns", S.FRAUD_RATE_BREAKDOWNS),
    ("txn_correlation_matrix", S.TXN_CORRELATION_MATRIX),
    ("fraud_rate_by_customer", S.FRAUD_RATE_BY_CUSTOMER),
    ("weekly_fraud_loss_trend", S.WEEKLY_FRAUD_LOSS_TREND),
    ("risk_score_calibration", S.RISK_SCORE_CALIBRATION),
    ("fraud_classification_metrics", S.FRAUD_CLASSIFICATION_METRICS),
    ("fraud_roc_auc", S.FRAUD_ROC_AUC),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_txn_job_matches_sql(spark, data_root, name, sql, scale):
    folder = os.path.join(data_root, scale)
    got = getattr(J, name)(spark, folder)
    assert_same(got, duck(folder, sql))


def test_split_share_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = J.load_clean(spark, folder)
    split = J.txn_train_test_split(spark, folder).join(clean.select("txn_id", "fraud"), "txn_id")
    for sub in (split, split.where(F.col("fraud") == 1)):
        r = sub.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("split") == "test").cast("double")).alias("p")).first()
        bound = max(0.01, 3 * math.sqrt(0.16 / r["n"]))
        assert abs(r["p"] - 0.2) <= bound


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["region"]: r for r in J.approx_distinct_customers_by_region(spark, folder).collect()}
    exact = duck(folder, S.APPROX_DISTINCT_CUSTOMERS_EXACT)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        g = got[rec.region]
        assert g["n_txns"] == rec.n_txns
        assert abs(g["approx_customers"] - rec.exact_customers) <= 0.05 * rec.exact_customers


def test_approx_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = J.approx_amount_quantiles(spark, folder).collect()
    clean = J.load_clean(spark, folder).where(F.col("merchant_type").isNotNull() & F.col("amount").isNotNull())
    values = {}
    for r in clean.select("merchant_type", "amount").collect():
        values.setdefault(r["merchant_type"], []).append(r["amount"])
    for r in got:
        vs = sorted(values[r["merchant_type"]])
        n = len(vs)
        assert r["n"] == n
        # The value covers the rank interval [count(< v), count(<= v)].
        below = vs.index(r["value"])
        upto = n - vs[::-1].index(r["value"])
        lo, hi = (r["q"] - 0.001) * n, (r["q"] + 0.001) * n
        assert below <= hi and upto >= lo


def test_text_is_trimmed_without_regular_expressions(spark):
    # Spellings made up for the test.
    rows = spark.createDataFrame([("\t On Line\r\n",), (" \x0b\f ",), (None,)], "channel string")
    cleaned = rows.select(canonical_text("channel").alias("c"))
    assert [r["c"] for r in cleaned.collect()] == ["on line", None, None]
    assert "regexp" not in cleaned._jdf.queryExecution().toString()
