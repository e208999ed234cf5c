"""Velocity features against reference SQL, with customers cut into slices."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from panelfx.operators.velocity import velocity_features
from panelfx.plans import txn_jobs as J
from panelfx.plans.txn_sql import CUSTOMER_VELOCITY_FEATURES
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_features_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected = duck(folder, CUSTOMER_VELOCITY_FEATURES)
    assert_same(J.customer_velocity_features(spark, folder), expected)
    # Every customer of 20 or more transactions cut into slices of a day.
    assert_same(velocity_features(J.load_clean(spark, folder), slice_length=24 * 3_600_000_000, sliced_above=19), expected)


def test_busy_customer_is_spread_over_tasks(spark, capsys):
    # Made-up payments of one customer, one a minute.
    rows = spark.range(5000).select(F.col("id").alias("txn_id"), (F.col("id") % 1).alias("customer_id"), F.timestamp_seconds(F.col("id") * 60).alias("ts"), F.lit(0.1).alias("amount"))
    found = velocity_features(rows, sliced_above=100)
    found.explain()
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, slice#\d+", capsys.readouterr().out)
    for r in found.where("txn_id IN (0, 59, 60, 61, 4999)").collect():
        assert r.n_hour == min(r.txn_id, 60) and r.n_day == min(r.txn_id, 1440) and r.n_week == r.txn_id
        assert r.seconds_since_last == (60 if r.txn_id else None) and r.amount_week == (round(r.txn_id / 10, 2) if r.txn_id else None)


def test_redelivery_and_later_rows_change_nothing(spark, data_root):
    txns = J.load_txns(spark, f"{data_root}/sf0.001")
    cut = txns.agg(F.median(F.unix_seconds("ts"))).first()[0]
    from panelfx.operators.transactions import dedup_by_id
    early = dedup_by_id(txns.where(F.unix_seconds("ts") <= cut))
    twice = dedup_by_id(txns.unionAll(txns.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))))
    some, every = velocity_features(early), velocity_features(twice)
    assert some.exceptAll(every).count() == 0 and some.count() == early.count()
