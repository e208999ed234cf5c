"""Upsert logs: the latest row per key, replayed batches included."""

from __future__ import annotations

from pyspark.sql import types as T

from panelfx.session import work_dir
from panelfx.streaming.feed import read_upsert_log, write_batch

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def _state(df):
    return sorted((r["k"], r["v"]) for r in df.collect())


def test_latest_rows_count(spark):
    table = work_dir(spark, "test_upsert_log")
    write_batch(spark.createDataFrame([(1, 10), (2, 20)], SCHEMA), table, 0)
    write_batch(spark.createDataFrame([(2, 21), (3, 30)], SCHEMA), table, 1)
    assert _state(read_upsert_log(spark, table, SCHEMA, ["k"])) == [(1, 10), (2, 21), (3, 30)]
    write_batch(spark.createDataFrame([(1, 11)], SCHEMA), table, 2)
    write_batch(spark.createDataFrame([(1, 99)], SCHEMA), table, 2)   # a replay of batch 2 changes nothing
    assert _state(read_upsert_log(spark, table, SCHEMA, ["k"])) == [(1, 11), (2, 21), (3, 30)]
