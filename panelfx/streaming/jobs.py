"""Structured Streaming jobs over the transaction feed.

Bronze to silver: ``start_txn_ingest`` upserts the feed by txn_id (first
arrival wins) into a batch-partitioned silver table. Late-row routing and
fraud scoring apply the same first-arrival rule directly to the feed.
Gold aggregates read the silver table as a stream, so they see each
transaction exactly once:

* hourly fraud rates: event-time windows of one hour with a four-day
  watermark, so window state is dropped once no accepted row can reach it;
* per-customer totals: unbounded keyed state, partially aggregated before
  the state shuffle, so the very hot customer costs one row per task.

Both gold streams run in update mode and upsert their changed rows into a
batch-partitioned log; readers take the latest row per key. A second hourly
query in append mode writes each window once, when the watermark has passed
it, through the exactly-once file sink.
Every query keeps its progress in its own checkpoint folder and can be
stopped and started again at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelfx.operators.txn_models import logistic_probability
from panelfx.sources.tables import TXN_SCHEMA
from panelfx.streaming.feed import read_batches, read_stream_table, read_upsert_log, write_batch
from panelfx.streaming.first_arrival import first_arrival_writer

LATENESS = "4 days"
LATE_AFTER_SECONDS = 3600

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("delay_seconds", T.LongType())])
SCORE_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("flagged", T.BooleanType())])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("n", T.LongType()), T.StructField("n_fraud", T.LongType()),
    T.StructField("total_amount", T.DoubleType())])
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("n_txns", T.LongType()),
    T.StructField("n_fraud", T.LongType()), T.StructField("total_amount", T.DoubleType()),
    T.StructField("total_loss", T.DoubleType()), T.StructField("first_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType())])


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- silver ingest -------------------------------------------------------------

def start_txn_ingest(feed: DataFrame, silver: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, silver, batch_id)

    return _start(feed.writeStream.foreachBatch(first_arrival_writer([silver], handle)), checkpoint, available_now)


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    return read_batches(spark, silver, TXN_SCHEMA).drop("batch_id")


# --- late-row quarantine ----------------------------------------------------------

def start_late_quarantine(feed: DataFrame, main: str, quarantine: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """On-time first arrivals go to ``main``, those that arrived more than an
    hour after their event time to ``quarantine``, each id exactly once."""
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("bigint")

    def handle(rows: DataFrame, batch_id: int) -> None:
        late = F.col("ingested_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
        rows = rows.persist()
        try:
            write_batch(rows.where(~late), main, batch_id)
            write_batch(rows.where(late).select("txn_id", "ts", "ingested_at", delay.alias("delay_seconds")),
                        quarantine, batch_id)
        finally:
            rows.unpersist()

    return _start(feed.writeStream.foreachBatch(first_arrival_writer([main, quarantine], handle)),
                  checkpoint, available_now)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA).drop("batch_id")


# --- scoring -------------------------------------------------------------------------

def load_coefficients(spark: SparkSession, coef_path: str) -> dict[str, float]:
    return {r["term"]: float(r["coefficient"]) for r in spark.read.parquet(coef_path).collect()}


def start_fraud_scoring(feed: DataFrame, coef_path: str, scores: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Scores each txn_id once, at its first arrival, with stored logistic
    coefficients; redeliveries produce nothing."""
    coef = load_coefficients(feed.sparkSession, coef_path)
    p = logistic_probability(coef)

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.select("txn_id", p.alias("fraud_probability"), (p >= 0.5).alias("flagged")),
                    scores, batch_id)

    return _start(feed.writeStream.foreachBatch(first_arrival_writer([scores], handle)), checkpoint, available_now)


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    return read_batches(spark, scores, SCORE_SCHEMA).drop("batch_id")


# --- gold aggregates over the silver stream ------------------------------------------

def _upsert_log(table: str, columns: list[str]):
    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select(*columns), table, batch_id)
    return run


def _hourly_counts(spark: SparkSession, silver: str) -> DataFrame:
    s = read_stream_table(spark, silver, TXN_SCHEMA)
    return (s.withWatermark("ts", LATENESS)
            .groupBy(F.window("ts", "1 hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(F.col("fraud") == 1, 1).otherwise(0)).cast("bigint").alias("n_fraud"),
                 F.sum("amount").alias("total_amount"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "n", "n_fraud", "total_amount"))


def start_hourly_fraud(spark: SparkSession, silver: str, table: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Running hourly totals: every micro-batch upserts the windows it changed."""
    w = _hourly_counts(spark, silver).writeStream.outputMode("update").foreachBatch(
        _upsert_log(table, [f.name for f in HOURLY_SCHEMA]))
    return _start(w, checkpoint, available_now)


def start_hourly_fraud_final(spark: SparkSession, silver: str, table: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Final hourly rows: a window is written once, when the watermark (the
    latest event time less the four-day allowance) has passed its end, by
    the exactly-once file sink."""
    agg = _hourly_counts(spark, silver).withColumn("rate", F.col("n_fraud") / F.col("n"))
    w = agg.writeStream.outputMode("append").format("parquet").option("path", table)
    return _start(w, checkpoint, available_now)


def read_hourly_final(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    latest = read_upsert_log(spark, table, HOURLY_SCHEMA, ["window_start"])
    return latest.select("window_start", "window_end", "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("rate"),
                         "total_amount")


def start_customer_totals(spark: SparkSession, silver: str, table: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    s = read_stream_table(spark, silver, TXN_SCHEMA)
    agg = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum(F.when(F.col("fraud") == 1, 1).otherwise(0)).cast("bigint").alias("n_fraud"),
        F.sum("amount").alias("total_amount"), F.sum("loss_amount").alias("total_loss"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    w = agg.writeStream.outputMode("update").foreachBatch(_upsert_log(table, [f.name for f in CUSTOMER_SCHEMA]))
    return _start(w, checkpoint, available_now)


def read_customer_totals(spark: SparkSession, table: str) -> DataFrame:
    latest = read_upsert_log(spark, table, CUSTOMER_SCHEMA, ["customer_id"])
    return latest.select("customer_id", "n_txns", "n_fraud", (F.col("n_fraud") / F.col("n_txns")).alias("fraud_rate"),
                         "total_amount", "total_loss", "first_ts", "last_ts")
