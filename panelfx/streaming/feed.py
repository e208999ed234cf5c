"""Reading the transaction feed and the tables the streams write.

The feed is a folder that receives parquet files of landed transactions
(the card_txns columns) over time. Streams read it with an explicit schema.

Tables written by ``foreachBatch`` sinks are partitioned by ``batch_id``.
A batch folder that already holds a ``_SUCCESS`` marker is never rewritten,
so a replayed micro-batch after a failure cannot publish a second copy of
its rows to streams that read the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.session import path_exists
from panelfx.sources.tables import TXN_SCHEMA


def read_feed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
              max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the landing folder (one subfolder per drop).

    A micro-batch takes all new files unless one of the limits is given. Each
    micro-batch has a fixed cost, so a limit in bytes, which does not multiply
    them when rows arrive in many small files, is the better one."""
    reader = spark.readStream.schema(TXN_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(landing)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Writes one micro-batch's rows unless that batch was already committed."""
    path = batch_path(table, batch_id)
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All committed batches of a table (optionally only those before a batch id)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", table).parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df


def read_stream_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A batch-partitioned table read as a stream (each file once)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return (spark.readStream.schema(full).option("basePath", table)
            .option("pathGlobFilter", "*.parquet").parquet(table))


def read_upsert_log(spark: SparkSession, table: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Latest row per key of an upsert log."""
    return latest_by_key(read_batches(spark, table, schema), key)


def latest_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Merge-on-read of an upsert log: the row of the highest batch per key."""
    others = [c for c in df.columns if c not in key and c != "batch_id"]
    return (df.groupBy(*key).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("r"))
            .select(*key, "r.*"))
