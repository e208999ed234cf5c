"""Global ranks without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfx.session import work_dir


def with_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... in the order of ``order``, without gaps.

    Rows are dealt to tasks by ranges of the order and sorted there; a row's rank
    is its place in its task plus the rows of all tasks before. Rows are written
    to the work folder before they are dealt, as finding the ranges reads them
    once more, and after it, so that places and counts belong to the same division
    whatever happens to an executor. Rows that tie in every column of ``order``
    may swap ranks between runs."""
    spark = df.sparkSession
    path = work_dir(spark, "ranks")
    df.write.parquet(f"{path}/rows")
    rows, path, place = spark.read.parquet(f"{path}/rows"), f"{path}/sorted", F.monotonically_increasing_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", place.alias(f"{name}__place")).write.parquet(path)
    placed = spark.read.parquet(path)
    # monotonically_increasing_id holds the task's number above 33 bits of place.
    part, at = F.shiftright(f"{name}__place", 33), F.col(f"{name}__place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task.
    starts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(F.col("part").alias(f"{name}__part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}__start"))
    ranked = placed.withColumn(f"{name}__part", part).join(F.broadcast(starts), f"{name}__part")
    return ranked.select(*(F.col(f"`{c}`") for c in df.columns), (F.col(f"{name}__start") + at + 1).alias(name))
