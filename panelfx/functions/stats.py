"""Distributed order statistics.

``exact_quantiles`` returns exact, linearly interpolated percentiles. It finds
the rank of every distinct value in Spark and collects only the values at the
wanted ranks, in the same way for tables of any size.

``rank_sums`` gives, for every distinct value of an ordered column, the
totals of all strictly smaller values. It splits the distinct values into
range buckets from approximate quantiles, takes running sums inside each
bucket with a window and adds the bucket offsets, so no single task sees
all values. AUC and similar rank statistics are built on it.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values that one task sorts at a time.
BUCKET_VALUES = 50_000


def _needed_ranks(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> tuple[int, list[float | None]]:
    """(n, values): exact percentiles of the non-NULL values of ``column``,
    the p-th at position p * (n - 1) of the sorted values, interpolated."""
    v = df.select(F.col(column).cast("double").alias("v"), F.lit(1).cast("bigint").alias("one"))
    v = v.where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("v").agg(F.sum("one").alias("one")).persist(StorageLevel.MEMORY_AND_DISK)
    n = v.agg(F.sum("one")).first()[0] or 0
    if n == 0:
        v.unpersist()
        return 0, [None] * len(probs)
    needs = _needed_ranks(n, probs)
    ranks = sorted({r for lo, hi, _ in needs for r in (lo, hi)})
    first, end = F.col("below_one"), F.col("below_one") + F.col("one")
    wanted = F.exists(F.array(*map(F.lit, ranks)), lambda r: (first <= r) & (r < end))
    found = rank_sums(v, "v", ["one"]).where(wanted).collect()
    v.unpersist()
    values = {r: next(x["v"] for x in found if x["below_one"] <= r < x["below_one"] + x["one"]) for r in ranks}
    return n, [values[lo] + (values[hi] - values[lo]) * frac if frac else values[lo] for lo, hi, frac in needs]


def exact_quantiles_multi(df: DataFrame, spec: dict[str, list[float]]) -> dict[str, tuple[int, list[float | None]]]:
    """``exact_quantiles`` for several columns: {column: (n, values)}."""
    return {column: exact_quantiles(df, column, probs) for column, probs in spec.items()}


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, column, [0.5])[1][0]


def rank_sums(df: DataFrame, order_col: str, sum_cols: list[str], bucket_values: int | None = None) -> DataFrame:
    """For one row per distinct ``order_col`` value, adds ``below_<c>``: the
    sum of ``c`` over all rows with a strictly smaller value."""
    g = df.groupBy(order_col).agg(*[F.sum(c).alias(c) for c in sum_cols])
    n_distinct = g.count()
    if n_distinct == 0:
        return g.select(order_col, *sum_cols, *[F.lit(0).cast("bigint").alias(f"below_{c}") for c in sum_cols])
    k = max(1, math.ceil(n_distinct / (bucket_values or BUCKET_VALUES)))
    if k > 1:
        from pyspark.ml.feature import Bucketizer
        qs = [i / k for i in range(1, k)]
        cuts = g.agg(F.percentile_approx(order_col, qs, 10 * k).alias("q")).first()["q"]
        splits = [-float("inf"), *sorted(set(float(c) for c in cuts)), float("inf")]
        g = Bucketizer(splits=splits, inputCol="__order", outputCol="__bucket").transform(
            g.withColumn("__order", F.col(order_col).cast("double")))
        g = g.withColumn("bucket", F.col("__bucket").cast("int")).drop("__order", "__bucket")
    else:
        g = g.withColumn("bucket", F.lit(0))
    totals = g.groupBy("bucket").agg(*[F.sum(c).alias(f"tot_{c}") for c in sum_cols])
    # One row for each bucket of BUCKET_VALUES values: broadcast the running offsets.
    wb = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("bucket", *[F.coalesce(F.sum(f"tot_{c}").over(wb), F.lit(0)).alias(f"off_{c}")
                                        for c in sum_cols])
    wi = Window.partitionBy("bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = g.select(order_col, "bucket", *sum_cols,
                     *[F.coalesce(F.sum(c).over(wi), F.lit(0)).alias(f"in_{c}") for c in sum_cols])
    joined = inner.join(F.broadcast(offsets), "bucket")
    return joined.select(order_col, *sum_cols,
                         *[(F.col(f"in_{c}") + F.col(f"off_{c}")).alias(f"below_{c}") for c in sum_cols])


def auc_from_scores(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC AUC: the probability that a positive outscores a negative,
    ties counting one half. One row: auc, n_pos, n_neg."""
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("s"),
        (F.col(label) == 1).cast("long").alias("pos"),
        (F.col(label) != 1).cast("long").alias("neg"))
    rs = rank_sums(base, "s", ["pos", "neg"])
    agg = rs.agg(
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") * F.lit(0.5))).alias("num"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"))
