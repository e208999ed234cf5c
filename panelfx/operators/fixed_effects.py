"""Two-way fixed effects on an unbalanced panel, and the comparison of treatment
effects under different counterfactuals.

The model outcome = a_unit + b_time is fitted by least squares. For given period
effects the best effect of a unit is the mean of what is left of its outcomes, so
units drop out of the equations: what remains is one small system over the
periods, whose coefficients are sums over units that Spark adds up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_fixed_effects(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``unit_id``, ``unit_effect``) and (``time``, ``period_effect``,
    ``period_mean``) with the least sum of squared errors over ``cells``
    (``unit_id``, ``time``, ``outcome``; each cell once, without NULLs).

    Only a_unit + b_time is determined, not how it is shared out. Across units
    and periods that no chain of cells links, the effects of least size are
    taken."""
    spark = cells.sparkSession
    units = cells.groupBy("unit_id").agg(F.sort_array(F.collect_list(F.struct("time", "outcome"))).alias("cells"), F.avg("outcome").alias("mean"))
    units = units.withColumn("times", F.transform("cells", lambda c: c["time"])).persist()
    # Units seen in the same periods share their coefficients.
    patterns = units.groupBy("times").agg(F.count("*").alias("n")).withColumn("size", F.size("times"))
    pairs = patterns.select("n", "size", "times", F.explode("times").alias("a")).select("n", "size", "a", F.explode("times").alias("b"))
    shares = pairs.groupBy("a", "b").agg(F.sum(F.col("n") * (F.when(F.col("a") == F.col("b"), 1.0).otherwise(0.0) - 1.0 / F.col("size"))).alias("v")).collect()
    left = units.select("mean", F.inline("cells")).groupBy("time").agg(F.sum(F.col("outcome") - F.col("mean")).alias("v"), F.avg("outcome").alias("mean")).orderBy("time").collect()
    place = {r.time: i for i, r in enumerate(left)}
    matrix = np.zeros((len(left), len(left)))
    for r in shares:
        matrix[place[r.a], place[r.b]] = r.v
    found = np.linalg.lstsq(matrix, np.array([r.v for r in left]), rcond=1e-10)[0] if left else []
    # One row for each period of the panel.
    periods = spark.createDataFrame([(r.time, float(b), r.mean) for r, b in zip(left, found)], "time int, period_effect double, period_mean double")
    seen = units.select("unit_id", "mean", F.explode("times").alias("time")).join(F.broadcast(periods), "time")
    effects = seen.groupBy("unit_id").agg((F.first("mean") - F.avg("period_effect")).alias("unit_effect"))
    return effects, periods


def compare_counterfactuals(effects: DataFrame, path: str) -> DataFrame:
    """Mean treatment effect with the period mean, fixed effects and the fitted
    ``pred0`` as counterfactual, over the same treated cells: one row with a NULL
    ``event_time`` for all and one for each ``event_time`` from 0 on.

    ``effects`` holds every cell of the panel. Treated cells count if their unit
    and their period each have an untreated cell. The sums are written to
    ``path``; without any such cell the NULL row has NULL means."""
    untreated = effects.where("NOT treated_post").select("unit_id", F.col("time").cast("int").alias("time"), "outcome")
    units, periods = fit_fixed_effects(untreated)
    used = effects.where("treated_post").join(units, "unit_id").join(F.broadcast(periods), "time")
    bases = {"att_period_mean": F.col("period_mean"), "att_fixed_effects": F.col("unit_effect") + F.col("period_effect"), "att_network": F.col("pred0")}
    used.groupBy("event_time").agg(*(F.sum(F.col("outcome") - base).alias(name) for name, base in bases.items()), F.count("*").alias("n_cells")).write.mode("overwrite").parquet(path)
    sums = effects.sparkSession.read.parquet(path)
    every = sums.agg(*(F.sum(name).alias(name) for name in bases), F.coalesce(F.sum("n_cells"), F.lit(0)).alias("n_cells")).select(F.lit(None).cast("int").alias("event_time"), *bases, "n_cells")
    both = every.unionByName(sums.where("event_time >= 0"))
    return both.select(F.col("event_time").cast("int").alias("event_time"), *(F.try_divide(name, "n_cells").alias(name) for name in bases), "n_cells")
