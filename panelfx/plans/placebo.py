"""Placebo check of the counterfactual imputation.

A seeded share of never-treated units gets a pseudo start period. Their cells
from that period on are hidden from the model exactly as treated cells are,
so the true effect there is zero and the imputation error is observable:
pred0 - outcome. The same cells are scored with the masked autoencoder and
with the period-mean counterfactual, so the report says how much the network
improves on the stand-in.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.hashing import unit_interval
from panelfx.operators import features as FT
from panelfx.operators import panel as P
from panelfx.plans import effects_fit as EF
from panelfx.plans.panel_jobs import load_valid

PLACEBO_SHARE = 0.2
PLACEBO_FIRST_START = 13
PLACEBO_LAST_START = 20


def placebo_panel(valid: DataFrame, share: float = PLACEBO_SHARE, seed: int = 42,
                  first_start: int = PLACEBO_FIRST_START, last_start: int = PLACEBO_LAST_START) -> DataFrame:
    """The valid panel with pseudo start periods for a seeded share of the
    never-treated units (flag ``placebo``); other units are unchanged."""
    uid = F.col("unit_id").cast("string")
    chosen = F.col("treat_time").isNull() & (unit_interval(F.concat(F.lit(f"{seed}:placebo:"), uid)) < F.lit(share))
    start = (F.lit(first_start) + F.floor(unit_interval(F.concat(F.lit(f"{seed}:start:"), uid))
                                          * F.lit(last_start - first_start + 1))).cast("int")
    return (valid.withColumn("placebo", chosen)
            .withColumn("treat_time", F.when(F.col("placebo"), start).otherwise(F.col("treat_time"))))


def error_rows(method: str, cells: DataFrame) -> DataFrame:
    """n_cells, RMSE, MAE and bias of pred0 against the observed outcome."""
    err = F.col("pred0") - F.col("outcome")
    return cells.agg(F.lit(method).alias("method"), F.count(F.lit(1)).alias("n_cells"),
                     F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                     F.avg(err).alias("bias"))


def placebo_imputation_error(spark: SparkSession, folder: str) -> DataFrame:
    valid = load_valid(spark, folder)
    panel = placebo_panel(valid).persist(StorageLevel.MEMORY_AND_DISK)
    fit = EF.fit_effects(spark, panel.drop("placebo"))
    hidden = P.with_treatment(panel).where(F.col("placebo") & F.col("treated_post")).select("unit_id", "time", "outcome")
    model_cells = hidden.join(fit.predictions.select("unit_id", "time", "pred0"), ["unit_id", "time"])
    base_cells = FT.attach_period_stats(hidden, fit.stats).withColumn("pred0", F.col("mean"))
    return error_rows("autoencoder", model_cells).unionByName(error_rows("period_mean", base_cells))
