"""Which units gain most from treatment: a classifier of the high-effect label
on unit attributes, to rank units that are not treated yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.functions.hashing import unit_interval
from panelfx.functions.ranking import with_rank
from panelfx.functions.stats import auc_from_scores

CATEGORIES = ["region", "sector"]
NUMBERS = ["size", "digital_index", "productivity_index", "credit_score"]


@dataclass
class TargetingModel:
    """Means and deviations of the numbers, and the fitted pipeline; without
    labels of both classes, only their share."""
    scale: dict[str, tuple[float, float]]
    share: float
    pipeline: PipelineModel | None


def _inputs(units: DataFrame, scale: dict[str, tuple[float, float]]) -> DataFrame:
    """Standardised numbers with their squares; a missing one counts as average
    and is marked."""
    z = {c: F.coalesce((F.col(c) - mean) / dev, F.lit(0.0)) for c, (mean, dev) in scale.items()}
    return units.select("*", *(v.alias(f"{c}_z") for c, v in z.items()), *((v * v).alias(f"{c}_zz") for c, v in z.items()),
                        *(F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in scale))


def fit_targeting(labelled: DataFrame, label: str = "H_i", penalty: float = 0.001, features: int = 1 << 12) -> TargetingModel:
    """Penalised logistic regression of ``label`` on the attributes. Categories
    are hashed to indicators, so they may have any number of values; NULL sets
    none, and a value not seen before changes nothing."""
    row = labelled.agg(F.count(label).alias("n"), F.avg(label).alias("share"), *(f(c).alias(f"{k}_{c}") for c in NUMBERS for k, f in (("mean", F.avg), ("dev", F.stddev_pop)))).first()
    scale = {c: (row[f"mean_{c}"] or 0.0, row[f"dev_{c}"] or 1.0) for c in NUMBERS}
    if not row.n or row.share in (0.0, 1.0):
        return TargetingModel(scale, row.share or 0.0, None)
    columns = [*CATEGORIES, *(f"{c}_{k}" for c in NUMBERS for k in ("z", "zz", "missing"))]
    model = LogisticRegression(labelCol=label, regParam=penalty, standardization=False, maxIter=100, tol=1e-8)
    stages = [FeatureHasher(inputCols=columns, outputCol="features", numFeatures=features), model]
    return TargetingModel(scale, row.share, Pipeline(stages=stages).fit(_inputs(labelled, scale)))


def score_targeting(units: DataFrame, model: TargetingModel) -> DataFrame:
    """Adds ``probability``, the chance of a high effect."""
    if model.pipeline is None:
        return units.withColumn("probability", F.lit(float(model.share)))
    scored = model.pipeline.transform(_inputs(units, model.scale))
    return scored.select(*units.columns, vector_to_array("probability")[1].alias("probability"))


def held_out_auc(labelled: DataFrame, label: str = "H_i", share: float = 0.2, seed: int = 42) -> DataFrame:
    """ROC-AUC on a seeded ``share`` of the labelled units of a model fitted on
    the others; one row, NULL if a class is missing there."""
    drawn = unit_interval(F.concat(F.lit(f"{seed}:targeting:"), F.col("unit_id").cast("string"))) < share
    return auc_from_scores(score_targeting(labelled.where(drawn), fit_targeting(labelled.where(~drawn), label)), "probability", label)


def rank_targets(units: DataFrame, model: TargetingModel) -> DataFrame:
    """``units`` by falling chance of a high effect; ties go to the smaller id."""
    scored = score_targeting(units, model).select("unit_id", "probability")
    return with_rank(scored, [F.desc("probability"), F.asc("unit_id")], "rank_no")
