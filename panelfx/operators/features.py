"""Model features for the masked autoencoder: category vocabularies, indicator
encoding, covariate scaler, per-period outcome statistics, standardised
outcomes and the assembled float32 unit vectors.

Fitted statistics are small by construction (a few category levels, four
covariates, one row per period), so they are collected once and applied as
literal expressions: the scoring and bootstrap paths then reuse exactly the
frozen values and no join against the large unit table is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfx.functions.frames import indicators
from panelfx.operators.panel import FIRST_PERIOD, LAST_PERIOD, with_treatment
from panelfx.sources.tables import COVARIATES

CATEGORY_COLUMNS = ["region", "sector"]
STD_FLOOR = 1e-6


def category_vocabulary(units: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL levels per dimension in code-point order with their
    1-based position, indicator name and unit count."""
    dims = dims or CATEGORY_COLUMNS
    stacked = units.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("level")) for d in dims
    ])).alias("e")).select("e.dimension", "e.level").where(F.col("level").isNotNull())
    counts = stacked.groupBy("dimension", "level").agg(F.count(F.lit(1)).alias("n_units"))
    pos = F.row_number().over(Window.partitionBy("dimension").orderBy("level")).cast("int")
    return counts.select(
        "dimension", "level", pos.alias("position"),
        F.concat_ws("_", "dimension", "level").alias("indicator"), "n_units")


@dataclass
class FrozenStats:
    """Statistics fitted on the full valid panel and reused for scoring and
    for every bootstrap replicate."""

    levels: dict[str, list[str]]
    cov_mean: dict[str, float]
    cov_scale: dict[str, float]
    periods: list[int] = field(default_factory=lambda: list(range(FIRST_PERIOD, LAST_PERIOD + 1)))

    def to_json(self) -> dict:
        return {"levels": self.levels, "cov_mean": self.cov_mean,
                "cov_scale": self.cov_scale, "periods": self.periods}

    @staticmethod
    def from_json(d: dict) -> "FrozenStats":
        return FrozenStats(d["levels"], d["cov_mean"], d["cov_scale"], d["periods"])


def collect_levels(vocab: DataFrame, dims: list[str] | None = None) -> dict[str, list[str]]:
    """Levels per dimension by position. Each is an input of the network, so they
    take little room beside its weights."""
    out = {d: [] for d in dims or CATEGORY_COLUMNS}
    for r in sorted(vocab.select("dimension", "level", "position").collect(), key=lambda r: (r["dimension"], r["position"])):
        out[r["dimension"]].append(r["level"])
    return out


def one_hot_long(units: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per unit and vocabulary entry with a 0/1 value. NULL or
    unknown levels give 0 for every indicator of the dimension."""
    # All entries as the array of a single row, which every unit lists.
    entries = vocab.agg(F.collect_list(F.struct("dimension", "level", "position")).alias("entries"))
    listed = units.join(F.broadcast(entries)).select("unit_id", *CATEGORY_COLUMNS, F.inline("entries"))
    own = F.coalesce(*(F.when(F.col("dimension") == d, F.coalesce(F.col(d) == F.col("level"), F.lit(False))) for d in CATEGORY_COLUMNS))
    return listed.select("unit_id", "dimension", "level", "position", own.cast("int").alias("value"))


def indicator_array(levels: dict[str, list[str]]) -> Column:
    """Float indicators, region levels then sector levels, by position."""
    return F.concat(*(indicators(d, levels.get(d, [])) for d in CATEGORY_COLUMNS))


def covariate_scaler(units: DataFrame) -> DataFrame:
    """Mean and population std of each covariate over units (one row each);
    scale is std, or 1 when std is 0."""
    aggs = []
    for c in COVARIATES:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = units.agg(F.count(F.lit(1)).alias("n_units"), *aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("std")) for c in COVARIATES])).alias("r")
    out = wide.select("n_units", rows).select("r.column_name", "r.mean", "r.std", "n_units")
    return out.select("column_name", "mean", "std",
                      F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
                      "n_units")


def collect_scaler(scaler: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    rows = {r["column_name"]: r for r in scaler.collect()}
    mean = {c: float(rows[c]["mean"]) if rows.get(c) and rows[c]["mean"] is not None else 0.0 for c in COVARIATES}
    scale = {c: float(rows[c]["scale"]) if rows.get(c) and rows[c]["scale"] is not None else 1.0 for c in COVARIATES}
    return mean, scale


def scaled_covariates(units: DataFrame, mean: dict[str, float], scale: dict[str, float]) -> DataFrame:
    return units.select("unit_id", *[
        ((F.col(c) - F.lit(mean[c])) / F.lit(scale[c])).alias(f"{c}_z") for c in COVARIATES])


def fit_frozen_stats(units: DataFrame) -> FrozenStats:
    """Vocabulary and covariate scaler fitted on the valid units."""
    levels = collect_levels(category_vocabulary(units))
    mean, scale = collect_scaler(covariate_scaler(units))
    return FrozenStats(levels, mean, scale)


def period_stats(cells: DataFrame, keys: list[str] | None = None, weight: str | None = None,
                 periods: list[int] | None = None) -> DataFrame:
    """Per period (and extra keys) mean and population std of untreated
    outcomes; std at most 1e-6 becomes 1; no untreated cell gives mean 0 and
    std 1. ``cells`` must carry ``treated_post``. ``weight`` optionally
    counts each row that many times (bootstrap copies)."""
    keys = keys or []
    untreated = ~F.col("treated_post")
    o = F.when(untreated, F.col("outcome"))
    if weight is None:
        agg = cells.groupBy(*keys, "time").agg(
            F.count_if(untreated).alias("n_observed"),
            F.avg(o).alias("raw_mean"), F.stddev_pop(o).alias("raw_std"))
    else:
        w = F.when(untreated, F.col(weight).cast("double"))
        agg = cells.groupBy(*keys, "time").agg(
            F.sum(F.when(untreated, F.col(weight))).cast("bigint").alias("n_observed"),
            F.sum(w * o).alias("s1"), F.sum(w * o * o).alias("s2"), F.sum(w).alias("sw"))
        m = F.col("s1") / F.col("sw")
        agg = agg.select(*keys, "time", "n_observed", m.alias("raw_mean"),
                         F.sqrt(F.greatest(F.col("s2") / F.col("sw") - m * m, F.lit(0.0))).alias("raw_std"))
    out = agg.select(
        *keys, "time",
        F.coalesce(F.col("n_observed"), F.lit(0)).cast("bigint").alias("n_observed"),
        F.when(F.col("n_observed") > 0, F.col("raw_mean")).otherwise(F.lit(0.0)).alias("mean"),
        F.when((F.col("n_observed") > 0) & (F.col("raw_std") > STD_FLOOR), F.col("raw_std"))
         .otherwise(F.lit(1.0)).alias("std"))
    if periods is not None and not keys:
        spark = cells.sparkSession
        grid = spark.createDataFrame([(int(t),) for t in periods], "time int")
        out = grid.join(out, "time", "left").select(
            "time",
            F.coalesce("mean", F.lit(0.0)).alias("mean"),
            F.coalesce("std", F.lit(1.0)).alias("std"),
            F.coalesce("n_observed", F.lit(0)).cast("bigint").alias("n_observed"))
    return out


def collect_period_stats(stats: DataFrame) -> dict[int, tuple[float, float, int]]:
    return {int(r["time"]): (float(r["mean"]), float(r["std"]), int(r["n_observed"]))
            for r in stats.collect()}


def stats_literal(spark: SparkSession, stats_rows: dict[int, tuple[float, float, int]]) -> DataFrame:
    """Collected period statistics as a small literal table."""
    rows = [(t, m, s, n) for t, (m, s, n) in sorted(stats_rows.items())]
    return spark.createDataFrame(rows, "time int, mean double, std double, n_observed bigint")


def attach_period_stats(cells: DataFrame, stats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Joins per-period statistics to cells. The statistics hold one row per
    period (and key), a size fixed by the period set, so they are broadcast."""
    keys = keys or []
    return cells.join(F.broadcast(stats.select(*keys, "time", "mean", "std", "n_observed")),
                      [*keys, "time"], "left")


def standardized_outcomes(valid: DataFrame, stats: DataFrame) -> DataFrame:
    """Per cell: z target, z_input with treated cells zeroed, and mask."""
    return _standardized_cells(valid, stats).select("unit_id", "time", "z", "z_input", "mask")


def _standardized_cells(valid: DataFrame, stats: DataFrame) -> DataFrame:
    cells = attach_period_stats(with_treatment(valid), stats)
    z = F.when(F.col("n_observed") > 0, (F.col("outcome") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    return cells.withColumn("z", z).withColumn("z_input", F.when(F.col("treated_post"), F.lit(0.0)).otherwise(F.col("z")))


def unit_rows(valid: DataFrame, stats: DataFrame, frozen: FrozenStats) -> DataFrame:
    """Per unit: x, y and mask as float32 arrays, the cells they come from
    (with each period's mean and std) and the unit's attributes.

    x = z_input by period, mask by period, region indicators, sector
    indicators, scaled covariates. Every valid unit has every period, so the
    per-unit list has a fixed length and is sorted by period. One aggregation
    over the panel's unit partitioning builds it all.
    """
    units = _standardized_cells(valid, stats).groupBy("unit_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "time", "z", "z_input", "mask", "outcome", "event_time", "treated_post", "mean", "std"))).alias("cells"),
        *[F.first(c).alias(c) for c in ["treat_time", *CATEGORY_COLUMNS, *COVARIATES]])
    cov = F.array(*[(F.col(c) - F.lit(frozen.cov_mean[c])) / F.lit(frozen.cov_scale[c]) for c in COVARIATES])
    x = F.concat(F.transform("cells", lambda c: c["z_input"]),
                 F.transform("cells", lambda c: c["mask"].cast("double")),
                 indicator_array(frozen.levels), cov)
    return units.select(
        "unit_id",
        x.cast("array<float>").alias("x"),
        F.transform("cells", lambda c: c["z"]).cast("array<float>").alias("y"),
        F.transform("cells", lambda c: c["mask"]).cast("array<float>").alias("mask"),
        "cells", "treat_time", "region", "sector", "digital_index")


def unit_feature_vectors(valid: DataFrame, stats: DataFrame, frozen: FrozenStats) -> DataFrame:
    """Per unit: x, y and mask as float32 arrays (see ``unit_rows``)."""
    return unit_rows(valid, stats, frozen).select("unit_id", "x", "y", "mask")


def masked_loss(df: DataFrame, actual: str = "z", predicted: Column | None = None, mask: str = "mask") -> DataFrame:
    """sum(mask * (actual - predicted)^2) / (sum(mask) + 1e-8) in one row."""
    pred = predicted if predicted is not None else F.lit(0.0)
    err = (F.col(actual) - pred)
    agg = df.agg(F.sum(F.col(mask) * err * err).alias("num"), F.sum(mask).alias("den"))
    return agg.select(
        (F.coalesce(F.col("num"), F.lit(0.0)) / (F.coalesce(F.col("den"), F.lit(0)) + F.lit(1e-8))).alias("loss"),
        F.coalesce(F.col("den"), F.lit(0)).cast("bigint").alias("n_observed_cells"))
