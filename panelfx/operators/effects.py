"""Treatment effects and their aggregates.

All ATT figures weigh treated cells equally (early starters count more); they
are not means of unit means. Group keys are compared exactly as stored, and a
NULL key forms no group, although its cells still count in the overall ATT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfx.functions.stats import exact_median
from panelfx.operators.features import attach_period_stats
from panelfx.operators.panel import with_treatment

EFFECT_COLUMNS = ["unit_id", "time", "outcome", "treat_time", "event_time", "region", "sector",
                  "digital_index", "pred0", "treated_post", "tau"]


def baseline_effects(valid: DataFrame, stats: DataFrame) -> DataFrame:
    """Effects with the period-mean counterfactual: pred0 = mean_t for every
    cell, tau = outcome - pred0 on treated cells."""
    cells = attach_period_stats(with_treatment(valid), stats).withColumn("pred0", F.col("mean"))
    return cells_to_effects(cells)


def cells_to_effects(cells: DataFrame) -> DataFrame:
    """Adds tau to cells carrying outcome, pred0 and treated_post."""
    tau = F.when(F.col("treated_post"), F.col("outcome") - F.col("pred0"))
    return cells.withColumn("tau", tau).select(*EFFECT_COLUMNS)


def att_overall(effects: DataFrame) -> DataFrame:
    """Mean tau over treated cells, cell count and unit count."""
    t = effects.where("treated_post")
    return t.agg(F.avg("tau").alias("att"),
                 F.count(F.lit(1)).alias("n_cells"),
                 F.count_distinct("unit_id").alias("n_units"))


def att_by_event_time(effects: DataFrame) -> DataFrame:
    """Mean of non-NULL tau per input event_time >= 0; empty groups dropped."""
    t = effects.where((F.col("event_time") >= 0) & F.col("tau").isNotNull())
    return (t.groupBy("event_time").agg(F.avg("tau").alias("att"), F.count(F.lit(1)).alias("n_cells"))
            .orderBy("event_time"))


def att_by(effects: DataFrame, col: str) -> DataFrame:
    """Mean tau per non-NULL exact value of ``col`` over treated cells."""
    t = effects.where(F.col("treated_post") & F.col(col).isNotNull())
    return t.groupBy(col).agg(F.avg("tau").alias("att"), F.count(F.lit(1)).alias("n_cells"))


def side_expr(median: float | None, col: str = "digital_index") -> Column:
    """'high' strictly above the median, 'low' at or below; NULL otherwise."""
    if median is None:
        return F.lit(None).cast("string")
    m = F.lit(float(median))
    return F.when(F.col(col) > m, F.lit("high")).when(F.col(col) <= m, F.lit("low"))


def att_by_median_split(effects: DataFrame, median: float | None) -> DataFrame:
    """Two rows (high, low) with the mean tau of treated cells on each side of
    the given median; an empty side has NULL att and 0 cells."""
    spark = effects.sparkSession
    t = effects.where("treated_post").withColumn("side", side_expr(median))
    got = t.where(F.col("side").isNotNull()).groupBy("side").agg(
        F.avg("tau").alias("att"), F.count(F.lit(1)).alias("n_cells"))
    sides = spark.createDataFrame([("high",), ("low",)], "side string")
    return (sides.join(got, "side", "left")
            .select("side", "att", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                    F.lit(median).cast("double").alias("median")))


def digital_median(units: DataFrame) -> float | None:
    """Exact interpolated median of digital_index over units."""
    return exact_median(units, "digital_index")


def approx_digital_median(units: DataFrame, rel_rank_error: float = 0.001) -> float | None:
    """A digital_index value of rank within ``rel_rank_error * N`` of N / 2,
    from one streaming sketch pass (no value buffering)."""
    accuracy = int(max(100, round(1.0 / rel_rank_error)))
    r = units.agg(F.percentile_approx("digital_index", 0.5, accuracy).alias("m")).first()
    return None if r is None or r["m"] is None else float(r["m"])


def unit_effects(effects: DataFrame) -> DataFrame:
    """Mean tau per unit with at least one treated cell."""
    return effects.where("treated_post").groupBy("unit_id").agg(F.avg("tau").alias("tau_i"))


def label_high_effect(unit_eff: DataFrame) -> DataFrame:
    """H_i = 1 when tau_i is strictly above the exact median of tau_i."""
    med = exact_median(unit_eff, "tau_i")
    h = F.lit(0) if med is None else (F.col("tau_i") > F.lit(med)).cast("int")
    return unit_eff.select("unit_id", "tau_i", F.coalesce(h, F.lit(0)).alias("H_i"))


def att_grouping_sets(effects: DataFrame) -> DataFrame:
    """ATT by region, by sector, by both and in total in one aggregation; a
    NULL key is a group of its own, told apart by ``grouping_set``."""
    t = effects.where("treated_post")
    sets = [[], [F.col("region")], [F.col("sector")], [F.col("region"), F.col("sector")]]
    gid = F.grouping_id("region", "sector")
    name = (F.when(gid == 3, "total").when(gid == 1, "region").when(gid == 2, "sector")
            .otherwise("region_sector"))
    return (t.groupingSets(sets, "region", "sector")
            .agg(name.alias("grouping_set"), F.avg("tau").alias("att"), F.count(F.lit(1)).alias("n_cells"))
            .select("grouping_set", "region", "sector", "att", "n_cells"))


def summary_rows(effects: DataFrame, median: float | None) -> DataFrame:
    """All headline ATT figures as (dimension, level, att, n_cells) rows."""
    overall = att_overall(effects).select(
        F.lit("overall").alias("dimension"), F.lit(None).cast("string").alias("level"), "att", "n_cells")
    ev = att_by_event_time(effects).select(
        F.lit("event_time").alias("dimension"), F.col("event_time").cast("string").alias("level"),
        "att", "n_cells")
    reg = att_by(effects, "region").select(
        F.lit("region").alias("dimension"), F.col("region").alias("level"), "att", "n_cells")
    sec = att_by(effects, "sector").select(
        F.lit("sector").alias("dimension"), F.col("sector").alias("level"), "att", "n_cells")
    side = att_by_median_split(effects, median).select(
        F.lit("digital_side").alias("dimension"), F.col("side").alias("level"), "att", "n_cells")
    return overall.unionByName(ev).unionByName(reg).unionByName(sec).unionByName(side)


def outcome_trends(valid: DataFrame) -> DataFrame:
    """Mean observed outcome per period and stored ever_treated cohort."""
    return valid.groupBy("time", "ever_treated").agg(
        F.avg("outcome").alias("mean_outcome"), F.count(F.lit(1)).alias("n_units"))


def first_treated_units(units: DataFrame, k: int = 4) -> DataFrame:
    """The k smallest unit ids flagged ever_treated = 1 (a presentation top-k)."""
    return units.where(F.col("ever_treated") == 1).select("unit_id").orderBy("unit_id").limit(k)


def counterfactual_paths(effects: DataFrame, chosen: DataFrame) -> DataFrame:
    """Observed outcome and pred0 series of the chosen units. ``chosen`` is a
    top-k result of at most k rows, so it is broadcast for the semi join."""
    return (effects.join(F.broadcast(chosen), "unit_id", "left_semi")
            .select("unit_id", "time", "outcome", "pred0", "treat_time"))
