"""Panel jobs: each function reads ``panel_cells`` from a folder of tables and
returns one result DataFrame. Jobs that must leave durable side outputs
write them under the session's checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.operators import effects as E
from panelfx.operators import features as FT
from panelfx.operators import panel as P
from panelfx.session import work_dir
from panelfx.sources.tables import read_panel_cells, table_path


def load_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_panel_cells(spark, table_path(folder, "panel_cells"))


def load_valid(spark: SparkSession, folder: str) -> DataFrame:
    return P.valid_panel(load_cells(spark, folder))


def baseline_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(valid panel, period statistics) for the period-mean counterfactual.

    The valid panel is persisted because every effect query reads it twice
    (statistics, then effects); the statistics (one row per period) are
    collected once and come back as a literal table."""
    valid = load_valid(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    stats = FT.period_stats(P.with_treatment(valid), periods=list(range(P.FIRST_PERIOD, P.LAST_PERIOD + 1)))
    return valid, FT.stats_literal(spark, FT.collect_period_stats(stats))


def baseline_effects_frame(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    valid, stats = baseline_inputs(spark, folder)
    return valid, E.baseline_effects(valid, stats)


# --- validation and shape -------------------------------------------------

def panel_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-unit validity report; the invalid units are written as a side table."""
    report = (P.validation_report(load_cells(spark, folder)).drop("min_time", "max_time")
              .persist(StorageLevel.MEMORY_AND_DISK))
    out = work_dir(spark, "panel_validation_report")
    report.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/invalid_units")
    return report


def unit_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    return P.balance_check(load_cells(spark, folder))


def treatment_mask_cells(spark: SparkSession, folder: str) -> DataFrame:
    return P.with_treatment(load_valid(spark, folder)).select(
        "unit_id", "time", "treat_time", "treated_post", "mask")


def outcome_wide_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.wide_matrix(load_valid(spark, folder))


def panel_shape_summary(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder)
    return P.shape_summary(cells, P.valid_panel(cells))


def unit_attribute_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.unit_table(load_valid(spark, folder))


# --- features -------------------------------------------------------------

def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return FT.category_vocabulary(P.unit_table(load_valid(spark, folder)))


def one_hot_unit_indicators(spark: SparkSession, folder: str) -> DataFrame:
    units = P.unit_table(load_valid(spark, folder))
    return FT.one_hot_long(units, FT.category_vocabulary(units))


def covariate_scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    return FT.covariate_scaler(P.unit_table(load_valid(spark, folder)))


def scaled_unit_covariates(spark: SparkSession, folder: str) -> DataFrame:
    units = P.unit_table(load_valid(spark, folder))
    mean, scale = FT.collect_scaler(FT.covariate_scaler(units))
    return FT.scaled_covariates(units, mean, scale)


def period_outcome_stats(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_inputs(spark, folder)[1].select("time", "mean", "std", "n_observed")


def standardized_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    valid, stats = baseline_inputs(spark, folder)
    return FT.standardized_outcomes(valid, stats)


def unit_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    valid, stats = baseline_inputs(spark, folder)
    frozen = FT.fit_frozen_stats(P.unit_table(valid))
    return FT.unit_feature_vectors(valid, stats, frozen)


def masked_loss_of_baseline(spark: SparkSession, folder: str) -> DataFrame:
    valid, stats = baseline_inputs(spark, folder)
    return FT.masked_loss(FT.standardized_outcomes(valid, stats))


# --- effects with the period-mean counterfactual ----------------------------

def baseline_effects_table(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_effects_frame(spark, folder)[1]


def baseline_att_overall(spark: SparkSession, folder: str) -> DataFrame:
    return E.att_overall(baseline_effects_frame(spark, folder)[1])


def baseline_att_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return E.att_by_event_time(baseline_effects_frame(spark, folder)[1])


def baseline_att_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return E.att_by(baseline_effects_frame(spark, folder)[1], "region")


def baseline_att_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return E.att_by(baseline_effects_frame(spark, folder)[1], "sector")


def baseline_att_by_digital_split(spark: SparkSession, folder: str) -> DataFrame:
    valid, eff = baseline_effects_frame(spark, folder)
    m = E.digital_median(P.unit_table(valid))
    return E.att_by_median_split(eff, m)


def approx_digital_median_split(spark: SparkSession, folder: str) -> DataFrame:
    valid, eff = baseline_effects_frame(spark, folder)
    m = E.approx_digital_median(P.unit_table(valid))
    return E.att_by_median_split(eff, m)


def baseline_unit_effect_labels(spark: SparkSession, folder: str) -> DataFrame:
    return E.label_high_effect(E.unit_effects(baseline_effects_frame(spark, folder)[1]))


def baseline_att_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    return E.att_grouping_sets(baseline_effects_frame(spark, folder)[1])


def baseline_att_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All headline figures in one table, written to the work folder."""
    valid, eff = baseline_effects_frame(spark, folder)
    eff = eff.persist()
    m = E.digital_median(P.unit_table(valid))
    summary = E.summary_rows(eff, m)
    out = work_dir(spark, "baseline_att_summary")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    eff.unpersist()
    return spark.read.parquet(f"{out}/summary")


def outcome_trends_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return E.outcome_trends(load_valid(spark, folder))


def treated_unit_paths(spark: SparkSession, folder: str) -> DataFrame:
    valid, eff = baseline_effects_frame(spark, folder)
    chosen = E.first_treated_units(P.unit_table(valid))
    return E.counterfactual_paths(eff, chosen)
