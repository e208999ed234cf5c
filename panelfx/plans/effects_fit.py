"""Treatment effects with the masked-autoencoder counterfactual.

``fit_effects`` validates the panel, fits the frozen statistics (category
levels, covariate scaler, per-period outcome statistics), trains the network
on untreated outcomes only, predicts every cell and returns the effects.
``run`` is the command-line entry point: input path, output folder, seed.

    python -m panelfx.plans.effects_fit --input panel_cells.parquet --output out/ --seed 42
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.operators import effects as E
from panelfx.operators import features as FT
from panelfx.operators import panel as P
from panelfx.operators.autoencoder import AutoencoderModel, MaskedAutoencoder, TrainConfig, predict, single_model
from panelfx.sources.tables import read_panel_cells


@dataclass
class EffectsFit:
    report: DataFrame
    valid: DataFrame
    stats: DataFrame
    frozen: FT.FrozenStats
    model: AutoencoderModel
    effects: DataFrame
    predictions: DataFrame


stats_literal = FT.stats_literal


def cell_predictions(units: DataFrame, model: AutoencoderModel) -> DataFrame:
    """The cells of ``unit_rows`` with z_hat and pred0. Cells travel through the
    scoring beside their unit's vector, so nothing is joined back."""
    attributes = ["unit_id", "treat_time", "region", "sector", "digital_index"]
    scored = predict(units, single_model(model), id_cols=[*attributes, "cells"])
    cells = scored.select(*attributes, F.explode(F.arrays_zip("cells", "z_hat")).alias("c")).select(*attributes, "c.cells.*", "c.z_hat")
    return cells.withColumn("pred0", F.col("z_hat") * F.col("std") + F.col("mean"))


def fit_effects(spark: SparkSession, cells: DataFrame, config: TrainConfig | None = None) -> EffectsFit:
    report, valid = P.split_valid(cells)
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    stats = stats_literal(spark, FT.collect_period_stats(
        FT.period_stats(P.with_treatment(valid), periods=list(range(P.FIRST_PERIOD, P.LAST_PERIOD + 1)))))
    frozen = FT.fit_frozen_stats(P.unit_table(valid))
    units = FT.unit_rows(valid, stats, frozen).persist(StorageLevel.MEMORY_AND_DISK)
    model = MaskedAutoencoder(config).fit(units)
    preds = cell_predictions(units, model)
    return EffectsFit(report, valid, stats, frozen, model, E.cells_to_effects(preds), preds)


def save_fit(spark: SparkSession, fit: EffectsFit, out: str) -> None:
    """Writes the invalid units, statistics, model, history and effects."""
    out = out.rstrip("/")
    fit.report.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/invalid_units")
    fit.stats.write.mode("overwrite").parquet(f"{out}/period_stats")
    fit.model.save(spark, f"{out}/model", extra={"frozen": fit.frozen.to_json()})
    fit.model.history_frame(spark).write.mode("overwrite").parquet(f"{out}/training_history")
    fit.effects.write.mode("overwrite").parquet(f"{out}/effects")


def load_scoring_state(spark: SparkSession, out: str) -> tuple[AutoencoderModel, FT.FrozenStats, DataFrame]:
    model, extra = AutoencoderModel.load(spark, f"{out.rstrip('/')}/model")
    frozen = FT.FrozenStats.from_json(extra["frozen"])
    stats = spark.read.parquet(f"{out.rstrip('/')}/period_stats")
    return model, frozen, stats


def score_panel(spark: SparkSession, valid: DataFrame, out: str) -> DataFrame:
    """Counterfactual for every valid cell with a stored model and its frozen
    statistics; unknown category levels give zero indicators."""
    model, frozen, stats = load_scoring_state(spark, out)
    stats = stats_literal(spark, FT.collect_period_stats(stats))
    return cell_predictions(FT.unit_rows(valid, stats, frozen), model).select("unit_id", "time", "z_hat", "pred0")


def summarize(fit: EffectsFit) -> DataFrame:
    m = E.digital_median(P.unit_table(fit.valid))
    return E.summary_rows(fit.effects, m)


def run(spark: SparkSession, input_path: str, output_dir: str, seed: int = 42,
        config: TrainConfig | None = None) -> EffectsFit:
    """Fit on the panel at ``input_path`` and write every output to
    ``output_dir`` (see ``fit_and_save``)."""
    return fit_and_save(spark, read_panel_cells(spark, input_path), output_dir, seed, config)


def fit_and_save(spark: SparkSession, cells: DataFrame, output_dir: str, seed: int = 42,
                 config: TrainConfig | None = None) -> EffectsFit:
    """Fit on panel cells and write the invalid units, statistics, model,
    history, effects and the ATT summary."""
    cfg = config or TrainConfig(seed=seed)
    cfg.seed = seed
    fit = fit_effects(spark, cells, cfg)
    save_fit(spark, fit, output_dir)
    fit.effects = spark.read.parquet(f"{output_dir.rstrip('/')}/effects")
    summarize(fit).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/att_summary")
    return fit


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Fit the masked autoencoder and write treatment effects.")
    ap.add_argument("--input", required=True, help="panel_cells parquet path")
    ap.add_argument("--output", required=True, help="output folder")
    ap.add_argument("--seed", type=int, default=42)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("panelfx-effects").getOrCreate()
    run(spark, args.input, args.output, args.seed)


if __name__ == "__main__":
    main()
