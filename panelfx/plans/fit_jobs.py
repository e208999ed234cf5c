"""Jobs on the fitted masked-autoencoder counterfactual. Each fits (or loads)
the model for the panel in a folder of tables and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfx.operators import effects as E
from panelfx.operators import panel as P
from panelfx.operators import targeting as T
from panelfx.operators.fixed_effects import compare_counterfactuals
from panelfx.plans import effects_fit as EF
from panelfx.plans.csv_jobs import ingest_panel_csv
from panelfx.session import work_dir
from panelfx.sources.tables import table_path
from panelfx.sources.sinks import write_csv_folder


def _run(spark: SparkSession, folder: str, name: str) -> tuple[EF.EffectsFit, str]:
    out = work_dir(spark, name)
    fit = EF.run(spark, table_path(folder, "panel_cells"), out, seed=42)
    return fit, out


def treatment_effects_fit(spark: SparkSession, folder: str) -> DataFrame:
    fit, out = _run(spark, folder, "treatment_effects_fit")
    return spark.read.parquet(f"{out}/effects")


def att_summary_fit(spark: SparkSession, folder: str) -> DataFrame:
    fit, out = _run(spark, folder, "att_summary_fit")
    return spark.read.parquet(f"{out}/att_summary")


def autoencoder_training_history(spark: SparkSession, folder: str) -> DataFrame:
    fit, out = _run(spark, folder, "autoencoder_training_history")
    return spark.read.parquet(f"{out}/training_history")


def counterfactual_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fits and stores a model, then scores the valid panel from the store."""
    fit, out = _run(spark, folder, "counterfactual_predictions")
    return EF.score_panel(spark, fit.valid, out)


def effect_labels_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per treated unit mean effect and high-effect label, written as a
    headed CSV folder (replacing earlier output) and read back."""
    fit, out = _run(spark, folder, "effect_labels_export")
    return (spark.read.schema("unit_id bigint, tau_i double, H_i int").option("header", True).csv(_write_labels(spark, out)))


def _write_labels(spark: SparkSession, out: str) -> str:
    """Labels of the effects stored in ``out``, as a headed CSV folder there."""
    path = f"{out}/labels_csv"
    write_csv_folder(E.label_high_effect(E.unit_effects(spark.read.parquet(f"{out}/effects"))), path)
    return path


def panel_csv_effects_fit(spark: SparkSession, folder: str) -> DataFrame:
    """From raw CSV export lines to fitted effects in one run. Beside the
    effects it leaves the typed panel, quarantined lines, invalid units,
    statistics, model, ATT summary and unit labels."""
    out = work_dir(spark, "panel_csv_effects_fit")
    EF.fit_and_save(spark, ingest_panel_csv(spark, table_path(folder, "panel_csv_lines"), out), out)
    _write_labels(spark, out)
    return spark.read.parquet(f"{out}/effects")


def att_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Effects under the period mean, fixed effects and the fitted network."""
    _, out = _run(spark, folder, "att_method_comparison")
    table = compare_counterfactuals(spark.read.parquet(f"{out}/effects"), f"{out}/method_sums")
    table.write.mode("overwrite").parquet(f"{out}/method_comparison")
    return spark.read.parquet(f"{out}/method_comparison")


def high_effect_targeting(spark: SparkSession, folder: str) -> DataFrame:
    """Untreated units ranked by their chance of a high effect. The classifier
    and its held-out ROC-AUC are stored beside the table."""
    fit, out = _run(spark, folder, "high_effect_targeting")
    effects = spark.read.parquet(f"{out}/effects")
    units = P.unit_table(fit.valid).select("unit_id", *T.CATEGORIES, *T.NUMBERS)
    E.label_high_effect(E.unit_effects(effects)).join(units, "unit_id").write.mode("overwrite").parquet(f"{out}/labelled_units")
    labelled = spark.read.parquet(f"{out}/labelled_units")
    T.held_out_auc(labelled).write.mode("overwrite").parquet(f"{out}/held_out_auc")
    model = T.fit_targeting(labelled)
    if model.pipeline is not None:
        model.pipeline.write().overwrite().save(f"{out}/targeting_model")
    untreated = units.join(labelled.select("unit_id"), "unit_id", "left_anti")
    T.rank_targets(untreated, model).write.mode("overwrite").parquet(f"{out}/targets")
    return spark.read.parquet(f"{out}/targets")
