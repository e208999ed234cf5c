"""Laws of the fitted masked-autoencoder counterfactual on the sf0.001 panel:
training history, no leakage of treated outcomes, stable scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelfx.operators import panel as P
from panelfx.plans import effects_fit as EF
from panelfx.session import work_dir
from panelfx.sources.tables import read_panel_cells, table_path


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    out = work_dir(spark, "test_effects_fit")
    fit = EF.run(spark, table_path(sf_small, "panel_cells"), out, seed=42)
    return fit, out


def test_history_laws(fitted):
    hist = fitted[0].model.history
    assert 1 <= len(hist) <= 100
    assert all(math.isfinite(h["loss"]) for h in hist)
    assert hist[0]["is_best"] and hist[0]["wait"] == 0
    for prev, cur in zip(hist, hist[1:]):
        assert cur["is_best"] == (cur["loss"] < min(h["loss"] for h in hist[:hist.index(cur)]))
        assert cur["wait"] == (0 if cur["is_best"] else prev["wait"] + 1)
    assert all(h["wait"] < 10 for h in hist[:-1])
    assert min(h["loss"] for h in hist) < 1.0
    assert hist[0]["loss"] < 1.5


def test_effects_cover_valid_cells(fitted, spark):
    fit, out = fitted
    eff = spark.read.parquet(f"{out}/effects")
    assert eff.count() == fit.valid.count()
    bad = eff.where(F.col("treated_post") & (F.abs(F.col("tau") - (F.col("outcome") - F.col("pred0"))) > 1e-9))
    assert bad.count() == 0
    assert eff.where(~F.col("treated_post") & F.col("tau").isNotNull()).count() == 0


def test_treated_outcomes_do_not_leak(fitted, spark, sf_small):
    fit, out = fitted
    cells = read_panel_cells(spark, table_path(sf_small, "panel_cells"))
    raised = cells.withColumn("outcome", F.when(F.coalesce(F.col("time") >= F.col("treat_time"), F.lit(False)),
                                                F.col("outcome") + 50.0).otherwise(F.col("outcome")))
    fit2 = EF.fit_effects(spark, raised)
    a = {(r["unit_id"], r["time"]): (r["pred0"], r["tau"]) for r in fit.effects.collect()}
    b = {(r["unit_id"], r["time"]): (r["pred0"], r["tau"]) for r in fit2.effects.collect()}
    assert a.keys() == b.keys()
    for k, (p, t) in a.items():
        assert b[k][0] == pytest.approx(p, abs=1e-9)
        if t is not None:
            assert b[k][1] == pytest.approx(t + 50.0, abs=1e-6)


def test_scoring_is_stable_and_partition_free(fitted, spark):
    fit, out = fitted
    s1 = {(r["unit_id"], r["time"]): r["pred0"] for r in EF.score_panel(spark, fit.valid, out).collect()}
    s2 = {(r["unit_id"], r["time"]): r["pred0"] for r in EF.score_panel(spark, fit.valid.repartition(3), out).collect()}
    assert s1 == s2
    stored = {(r["unit_id"], r["time"]): r["pred0"] for r in fit.effects.collect()}
    assert all(abs(s1[k] - stored[k]) < 1e-9 for k in stored)


def test_csv_lines_give_the_effects_of_the_same_cells(spark, fitted, tmp_path):
    """Cells written as export lines, parsed and fitted, against the fit on the
    cells themselves."""
    from panelfx.plans.fit_jobs import panel_csv_effects_fit
    from panelfx.sources.tables import PANEL_COLUMNS
    fit, out = fitted
    header = spark.createDataFrame([("a.csv", 1, ",".join(PANEL_COLUMNS))], "file_name string, line_no int, line string")
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PANEL_COLUMNS]
    # Lines need not be in the order of the cells.
    number = (F.monotonically_increasing_id() % 1_000_000_000 + 2).cast("int")
    lines = fit.valid.coalesce(1).select(F.lit("a.csv").alias("file_name"), number.alias("line_no"), F.concat_ws(",", *text).alias("line"))
    header.unionByName(lines).write.parquet(str(tmp_path / "panel_csv_lines.parquet"))
    got = {(r["unit_id"], r["time"]): (r["outcome"], r["pred0"]) for r in panel_csv_effects_fit(spark, str(tmp_path)).collect()}
    want = {(r["unit_id"], r["time"]): (r["outcome"], r["pred0"]) for r in spark.read.parquet(f"{out}/effects").collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-4) for k in want)


def test_sharded_training_runs_and_learns(spark, sf_small):
    """Several shards per model: local epochs with parameter averaging."""
    cells = read_panel_cells(spark, table_path(sf_small, "panel_cells"))
    cfg = EF.TrainConfig(rows_per_shard=30, max_epochs=15, patience=10)
    fit = EF.fit_effects(spark, cells, cfg)
    hist = fit.model.history
    assert len(hist) == 15 and hist[-1]["best_loss"] < hist[0]["loss"]


def test_placebo_cells_imputed_better_than_period_mean(spark, sf_mid):
    """Held-out accuracy: cells of never-treated units hidden after a pseudo
    start are imputed with lower error by the network than by the stand-in."""
    from panelfx.plans.placebo import placebo_imputation_error
    rows = {r["method"]: r for r in placebo_imputation_error(spark, sf_mid).collect()}
    assert rows["autoencoder"]["n_cells"] == rows["period_mean"]["n_cells"] > 0
    assert rows["autoencoder"]["rmse"] < rows["period_mean"]["rmse"]


def test_epoch_batches_cover_each_unit_once(spark, sf_small):
    from panelfx.operators import features as FT
    from panelfx.operators.autoencoder import TrainConfig, epoch_batches
    from panelfx.plans.panel_jobs import baseline_inputs
    valid, stats = baseline_inputs(spark, sf_small)
    feats = FT.unit_feature_vectors(valid, stats, FT.fit_frozen_stats(P.unit_table(valid)))
    n = feats.count()
    for epoch in (1, 2):
        b = epoch_batches(feats, epoch).toPandas()
        assert len(b) == n and b["unit_id"].is_unique
        sizes = b.groupby("batch").size()
        assert (sizes[:-1] == 32).all() and 0 < sizes.iloc[-1] <= 32
    e1 = epoch_batches(feats, 1).toPandas().set_index("unit_id")["batch"]
    e2 = epoch_batches(feats, 2).toPandas().set_index("unit_id")["batch"]
    assert (e1 != e2.reindex(e1.index)).any()
    again = epoch_batches(feats.repartition(3), 1).toPandas().set_index("unit_id")["batch"]
    assert (again.reindex(e1.index) == e1).all()
    sharded = epoch_batches(feats, 1, TrainConfig(rows_per_shard=30)).toPandas()
    assert 1 < sharded["shard"].nunique() <= -(-n // 30) and len(sharded) == n
