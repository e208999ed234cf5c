"""Fraud-workflow models against brute-force NumPy fits and their stated
quality bars."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelfx.operators.autoencoder import MaskedAutoencoder, TrainConfig


def _design(df, features, extra):
    rows = df.select(*extra, *features).toPandas().dropna()
    X = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy(float) for c in features])
    return rows, X


def test_autoencoder_without_target_learns_its_input(spark):
    # Random numbers made up for the test.
    x = np.random.default_rng(0).normal(size=(40, 3)).astype(np.float32).tolist()
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "unit_id bigint, x array<float>")
    full = rows.withColumn("y", F.col("x")).withColumn("mask", F.expr("transform(x, v -> float(1))"))
    trainer = MaskedAutoencoder(TrainConfig(hidden=(4, 2, 4), max_epochs=3))
    assert trainer.fit(rows).history == trainer.fit(full).history
