"""Distributed order statistics against brute force on generated columns
with ties, NULLs and NaNs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelfx.functions import stats
from panelfx.functions.stats import auc_from_scores, exact_quantiles, exact_quantiles_multi, rank_sums


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(0)
    n = 20_000
    a = np.round(rng.normal(size=n), 2)
    c = np.where(rng.random(n) < 0.3, np.nan, a * 3)
    pdf = pd.DataFrame({"a": a, "b": rng.integers(0, 7, size=n).astype(float), "c": c,
                        "label": (rng.random(n) < 1 / (1 + np.exp(-a))).astype(int)})
    return pdf, spark.createDataFrame(pdf).repartition(5)


@pytest.mark.parametrize("bucket_values", [50_000, 50])
def test_exact_quantiles_match_numpy(frame, monkeypatch, bucket_values):
    monkeypatch.setattr(stats, "BUCKET_VALUES", bucket_values)
    pdf, df = frame
    spec = {"a": [0.0, 0.25, 0.5, 0.975, 1.0], "b": [0.1, 0.5, 0.9], "c": [0.5, 0.95]}
    got = exact_quantiles_multi(df, spec)
    for col, ps in spec.items():
        x = pdf[col].dropna().to_numpy()
        assert got[col][0] == len(x)
        np.testing.assert_allclose(got[col][1], np.percentile(x, [p * 100 for p in ps]))
        single = exact_quantiles(df, col, ps)
        np.testing.assert_allclose(single[1], got[col][1])


def test_auc_matches_pair_count(frame, spark):
    pdf, _ = frame
    small = pdf.iloc[:3000]
    df = spark.createDataFrame(small)
    got = auc_from_scores(df, "b", "label").first()
    pos = small.loc[small.label == 1, "b"].to_numpy()
    neg = small.loc[small.label == 0, "b"].to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))


def test_rank_sums_with_many_buckets(spark):
    rng = np.random.default_rng(1)
    v = rng.integers(0, 50_000, size=60_000)
    df = spark.createDataFrame(pd.DataFrame({"v": v, "one": np.ones(len(v), dtype=np.int64)})).repartition(4)
    got = {r["v"]: r["below_one"] for r in rank_sums(df, "v", ["one"], bucket_values=1000).collect()}
    uniq, cnt = np.unique(v, return_counts=True)
    below = np.concatenate([[0], np.cumsum(cnt)[:-1]])
    assert all(got[u] == b for u, b in zip(uniq.tolist(), below.tolist()))
