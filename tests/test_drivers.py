"""Shares of explained variation against separate fits of every submodel."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfx.operators.drivers import explained_shares
from panelfx.plans import txn_jobs as J

NUMBERS, CATEGORIES = ["age", "night", "twice"], ["shop"]


def made_up_payments(n: int = 3000):
    """Random payments: ``twice`` repeats ``age`` on another scale, and no
    payment in shop c is a fraud, so that shop separates the classes in part."""
    rng = np.random.default_rng(8)
    age, night, shop = rng.normal(40, 10, n), rng.integers(0, 2, n), rng.choice(["a", "b", "c"], n)
    amount = 3 * age + 20 * (shop == "b") + rng.normal(0, 30, n)
    fraud = (rng.random(n) < 1 / (1 + np.exp(4 - 0.02 * amount / 3 - night))) & (shop != "c")
    return [(float(a), int(k), float(2 * a - 5), str(s), float(m), int(f)) for a, k, s, m, f in zip(age, night, shop, amount, fraud)]


def matrix(rows, names) -> np.ndarray:
    columns = {"age": 0, "night": 1, "twice": 2, "amount": 4}
    parts = [np.ones(len(rows))]
    for name in names:
        if name == "shop":
            parts += [np.array([r[3] == s for r in rows], float) for s in "abc"]
        else:
            v = np.array([r[columns[name]] for r in rows], float)
            parts.append((v - v.mean()) / v.std())
    return np.column_stack(parts)


def linear_share(rows, names) -> float:
    x, y = matrix(rows, names), np.array([r[4] for r in rows])
    return 1 - ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def logistic_share(rows, names) -> float:
    """Damped Newton steps with a tiny ridge, run far beyond convergence."""
    x, y = matrix(rows, names), np.array([r[5] for r in rows], float)
    loss = lambda b: np.logaddexp(0, np.where(y > 0, -(x @ b), x @ b)).sum()
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        move = np.linalg.pinv((x * (p * (1 - p))[:, None]).T @ x, rcond=1e-13) @ (x.T @ (y - p))
        while loss(b + move) > loss(b) and np.abs(move).max() > 1e-12:
            move /= 2
        b = b + move
    m = y.mean()
    return 1 - loss(b) / (-len(y) * (m * math.log(m) + (1 - m) * math.log(1 - m)))


def test_shares_equal_separate_fits(spark):
    rows = made_up_payments()
    schema = "age double, night int, twice double, shop string, amount double, fraud int"
    table = spark.createDataFrame([*rows, (None, 1, 1.0, "a", 1e9, 1), (1.0, 1, 1.0, None, 1e9, 1)], schema).repartition(6)
    found = {(r.target, r.variable): r for r in explained_shares(table, NUMBERS, CATEGORIES).collect()}
    assert len(found) == 9 and {r.n_rows for r in found.values()} == {3000}
    for target, share, names in (("amount", linear_share, [*NUMBERS, *CATEGORIES]), ("fraud", logistic_share, [*NUMBERS, "amount", *CATEGORIES])):
        full = share(rows, names)
        for name in names:
            r = found[target, name]
            assert r.alone == pytest.approx(share(rows, [name]), abs=1e-6)
            assert r.added == pytest.approx(full - share(rows, [v for v in names if v != name]), abs=1e-6)
        assert found[target, "twice"].added == 0
        order = sorted(names, key=lambda v: found[target, v].rank_no)
        assert [found[target, v].rank_no for v in order] == [*range(1, len(names) + 1)]
        assert order.index("age") + 1 == order.index("twice")


def test_constant_targets_and_no_rows(spark):
    rows = [(float(i), i % 2, 1.0, "a", 5.0, 0) for i in range(10)]
    table = spark.createDataFrame(rows, "age double, night int, twice double, shop string, amount double, fraud int")
    for df, n in ((table, 10), (table.limit(0), 0)):
        found = explained_shares(df, NUMBERS, CATEGORIES).collect()
        assert all(r.alone is None and r.added is None and r.n_rows == n for r in found) and len(found) == 9


def test_rescaling_changes_nothing(spark, data_root):
    clean = J.load_clean(spark, f"{data_root}/sf0.001")
    scaled = clean.withColumn("risk_score", F.col("risk_score") * 1e6 + 3)
    a, b = ({(r.target, r.variable): (r.alone, r.added) for r in explained_shares(df).collect()} for df in (clean, scaled))
    assert a.keys() == b.keys() and all(np.allclose(a[k], b[k], atol=1e-6) for k in a)
