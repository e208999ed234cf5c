"""How much each variable explains of the transaction amount and of fraud.

A model's share is 1 - L / L0: its lowest squared error or log loss against that
of the mean alone. Each variable is judged by the model with nothing else and by
what the full model loses without it.

The shares for the amount all follow from one matrix of products. The logistic
models advance together: each pass over the rows adds up the gradients and second
derivatives of every model, and the small Newton steps are taken between passes.
Where a variable separates the classes, the loss only approaches its limit, with
coefficients that grow for ever; each step then leaves about a third of the
distance, and a model is done once the step promises less than ``TOLERANCE``."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.functions.products import number_columns, sum_over_rows
from panelfx.operators.transactions import CATEGORICAL_DIMS

NUMBERS = ["age", "tenure", "past_txn_count", "risk_score", "is_foreign", "card_present", "high_risk_merchant", "is_night", "is_weekend"]
TOLERANCE = 1e-8       # of the share
MAX_STEPS = 200


@dataclass
class Design:
    """Turns batches of rows into matrices: standardised numbers, then one
    indicator for each value of a category."""
    numbers: list[str]
    scale: list[tuple[float, float]]
    levels: dict[str, list[str]]
    places: dict[str, list[int]] = field(init=False)

    def __post_init__(self):
        self.places, at = {c: [i] for i, c in enumerate(self.numbers)}, len(self.numbers)
        for name, levels in self.levels.items():
            self.places[name], at = [*range(at, at + len(levels))], at + len(levels)
        self.width = at

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        x = np.zeros((batch.num_rows, self.width))
        mean, dev = np.array(self.scale).T
        x[:, : len(self.numbers)] = (number_columns(batch, self.numbers) - mean) / dev
        for name, levels in self.levels.items():
            found = pc.index_in(batch.column(name), value_set=pa.array(levels, pa.string())).to_numpy(zero_copy_only=False)
            x[np.arange(len(x)), np.array(self.places[name])[found]] = 1
        return x


def independent_directions(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """Combinations of the columns (first row: intercept) that are uncorrelated
    and of variance 1, as many as the columns have independent ones. The first is
    the constant."""
    dev = np.sqrt(np.diag(cov))
    used = np.flatnonzero(dev > 1e-12)
    out = np.zeros((len(mean) + 1, 1))
    out[0, 0] = 1
    if not len(used):
        return out
    values, vectors = np.linalg.eigh(cov[np.ix_(used, used)] / np.outer(dev[used], dev[used]))
    keep = values > 1e-10 * values.max()
    turned = np.zeros((len(mean) + 1, keep.sum()))
    turned[1 + used] = vectors[:, keep] / np.sqrt(values[keep]) / dev[used][:, None]
    turned[0] = -mean @ turned[1:]
    return np.hstack([out, turned])


@dataclass
class _Fit:
    """A logistic model on the way to its lowest loss."""
    columns: np.ndarray            # of the design with an intercept in front
    basis: np.ndarray
    at: np.ndarray                 # coefficients of the basis
    last: np.ndarray | None = None
    loss: float = np.inf
    done: bool = False

    def step(self, loss: float, slope: np.ndarray, curve: np.ndarray, base: float) -> None:
        """Newton's step, or half the way back if the last one overshot."""
        if loss > self.loss + 1e-12 * base:
            self.at = (self.at + self.last) / 2
            return
        slope, curve = self.basis.T @ slope, self.basis.T @ curve @ self.basis
        move = np.linalg.lstsq(curve, slope, rcond=1e-14)[0]
        self.loss, self.last, self.at = loss, self.at, self.at + move
        self.done = slope @ move < TOLERANCE * base


def logistic_shares(rows: DataFrame, design: Design, target: str, models: list[list[int]], mean: np.ndarray, cov: np.ndarray, rate: float, n: int) -> list[float]:
    """Share of each model, given by the columns it uses."""
    base = -n * (rate * np.log(rate) + (1 - rate) * np.log(1 - rate))
    fits = []
    for used in models:
        basis = independent_directions(mean[used], cov[np.ix_(used, used)])
        start = np.zeros(basis.shape[1])
        start[0] = np.log(rate / (1 - rate))
        fits.append(_Fit(np.array([0, *(i + 1 for i in used)]), basis, start))
    for _ in range(MAX_STEPS):
        open_fits = [f for f in fits if not f.done]
        if not open_fits:
            return [1 - f.loss / base for f in fits]
        now = [(f.columns, f.basis @ f.at) for f in open_fits]

        def derivatives(batch: pa.RecordBatch) -> np.ndarray:
            x = np.hstack([np.ones((batch.num_rows, 1)), design.matrix(batch)])
            y = number_columns(batch, [target])[:, 0]
            parts = []
            for columns, weights in now:
                part = x[:, columns]
                line = part @ weights
                chance = 1 / (1 + np.exp(-np.clip(line, -700, 700)))
                parts += [[np.logaddexp(0, np.where(y > 0, -line, line)).sum()], part.T @ (y - chance), ((part * (chance * (1 - chance))[:, None]).T @ part).ravel()]
            return np.concatenate(parts)

        sizes = [len(columns) for columns, _ in now]
        sums = sum_over_rows(rows, derivatives, sum(1 + k + k * k for k in sizes))
        for fit, k in zip(open_fits, sizes):
            fit.step(sums[0], sums[1 : 1 + k], sums[1 + k : 1 + k + k * k].reshape(k, k), base)
            sums = sums[1 + k + k * k :]
    raise RuntimeError(f"a logistic model did not settle in {MAX_STEPS} steps")


def explained_shares(clean: DataFrame, numbers: list[str] | None = None, categories: list[str] | None = None, amount: str = "amount", fraud: str = "fraud") -> DataFrame:
    """One row for each target and variable: ``alone``, ``added``, ``rank_no`` by
    falling ``alone`` and ``n_rows``. The amount also counts as a variable for fraud.

    Rows with a NULL in any of the columns are left out. A target without
    variation has NULL shares. The matrix of products grows with the square of
    the number of category values, which should stay in the hundreds."""
    numbers, categories = numbers or NUMBERS, CATEGORICAL_DIMS if categories is None else categories
    spark, every = clean.sparkSession, [*numbers, amount]
    rows = clean.select(*(F.col(c).cast("double").alias(c) for c in every), F.col(fraud).cast("double").alias(fraud), *categories).dropna().persist(StorageLevel.MEMORY_AND_DISK)
    stats = rows.agg(F.count("*").alias("n"), *(f(c).alias(f"{k}_{c}") for c in [*every, fraud] for k, f in (("mean", F.avg), ("dev", F.stddev_pop)))).first()
    levels = {c: sorted(r[0] for r in rows.select(c).distinct().collect()) for c in categories}
    design = Design(every, [(stats[f"mean_{c}"] or 0.0, stats[f"dev_{c}"] or 1.0) for c in every], levels)
    n, width, price = stats.n, design.width, len(numbers)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = np.hstack([np.ones((batch.num_rows, 1)), design.matrix(batch)])
        return x.T @ x

    sums = (sum_over_rows(rows, products, (width + 1) ** 2) if n else np.zeros((width + 1) ** 2)).reshape(width + 1, width + 1) / max(n, 1)
    mean, cov = sums[0, 1:], sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])

    def linear_share(used: list[int]) -> float:
        basis = independent_directions(mean[used], cov[np.ix_(used, used)])[1:, 1:]
        return float(((basis.T @ cov[used, price]) ** 2).sum() / cov[price, price])

    def rank(used: list[int]) -> int:
        return independent_directions(mean[used], cov[np.ix_(used, used)]).shape[1]

    found = []
    for target, variables in ((amount, [*numbers, *categories]), (fraud, [*every, *categories])):
        full = [i for v in variables for i in design.places[v]]
        without = {v: [i for i in full if i not in design.places[v]] for v in variables}
        # What the other variables determine adds nothing.
        needed = [v for v in variables if rank(without[v]) < rank(full)] if n else []
        models = [full, *(design.places[v] for v in variables), *(without[v] for v in needed)]
        if not stats[f"dev_{target}"]:
            shares = [None] * len(models)
        elif target == amount:
            shares = [linear_share(m) for m in models]
        else:
            shares = logistic_shares(rows, design, fraud, models, mean, cov, stats[f"mean_{fraud}"], n)
        alone = dict(zip(variables, shares[1:]))
        less = dict(zip(needed, shares[1 + len(variables) :]))
        added = {v: None if shares[0] is None else shares[0] - less.get(v, shares[0]) for v in variables}
        order = sorted(variables, key=lambda v: (-round(alone[v] or 0.0, 9), v))
        found += [(target, v, alone[v], added[v], i + 1, n) for i, v in enumerate(order)]
    rows.unpersist()
    return spark.createDataFrame([(t, v, *(None if s is None else float(s) for s in (a, b)), r, k) for t, v, a, b, r, k in found],
                                 "target string, variable string, alone double, added double, rank_no int, n_rows bigint")
