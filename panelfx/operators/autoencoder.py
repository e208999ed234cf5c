"""Masked autoencoder training and scoring on Spark.

Training data is one row per unit (x, y, mask as float arrays; without y the
network learns to reproduce x, without mask every value counts), optionally with
key columns: each distinct key value gets its own model, so the 50
bootstrap replicates train side by side in the same Spark jobs.

Rows are dealt once to as many tasks as the cluster runs at a time, or more if
a task would get more than ``ROWS_PER_TASK`` rows, sorted by
(key, shard) and a stable id, and persisted. Each round, a task goes through its
shards and runs ``epochs_per_round`` epochs of Adam steps in NumPy for each, on
freshly shuffled batches of ``batch_size`` rows. Spark then averages the shards'
parameters of every epoch weighted by rows and pools its batch losses; early
stopping follows the pooled loss, and the next round starts from the last
average (local updates with parameter averaging). All models that are not
finished advance in the same round.

The number of shards follows from the row count per key and
``rows_per_shard``, not from the cluster, so results do not depend on it, and
tables of any size are trained in the same way.
Only parameters (a few thousand floats per key) reach Spark's driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelfx.functions import network as N
from panelfx.functions.frames import ROWS_PER_TASK
from panelfx.functions.hashing import seed_for
from panelfx.session import ship_package

ROWS_PER_SHARD = 512
# Shards that a task trains side by side.
STACKED = 8
# Rows that go through a network at once when it predicts.
BLOCK = 64


@dataclass
class TrainConfig:
    hidden: tuple[int, ...] = (64, 16, 64)
    lr: float = 0.001
    batch_size: int = 32
    max_epochs: int = 100
    patience: int = 10
    seed: int = 42
    rows_per_shard: int = ROWS_PER_SHARD
    epochs_per_round: int = 10

    def to_json(self) -> dict:
        return {"hidden": list(self.hidden), "lr": self.lr, "batch_size": self.batch_size,
                "max_epochs": self.max_epochs, "patience": self.patience, "seed": self.seed,
                "rows_per_shard": self.rows_per_shard, "epochs_per_round": self.epochs_per_round}

    @staticmethod
    def from_json(d: dict) -> "TrainConfig":
        return TrainConfig(tuple(d["hidden"]), d["lr"], d["batch_size"], d["max_epochs"], d["patience"],
                           d["seed"], d["rows_per_shard"], d["epochs_per_round"])


@dataclass
class AutoencoderModel:
    """Fitted network: layer sizes, parameters and the training history."""

    sizes: list[int]
    params: list[np.ndarray]
    history: list[dict] = field(default_factory=list)
    config: TrainConfig = field(default_factory=TrainConfig)

    @property
    def best_loss(self) -> float:
        return min(h["loss"] for h in self.history) if self.history else float("nan")

    def history_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(int(h["epoch"]), float(h["loss"]), float(h["best_loss"]), int(h["wait"]), bool(h["is_best"]))
                for h in self.history]
        return spark.createDataFrame(rows, "epoch int, loss double, best_loss double, wait int, is_best boolean")

    def save(self, spark: SparkSession, path: str, extra: dict | None = None) -> None:
        """One-row parquet table: sizes, flat parameters, history and any
        extra JSON (the frozen statistics), readable from any store."""
        row = (self.sizes, N.flatten(self.params).astype(float).tolist(), json.dumps(self.history),
               json.dumps(self.config.to_json()), json.dumps(extra or {}))
        spark.createDataFrame([row], "sizes array<int>, params array<double>, history string, config string, "
                                     "extra string").write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> tuple["AutoencoderModel", dict]:
        r = spark.read.parquet(path).first()
        sizes = list(r["sizes"])
        params = N.unflatten(np.asarray(r["params"], dtype=np.float32), N.param_shapes(sizes))
        model = AutoencoderModel(sizes, params, json.loads(r["history"]),
                                 TrainConfig.from_json(json.loads(r["config"])))
        return model, json.loads(r["extra"])


def _key_tuple(row, keys: list[str]) -> tuple:
    return tuple(row[k] for k in keys)


def _matrix(parts: list[pa.RecordBatch], col: str) -> np.ndarray:
    return np.concatenate([p.column(col).flatten().to_numpy(zero_copy_only=False).reshape(p.num_rows, -1) for p in parts])


def _examples(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input, target and mask of one shard."""
    found = {c: _matrix(parts, c).astype(np.float32, copy=False) for c in ("x", "y", "mask") if c in parts[0].schema.names}
    y = found.get("y", found["x"])
    return found["x"], y, found["mask"] if "mask" in found else np.ones_like(y)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows of one shard at a time; they follow each other in the batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column("gid").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and stop > start and held[0].column("gid")[0].as_py() != shard[start]:
                yield held
                held = []
            if stop > start:
                held.append(batch.slice(start, stop - start))
    if held:
        yield held


def _train_task_factory(keys: list[str], cfg: TrainConfig, sizes: list[int], bc_state, out_schema: pa.Schema):
    shapes = N.param_shapes(sizes)
    adam_cfg = N.AdamConfig(lr=cfg.lr)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Trains the task's shards, ``STACKED`` at a time. Shards of one model
        are averaged here already, so what leaves the task doesn't grow with them."""
        sums: dict[tuple, list] = {}
        shards = _shards(batches)
        while held := [*islice(shards, STACKED)]:
            held.sort(key=lambda parts: -sum(p.num_rows for p in parts))
            known = [(tuple(p[0].column(k)[0].as_py() for k in keys), p[0].column("shard")[0].as_py()) for p in held]
            data = [_examples(p) for p in held]
            states = [bc_state.value[key] for key, _ in known]
            stack = N.Stack(shapes, *(np.array([st[k] for st in states], np.float32) for k in ("params", "m", "v")), np.array([st["t"] for st in states]))
            # All models that are still open have seen the same number of epochs.
            first = int(states[0]["epoch"]) + 1
            last = min(cfg.max_epochs, first + cfg.epochs_per_round - 1)
            for epoch in range(first, last + 1):
                rngs = [np.random.default_rng(seed_for(cfg.seed, "epoch", *key, shard, epoch)) for key, shard in known]
                losses, n_batches = N.run_epoch(stack, adam_cfg, data, cfg.batch_size, rngs)
                for i, (key, _) in enumerate(known):
                    # Only the next round needs the moments, so only the last epoch carries them.
                    state = np.concatenate([stack.params[i], stack.m[i], stack.v[i]] if epoch == last else [stack.params[i]]).astype(float)
                    n, loss, count, total, t = sums.get((key, epoch), (0, 0.0, 0, 0.0, 0))
                    rows = len(data[i][0])
                    sums[key, epoch] = [n + rows, loss + float(losses[i]), count + int(n_batches[i]), total + state * rows, max(t, int(stack.t[i]))]
        for (key, epoch), (n, loss, count, state, t) in sums.items():
            values = [*key, epoch, n, loss, count, (state / n).astype(np.float32), t]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, out_schema)], schema=out_schema)

    return task


class MaskedAutoencoder:
    """Estimator for the masked autoencoder (dense ReLU layers, linear output,
    masked squared error, Adam, early stopping on the training loss)."""

    def __init__(self, config: TrainConfig | None = None):
        self.config = config or TrainConfig()

    def fit(self, features: DataFrame, order_col: str = "unit_id") -> AutoencoderModel:
        keyed = features.withColumn("__model", F.lit(0))
        return self.fit_many(keyed, ["__model"], order_col)[(0,)]

    def fit_many(self, features: DataFrame, keys: list[str], order_col: str = "unit_id") -> dict[tuple, AutoencoderModel]:
        spark = features.sparkSession
        ship_package(spark)
        cfg = self.config
        given = [c for c in ("x", "y", "mask") if c in features.columns]
        per_key = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("dx"),
                                              F.max(F.size("y" if "y" in given else "x")).alias("dy")).collect()
        if not per_key:
            raise ValueError("no training rows")
        counts = {_key_tuple(r, keys): r["n"] for r in per_key}
        sizes = [int(per_key[0]["dx"]), *cfg.hidden, int(per_key[0]["dy"])]
        n_shards = max(1, math.ceil(max(counts.values()) / cfg.rows_per_shard))
        shard_expr = F.pmod(F.xxhash64(F.col(order_col)), F.lit(n_shards)).cast("int") if n_shards > 1 else F.lit(0)
        # Tasks train equally many shards, those of one model next to each other:
        # the task averages them, and little is left to average between tasks.
        key_ids = {key: i for i, key in enumerate(sorted(counts, key=repr))}
        n_groups = len(key_ids) * n_shards
        n_tasks = min(n_groups, max(2 * spark.sparkContext.defaultParallelism, math.ceil(sum(counts.values()) / ROWS_PER_TASK)))
        key_expr = F.concat_ws("\u0001", *[F.col(k).cast("string") for k in keys])
        id_map = F.create_map(*[x for key, i in key_ids.items()
                                for x in (F.lit("\u0001".join(str(v) for v in key)), F.lit(i))])
        data = (features.select(*keys, order_col, *given).withColumn("shard", shard_expr)
                .withColumn("gid", F.element_at(id_map, key_expr).cast("long") * n_shards + F.col("shard"))
                .repartitionById(n_tasks, F.floor(F.col("gid") * n_tasks / n_groups).cast("int"))
                .sortWithinPartitions("gid", order_col)
                .persist(StorageLevel.MEMORY_AND_DISK))
        state = {}
        for key in counts:
            params = N.init_params(sizes, seed_for(cfg.seed, "init", *key))
            zeros = N.flatten([np.zeros_like(p) for p in params])
            state[key] = {"params": N.flatten(params), "m": zeros, "v": zeros.copy(), "t": 0, "epoch": 0}
        stoppers = {key: N.EarlyStopping(cfg.patience) for key in counts}
        histories: dict[tuple, list[dict]] = {}
        finals: dict[tuple, np.ndarray] = {}
        key_fields = [features.schema[k] for k in keys]
        out_schema = T.StructType([*key_fields,
                                   T.StructField("epoch", T.IntegerType()), T.StructField("n_rows", T.LongType()),
                                   T.StructField("loss_sum", T.DoubleType()),
                                   T.StructField("n_batches", T.LongType()),
                                   T.StructField("state", T.ArrayType(T.FloatType())),
                                   T.StructField("t", T.LongType())])
        active = set(counts)
        try:
            while active:
                bc = spark.sparkContext.broadcast({k: state[k] for k in active})
                task = _train_task_factory(keys, cfg, sizes, bc, to_arrow_schema(out_schema))
                part = data
                if len(active) < len(counts):
                    cond = F.lit(False)
                    for key in active:
                        c = F.lit(True)
                        for k, v in zip(keys, key):
                            c = c & (F.col(k) == F.lit(v))
                        cond = cond | c
                    part = data.where(cond)
                rounds = part.mapInArrow(task, out_schema)
                active = self._average_round(rounds, keys, state, stoppers, histories, finals)
                bc.unpersist()
        finally:
            data.unpersist()
        shapes = N.param_shapes(sizes)
        return {key: AutoencoderModel(sizes, N.unflatten(finals[key], shapes), histories[key], cfg) for key in counts}

    def _average_round(self, rounds, keys, state, stoppers, histories, finals):
        """Row-weighted mean of shard parameters and moments, pooled loss,
        and early stopping on Spark's driver."""
        from pyspark.ml.functions import array_to_vector
        from pyspark.ml.stat import Summarizer
        cfg = self.config
        stacked = array_to_vector(F.col("state").cast("array<double>"))
        agg = rounds.groupBy(*keys, "epoch").agg(
            Summarizer.mean(stacked, F.col("n_rows").cast("double")).alias("avg"),
            F.sum("loss_sum").alias("loss_sum"), F.sum("n_batches").alias("n_batches"),
            F.max("t").alias("t"))
        still = set()
        for r in sorted(agg.collect(), key=lambda r: r["epoch"]):
            key, epoch = _key_tuple(r, keys), int(r["epoch"])
            st, stopper = state[key], stoppers[key]
            if stopper.stopped:
                continue
            flat = np.asarray(r["avg"].toArray(), dtype=np.float32)
            p = len(st["params"])
            stopper.update(epoch, float(r["loss_sum"]) / float(r["n_batches"]), [flat[:p]])
            if stopper.stopped or epoch >= cfg.max_epochs:
                histories[key] = stopper.history
                finals[key] = stopper.best_params[0]
                still.discard(key)
            elif len(flat) > p:
                st.update({"params": flat[:p], "m": flat[p:2 * p], "v": flat[2 * p:], "t": int(r["t"]), "epoch": epoch})
                still.add(key)
        return still


def epoch_batches(features: DataFrame, epoch: int, config: TrainConfig | None = None,
                  order_col: str = "unit_id", key: tuple = (0,)) -> DataFrame:
    """The batch every row falls in during ``epoch`` of a single-model fit:
    (order_col, shard, batch). Rows are sharded and shuffled exactly as the
    training tasks do it (shard by hash, rows ordered by ``order_col``, a
    seeded permutation per epoch); the last batch of a shard may be short."""
    cfg = config or TrainConfig()
    n = features.count()
    n_shards = max(1, math.ceil(n / cfg.rows_per_shard))
    shard = F.pmod(F.xxhash64(F.col(order_col)), F.lit(n_shards)).cast("int") if n_shards > 1 else F.lit(0)
    fields = [features.schema[order_col], T.StructField("shard", T.IntegerType()), T.StructField("batch", T.IntegerType())]

    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, kind="mergesort").reset_index(drop=True)
        s = int(pdf["shard"].iloc[0])
        rng = np.random.default_rng(seed_for(cfg.seed, "epoch", *key, s, epoch))
        order = rng.permutation(len(pdf))
        batch = np.empty(len(pdf), dtype=np.int32)
        batch[order] = np.arange(len(pdf)) // cfg.batch_size
        return pd.DataFrame({order_col: pdf[order_col], "shard": s, "batch": batch})

    return (features.select(order_col).withColumn("shard", shard)
            .groupBy("shard").applyInPandas(assign, T.StructType(fields)))


def forward_rows(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Output of the network for each row, which must not depend on the rows
    beside it. The rounding of a matrix product depends on its size and, on some
    processors, on a row's place in it. So rows go through the network in blocks of
    one size, the last one filled up, in double precision; single precision, to
    which the output is rounded, drops the digits that may differ."""
    blocks = np.zeros((-(-len(x) // BLOCK), BLOCK, x.shape[1]))
    blocks.reshape(-1, x.shape[1])[:len(x)] = x
    out = N.forward([p.astype(float) for p in params], blocks)
    return out.reshape(-1, out.shape[-1])[:len(x)].astype(np.float32)


def predict(features: DataFrame, models: dict[tuple, AutoencoderModel], keys: list[str] | None = None,
            id_cols: list[str] | None = None) -> DataFrame:
    """Network output per row (z_hat as array<double>), computed in Arrow
    batches with the parameters of the row's key broadcast to every task.

    ``id_cols`` may name any columns: they pass through untouched, so what is
    needed beside the output requires no join back to the input."""
    keys = keys or []
    id_cols = id_cols or ["unit_id"]
    spark = features.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast({k: (m.sizes, N.flatten(m.params)) for k, m in models.items()})
    fields = [features.schema[c] for c in keys + id_cols]
    schema = T.StructType([*fields, T.StructField("z_hat", T.ArrayType(T.DoubleType()))])
    n_kept = len(fields)

    def score(batches):
        nets = {k: N.unflatten(np.asarray(flat), N.param_shapes(sizes)) for k, (sizes, flat) in bc.value.items()}
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = batch.column(n_kept).flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            rows_of: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(*(batch.column(k).to_pylist() for k in range(len(keys)))) if keys else [()] * n):
                rows_of.setdefault(key, []).append(i)
            parts = [(rows, forward_rows(nets[key], x[rows])) for key, rows in rows_of.items()]
            out = np.empty((n, parts[0][1].shape[1]), dtype=np.float64)
            for rows, z in parts:
                out[rows] = z
            z_hat = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * out.shape[1]), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], z_hat], [*batch.schema.names[:n_kept], "z_hat"])

    return features.select(*keys, *id_cols, "x").mapInArrow(score, schema)


def reconstruction_error(features: DataFrame, model: AutoencoderModel, id_cols: list[str]) -> DataFrame:
    """(``id_cols``, error): mean squared difference between the network's input
    ``x`` and its output for each row.

    The error is taken where the output is made, so each array goes to Python once
    and none comes back."""
    spark = features.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast((model.sizes, N.flatten(model.params)))
    schema = T.StructType([*(features.schema[c] for c in id_cols), T.StructField("error", T.DoubleType())])

    def score(batches):
        sizes, flat = bc.value
        params = N.unflatten(flat, N.param_shapes(sizes))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix([batch], "x")
            gaps = x.astype(float) - forward_rows(params, x)
            # Summed in the order of the inputs, whatever the number of rows.
            total = np.zeros(len(x))
            for column in (gaps * gaps).T:
                total += column
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(total / x.shape[1])], [*id_cols, "error"])

    return features.select(*id_cols, "x").mapInArrow(score, schema)


def single_model(model: AutoencoderModel) -> dict[tuple, AutoencoderModel]:
    return {(): model}
