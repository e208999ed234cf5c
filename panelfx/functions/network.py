"""A small dense network in NumPy: ReLU hidden layers, a linear output, the
masked squared-error loss, its gradient, and Adam. It runs inside Spark
tasks on Arrow batches of unit vectors; Spark does the partitioning, the
shuffles and the averaging of parameters across shards."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LOSS_EPS = 1e-8


def init_params(sizes: list[int], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases, as [W1, b1, W2, b2, ...]."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)).astype(np.float32))
        params.append(np.zeros(fan_out, dtype=np.float32))
    return params


def forward(params: list[np.ndarray], x: np.ndarray, keep: bool = False):
    """Output of the network; with ``keep`` also the layer activations."""
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i]
        h += params[2 * i + 1][..., None, :]
        if i < n_layers - 1:
            np.maximum(h, 0.0, out=h)
        acts.append(h)
    return (h, acts) if keep else h


def masked_loss(y: np.ndarray, pred: np.ndarray, mask: np.ndarray) -> float:
    """sum(mask * (y - pred)^2) / (sum(mask) + 1e-8)."""
    d = (y - pred) * mask
    return float(np.sum(d * (y - pred), dtype=np.float64) / (np.sum(mask, dtype=np.float64) + LOSS_EPS))


def batch_gradients(params: list[np.ndarray], grads: list[np.ndarray], x: np.ndarray, y: np.ndarray,
                    mask: np.ndarray) -> np.ndarray:
    """Masked loss of a batch; its gradient is written into ``grads``. With one
    more axis in front, each network has a batch and a loss of its own."""
    n_layers = len(params) // 2
    out, acts = forward(params, x, keep=True)
    denom = mask.sum(axis=(-2, -1), dtype=np.float64) + LOSS_EPS
    diff = np.subtract(out, y, out=out)
    md = mask * diff
    g = md * (2.0 / denom).astype(md.dtype)[..., None, None]
    for i in reversed(range(n_layers)):
        np.matmul(np.swapaxes(acts[i], -2, -1), g, out=grads[2 * i])
        g.sum(axis=-2, out=grads[2 * i + 1])
        if i > 0:
            g = g @ np.swapaxes(params[2 * i], -2, -1)
            g *= acts[i] > 0
    diff *= md
    return diff.sum(axis=(-2, -1), dtype=np.float64) / denom


@dataclass
class AdamConfig:
    lr: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7


@dataclass
class EarlyStopping:
    """Strict-improvement patience on the epoch loss, remembering the best
    parameters (those at the end of the best epoch)."""

    patience: int = 10
    best_loss: float = float("inf")
    wait: int = 0
    best_params: list[np.ndarray] | None = None
    stopped: bool = False
    history: list[dict] = field(default_factory=list)

    def update(self, epoch: int, loss: float, params: list[np.ndarray]) -> None:
        if not np.isfinite(loss):
            raise FloatingPointError(f"training loss is not finite at epoch {epoch}")
        is_best = loss < self.best_loss
        if is_best:
            self.best_loss = loss
            self.wait = 0
            self.best_params = [p.copy() for p in params]
        else:
            self.wait += 1
            if self.wait >= self.patience:
                self.stopped = True
        self.history.append({"epoch": epoch, "loss": loss, "best_loss": self.best_loss,
                             "wait": self.wait, "is_best": is_best})


def _views(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Layer arrays of each row of parameters."""
    out, i = [], 0
    for shape in shapes:
        size = int(np.prod(shape))
        out.append(flat[:, i:i + size].reshape(len(flat), *shape))
        i += size
    return out


@dataclass
class Stack:
    """Networks of equal shape that train side by side, each on a shard of its
    own: one row of parameters and Adam moments for each, so a step is a few
    vectorised operations for all of them.

    A step is so short that making its large arrays and the layers' views anew
    would take as long as its arithmetic, so all steps share them."""

    shapes: list[tuple[int, ...]]
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    t: np.ndarray

    def __post_init__(self) -> None:
        self._grad, self._tmp = np.empty_like(self.params), np.empty_like(self.params)
        self._layers, self._slopes = _views(self.params, self.shapes), _views(self._grad, self.shapes)

    def step(self, n: int, cfg: AdamConfig, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """One Adam step of the first ``n`` networks; their batch losses."""
        params, m, v = self.params[:n], self.m[:n], self.v[:n]
        grad, tmp = self._grad[:n], self._tmp[:n]
        loss = batch_gradients([a[:n] for a in self._layers], [a[:n] for a in self._slopes], x, y, mask)
        self.t[:n] += 1
        t = self.t[:n, None]
        alpha = (cfg.lr * np.sqrt(1.0 - cfg.beta2 ** t) / (1.0 - cfg.beta1 ** t)).astype(params.dtype)
        m *= cfg.beta1
        np.multiply(grad, 1.0 - cfg.beta1, out=tmp)
        m += tmp
        v *= cfg.beta2
        np.multiply(grad, grad, out=tmp)
        tmp *= 1.0 - cfg.beta2
        v += tmp
        np.sqrt(v, out=tmp)
        tmp += cfg.eps
        np.divide(m, tmp, out=tmp)
        tmp *= alpha
        params -= tmp
        return loss


def run_epoch(stack: Stack, cfg: AdamConfig, shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]], batch_size: int,
              rngs: list[np.random.Generator]) -> tuple[np.ndarray, np.ndarray]:
    """One pass of every network over its shard (x, y, mask) in a fresh random
    order, in batches; the sums of their batch losses and numbers of batches.

    Shards come in falling order of size. A shorter one is filled up with masked
    rows, which have no part in losses or gradients, and rests when it is done."""
    sizes = np.array([len(x) for x, _, _ in shards])
    filled = [np.zeros((len(shards), sizes[0], a.shape[1]), np.float32) for a in shards[0]]
    for i, (shard, rng) in enumerate(zip(shards, rngs)):
        order = rng.permutation(sizes[i])
        for whole, part in zip(filled, shard):
            whole[i, : sizes[i]] = part[order]
    total = np.zeros(len(shards))
    for start in range(0, sizes[0], batch_size):
        n = int((sizes > start).sum())
        total[:n] += stack.step(n, cfg, *(a[:n, start:start + batch_size] for a in filled))
    return total, -(-sizes // batch_size)


def flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays]).astype(np.float32)


def unflatten(flat: np.ndarray, like: list[tuple[int, ...]]) -> list[np.ndarray]:
    out, i = [], 0
    for shape in like:
        size = int(np.prod(shape))
        out.append(np.asarray(flat[i:i + size], dtype=np.float32).reshape(shape).copy())
        i += size
    return out


def param_shapes(sizes: list[int]) -> list[tuple[int, ...]]:
    shapes = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        shapes += [(fan_in, fan_out), (fan_out,)]
    return shapes
