"""The NumPy network: gradients against finite differences, masked cells
contribute nothing, early stopping follows a scripted loss sequence."""

from __future__ import annotations

import tracemalloc

import numpy as np

from panelfx.functions import network as N


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = [6, 5, 3, 5, 4]
    params = [p.astype(np.float64) for p in N.init_params(sizes, 1)]
    x = rng.normal(size=(7, 6))
    y = rng.normal(size=(7, 4))
    m = (rng.random((7, 4)) > 0.3).astype(np.float64)
    grads = [np.zeros_like(p) for p in params]
    assert abs(N.batch_gradients(params, grads, x, y, m) - N.masked_loss(y, N.forward(params, x), m)) < 1e-9
    eps = 1e-6
    for pi in range(len(params)):
        flat = params[pi].ravel()
        for j in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[j]
            flat[j] = old + eps
            up = N.masked_loss(y, N.forward(params, x), m)
            flat[j] = old - eps
            down = N.masked_loss(y, N.forward(params, x), m)
            flat[j] = old
            assert abs((up - down) / (2 * eps) - grads[pi].ravel()[j]) < 1e-5


def test_masked_cells_do_not_affect_gradient():
    rng = np.random.default_rng(1)
    params = N.init_params([4, 3, 2], 2)
    x = rng.normal(size=(5, 4)).astype(np.float32)
    y = rng.normal(size=(5, 2)).astype(np.float32)
    m = np.ones((5, 2), np.float32)
    m[:, 1] = 0
    y2 = y.copy()
    y2[:, 1] += 100.0
    g1, g2 = ([np.zeros_like(p) for p in params] for _ in range(2))
    N.batch_gradients(params, g1, x, y, m)
    N.batch_gradients(params, g2, x, y2, m)
    for a, b in zip(g1, g2):
        np.testing.assert_allclose(a, b)


def test_early_stopping_scripted_losses():
    stop = N.EarlyStopping(patience=2)
    marker = [np.zeros(1)]
    for epoch, loss in enumerate([3.0, 2.0, 2.0, 2.0], start=1):
        marker[0][0] = epoch
        stop.update(epoch, loss, marker)
        if stop.stopped:
            break
    assert stop.stopped and epoch == 4
    assert stop.best_params[0][0] == 2
    assert [h["is_best"] for h in stop.history] == [True, True, False, False]
    assert [h["wait"] for h in stop.history] == [0, 0, 1, 2]


def test_glorot_limits_and_zero_bias():
    params = N.init_params([62, 64, 16, 64, 24], 3)
    assert np.abs(params[0]).max() <= np.sqrt(6 / (62 + 64))
    assert all(not b.any() for b in params[1::2])


def test_a_training_step_makes_no_array_as_large_as_the_parameters():
    sizes, rng = [200, 300, 200], np.random.default_rng(0)
    params = N.flatten(N.init_params(sizes, 1))[None]
    stack = N.Stack(N.param_shapes(sizes), params, np.zeros_like(params), np.zeros_like(params), np.zeros(1, int))
    x = rng.normal(size=(1, 2, 200)).astype(np.float32)
    before = params.copy()
    tracemalloc.start()
    stack.step(1, N.AdamConfig(), x, x, np.ones_like(x))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (params != before).any() and peak < params.nbytes / 4
