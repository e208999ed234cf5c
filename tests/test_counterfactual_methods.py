"""Fixed effects against a dense least-squares fit, the comparison of
counterfactuals, and targeting."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfx.operators.fixed_effects import compare_counterfactuals, fit_fixed_effects
from panelfx.operators.targeting import fit_targeting, held_out_auc, rank_targets, score_targeting

SCHEMA = "unit_id long, time int, outcome double, event_time int, pred0 double, treated_post boolean"


def made_up_panel(shift: float = 0.0, moved: float = 0.0) -> list[tuple]:
    """Units 0 to 39 over 8 periods with gaps; every second unit is treated from
    period 3 to 9 on, unit 1 throughout. Unit 2 is moved, treated outcomes are shifted."""
    rng = np.random.default_rng(5)
    rows = []
    for unit in range(40):
        start = 1 if unit == 1 else 3 + unit % 7 if unit % 2 else None
        for time in range(1, 9):
            value, gone = unit * 0.3 + time**1.5 + rng.normal(), rng.random() < 0.1
            treated = start is not None and time >= start
            if not gone:
                rows.append((unit, time, value + shift * treated + moved * (unit == 2), None if start is None else time - start, 1.0, treated))
    return rows


def test_fixed_effects_equal_a_dense_fit(spark):
    rows = [r for r in made_up_panel() if not r[5]]
    units, times = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(units) + len(times)))
    for i, r in enumerate(rows):
        x[i, units.index(r[0])] = x[i, len(units) + times.index(r[1])] = 1
    dense = np.linalg.lstsq(x, np.array([r[2] for r in rows]))[0]
    a, b = fit_fixed_effects(spark.createDataFrame(rows, SCHEMA).repartition(5))
    a, b = {r.unit_id: r.unit_effect for r in a.collect()}, {r.time: r.period_effect for r in b.collect()}
    assert sorted(a) == units and sorted(b) == times
    for i, u in enumerate(units):
        for j, t in enumerate(times):
            assert a[u] + b[t] == pytest.approx(dense[i] + dense[len(units) + j], abs=1e-8)


def _compared(spark, rows, path) -> dict:
    table = compare_counterfactuals(spark.createDataFrame(rows, SCHEMA), str(path))
    return {r.event_time: r for r in table.collect()}


def test_comparison_laws(spark, tmp_path):
    base = _compared(spark, made_up_panel(), tmp_path / "a")
    treated = [r for r in made_up_panel() if r[5] and r[0] != 1]
    assert base[None].n_cells == len(treated) and base[None].att_network == pytest.approx(np.mean([r[2] - 1 for r in treated]))
    assert sum(r.n_cells for e, r in base.items() if e is not None) == len(treated)
    shifted = _compared(spark, made_up_panel(shift=2.5), tmp_path / "b")
    moved = _compared(spark, made_up_panel(moved=100.0), tmp_path / "c")
    for event, r in base.items():
        for name in ("att_period_mean", "att_fixed_effects", "att_network"):
            assert shifted[event][name] == pytest.approx(r[name] + 2.5)
        assert moved[event].att_fixed_effects == pytest.approx(r.att_fixed_effects)


def test_nothing_to_compare(spark, tmp_path):
    rows = [r for r in made_up_panel() if not r[5]]
    assert [tuple(r) for r in _compared(spark, rows, tmp_path / "a").values()] == [(None, None, None, None, 0)]
    assert [tuple(r) for r in _compared(spark, [], tmp_path / "b").values()] == [(None, None, None, None, 0)]


UNITS = "unit_id long, region string, sector string, size double, digital_index double, productivity_index double, credit_score double, H_i int"


def test_targeting_ranks_units_by_chance(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1500):
        digital, region = float(rng.random()), str(rng.choice(["n", "s"]))
        high = int(rng.random() < 1 / (1 + np.exp(-8 * (digital - 0.5) - (region == "n"))))
        rows.append((i, region, "x", 1.0, digital, None if i % 9 == 0 else 2.0, 3.0, high))
    labelled = spark.createDataFrame(rows, UNITS)
    assert held_out_auc(labelled).first().auc > 0.8
    # Equal, missing and unseen attributes.
    asked = spark.createDataFrame([(5, "n", "x", 1.0, 0.9, 2.0, 3.0, None), (4, "n", "x", 1.0, 0.9, 2.0, 3.0, None), (3, None, "new", None, None, None, None, None),
                                   (2, "s", "x", 1.0, 0.1, 2.0, 3.0, None)], UNITS)
    ranked = rank_targets(asked, fit_targeting(labelled)).orderBy("rank_no").collect()
    assert [r.unit_id for r in ranked] == [4, 5, 3, 2] and [r.rank_no for r in ranked] == [1, 2, 3, 4]
    assert ranked[0].probability == ranked[1].probability and all(0 <= r.probability <= 1 for r in ranked)
    for share, given in ((1.0, labelled.where("H_i = 1")), (0.0, labelled.limit(0))):
        assert score_targeting(asked, fit_targeting(given)).agg(F.min("probability"), F.max("probability")).first() == (share, share)
