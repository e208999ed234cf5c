"""Hand-checkable values on a four-unit, three-period panel with the
period-mean counterfactual (all numbers worked out by hand)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from panelfx.operators import effects as E
from panelfx.operators import features as FT
from panelfx.operators import panel as P
from panelfx.sources.tables import PANEL_SCHEMA

# A panel made up for the test: unit, region, sector, digital_index,
# treat_time, outcomes for t = 1, 2, 3.
UNITS = [
    (1, "N", "A", 0.1, None, [10, 12, 14]),
    (2, "S", "B", 0.3, None, [14, 16, 14]),
    (3, "N", "B", 0.3, 2, [10, 17, 19]),
    (4, "S", "A", 0.9, 3, [14, 14, 22]),
]
PERIODS = [1, 2, 3]


def tiny_rows(units=UNITS):
    rows = []
    for uid, region, sector, dig, treat, ys in units:
        for t, y in zip(PERIODS, ys):
            rows.append((uid, t, float(y), 0 if treat is None else 1, treat,
                         None if treat is None else t - treat, region, sector, 1.0, dig, 1.0, 1.0))
    return rows


@pytest.fixture(scope="module")
def tiny(spark):
    cells = spark.createDataFrame(tiny_rows(), PANEL_SCHEMA)
    report, valid = P.split_valid(cells, 1, 3)
    stats = FT.period_stats(P.with_treatment(valid), periods=PERIODS)
    return cells, report, valid, stats, E.baseline_effects(valid, stats)


def test_all_units_valid_and_shape(tiny):
    cells, report, valid, _, _ = tiny
    assert report.where("valid").count() == 4
    s = P.shape_summary(cells, valid).first()
    assert s["ever_treated_share"] == 0.5 and s["n_treated_cells"] == 3


def test_period_stats(tiny):
    stats = {r["time"]: r for r in tiny[3].collect()}
    assert [stats[t]["mean"] for t in PERIODS] == pytest.approx([12, 14, 14])
    assert [stats[t]["std"] for t in PERIODS] == pytest.approx([2, 1.632993, 1], abs=1e-6)


def test_trends(tiny):
    got = {(r["time"], r["ever_treated"]): r["mean_outcome"] for r in E.outcome_trends(tiny[2]).collect()}
    assert [got[(t, 0)] for t in PERIODS] == pytest.approx([12, 14, 14])
    assert [got[(t, 1)] for t in PERIODS] == pytest.approx([12, 15.5, 20.5])


def test_loss_of_zero_prediction(tiny):
    _, _, valid, stats, _ = tiny
    r = FT.masked_loss(FT.standardized_outcomes(valid, stats)).first()
    assert r["loss"] == pytest.approx(0.777778, abs=1e-6)


def test_effects_and_att(tiny):
    eff = tiny[4]
    taus = {(r["unit_id"], r["time"]): r["tau"] for r in eff.where("treated_post").collect()}
    assert taus == pytest.approx({(3, 2): 3, (3, 3): 5, (4, 3): 8})
    assert E.att_overall(eff).first()["att"] == pytest.approx(16 / 3)
    ev = {r["event_time"]: r["att"] for r in E.att_by_event_time(eff).collect()}
    assert ev == pytest.approx({0: 5.5, 1: 5})
    assert {r["region"]: r["att"] for r in E.att_by(eff, "region").collect()} == pytest.approx({"N": 4, "S": 8})
    assert {r["sector"]: r["att"] for r in E.att_by(eff, "sector").collect()} == pytest.approx({"A": 8, "B": 4})


def test_median_split_ties_are_low(tiny):
    _, _, valid, _, eff = tiny
    m = E.digital_median(P.unit_table(valid))
    assert m == pytest.approx(0.3)
    got = {r["side"]: r["att"] for r in E.att_by_median_split(eff, m).collect()}
    assert got == pytest.approx({"high": 8, "low": 4})


def test_labels(tiny):
    got = {r["unit_id"]: (r["tau_i"], r["H_i"]) for r in E.label_high_effect(E.unit_effects(tiny[4])).collect()}
    assert got == {3: (pytest.approx(4), 0), 4: (pytest.approx(8), 1)}


def test_raising_treated_outcomes_moves_att_only(spark):
    raised = [(u, r, s, d, t, [y + (100 if t is not None and p >= t else 0) for p, y in zip(PERIODS, ys)])
              for u, r, s, d, t, ys in UNITS]
    cells = spark.createDataFrame(tiny_rows(raised), PANEL_SCHEMA)
    valid = P.valid_panel(cells, 1, 3)
    stats = FT.period_stats(P.with_treatment(valid), periods=PERIODS)
    z_in = sorted((r["unit_id"], r["time"], r["z_input"]) for r in FT.standardized_outcomes(valid, stats).collect())
    base = spark.createDataFrame(tiny_rows(), PANEL_SCHEMA)
    bvalid = P.valid_panel(base, 1, 3)
    bstats = FT.period_stats(P.with_treatment(bvalid), periods=PERIODS)
    z_base = sorted((r["unit_id"], r["time"], r["z_input"]) for r in FT.standardized_outcomes(bvalid, bstats).collect())
    assert z_in == z_base
    assert E.att_overall(E.baseline_effects(valid, stats)).first()["att"] == pytest.approx(16 / 3 + 100)


def test_only_treated_units_leave_a_period_unobserved(spark):
    cells = spark.createDataFrame(tiny_rows(UNITS[2:]), PANEL_SCHEMA)
    stats = {r["time"]: r for r in FT.period_stats(P.with_treatment(P.valid_panel(cells, 1, 3)), periods=PERIODS).collect()}
    assert stats[3]["n_observed"] == 0 and stats[3]["mean"] == 0 and stats[3]["std"] == 1


def test_validation_errors(spark):
    rows = tiny_rows()
    dup_key = rows + [(1, 2, 99.0) + rows[1][3:]]
    missing = [r for r in rows if not (r[0] == 2 and r[1] == 3)]
    varying = [r if not (r[0] == 4 and r[1] == 2) else r[:11] + (2.0,) for r in rows]
    null_outcome = [r if not (r[0] == 1 and r[1] == 1) else (1, 1, None) + r[3:] for r in rows]
    for data, bad in [(dup_key, 1), (missing, 2), (varying, 4), (null_outcome, 1)]:
        rep = {r["unit_id"]: r["valid"] for r in P.validation_report(spark.createDataFrame(data, PANEL_SCHEMA), 1, 3).collect()}
        assert rep[bad] is False and sum(rep.values()) == 3


def test_null_region_encodes_as_zeros(spark):
    units = [(3, None, "B", 0.3, 2, [10, 17, 19]) if u[0] == 3 else u for u in UNITS]
    cells = spark.createDataFrame(tiny_rows(units), PANEL_SCHEMA)
    valid = P.valid_panel(cells, 1, 3)
    ut = P.unit_table(valid)
    oh = FT.one_hot_long(ut, FT.category_vocabulary(ut))
    assert oh.where("unit_id = 3 AND dimension = 'region'").agg(F.sum("value")).first()[0] == 0
    stats = FT.period_stats(P.with_treatment(valid), periods=PERIODS)
    eff = E.baseline_effects(valid, stats)
    assert {r["region"] for r in E.att_by(eff, "region").collect()} == {"S"}
    assert E.att_overall(eff).first()["n_cells"] == 3


def test_wide_round_trip(tiny):
    _, _, valid, _, _ = tiny
    long = P.unpivot_long(P.wide_matrix(valid), ["outcomes", "mask"])
    got = sorted((r["unit_id"], r["time"], r["outcomes"], r["mask"]) for r in long.collect())
    want = sorted((r["unit_id"], r["time"], r["outcome"], r["mask"]) for r in P.with_treatment(valid).collect())
    assert got == want


def test_csv_round_trip(spark, tmp_path):
    """Panel rows written as a headed CSV folder read back unchanged; a NaN
    outcome comes back as NULL."""
    from panelfx.sources.sinks import write_csv_folder
    from panelfx.sources.tables import read_panel_csv
    rows = tiny_rows()
    rows[0] = (rows[0][0], rows[0][1], float("nan")) + rows[0][3:]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    path = str(tmp_path / "panel_csv")
    write_csv_folder(df, path)
    back = read_panel_csv(spark, path)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in rows)
    assert got == want


def test_partitions_follow_the_number_of_cells(spark, monkeypatch):
    cells = spark.createDataFrame(tiny_rows(), PANEL_SCHEMA)
    want = sorted(map(tuple, P.distinct_cells(cells).collect()), key=repr)
    monkeypatch.setattr("panelfx.functions.frames.ROWS_PER_TASK", 1)
    dealt = P.distinct_cells(cells)
    assert dealt.rdd.getNumPartitions() == cells.count() == 12
    assert sorted(map(tuple, dealt.collect()), key=repr) == want
