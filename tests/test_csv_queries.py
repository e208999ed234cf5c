"""CSV-line jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from panelfx.plans import csv_jobs as J
from panelfx.plans import csv_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("panel_csv_ingest", S.PANEL_CSV_INGEST),
    ("panel_csv_baseline_att", S.PANEL_CSV_BASELINE_ATT),
    ("txn_csv_ingest", S.TXN_CSV_INGEST),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_job_matches_sql(spark, data_root, name, sql, scale):
    folder = os.path.join(data_root, scale)
    got = getattr(J, name)(spark, folder)
    assert_same(got, duck(folder, sql))


def test_quarantine_reasons(spark):
    """Each malformed line is set aside with the reason of its first failing
    check; the lines are made up for the test."""
    from panelfx.sources.csv_lines import PANEL_HEADER, parse_panel_lines, resolve_keys
    ok = "7,1,50.5,1,12.0,-11.0,North,retail,10.0,0.5,1.0,600.0"
    lines = [
        PANEL_HEADER,
        ok,
        ok + "\r",                                                       # same row, CR ending
        "7,t2,50.5,1,12.0,-10.0,North,retail,10.0,0.5,1.0,600.0",        # period written as t2
        "7,3,50,5,1,12.0,-9.0,North,retail,10.0,0.5,1.0,600.0",          # decimal comma
        "7,4,NaN,1,12.0,-8.0,\"North, East\",retail,10.0,0.5,1.0,600.0",  # quoted comma, NaN outcome
        "7,5,51.0,1,12.0,-7.0,North,retail,10.0,0.5",                    # truncated
        "8,1,40.0,0,,,South,retail,x,0.5,1.0,600.0",                     # bad size
        "9,1,40.0,0,,,South,retail,1.0,0.5,1.0,600.0",
        "9,1,41.0,0,,,South,retail,1.0,0.5,1.0,600.0",                   # conflicting key
        "",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no int, line string")
    good, bad = parse_panel_lines(df)
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "time", 5: "field_count", 7: "field_count", 8: "size"}
    kept, conflicts = resolve_keys(good, ["unit_id", "time"], good.drop("file_name", "line_no", "line").columns)
    got = {(r["unit_id"], r["time"]): r for r in kept.collect()}
    assert set(got) == {(7, 1), (7, 4)}
    assert got[(7, 4)]["outcome"] is None and got[(7, 4)]["region"] == "North, East"
    assert got[(7, 1)]["treat_time"] == 12 and got[(7, 1)]["event_time"] == -11
    assert sorted((r["line_no"], r["reason"]) for r in conflicts.collect()) == [(9, "conflicting_key"), (10, "conflicting_key")]
