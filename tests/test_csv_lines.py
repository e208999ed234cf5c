"""Hand-written export lines, made up for the test, and what becomes of them."""

from __future__ import annotations

import pytest

from panelfx.plans.csv_jobs import ingest_panel_csv, ingest_txn_csv
from panelfx.session import work_dir
from panelfx.sources.csv_lines import PANEL_HEADER, TXN_HEADER

PANEL = {
    "1,3,2.5,0,,,north,retail,1,0.5,2,3": None,
    '2,3.0,NaN,1,13.0,-10,"north, upper",retail,1,0.5,2,3': None,
    '3,3,1,0,,,"say ""north""",retail,1,0.5,2,3': None,
    f'4,3,1,0,,,"{"x" * 1_000_000}",retail,1,0.5,2,3': None,
    f'5,3,1,0,,,"{chr(34) * 20_000}",retail,1,0.5,2,3': None,
    '6,3,1,0,,,"north,retail,1,0.5,2,3': "field_count",
    '7,3,1,0,,,no"rth,retail,1,0.5,2,3': "field_count",
    "8,3,1,0,,,north,retail,1,0,5,2,3": "field_count",
    "9,3,1,1,99999999999,,north,retail,1,0.5,2,3": "treat_time",
    "10,3,1,99999999999,,,north,retail,1,0.5,2,3": "ever_treated",
    "11,t3,1,0,,,north,retail,1,0.5,2,3": "time",
    "12,3,1,0,,,north,retail,1,0.5,2,3": "conflicting_key",
    "12,3,2,0,,,north,retail,1,0.5,2,3": "conflicting_key",
}
REST = "40,low,12,3,12.50,grocery,POS,north,10,0,10,0,1,0,0,0,0.1,0,0"
TXN = {
    f"1,5,2026-03-02 10:00:00,{REST}": None,
    f"2,5,2026-03-02T10:00:00.123456Z,{REST}": None,
    f"3,5,2026-03-02T10:00:00.123Z,{REST}": "ts",
    f"4,5,2026-02-30 10:00:00,{REST}": "ts",
    f"5,5,2026-03-02 10:00:00,{REST.replace('12.50', '12.50.00')}": "amount",
    f"7,\t5 ,2026-03-02 10:00:00,{REST.replace('POS', ' POS\t')}": None,
    f"6,5,2026-03-02 10:00:00,{REST}": "conflicting_key",
    f"6,6,2026-03-02 10:00:00,{REST}": "conflicting_key",
}


@pytest.mark.parametrize("header, cases, ingest, key", [
    (PANEL_HEADER, PANEL, ingest_panel_csv, "unit_id"), (TXN_HEADER, TXN, ingest_txn_csv, "txn_id")])
def test_lines_are_typed_or_set_aside(spark, header, cases, ingest, key):
    out = work_dir(spark, "test-csv")
    lines = [("f", i, line + "\r" * (i % 2)) for i, line in enumerate([header, *cases, ""], 1)]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{out}/lines")
    kept = {r[key]: r for r in ingest(spark, f"{out}/lines", out).collect()}
    told = {r.line: r.reason for r in spark.read.parquet(f"{out}/quarantined_lines").collect()}
    assert told == {line: reason for line, reason in cases.items() if reason}
    assert sorted(kept) == [int(line.split(",")[0]) for line, reason in cases.items() if not reason]
    if key == "unit_id":
        assert [kept[i].region for i in (2, 3)] == ["north, upper", 'say "north"']
        assert len(kept[4].region) == 1_000_000 and kept[5].region == '"' * 10_000 and kept[2].treat_time == 13
    else:
        assert kept[7].channel == "pos" and kept[7].customer_id == 5
