"""Jobs over raw CSV export lines: typed panel and transaction tables with
quarantined lines and keys, and the panel from CSV lines to ATT figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfx.operators import effects as E
from panelfx.operators import features as FT
from panelfx.operators import panel as P
from panelfx.session import work_dir
from panelfx.sources import csv_lines as C
from panelfx.sources.tables import PANEL_COLUMNS, read_lines, table_path

TXN_OUTPUT = C.TXN_FIELDS


def ingest_panel_csv(spark: SparkSession, lines_path: str, out: str) -> DataFrame:
    """Parses panel export lines and writes: the typed panel, quarantined
    lines (file_name, line_no, line, reason), among them all lines of keys whose
    valid lines disagree."""
    good, bad = C.parse_panel_lines(read_lines(spark, lines_path))
    kept, conflicts = C.resolve_keys(good, ["unit_id", "time"], PANEL_COLUMNS)
    bad.unionByName(conflicts).write.mode("overwrite").parquet(f"{out}/quarantined_lines")
    kept.write.mode("overwrite").parquet(f"{out}/panel")
    return spark.read.parquet(f"{out}/panel")


def panel_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "panel_csv_ingest")
    return ingest_panel_csv(spark, table_path(folder, "panel_csv_lines"), out)


def panel_csv_baseline_att(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, validate, mask, period-mean counterfactual, effects and summary
    in one run; effects and summary are written beside the typed panel."""
    out = work_dir(spark, "panel_csv_baseline_att")
    panel = ingest_panel_csv(spark, table_path(folder, "panel_csv_lines"), out)
    report, valid = P.split_valid(panel)
    report.where("not valid").write.mode("overwrite").parquet(f"{out}/invalid_units")
    stats = FT.period_stats(P.with_treatment(valid), periods=list(range(P.FIRST_PERIOD, P.LAST_PERIOD + 1)))
    effects = E.baseline_effects(valid, stats)
    effects.write.mode("overwrite").parquet(f"{out}/effects")
    effects = spark.read.parquet(f"{out}/effects")
    m = E.digital_median(P.unit_table(valid))
    E.summary_rows(effects, m).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def ingest_txn_csv(spark: SparkSession, lines_path: str, out: str) -> DataFrame:
    good, bad = C.parse_txn_lines(read_lines(spark, lines_path))
    kept, conflicts = C.resolve_keys(good, ["txn_id"], TXN_OUTPUT)
    bad.unionByName(conflicts).write.mode("overwrite").parquet(f"{out}/quarantined_lines")
    kept.write.mode("overwrite").parquet(f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions")


def txn_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "txn_csv_ingest")
    return ingest_txn_csv(spark, table_path(folder, "txn_csv_lines"), out)
