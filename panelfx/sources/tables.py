"""Readers for the landed parquet tables.

Every reader selects an explicit column list so that the scan's ReadSchema
holds only what the job needs, and turns floating NaN into SQL NULL on entry:
in Spark ``NaN >= 0`` is true and NaN poisons ``avg``, while the analysis
treats NaN as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_COLUMNS = [
    "unit_id", "time", "outcome", "ever_treated", "treat_time", "event_time",
    "region", "sector", "size", "digital_index", "productivity_index", "credit_score",
]
PANEL_DOUBLE_COLUMNS = ["outcome", "size", "digital_index", "productivity_index", "credit_score"]
COVARIATES = ["size", "digital_index", "productivity_index", "credit_score"]
UNIT_ATTRIBUTES = ["ever_treated", "treat_time", "region", "sector"] + COVARIATES

PANEL_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("time", T.IntegerType()),
    T.StructField("outcome", T.DoubleType()),
    T.StructField("ever_treated", T.IntegerType()),
    T.StructField("treat_time", T.IntegerType()),
    T.StructField("event_time", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("digital_index", T.DoubleType()),
    T.StructField("productivity_index", T.DoubleType()),
    T.StructField("credit_score", T.DoubleType()),
])

TXN_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income_band", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("past_txn_count", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("is_foreign", T.IntegerType()),
    T.StructField("card_present", T.IntegerType()),
    T.StructField("high_risk_merchant", T.IntegerType()),
    T.StructField("is_night", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("fraud", T.IntegerType()),
    T.StructField("loss_amount", T.DoubleType()),
])
TXN_COLUMNS = [f.name for f in TXN_SCHEMA.fields]

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def read_panel_cells(spark: SparkSession, path: str) -> DataFrame:
    """The long panel, one row per landed (unit, period) record, NaN as NULL."""
    df = spark.read.parquet(path).select(*PANEL_COLUMNS)
    return df.select(*[
        nan_to_null(c).alias(c) if c in PANEL_DOUBLE_COLUMNS else F.col(c).cast(PANEL_SCHEMA[c].dataType).alias(c)
        for c in PANEL_COLUMNS
    ])


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed panel CSV file or folder read with the panel schema (no type
    inference); NaN outcomes and covariates become NULL. Malformed rows are
    kept with NULL fields, so validation sets their units aside."""
    df = (spark.read.schema(PANEL_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
          .option("nanValue", "NaN").csv(path))
    return df.select(*[nan_to_null(c).alias(c) if c in PANEL_DOUBLE_COLUMNS else F.col(c) for c in PANEL_COLUMNS])


def read_card_txns(spark: SparkSession, path: str) -> DataFrame:
    """Landed card transactions with NaN amounts and scores read as NULL."""
    df = spark.read.parquet(path).select(*TXN_COLUMNS)
    doubles = {"amount", "risk_score", "loss_amount"}
    return df.select(*[
        nan_to_null(c).alias(c) if c in doubles else F.col(c).cast(TXN_SCHEMA[c].dataType).alias(c)
        for c in TXN_COLUMNS
    ])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines: file_name, line_no, line."""
    return spark.read.schema(LINES_SCHEMA).parquet(path).select("file_name", "line_no", "line")
