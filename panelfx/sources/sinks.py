"""Sinks: headed CSV folders and parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_folder(df: DataFrame, path: str) -> None:
    """A headed CSV folder (one file per partition), replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)
