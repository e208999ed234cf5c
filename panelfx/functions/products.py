"""Sums of NumPy arrays over the rows of a table, such as matrices of products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_rows(df: DataFrame, value: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``value(batch)``, an array of ``size`` numbers, over all batches.
    Each task adds up its own batches and Spark adds up the tasks, so the driver
    gets one array."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += value(batch).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["at", "v"])

    out = np.zeros(size)
    for row in df.mapInArrow(task, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).collect():
        out[row["at"]] = row.v
    return out


def number_columns(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """The columns as a matrix of doubles, NULL as NaN."""
    return np.column_stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])
