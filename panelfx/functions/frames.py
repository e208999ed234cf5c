"""Small DataFrame combinators."""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows that one task holds at a time where it sorts them or keeps them in memory.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt by ``column`` to as many tasks as their number asks for.

    Sizes in bytes say little here: rows that compress well are packed by the
    million into one task. A table that fits into one task stays as it is."""
    n_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    return df.repartition(max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), column) if n_tasks > 1 else df


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row.

    Each part contributes its own columns; the union is folded with ``max``,
    which ignores the NULLs the other parts leave. No join is involved.
    """
    cols = [c for p in parts for c in p.columns]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return unioned.agg(*[F.max(c).alias(c) for c in cols])


def indicators(column: str, levels: list[str]) -> Column:
    """Array of 0.0 and 1.0 that says which of ``levels`` the column holds; all 0
    for NULL and other values. One expression, whatever the number of levels."""
    known = F.from_json(F.lit(json.dumps(levels)), "array<string>")
    return F.transform(known, lambda level: F.coalesce((F.col(column) == level).cast("double"), F.lit(0.0)))
