"""Exactly-once first arrivals of each txn_id from a replaying feed.

For every micro-batch: clean the rows, keep per txn_id the copy with the
earliest ingested_at, and drop ids already written by earlier batches (an
anti join against the keys of the output tables, restricted to the ranges
that the batch's own txn_ids fill, so that parquet statistics prune the
files of all other ids). The result goes to a handler that writes it under
the batch id. Because the anti join only looks at earlier batch ids, a
replayed batch recomputes exactly the same rows, and a committed batch is
not rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.operators.transactions import dedup_by_id
from panelfx.streaming.feed import read_batches

KEY_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType())])


def id_ranges(rows: DataFrame, parts: int = 64) -> list[tuple[int, int]]:
    """Ranges, about ``parts`` at most, that hold every txn_id of ``rows``. Each
    begins and ends with an id, so one very old id among new ones adds a range
    of its own instead of all ids in between."""
    lo, hi = rows.agg(F.min("txn_id"), F.max("txn_id")).first()
    if lo is None:
        return []
    part = F.expr(f"txn_id div {(hi - lo) // parts + 1}")
    found = rows.where("txn_id IS NOT NULL").groupBy(part.alias("part")).agg(F.min("txn_id").alias("lo"), F.max("txn_id").alias("hi"))
    return sorted((r["lo"], r["hi"]) for r in found.collect())


def without_seen(first: DataFrame, batch_id: int, key_tables: list[str], landed: DataFrame | None = None) -> DataFrame:
    """The rows whose ids no batch before ``batch_id`` has written. The ranges of
    their ids are taken from ``landed``, the rows before they were cleaned, if given."""
    ranges = id_ranges(first if landed is None else landed)
    if not ranges:
        return first
    seen = [read_batches(first.sparkSession, t, KEY_SCHEMA, before=batch_id).select("txn_id") for t in key_tables]
    near = reduce(lambda a, b: a | b, [F.col("txn_id").between(lo, hi) for lo, hi in ranges])
    return first.join(reduce(DataFrame.unionByName, seen).where(near), "txn_id", "left_anti")


def first_arrival_writer(key_tables: list[str], handler: Callable[[DataFrame, int], None]):
    """A foreachBatch function that hands a batch's new first arrivals to
    ``handler(rows, batch_id)``.

    They are not kept in memory: a handler that writes them once computes them
    once, and only the columns that it writes. One that reads them more often
    persists them itself."""

    def run(batch: DataFrame, batch_id: int) -> None:
        handler(without_seen(dedup_by_id(batch), batch_id, key_tables, landed=batch), batch_id)

    return run
