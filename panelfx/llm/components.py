"""Connected components and block-wise comparison inside groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any
    number of steps, for every node of the links ``a``, ``b`` (long).

    In each round every node moves to its smallest neighbour and the links are
    drawn between what is left, which at least halves the nodes. Rounds are
    written to the checkpoint folder, so lost executors cost one round."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    moved = None
    while moved is None or not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "at")
        if moved is None:
            moved = step.select(F.col("at").alias("node"), F.col("to").alias("component"))
        else:
            moved = moved.join(step, F.col("component") == F.col("at"), "left").select("node", F.coalesce("to", "component").alias("component"))
        moved = moved.checkpoint()
        left, right = (step.select(F.col("at").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        drawn = links.join(left, "a").join(right, "b").where("a_to != b_to")
        links = drawn.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct().checkpoint()
    return moved


def in_blocks(rows: DataFrame, key: str, row_id: str, block: int) -> DataFrame:
    """Deals the rows of each ``key`` out for comparison of every two of them.

    Keys with one row are left out. A group of up to ``block`` rows stays whole;
    a larger one is split into parts by ``row_id``, and each two parts meet in a
    group of their own. Adds ``part``, ``left`` and ``right``: rows with equal
    (key, left, right) form a group, to be read with ``whole_groups``."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / block)
    dealt = rows.join(sizes, key).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64(row_id), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    return dealt.select("*", other).withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")).drop("size", "parts", "other")


def gathered(blocks: DataFrame, key: str) -> DataFrame:
    """Brings the groups of ``in_blocks`` together, one after the other."""
    return blocks.repartition(key, "left", "right").sortWithinPartitions(key, "left", "right")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups in the order of ``gathered``, each with the number
    of the group that every row belongs to."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        group = _numbered(table, key)
        end = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if end:
            yield table.slice(0, end).combine_chunks(), group[:end]
        held = table.slice(end)
    if held is not None and held.num_rows:
        yield held.combine_chunks(), _numbered(held, key)


def _numbered(table: pa.Table, key: str) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    for name in (key, "left", "right"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def pairs(table: pa.Table, group: np.ndarray, at_once: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare, in chunks. Two rows of one part are
    compared only where their part meets itself."""
    part, left, right = (table[c].to_numpy() for c in ("part", "left", "right"))
    partners = np.searchsorted(group, group, side="right") - np.arange(len(group)) - 1
    ends, start = np.cumsum(partners), 0
    while start < len(group):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + at_once, side="right")))
        n = partners[start:stop]
        a = np.repeat(np.arange(start, stop), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        meet = (part[a] != part[b]) | (left[a] == right[a])
        yield a[meet], b[meet]
        start = stop


def linked_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest one that the links a-b reach from it."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
