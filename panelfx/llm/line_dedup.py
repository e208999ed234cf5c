"""Removes runs of lines that already occurred earlier in the corpus.

Winnowing over line hashes. A window is the shortest run of lines that starts or
ends at a line and holds at least ``min_words`` words. It chooses the smallest of
its line hashes, so equal windows choose the same line, and every repeated run
that is long enough contains a window and thus a guaranteed fingerprint.
Fingerprints found at one place only are dropped; the windows of the others are
compared. Each line of a repeated run lies in a window that starts or ends inside
the run, so the repeated windows together cover the run from its first line to
its last. Of equal windows the earliest stays and the later ones are deleted."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.frames import free_name, row_keys, text_slices
from panelfx.session import ship_package

_SPANS = "array<struct<run: bigint, first: int, last: int>>"
_PRIME, _BASE = (1 << 89) - 1, 0x9E3779B97F4A7C15F39CC1  # of the hash of a run of lines


def windows(words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """First line and end of the shortest runs of at least ``min_words`` words
    from each line on and up to each line, in order. ``words`` counts the words
    before each line and in all."""
    n = len(words) - 1
    ends = np.searchsorted(words, words[:-1] + min_words)
    firsts = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    found = {(first, end) for first, end in enumerate(ends.tolist()) if end <= n}
    return sorted(found | {(first, end) for end, first in enumerate(firsts.tolist(), 1) if first >= 0})


def fingerprints(text: str, min_words: int) -> dict[int, dict]:
    """For each line that some window of ``text`` chose: its hash and the
    windows that chose it, each with a hash of its lines."""
    lines = [line.strip() for line in text.split("\n")]
    words = np.concatenate([[0], np.cumsum([len(line.split()) for line in lines])])
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    before = [0]
    for h in hashes:
        before.append((before[-1] * _BASE + h) % _PRIME)
    chosen: dict[int, dict] = {}
    smallest: deque[int] = deque()
    read = 0
    for first, end in windows(words, min_words):
        for i in range(read, end):
            while smallest and hashes[smallest[-1]] > hashes[i]:
                smallest.pop()
            smallest.append(i)
        read = end
        while smallest[0] < first:
            smallest.popleft()
        at = smallest[0]
        run = (before[end] - before[first] * pow(_BASE, end - first, _PRIME)) % _PRIME % (1 << 64)
        chosen.setdefault(at, {"line": _signed(hashes[at]), "spans": []})["spans"].append({"run": _signed(run), "first": first, "last": end - 1})
    return chosen


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Each text without the lines in its cuts, and how many those are."""
    out = []
    for text, spans in zip(texts.to_pylist(), cuts.to_pylist()):
        if text is None:
            out.append({"text": None, "n": 0})
            continue
        lines = text.split("\n")
        gone: set[int] = set()
        end = 0
        for s in sorted(spans, key=lambda s: s["first"]):
            gone.update(range(max(end, s["first"]), s["last"] + 1))
            end = max(end, s["last"] + 1)
        out.append({"text": "\n".join(line for i, line in enumerate(lines) if i not in gone), "n": len(gone)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int32())]))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """The documents with later copies of repeated line runs deleted.

    A line goes if it lies in any run of at least ``min_words`` words whose
    lines, apart from white space at their ends, occur in the same order at an
    earlier place: in a document with a smaller ``id_col``, or further up
    in the same one. Null ids come first; documents with equal ids are ordered
    by a hash of their text. Rows equal in id and text are one document that was
    delivered twice and don't repeat each other. Null and empty texts stay as
    they are. All columns of ``docs`` stay; ``n_lines_removed`` is added (with
    underscores if the name is taken)."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    key_id, key_text = row_keys(id_col, text_col)
    source = docs.select(F.col(id_col).alias("id"), key_id.alias("key_id"), key_text.alias("key_text"), F.col(text_col).alias("text"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("place", pa.int64()), ("line", pa.int64()), ("spans", pa.list_(pa.struct([("run", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])))])
        for batch in text_slices(batches, 3):
            found = [{"place": i, **f} for i, t in enumerate(batch.column(3).to_pylist()) if t for f in fingerprints(t, min_words).values()]
            made = pa.RecordBatch.from_pylist(found, schema)
            rows = batch.select([0, 1, 2]).take(made.column(0))
            yield pa.RecordBatch.from_arrays([*rows.columns, *made.columns[1:]], ["id", "key_id", "key_text", "line", "spans"])

    prints = source.mapInArrow(chosen, f"id {id_type}, key_id long, key_text long, line long, spans {_SPANS}")
    shared = prints.groupBy("line").count().where("count > 1").select("line")
    place = F.struct("id", "key_id", "key_text", "first")
    runs = prints.join(shared, "line").select("id", "key_id", "key_text", F.inline("spans")).withColumn("place", place)
    earliest = runs.groupBy("run").agg(F.min("place").alias("earliest"), F.count("*").alias("seen")).where("seen > 1")
    later = runs.join(earliest, "run").where(~F.col("place").eqNullSafe(F.col("earliest")))
    cut = later.groupBy("key_id", "key_text").agg(F.collect_set(F.struct("first", "last")).alias("cut"))

    row, count = free_name(docs, "row"), free_name(docs, "n_lines_removed")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(row), key_id.alias("key_id"), key_text.alias("key_text"))
    joined = whole.join(cut, ["key_id", "key_text"], "left")
    kept = F.arrow_udf(_without, "text string, n int")(F.when(F.col("cut").isNotNull(), F.col(f"{row}.{text_col}")), "cut")
    done = joined.select(row, F.col("cut").isNotNull().alias("changed"), kept.alias("kept"))
    return done.select(
        *((F.when(F.col("changed"), F.col("kept.text")).otherwise(F.col(f"{row}.`{c}`")) if c == text_col else F.col(f"{row}.`{c}`")).alias(c) for c in docs.columns),
        F.coalesce("kept.n", F.lit(0)).cast("long").alias(count))
