"""Finds passages of benchmark questions and answers inside documents.

The windows of all benchmark items form one Aho-Corasick automaton over
normalised text. Every document is normalised and scanned once; hits are mapped
back to character offsets of the original text.

A benchmark is a curated test set, not something that grows with the corpus,
but its size is checked all the same: items beyond ``PART_BYTES`` of text go to
further automata, so no worker ever holds more than one bounded automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.frames import shard_count, text_slices
from panelfx.llm.words import NORMAL
from panelfx.session import ship_package

PART_BYTES = 1 << 19


def _automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """Maps each window, with a space on either side, to its number of words
    and the ids of its items."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = (text or "").encode().translate(NORMAL).split()
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            phrase = f" {b' '.join(words[i : i + size]).decode('latin-1')} "
            windows.setdefault(phrase, (size, set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for phrase, found in windows.items():
        automaton.add_word(phrase, found)
    automaton.make_automaton()
    return automaton


def _original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in ``text`` of the runs of hit words."""
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], np.frombuffer(raw.tobytes().translate(NORMAL), np.uint8) != 0x20, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in zip(edges[::2], edges[1::2])]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10, keep: list[str] | None = None,
) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a benchmark item, or
    the whole of a shorter item that has any word.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z as a-z. Returns the columns ``keep`` of the documents (``id_col`` by
    default), then ``n_words``, ``n_hit`` (words inside an occurrence),
    ``spans`` (character offsets of the runs of hit words, end exclusive) and
    ``items`` (ids found, as sorted strings; an item with a null id counts for
    the words only). Null and empty texts have no words; repeated rows are
    judged each for itself; an empty benchmark hits nothing."""
    ship_package(docs.sparkSession)
    parts = shard_count(benchmark, item_text_col, PART_BYTES)
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col))
    keep = [id_col] if keep is None else keep
    # A text that is kept is not sent to the workers a second time.
    at = keep.index(text_col) if text_col in keep else len(keep)
    source = docs.select(*(F.col(c).alias(f"kept{i}") for i, c in enumerate([*keep, text_col][: max(len(keep), at + 1)])))
    schema = ", ".join([*(f"kept{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)),
                        "n_words long, hits array<int>, spans array<struct<start: int, end: int>>, items array<string>"])

    def scan(part: int) -> DataFrame:
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64(*items.columns), F.lit(parts)) == part)
        held = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(held.value, window)
            for batch in text_slices(batches, at):
                n_words, hits, spans, found = [], [], [], []
                for text in batch.column(at).to_pylist():
                    words = (text or "").encode().translate(NORMAL).split()
                    n_words.append(len(words))
                    plain = f" {b' '.join(words).decode('latin-1')} "
                    matches = list(automaton.iter(plain)) if len(automaton) else []
                    hit = np.zeros(len(words), bool)
                    if matches:
                        spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 0x20)
                        for last, (size, _) in matches:
                            end = int(np.searchsorted(spaces, last))
                            hit[end - size : end] = True
                    hits.append(np.flatnonzero(hit).tolist())
                    spans.append(_original_spans(text, hit) if matches else [])
                    found.append(sorted({i for _, (_, ids) in matches for i in ids if i is not None}))
                made = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(found, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], [*batch.schema.names[: len(keep)], "n_words", "hits", "spans", "items"])

        return source.mapInArrow(rows, schema)

    found = scan(0)
    if parts > 1:
        found = _together(docs, [found, *map(scan, range(1, parts))], len(keep))
    return found.select(*(F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)), "n_words", F.size("hits").cast("long").alias("n_hit"), "spans", "items")


def _together(docs: DataFrame, scans: list[DataFrame], n_kept: int) -> DataFrame:
    """One row per document from one scan per automaton. Equal rows of the
    documents have equal results; they are counted and written out again."""
    every = scans[0]
    for other in scans[1:]:
        every = every.unionAll(other)
    kept = [f"kept{i}" for i in range(n_kept)]
    joined = every.groupBy(*kept, "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / len(scans)).cast("int").alias("copies"))
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")
