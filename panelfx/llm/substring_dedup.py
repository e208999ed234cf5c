"""Removal of passages that recur word for word anywhere in a corpus.

1. Every window of ``window`` words names its smallest 16-word phrase as its
   anchor (winnowing), so equal windows have equal anchors. Counting anchors
   over the corpus costs a tenth of counting windows and rules most text out.
2. Windows whose anchor recurs are counted over the corpus; those seen at least
   twice confirm the recurring passages.
3. Each shard of documents compiles the passages confirmed in it into one
   Aho-Corasick automaton and streams its documents through it to locate every
   occurrence. A shard holds a fixed amount of text, so the automata keep their
   size and each text is streamed once, however large the corpus.

Each shard reports a window or anchor once with its count, so the most common
passage has one row per shard in any shuffle."""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfx.llm.frames import shard_count
from panelfx.llm.words import Words, hash_words, plain_words
from panelfx.session import ship_package

ANCHOR_WORDS = 16
SHARD_BYTES = 4 << 20
_SEEN = "hash long, shard long, seen int"


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """best over values[i : i + width] for every i that has so many."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = best(out[:-step], out[step:])
        have += step
    return out


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of the window that starts at each word (0: no whole window), and
    the anchors by place, one for each place that some window chose."""
    n = len(words.hashes)
    size = min(ANCHOR_WORDS, window)
    width = window - size + 1
    anchor = np.zeros(n, np.uint64)
    if n < window:
        return anchor, anchor[:0]
    phrases, _ = words.phrase_hashes(size)
    phrases |= np.uint64(1)
    _, whole = words.phrase_hashes(window)
    lowest = _sliding(phrases[: n - size + 1], width, np.minimum)
    anchor[: len(lowest)] = lowest
    anchor[~whole] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), anchor])
    chosen = _sliding(padded, width, np.maximum) == phrases
    return anchor, phrases[chosen]


def _counted(hashes: np.ndarray, shard: int) -> pa.Table:
    found, seen = np.unique(hashes, return_counts=True)
    return pa.table({"hash": found.view(np.int64), "shard": np.full(len(found), shard, np.int64),
                     "seen": np.minimum(seen, 2).astype(np.int32)})


def _member(values: np.ndarray, recurring: pa.Table) -> np.ndarray:
    """Which values are among the hashes listed for the shard."""
    if not recurring.num_rows:
        return np.zeros(len(values), bool)
    known = recurring.column("hashes").combine_chunks().flatten().to_numpy().view(np.uint64)
    known = np.sort(known)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[place] == values


def _as_characters(codes: np.ndarray) -> str:
    """One character for each number, leaving out the surrogates."""
    codes = codes % 0x10F7FF + 1
    return (codes + (codes >= 0xD800) * 0x800).astype("<u4").tobytes().decode("utf-32-le")


def _locate(words: Words, recurs: np.ndarray, window: int) -> np.ndarray:
    """Marks the words inside occurrences of recurring passages. ``recurs``
    says for each word whether the window that starts there recurs."""
    covered = np.zeros(len(recurs) + 1, np.int64)
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    places = np.flatnonzero(recurs)
    if not len(places):
        return covered[:-1].astype(bool)
    new = np.flatnonzero((np.diff(places) > 1) | (np.diff(text_of[places]) > 0)) + 1
    starts = places[np.concatenate([[0], new])]
    ends = places[np.concatenate([new, [len(places)]]) - 1] + window
    text = _as_characters(np.unique(words.hashes, return_inverse=True)[1].astype(np.int64))
    automaton = ahocorasick.Automaton()
    for passage in {text[a:b] for a, b in zip(starts.tolist(), ends.tolist())}:
        automaton.add_word(passage, len(passage))
    automaton.make_automaton()
    for i in np.unique(text_of[places]).tolist():
        first, end = int(words.first[i]), int(words.first[i + 1])
        for last, length in automaton.iter(text[first:end]):
            covered[first + last + 1 - length] += 1
            covered[first + last + 1] -= 1
    return np.cumsum(covered[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Each document without the words inside any ``window`` consecutive words
    that also start elsewhere in the corpus, the same document included.

    Words are runs without ASCII white space, unchanged. Returns ``id_col``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.
    A null or empty text has no words and the text ''. Repeated rows are
    documents of their own, so they repeat each other. Other columns of
    ``docs`` play no part."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    shards = shard_count(docs, text_col, SHARD_BYTES)
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(shards)).alias("shard"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def anchors(part: pa.Table) -> pa.Table:
        return _counted(_anchors(hash_words(part["text"], plain_words()), window)[1], part["shard"][0].as_py())

    def windows(part: pa.Table, shared: pa.Table) -> pa.Table:
        if not part.num_rows or not shared.num_rows:
            return _counted(np.zeros(0, np.uint64), 0)
        words = hash_words(part["text"], plain_words())
        hashes, whole = words.phrase_hashes(window)
        return _counted(hashes[whole & _member(_anchors(words, window)[0], shared)], part["shard"][0].as_py())

    def kept(part: pa.Table, recurring: pa.Table) -> pa.Table:
        texts = [(t or "").encode().split() for t in part["text"].to_pylist()]
        removed = [0] * len(texts)
        if part.num_rows and recurring.num_rows:
            words = hash_words(part["text"], plain_words())
            hashes, whole = words.phrase_hashes(window)
            gone = _locate(words, whole & _member(hashes, recurring), window)
            for i in np.unique(np.searchsorted(words.first, np.flatnonzero(gone), side="right") - 1).tolist():
                own = gone[words.first[i] : words.first[i + 1]]
                removed[i] = int(own.sum())
                texts[i] = [*compress(texts[i], (~own).tolist())]
        return pa.table({"id": part["id"], "n_words": pa.array([len(t) + r for t, r in zip(texts, removed)], pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array([b" ".join(t).decode() for t in texts], pa.string())})

    def recurring(counted: DataFrame) -> DataFrame:
        total = F.sum("seen").over(Window.partitionBy("hash"))
        return counted.withColumn("total", total).where("total > 1").groupBy("shard").agg(F.collect_list("hash").alias("hashes"))

    by_shard = dealt.groupBy("shard")
    shared = recurring(by_shard.applyInArrow(anchors, _SEEN))
    confirmed = recurring(by_shard.cogroup(shared.groupBy("shard")).applyInArrow(windows, _SEEN))
    out = by_shard.cogroup(confirmed.groupBy("shard")).applyInArrow(kept, f"id {id_type}, n_words long, n_removed long, text string")
    return out.withColumnRenamed("id", id_col)
