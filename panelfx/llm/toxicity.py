"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a document is of more than grade k is sigmoid(w.x - t_k): one
weight vector for all grades and a threshold for each, in order. Features are
whole words of any length and their beginnings, so inflected and compounded
insults share weight. The expected grade is the severity."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.frames import free_name
from panelfx.llm.words import NORMAL
from panelfx.session import ship_package

BEGINNINGS = (4, 5, 6, 8)    # bytes of a word that make a feature each
CACHED_WORDS = 100_000
# Counts that a task holds before it hands them on.
HELD_COUNTS = 100_000
# Documents that are only known to be toxic get a grade by how many of their
# words are evidence of it: from these numbers on 1, 2 and 3.
GRADE_FROM = (0, 3, 8)


def _features(word: bytes) -> set[bytes]:
    """The whole word, marked by a blank at its end, and its beginnings."""
    return {word + b" ", *(word[:n] for n in BEGINNINGS if len(word) >= n)}


class FeatureIndex(dict):
    """Maps a word to the numbers of its features, remembering what it saw."""

    def __init__(self, features: list[bytes]):
        self.number = {f: i for i, f in enumerate(features)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.number[f] for f in _features(word) if f in self.number)
        return found

    def count(self, text: str | None) -> tuple[Counter, int]:
        """How often each feature occurs, and how many words have any."""
        hits = [*filter(None, map(self.__getitem__, (text or "").encode().translate(NORMAL).split()))]
        return Counter(i for hit in hits for i in hit), len(hits)


@dataclass(frozen=True)
class SeverityModel:
    features: list[bytes]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: float) -> np.ndarray:
        """Chance of more than grade 0, 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 600, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the largest penalised likelihood, by
    Adam on the full data. Grades run from 0 without gaps."""
    top = int(grade.max(initial=0))
    share = np.array([(grade > k).mean() for k in range(top)])
    start = np.maximum.accumulate(np.log((1 - share) / share)) if top else np.zeros(0)
    p = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v, n, w = np.zeros_like(p), np.zeros_like(p), len(x), x.shape[1]
    one = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(p[w + 1 :])
        t = np.concatenate([p[w : w + 1], gaps]).cumsum() if top else np.zeros(0)
        s = 1 / (1 + np.exp(np.clip((x @ p[:w].astype(x.dtype))[:, None] - t, -30, 30)))
        at_most = np.concatenate([np.zeros((n, 1)), s, np.ones((n, 1))], axis=1)
        slope = at_most * (1 - at_most)
        chance = np.maximum(at_most[one, grade + 1] - at_most[one, grade], 1e-12)
        by_t = np.zeros((n, top + 2))
        by_t[one, grade + 1] += slope[one, grade + 1] / chance
        by_t[one, grade] -= slope[one, grade] / chance
        by_t = by_t[:, 1:-1]
        g_w = x.T @ by_t.sum(axis=1).astype(x.dtype) / n + penalty * p[:w]
        g_t = -by_t.mean(axis=0)
        g = np.concatenate([g_w, [g_t.sum()] if top else [], [g_t[k + 1 :].sum() * gaps[k] for k in range(top - 1)]])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return p[:w], np.concatenate([p[w : w + 1], np.exp(p[w + 1 :])]).cumsum() if top else np.zeros(0)


def fit_severity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_labelled: int = 20_000, max_features: int = 1_000, min_evidence: float = 20.0,
) -> SeverityModel:
    """Fits on at most ``max_labelled`` labelled documents, chosen by a hash of
    their ids. Labels are grades from 0; where they only say 0 or 1, toxic
    documents are graded by ``GRADE_FROM``. Features are kept if a likelihood
    ratio of ``min_evidence`` ties them to toxic documents. Labels that are null
    or belong to no document don't count. Without toxic documents, or without
    features, every document has the severity 0."""
    ship_package(docs.sparkSession)
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("labelled")).agg(
        F.max(label_col).cast("int").alias("grade")).orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled)
    known = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "labelled").select("grade", "text")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {False: Counter(), True: Counter()}

        def summed() -> pa.RecordBatch:
            every = [*(counts[False] | counts[True])]
            made = [pa.array(every, pa.binary()), *(pa.array([counts[k][f] for f in every], pa.int64()) for k in (True, False))]
            counts[True].clear()
            counts[False].clear()
            return pa.RecordBatch.from_arrays(made, ["feature", "toxic", "clean"])

        for batch in batches:
            for grade, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found: set[bytes] = set()
                for word in set((text.as_py() or "").encode().translate(NORMAL).split()):
                    found |= _features(word)
                counts[grade > 0].update(found)
                counts[grade > 0][b""] += 1
                if len(counts[False]) + len(counts[True]) > HELD_COUNTS:
                    yield summed()
        yield summed()

    sums = known.mapInArrow(seen, "feature binary, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sums = sums.persist()
    total = sums.where("feature = X''").first()
    none = SeverityModel([], np.zeros(0), np.full(1, math.inf))
    if total is None or not total.toxic:
        sums.unpersist()
        return none
    share = total.toxic / (total.toxic + total.clean)
    expected = (F.col("toxic") + F.col("clean")) * share
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (F.col("toxic") + F.col("clean") - expected))).otherwise(0))
    best = sums.where((F.col("feature") != F.lit(b"")) & (F.col("toxic") > expected)).withColumn("evidence", evidence)
    features = [bytes(r.feature) for r in best.where(F.col("evidence") >= min_evidence).orderBy(F.desc("evidence"), "feature").limit(max_features).collect()]
    sums.unpersist()
    if not features:
        return none

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = FeatureIndex(features)
        for batch in batches:
            rows = [index.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for _, n in rows], pa.int64()), pa.array([list(c.items()) for c, _ in rows], pa.map_(pa.int32(), pa.int32()))],
                ["grade", "words", "counts"])

    sample = known.mapInArrow(counted, "grade int, words long, counts map<int, int>").collect()
    x, grade = np.zeros((len(sample), len(features)), np.float32), np.array([r.grade for r in sample])
    for i, r in enumerate(sample):
        for j, n in r.counts.items():
            x[i, j] = math.log1p(n)
    if grade.max() == 1:
        grade = np.where(grade > 0, np.searchsorted(GRADE_FROM, [r.words for r in sample], side="right"), 0)
    grade = np.unique(grade, return_inverse=True)[1]
    return SeverityModel(features, *fit_ordinal(x, grade))


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Adds ``severity`` (expected grade), ``grade`` (the most that is more
    likely than not) and ``toxic`` (grade 1 or more); underscores are added to
    names that are taken. Null and empty texts are scored like texts without
    any feature."""
    ship_package(docs.sparkSession)
    held: list[FeatureIndex] = []

    def scores(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(FeatureIndex(model.features))
        severity, grade = [], []
        for text in texts:
            counts, _ = held[0].count(text.as_py())
            above = model.above(sum(model.weights[i] * math.log1p(n) for i, n in counts.items()))
            severity.append(float(above.sum()))
            grade.append(int((above >= 0.5).sum()))
        return pa.StructArray.from_arrays([pa.array(severity, pa.float64()), pa.array(grade, pa.int32())], ["severity", "grade"])

    told, names = free_name(docs, "told"), [free_name(docs, c) for c in ("severity", "grade", "toxic")]
    scored = docs.withColumn(told, F.arrow_udf(scores, "severity double, grade int")(F.col(text_col)))
    values = (F.col(f"{told}.severity"), F.col(f"{told}.grade"), F.col(f"{told}.grade") > 0)
    return scored.select(*(F.col(f"`{c}`") for c in docs.columns), *(v.alias(c) for v, c in zip(values, names)))
