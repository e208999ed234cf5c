"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np

from panelfx.llm.resampling import feature_buckets, resample
from tests.llm.corpora import folded, made_up_documents

NAMES = "doc_id long, text string, weight string"


def grams(text: str | None, order: int = 2) -> list[int]:
    words = folded(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in range(1, order + 1) for i in range(len(words) - n + 1)]


def plain_draw(rows, target, percent: int) -> list[tuple]:
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(grams(text))
    for text in target:
        t.update(grams(text))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in range(10000)]
    out = []
    for key, text in rows:
        found = grams(text)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r, (_, text) in zip(out, rows) if len(folded(text)) >= 20), key=lambda r: (-r[3], r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r, rank.get(id(r))) for r in out)


def test_draw_equals_the_plain_version(spark):
    rows = [(i, text) for i, (_, text) in enumerate(made_up_documents(4))]
    target = [rows[3][1], rows[9][1], None, ""]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], NAMES).repartition(4)
    drawn = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), keep=["weight"])
    assert drawn.columns == ["doc_id", "weight", "n_features", "weight_", "score", "rank"]
    assert sorted(map(tuple, drawn.select("doc_id", "n_features", "weight_", "score", "rank").collect())) == plain_draw(rows, target, 25)


def test_documents_like_the_target_are_preferred(spark):
    rows = [(i, " ".join(f"{'near' if i % 2 else 'far'}{(i * 7 + j) % 50}" for j in range(200))) for i in range(200)]
    target = spark.createDataFrame([(" ".join(f"near{j}" for j in range(50)),)] * 400, "text string")
    drawn = resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank IS NOT NULL").collect()
    assert len(drawn) == 50 and sum(r.doc_id % 2 for r in drawn) >= 45


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    long = " ".join("abcdefghijklmnopqrstuvwxyz")
    rows = resample(spark.createDataFrame([(1, long)] * 4 + [(None, long)] * 4 + [(None, None)], "doc_id long, text string"), none).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2]


def test_pieces_of_a_text_continue_each_other(monkeypatch):
    text = "Ab, c D-éf " * 30
    monkeypatch.setattr("panelfx.llm.resampling.PIECE", 5)
    pieces = [*feature_buckets(text, 3, 10000)]
    assert len(pieces) > 20 and sum(n for n, _ in pieces) == 120
    assert sorted(np.concatenate([b for _, b in pieces])) == sorted(grams(text, 3))
