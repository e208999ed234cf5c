"""Language identification: subwords against a plain count, accuracy on
held-out documents, honest chances, and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from panelfx.llm.language import fit_languages, identify, subwords


def test_subwords_stay_inside_words(monkeypatch):
    texts = ["Ab, cde", None, "", "é1", "x" * 40, "--"]
    for piece in (1 << 18, 3):
        monkeypatch.setattr("panelfx.llm.language.PIECE", piece)
        owners = Counter(int(i) for owner, _ in subwords(texts) for i in owner)
        expected = Counter()
        for i, text in enumerate(texts):
            for word in re.findall(rb"[a-z\x80-\xff]+", (text or "").lower().encode()):
                framed = b" " + word + b" "
                expected[i] += sum(len(framed) - n + 1 for n in (2, 3, 4) if len(framed) >= n)
        assert owners == expected
    alone, among = ([b for _, b in subwords(t)] for t in (["cde"], ["ab", "cde", "f"]))
    assert set(np.concatenate(alone)) <= set(np.concatenate(among))


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where(r"text rlike '\\p{L}'")
    learned = F.col("doc_id") % 3 != 1
    found = identify(docs.where(~learned), fit_languages(docs.where(learned))).select("lang", "lang_pred", "score", "accepted").toPandas()
    right = found.lang == found.lang_pred
    assert right.mean() > 0.98
    assert right[found.accepted].mean() >= 0.98 and found.accepted.mean() > 0.9
    assert abs(right.mean() - found.score.mean()) < 0.02


def test_odd_rows(spark):
    # Made-up words: one language has only vowels, the other only consonants.
    rows = [("aeio uea oue " * 5, "v")] * 30 + [("bcdf ghj klmn " * 5, "c")] * 30 + [(None, "v"), ("", "c"), ("aeiou", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(docs)
    assert model.languages == ["c", "v"]
    asked = spark.createDataFrame([("OUEA", 1.0), ("klmn" * 100_000, 1.0), (None, 1.0), ("", 1.0), ("12 €", 1.0), ("中", 1.0), ("OUEA", 1.0)], "text string, score double")
    told = identify(asked, model)
    assert told.columns == ["text", "score", "lang_pred", "score_", "accepted"]
    assert [r.lang_pred for r in told.collect()][:5] == ["v", "c", "und", "und", "und"]
    assert told.where("score_ between 0 and 1").count() == 7 and told.where("lang_pred = 'und'").count() == 3
    assert identify(asked.limit(0), model).count() == 0
    assert fit_languages(docs.limit(0)) is None and identify(docs, None).where("lang_pred = 'und'").count() == 63
