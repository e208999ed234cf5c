"""Toxicity and quality on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panelfx.llm.quality import fit_quality, score_quality
from panelfx.llm.toxicity import fit_ordinal, fit_severity, score_severity


def test_ordinal_fit_orders_its_thresholds():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((4000, 3))
    grade = np.searchsorted([-1.0, 0.5, 2.0], x @ [2.0, -1.0, 0.0] + rng.logistic(size=4000))
    weights, thresholds = fit_ordinal(x, grade)
    assert np.allclose(weights, [2, -1, 0], atol=0.15) and np.allclose(thresholds, [-1, 0.5, 2], atol=0.2)


def _held_out(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    test = labels.where("doc_id % 4 = 0").select("doc_id", F.col("quality").alias("was_good"), F.col("toxic").alias("was_toxic"))
    return docs, labels.where("doc_id % 4 <> 0"), docs.join(test, "doc_id")


def test_toxic_documents_are_found(spark, data_root):
    docs, known, test = _held_out(spark, data_root)
    rows = score_severity(test, fit_severity(docs, known)).collect()
    assert np.mean([r.toxic for r in rows if r.was_toxic == 1]) > 0.9
    assert np.mean([r.toxic for r in rows if r.was_toxic == 0]) < 0.01


def test_toxic_words_of_any_length_are_found(spark):
    # Made-up words; the toxic ones differ from harmless ones in one letter, the last.
    for bad, good in (("zq", "zx"), ("zqj", "zqx"), ("abcdefghijkq", "abcdefghijkx")):
        rows = [(i, f"{'one two three four ' * 5} {bad if i % 4 == 0 else good} end{i}") for i in range(400)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        model = fit_severity(docs, docs.selectExpr("doc_id", "CAST(doc_id % 4 = 0 AS int) AS toxic"))
        assert {r.doc_id for r in score_severity(docs, model).where("toxic").collect()} == {*range(0, 400, 4)}


def test_good_documents_are_kept(spark, data_root):
    docs, known, test = _held_out(spark, data_root)
    rows = score_quality(test, fit_quality(docs, known)).collect()
    assert np.mean([r.keep for r in rows if r.was_good == 1]) > 0.98
    assert np.mean([r.keep for r in rows if r.was_good == 0]) < 0.1


def test_quality_is_learned_from_words_and_from_unlabelled_documents(spark):
    # Made-up texts of equal shape. Half of the good and bad words stand in
    # unlabelled documents only, whose source tells what they are.
    def row(i):
        good, new = i % 2, i >= 300
        word = f"{'fine' if good else 'junk'}{'new' if new else 'old'}"
        return i, f"{word} {'abcdefgh'[i % 8]}word text", "en", f"site{good}"
    docs = spark.createDataFrame([row(i) for i in range(3000)], "doc_id long, text string, lang string, source string")
    model = fit_quality(docs, docs.where("doc_id < 300").selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality"), share=0.3)
    unseen = docs.withColumn("source", F.lit(None).cast("string"))
    assert score_quality(unseen, model).where("keep <> (doc_id % 2 = 1)").count() == 0


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None, None, None, "a"), (2, "", "en", "s", "b"), (2, "", "en", "s", "b")], "doc_id int, text string, lang string, source string, severity string")
    labels = spark.createDataFrame([(1, None, 0), (9, 1, 1)], "doc_id int, toxic int, quality int")
    scored = score_severity(docs, fit_severity(docs, labels))
    assert scored.columns[-3:] == ["severity_", "grade", "toxic"] and [r.toxic for r in scored.collect()] == [False] * 3
    assert fit_quality(docs, labels) is None and score_quality(docs, None).where("keep IS NULL").count() == 3
