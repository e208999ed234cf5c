"""Filtering stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline

# Made-up texts without meaning.
FIRST = " ".join(f"first{i}" for i in range(40))
OTHER = " ".join(f"other{i}" for i in range(40))
SCHEMA = "other_id int, doc_id long, text string, text_key string"


def _left(stage, docs, folder=""):
    left = stage(docs.sparkSession, docs, folder)
    assert left.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)


def test_documents_of_repeated_lines_go(spark):
    rows = [(1, f"{FIRST} {OTHER}\nend"), (2, f"\n\n{FIRST} {OTHER}\nend\n"), (3, f"{FIRST} {OTHER}\nend\nmore"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(0, k, t, "x") for k, t in rows], SCHEMA)
    assert _left(corpus_pipeline.drop_repeated_lines, docs) == sorted([rows[0], (3, "more"), (4, ""), (5, None)], key=str)


def test_one_of_similar_documents_stays(spark):
    rows = [(1, FIRST), (5, FIRST + " end"), (5, OTHER), (None, FIRST), (7, None), (8, ""), (9, None)]
    docs = spark.createDataFrame([(0, k, t, "x") for k, t in [*rows, *rows]], SCHEMA)
    assert _left(corpus_pipeline.keep_one_of_similar, docs) == sorted([(1, FIRST), (5, OTHER), (7, None), (8, ""), (9, None)], key=str)


def test_contaminated_documents_go(spark, tmp_path):
    spark.createDataFrame([("a", " ".join(FIRST.split()[5:20]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(0, k, t, "x") for k, t in [(1, FIRST), (2, OTHER), (2, OTHER), (None, None), (3, "")]], SCHEMA)
    assert _left(corpus_pipeline.drop_contaminated, docs, str(tmp_path)) == sorted([(2, OTHER), (2, OTHER), (None, None), (3, "")], key=str)
