"""Duplicate removal and benchmark search against plain versions."""

from __future__ import annotations

import pytest

import corpora
from panelfx.llm import decontamination, ngram_join, substring_dedup
from panelfx.llm.decontamination import find_benchmark_passages
from panelfx.llm.line_dedup import remove_repeated_lines
from panelfx.llm.ngram_join import join_similar_texts
from panelfx.llm.substring_dedup import remove_repeated_passages


def _frame(spark, rows):
    """Documents with further columns, some named like results."""
    return spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, n_words string, `key_id` int")


@pytest.mark.parametrize("shard_bytes", [4 << 20, 3000])
def test_repeated_passages(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    rows = [*corpora.made_up_documents(1), (None, "na " * 40)]
    got = sorted((tuple(r) for r in remove_repeated_passages(_frame(spark, rows)).collect()), key=str)
    assert got == corpora.repeated_passages(rows, 35)


def test_repeated_lines(spark):
    rows = corpora.made_up_documents(2)
    got = remove_repeated_lines(_frame(spark, rows), min_words=50)
    assert got.columns == ["doc_id", "text", "n_words", "key_id", "n_lines_removed"]
    found = got.collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in found} == corpora.repeated_lines(rows, 50)


def test_single_repeated_lines_go(spark):
    line = "a line of nine words that many documents share"
    rows = [(1, f"one\n{line}\ntwo"), (2, f"{line}\nthree"), (3, f"four\n {line} "), (4, "one\ntwo"), (5, f"{line} and more"), (6, "a line of seven words comes twice\n" * 2)]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_repeated_lines(_frame(spark, rows)).collect()}
    assert got == corpora.repeated_lines(rows, 8) == {**{k: (t, 0) for k, t in rows}, 2: ("three", 1), 3: ("four", 1)}


def test_repeated_runs_go_up_to_their_last_line(spark):
    run = ["", "long " * 60, "short end", "", "last words", ""]
    rows = [(1, "\n".join(["one", *run, "two"])), (2, "\n".join(["three", *run, "four"])), (3, "\n".join(run)), (4, "short end\n\nlast words")]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_repeated_lines(_frame(spark, rows), min_words=50).collect()}
    assert got == corpora.repeated_lines(rows, 50) == {1: (rows[0][1], 0), 2: ("three\nfour", 6), 3: ("", 6), 4: (rows[3][1], 0)}


@pytest.mark.parametrize("part_bytes", [1 << 19, 200])
def test_benchmark_passages(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rows = corpora.made_up_documents(3)
    words = corpora.folded(rows[3][1])
    items = [(1, " ".join(words[:15]).upper()), (2, "ONE two"), (3, None), (4, "..."), (None, " ".join(words[12:30])), (10, " ".join(words[5:18])), (1, "one two")]
    found = find_benchmark_passages(_frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == corpora.benchmark_hits(rows, items, 10)
    texts = dict(rows)
    for r in found:
        assert sum(len(corpora.folded(texts[r.doc_id][s.start : s.end])) for s in r.spans) == r.n_hit


def test_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SMALL", 8)
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    rows = corpora.made_up_documents(4)
    rows.append((108, dict(rows)[104] + " end"))
    got = sorted((r.doc_id, r.class_id, r.n_links, r.kept) for r in join_similar_texts(_frame(spark, rows)).collect())
    assert got == corpora.similar_texts(rows, 5, 0.8)


def test_empty_tables(spark):
    none = _frame(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeated_passages(none).count() == remove_repeated_lines(none).count() == join_similar_texts(none).count() == 0
    assert find_benchmark_passages(none, items).count() == 0
    assert find_benchmark_passages(_frame(spark, [(1, "one two")]), items).first().n_hit == 0
