"""Spelling variants against a plain version that compares all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from panelfx.llm.spelling import count_words, group_variants, letter_runs


def near(a: str, b: str) -> bool:
    """Whether one letter added to, taken from or replaced in ``a`` makes ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_counts(rows, rate: int) -> Counter:
    counts: Counter = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if rate and drawn % rate == 0:
                word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
            counts[word] += 1
    return Counter({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})


def plain_variants(counts: Counter) -> list[tuple]:
    forms, found = {}, []
    for word, n in counts.items():
        close = sorted((-m, other) for other, m in counts.items() if near(word, other))
        forms[word] = close[0][1] if close and -close[0][0] >= 2 * n else None
        found.append((word, n, len(close)))
    out = []
    for word, n, close in found:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, close, counts[forms[word]] if forms[word] else None))
    return sorted(out, key=str)


def made_up_rows() -> list[tuple]:
    """Random words in which letters are often repeated, with odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abéÖÿ×Z", k=rng.randint(4, 7))) for _ in range(400)] + ["aaaaa", "aaaaaa", "aaaaaaa", "bbbbb", "ababa", "babab"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(rng.choices(words, weights, k=200))) for i in range(60)]
    return [*rows, rows[0], (None, "aaaaa aaaaa"), (900, None), (901, ""), (902, "1 - 2"), (903, "bcdef" * 5000 + ".\n" + "aaaaa,Aaaaa_" * 400)]


def test_variants_equal_the_plain_version(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, word string").repartition(5)
    for rate in (0, 7):
        words = count_words(docs, drop_rate=rate)
        counts = plain_counts(rows, rate)
        assert {r.word: r.n for r in words.collect()} == counts
        assert sorted(map(tuple, group_variants(words).collect()), key=str) == plain_variants(counts)


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_variants(count_words(docs)).count() == 0
    words = spark.createDataFrame([(None, 5), ("hello", 2)], "word string, n long")
    assert [tuple(r) for r in group_variants(words).collect()] == [("hello", None, "hello", 2, 0, None)]


def test_texts_are_split_at_borders_of_words(monkeypatch):
    text = "one, twö three" * 50
    whole = letter_runs(text)
    monkeypatch.setattr("panelfx.llm.spelling.PIECE", 7)
    assert letter_runs(text) == whole and sum(whole.values()) == 101
