"""Groups spelling variants: words of a corpus that are one letter apart, each
tied to its most frequent neighbour.

Similar words are found by PartEnum signatures. A word is a binary vector that
says which letters it holds and how often, with one part for each letter. One
replaced letter changes two parts of the vector, an added or dropped letter
one, so two near words agree in all parts but two. Each word hence enumerates
the choices of up to two parts to leave out and makes a signature of the rest;
near words share at least one. What is left is written down in the word's order,
which only makes chance agreement rare. An equi-join on the signatures finds the
candidates, and an exact comparison decides."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.session import ship_package, work_dir

RUN, GAP = re.compile("[A-Za-zÀ-ÿ]+"), re.compile("[^A-Za-zÀ-ÿ]")
# Words counted together before a task hands its sums on, and characters of a
# text that are split at a time.
HELD_WORDS, PIECE = 200_000, 1 << 20
_LOWER = {c: c + 32 for c in range(65, 91)}


def letter_runs(text: str) -> Counter:
    """How often each maximal run of letters occurs in a text of any length."""
    counts, start = Counter(), 0
    while start < len(text):
        cut = GAP.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        counts.update(RUN.findall(text, start, end))
        start = end
    return counts


def vary(word: str, seed: int, rate: int) -> str:
    """Drops one letter of a word for one in ``rate`` hashes."""
    drawn = zlib.crc32(word.encode(), seed)
    if drawn % rate:
        return word
    at = drawn % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 5, min_count: int = 3, drop_rate: int = 0) -> DataFrame:
    """``word`` and ``n``: the words of at least ``min_length`` letters that occur
    ``min_count`` times or more in all texts, A-Z lower-cased.

    With a ``drop_rate`` r, one in r words of a document loses one letter, chosen
    by a hash of the document's id and the word: typing errors of a known share,
    to measure how well variants are found. Null and empty texts hold no words, a
    null id counts as an empty one, and repeated rows count every time."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def summed() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return made

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seed = zlib.crc32(f"{key or ''}:".encode())
                for word, n in letter_runs(text.as_py() or "").items():
                    if len(word) >= min_length:
                        word = word.lower() if word.isascii() else word.translate(_LOWER)
                        total[vary(word, seed, drop_rate) if drop_rate else word] += n
                if len(total) > HELD_WORDS:
                    yield summed()
        yield summed()

    pairs = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
    return pairs.groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) & (F.length("word") >= min_length))


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) one inserted, deleted or replaced
    letter apart, in both directions: ``word``, ``n``, ``near``, ``near_n``."""
    # '?' stands for left-out letters of a replaced pair; a letter added to one
    # word and not to the other shifts what follows, so there they are cut out.
    signatures = F.expr("""
        transform(array_distinct(concat(
            flatten(transform(letters, (x, i) -> transform(slice(letters, i + 1, size(letters)), y -> translate(word, concat(x, y), '??')))),
            transform(letters, x -> replace(word, x, '')),
            array(word))), s -> xxhash64(s))""")
    signed = words.withColumn("letters", F.array_distinct(F.split("word", ""))).select("word", "n", F.explode(signatures).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    found = a.join(b, F.expr("a.signature = b.signature AND a.word < b.word AND abs(length(a.word) - length(b.word)) <= 1 AND levenshtein(a.word, b.word, 1) = 1"))
    both = found.select(F.inline(F.expr("array(struct(a.word AS word, a.n AS n, b.word AS near, b.n AS near_n), struct(b.word AS word, b.n AS n, a.word AS near, a.n AS near_n))")))
    return both.distinct()


def group_variants(words: DataFrame, min_ratio: int = 2) -> DataFrame:
    """For each of ``words`` (``word``, ``n``; each word once) its ``form``, the
    most frequent near word (ties: the first in code-point order) if that is at
    least ``min_ratio`` times as frequent, and its ``root``, the last form
    reached by going from form to form. ``n_near`` counts near words and
    ``form_n`` is the form's frequency. A word without a form is its own root;
    null words are left out, and an empty table gives none."""
    spark, folder = words.sparkSession, work_dir(words.sparkSession, "spelling")
    words.where("word IS NOT NULL").select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_pairs(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= min_ratio * F.col("n")
    near.select("word", "n_near", F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each round doubles the steps taken. Frequencies at least double at each
    # step, so there are fewer than 64 of them.
    links, round_no = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/roots{round_no}")
        links = spark.read.parquet(f"{folder}/roots{round_no}")
        if links.where("moved").isEmpty():
            break
        links, round_no = links.select("word", "root"), round_no + 1
    told = words.join(forms, "word", "left").join(links.select("word", "root"), "word", "left")
    return told.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
