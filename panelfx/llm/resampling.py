"""Draws the documents of a corpus that look most like a target collection, by
importance resampling on hashed n-grams.

Each n-gram falls into one of a fixed number of buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus; the
mean gain of a document's n-grams is its weight. Seeded Gumbel noise on the
weights and a cut at the highest scores draw without replacement, in proportion
to the weights."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.functions.ranking import with_rank
from panelfx.llm.frames import free_name
from panelfx.llm.words import NORMAL
from panelfx.session import ship_package

SCALE = 1000           # gains and scores are whole thousandths
PIECE = 1 << 20        # bytes of a text that are split at a time


def text_pieces(text: str | None) -> Iterator[list[bytes]]:
    """Lower-cased words of a text in order, a bounded number at a time."""
    data, start = (text or "").encode().translate(NORMAL), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def feature_buckets(text: str | None, order: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text its number of words and the buckets of the runs
    of 1 to ``order`` words that end in it. The checksum of a run is that of the
    run without its last word, continued."""
    tail: list[list[int]] = [[] for _ in range(order)]    # checksums of runs that the next piece continues
    for words in text_pieces(text):
        found = [[*map(zlib.crc32, words)]]
        for n in range(1, order):
            seeds = (tail[n - 1] + found[n - 1])[-len(words) - 1 : -1] if words else []
            # The first words of a text end no run of this length.
            found.append([*map(zlib.crc32, words[len(words) - len(seeds) :], map(zlib.crc32, repeat(b" "), seeds))])
        for n in range(order):
            tail[n] = (tail[n] + found[n])[-1:]
        yield len(words), np.array([c for level in found for c in level], np.uint32) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text_col: str, order: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    ship_package(texts.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), order, buckets):
                    total.update(found.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_col).mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Gain of each bucket, with one n-gram added to every bucket of both."""
    all_target, all_corpus = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    order: int = 2, buckets: int = 10_000, min_words: int = 20, seed: int = 7, keep: Sequence[str] = (),
) -> DataFrame:
    """For each document its id, the columns named in ``keep``, ``n_features``,
    ``weight``, ``score`` and ``rank``; only drawn documents have a rank, 1 for
    the highest score. Names that are taken get underscores. All that is kept is
    sorted by score, so texts are better joined to the drawn ids.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down. Null and empty texts have no n-grams and weight 0.
    Ties go to the smaller id. Rows that repeat an id share its noise, and each
    may be drawn. An empty target or corpus weighs every n-gram by smoothing alone."""
    gains = bucket_gains(bucket_counts(target, target_col, order, buckets), bucket_counts(docs, text_col, order, buckets))

    def weighed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = features = total = 0
            for n, found in feature_buckets(text.as_py(), order, buckets):
                words, features, total = words + n, features + len(found), total + int(gains[found].sum())
            rows.append((words, features, total // features if features else 0))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["words", "features", "weight"])

    kept = [*dict.fromkeys([id_col, *keep])]
    told = free_name(docs, "told")
    names = [free_name(docs.select(kept), c) for c in ("n_features", "weight", "score", "rank")]
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    weighed_docs = docs.withColumn(told, F.arrow_udf(weighed, "words long, features long, weight long")(F.col(text_col)))
    scored = weighed_docs.select(
        *(F.col(f"`{c}`") for c in kept), F.col(f"{told}.features").alias(names[0]), F.col(f"{told}.weight").alias(names[1]),
        (F.col(f"{told}.weight") + noise).cast("long").alias(names[2]), (F.col(f"{told}.words") >= min_words).alias(told))
    ranked = with_rank(scored, [F.desc(told), F.desc(names[2]), F.asc(id_col)], names[3])
    size = ranked.where(told).count() * percent // 100
    return ranked.select(*(F.col(f"`{c}`") for c in [*kept, *names[:3]]), F.when(F.col(names[3]) <= size, F.col(names[3])).alias(names[3]))
