"""Document quality by co-training.

Two classifiers look at different sides of a document: one at its words, one at
its metadata and layout. In each round both score all documents that have no
label; what one is sure of trains the other. In the end their calibrated scores
are combined to judge every document."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.frames import free_name
from panelfx.session import ship_package, work_dir

LEVELS = 12          # steps into which a measure is cut for a classifier
HASHED = 16          # numbers that languages and sources are hashed to
TERMS = 1 << 13      # numbers that words are hashed to


def words_view(text: str) -> list[float]:
    """Repetition, length and shape of the words."""
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    common = counts.most_common(1)[0][1] if words else 0
    distinct = [*counts]
    lengths = [*map(len, distinct)]
    mean = sum(lengths) / max(1, len(lengths))
    return [len(counts) / n**0.9, common / n, sum(map(str.isalpha, distinct)) / max(1, len(distinct)), mean,
            (sum(x * x for x in lengths) / max(1, len(lengths)) - mean * mean) ** 0.5, sum(a == b for a, b in zip(words, words[1:])) / n]


_UPPER, _DIGIT, _MARK = (np.array([f(chr(b)) and b < 128 for b in range(256)]) for f in (str.isupper, str.isdigit, lambda c: not c.isalnum() and not c.isspace()))


def page_view(text: str, lang: str | None, source: str | None) -> list[float]:
    """Length, lines and kinds of characters, with the language and source."""
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n = max(1, int(bytes_.sum()))
    share = bytes_[bytes_ > 0] / n
    return [float(np.log1p(n)), bytes_[10] / n, bytes_[_UPPER].sum() / n, bytes_[_DIGIT].sum() / n, bytes_[_MARK].sum() / n,
            float(bytes_[_MARK].max() / n), float(-(share * np.log(share)).sum()), *(float(zlib.crc32((v or "").encode()) % HASHED) for v in (lang, source))]


_SHEET = "words array<double>, terms array<int>, page array<double>"


def _sheet(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
    """What the classifiers look at: measures and hashes of the words, and
    measures of the page."""
    words, terms, page = [], [], []
    for text, lang, source in zip(texts, langs.to_pylist(), sources.to_pylist()):
        text = text.as_py() or ""
        words.append(words_view(text))
        terms.append([*{zlib.crc32(w.encode()) % TERMS for w in set(text.lower().split())}])
        page.append(page_view(text, lang, source))
    doubles = pa.list_(pa.float64())
    return pa.StructArray.from_arrays([pa.array(words, doubles), pa.array(terms, pa.list_(pa.int32())), pa.array(page, doubles)], ["words", "terms", "page"])


def _measures(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class View:
    """Logistic regression on measures cut into levels and on hashed words. A
    document's words share a weight of 1 by the root of their number."""
    cuts: np.ndarray
    weights: np.ndarray

    @staticmethod
    def over(measures: np.ndarray) -> View:
        """A view without knowledge, its levels cut to hold equal numbers."""
        return View(np.quantile(measures, np.arange(1, LEVELS) / LEVELS, axis=0), np.zeros(1 + TERMS + measures.shape[1] * LEVELS))

    def entries(self, measures: np.ndarray, terms: pa.Array | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, feature and value of all that is not zero."""
        n, m = measures.shape
        level = (measures[:, None, :] >= self.cuts[None]).sum(axis=1) + np.arange(m) * LEVELS + 1 + TERMS
        rows, features = [np.arange(n), np.repeat(np.arange(n), m)], [np.zeros(n, int), level.ravel()]
        values = [np.ones(n + n * m)]
        if terms is not None:
            sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
            rows.append(np.repeat(np.arange(n), sizes))
            features.append(1 + terms.flatten().to_numpy(zero_copy_only=False))
            values.append(np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes))
        return np.concatenate(rows), np.concatenate(features), np.concatenate(values)

    def score(self, measures: np.ndarray, terms: pa.Array | None = None) -> np.ndarray:
        """Log odds of good quality."""
        row, feature, value = self.entries(measures, terms)
        return np.bincount(row, value * self.weights[feature], len(measures))

    def fit(self, measures: np.ndarray, terms: pa.Array | None, good: np.ndarray, steps: int) -> None:
        """Goes on from the weights so far."""
        row, feature, value = self.entries(measures, terms)
        w, n, g2 = self.weights.copy(), len(good), 1e-8
        for _ in range(steps):
            miss = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * w[feature], n), -30, 30))) - good
            g = np.bincount(feature, value * miss[row], len(w)) / n + 1e-4 * w
            g2 = g2 + g * g
            w -= 0.5 * g / np.sqrt(g2)
        self.weights = w


@dataclass
class QualityModel:
    words: View
    page: View
    combined: np.ndarray

    def views(self, sheet: pa.StructArray | pa.Table) -> np.ndarray:
        """Log odds of good quality by the words and by the page."""
        words, terms, page = _columns(sheet)
        return np.column_stack([self.words.score(_measures(words), terms), self.page.score(_measures(page))])

    def good(self, sheet: pa.StructArray) -> np.ndarray:
        """Chance of good quality from both views."""
        return 1 / (1 + np.exp(-np.clip(self.views(sheet) @ self.combined[:2] + self.combined[2], -30, 30)))


def _columns(sheet: pa.StructArray | pa.Table) -> list[pa.Array]:
    if isinstance(sheet, pa.StructArray):
        return [sheet.field(c) for c in ("words", "terms", "page")]
    return [sheet[c].combine_chunks() for c in ("words", "terms", "page")]


def _calibrated(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the two scores and a constant, by Newton steps with a slight
    pull towards equal weights."""
    x, prior = np.column_stack([scores, np.ones(len(scores))]), np.array([0.5, 0.5, 0.0])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), x.T @ (p - good) + (w - prior))
    return np.append(np.maximum(w[:2], 0), w[2])


def _by_both_views(pool: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``by_words`` and ``by_page``, the log odds of good quality."""
    def scores(words: pa.Array, terms: pa.Array, page: pa.Array) -> pa.Array:
        by = model.views(pa.StructArray.from_arrays([words, terms, page], ["words", "terms", "page"]))
        return pa.StructArray.from_arrays([pa.array(by[:, 0]), pa.array(by[:, 1])], ["by_words", "by_page"])

    both = F.arrow_udf(scores, "by_words double, by_page double")("words", "terms", "page")
    return pool.withColumn("by", both).select("place", "words", "terms", "page", "by.*")


def co_train(known: pa.Table, pool: DataFrame, rounds: int, share: float, max_told: int) -> QualityModel:
    """Trains both views on ``known``, of which a fifth is held out to calibrate,
    and on what they tell each other about ``pool``. In round r a view hands over
    the surest r * ``share`` of the whole pool, good and bad in the proportion of
    the labels; ``max_told`` of these, by a hash, are trained on."""
    label = known["label"].to_numpy()
    held = np.arange(len(label)) % 5 == 0
    taught, tested = known.filter(pa.array(~held)), known.filter(pa.array(held))
    good = float(label.mean())
    model = QualityModel(*(View.over(_measures(_columns(taught)[i])) for i in (0, 2)), np.zeros(3))

    def fit(for_words: pa.Table, for_page: pa.Table, steps: int) -> None:
        words, terms, _ = _columns(for_words)
        model.words.fit(_measures(words), terms, for_words["label"].to_numpy(), steps)
        model.page.fit(_measures(_columns(for_page)[2]), None, for_page["label"].to_numpy(), steps)

    fit(taught, taught, 150)
    for round_ in range(1, rounds + 1):
        scored = _by_both_views(pool, model)
        part = min(1.0, share * round_)
        cuts = scored.approxQuantile(["by_words", "by_page"], [part * (1 - good), 1 - part * good], 0.001)
        if not all(cuts):
            break
        told = [F.when(F.lit(low < high) & (F.col(by) >= high), 1).when(F.lit(low < high) & (F.col(by) <= low), 0).alias(f"told_{by}")
                for by, (low, high) in zip(("by_words", "by_page"), cuts)]
        sure = scored.select("place", "words", "terms", "page", *told).where("told_by_words IS NOT NULL OR told_by_page IS NOT NULL").orderBy("place").limit(max_told).toArrow()

        def with_told(by: str) -> pa.Table:
            more = sure.filter(sure[by].is_valid())
            more = more.select(["words", "terms", "page"]).append_column("label", more[by].cast(pa.int32()))
            return pa.concat_tables([taught.select(more.column_names), more.cast(taught.select(more.column_names).schema)])

        fit(with_told("told_by_page"), with_told("told_by_words"), 40)
    model.combined = _calibrated(model.views(tested), tested["label"].to_numpy())
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    label_col: str = "quality", max_labelled: int = 20_000, rounds: int = 3, share: float = 0.05, max_told: int = 10_000,
) -> QualityModel | None:
    """Fits on at most ``max_labelled`` labelled documents, chosen by hashes of
    their ids. All other documents are scored in each of the ``rounds``; at most
    ``max_told`` of those labelled with confidence are trained on (see
    ``co_train``). Labels are 1 (good) and 0; others don't count. None if there
    are not at least five of both kinds."""
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("named")).agg(F.min(label_col).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("named"), "named").limit(max_labelled)
    seen = docs.select(F.col(id_col).alias("named"), F.xxhash64(id_col, text_col).alias("place"), F.arrow_udf(_sheet, _SHEET)(text_col, lang_col, source_col).alias("sheet"))
    path = work_dir(spark, "quality")
    seen.join(F.broadcast(known), "named", "left").select("place", "label", "sheet.*").write.parquet(path)
    sheet = spark.read.parquet(path)
    taught = sheet.where("label IS NOT NULL").orderBy("place").limit(max_labelled).toArrow()
    label = taught["label"].to_numpy()
    if min((label == 0).sum(), (label == 1).sum()) < 5:
        return None
    return co_train(taught, sheet.where("label IS NULL"), rounds, share, max_told)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Adds ``quality`` (chance that a document is good) and ``keep`` (at least
    0.5), with underscores if the names are taken. Null texts are scored as
    empty ones. Without a model both are null."""
    ship_package(docs.sparkSession)
    names = [free_name(docs, "quality"), free_name(docs, "keep")]

    def scores(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(model.good(_sheet(texts, langs, sources)) if len(texts) else [], pa.float64())

    quality = F.lit(None).cast("double") if model is None else F.arrow_udf(scores, "double")(text_col, lang_col, source_col)
    scored = docs.withColumn(names[0], quality)
    return scored.withColumn(names[1], F.col(names[0]) >= 0.5)
