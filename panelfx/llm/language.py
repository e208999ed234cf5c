"""Language identification by averaged subword embeddings.

Every run of two to four bytes inside a word, its borders included, is hashed
to a row of an embedding table. The mean of a text's rows goes through a linear
softmax. Table and softmax are trained together by stochastic gradient descent.
A temperature fitted on documents kept out of the training makes the chances
honest, and a threshold found on them tells which answers to reject."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.frames import free_name, text_slices
from panelfx.session import ship_package

LENGTHS = (2, 3, 4)
BUCKET_BITS, WIDTH = 15, 8
PIECE = 1 << 18        # bytes looked at together
_LETTERS = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
# Byte for byte: A-Z become a-z, and what can't be part of a letter a space.
_FOLD = bytes(b if b in _LETTERS else 0x20 for b in bytes(range(256)).lower())


def subwords(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subwords of the texts, some at a time: (text each belongs to, its bucket)."""
    coded = [(t or "").encode().translate(_FOLD) for t in texts]
    # Two spaces between texts: one ends the last word, one begins the next.
    data = np.frombuffer(b" " + b"  ".join(coded) + b"     ", np.uint8)
    first = np.concatenate([[0], np.cumsum([len(c) + 2 for c in coded])])
    for start in range(0, first[-1], PIECE):
        stop = min(start + PIECE, first[-1])
        part = data[start : stop + max(LENGTHS)].astype(np.uint32)
        letter, n = part != 0x20, stop - start
        run, inside = part[:n].copy(), np.ones(n, bool)
        for length in range(2, max(LENGTHS) + 1):
            run = run * np.uint32(257) + part[length - 1 : length - 1 + n]
            # Only the first and last byte may be a border.
            inside = inside & letter[length - 2 : length - 2 + n] if length > 2 else inside
            if length in LENGTHS:
                at = np.flatnonzero(inside if length > 2 else letter[:n] | letter[1 : 1 + n])
                yield np.searchsorted(first, at + start, side="right") - 1, ((run[at] + np.uint32(length)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray          # bucket -> embedding
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0     # answers of less chance are rejected

    def chances(self, mean: np.ndarray) -> np.ndarray:
        return _softmax((mean @ self.weights + self.bias) / self.temperature)

    def means(self, texts: list[str | None]) -> np.ndarray:
        """Mean embedding of each text; zeros for a text without subwords."""
        total, count = np.zeros((len(texts), self.table.shape[1])), np.zeros(len(texts))
        for owner, bucket in subwords(texts):
            if len(owner):
                begins = np.flatnonzero(np.diff(owner, prepend=-1))
                total[owner[begins]] += np.add.reduceat(self.table[bucket], begins, axis=0)
                count[owner[begins]] += np.diff(begins, append=len(owner))
        return total / np.maximum(count, 1)[:, None]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], language: np.ndarray, names: list[str], epochs: int = 8, batch: int = 16, rate: float = 2.0, seed: int = 5) -> LanguageModel:
    """Stochastic gradient descent on bags of (buckets, shares), whose shares
    add up to 1. The rate falls to 0 along the way."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-0.5, 0.5, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    weights, bias = np.zeros((WIDTH, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps = epochs * -(-len(bags) // batch)
    for step in range(steps):
        if step * batch % len(bags) < batch:
            order = rng.permutation(len(bags))
        at = step % -(-len(bags) // batch) * batch
        chosen = order[at : at + batch]
        buckets, shares = (np.concatenate(c) for c in zip(*(bags[i] for i in chosen)))
        sizes = np.array([len(bags[i][0]) for i in chosen])
        mean = np.add.reduceat(table[buckets] * shares[:, None], np.cumsum(sizes) - sizes, axis=0)
        slope = _softmax(mean @ weights + bias)
        slope[np.arange(len(chosen)), language[chosen]] -= 1
        now = rate * (1 - step / steps)
        back = slope @ weights.T
        weights -= now / len(chosen) * mean.T @ slope
        bias -= now / len(chosen) * slope.sum(axis=0)
        np.add.at(table, buckets, -now * shares[:, None] * np.repeat(back, sizes, axis=0))
    return LanguageModel(names, table, weights, bias)


def calibrate(model: LanguageModel, bags: list[tuple[np.ndarray, np.ndarray]], language: np.ndarray, precision: float) -> LanguageModel:
    """Sets the temperature of the largest likelihood, and the lowest threshold
    above which the answers are right with at least ``precision``."""
    if not bags:
        return model
    logits = np.array([shares @ model.table[buckets] for buckets, shares in bags]) @ model.weights + model.bias
    one = np.arange(len(bags))
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[one, language], 1e-12)).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    chance = _softmax(logits / temperature)
    order = np.argsort(-chance.max(axis=1), kind="stable")
    right = (chance.argmax(axis=1) == language)[order].cumsum() / (one + 1)
    enough = np.flatnonzero(right >= precision)
    threshold = 0.0 if right[-1] >= precision else float(chance.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(model.languages, model.table, model.weights, model.bias, float(temperature), threshold)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1_500, precision: float = 0.99, seed: int = 5) -> LanguageModel | None:
    """Fits on a sample of about ``per_language`` documents of each language,
    whole texts. Every fifth of them is kept for calibration. Rows without a
    language, or without a subword, teach nothing; None if no row is left."""
    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            for lang, text in zip(part.column(0), part.column(1).to_pylist()):
                count = np.zeros(1 << BUCKET_BITS, np.int64)
                for _, bucket in subwords([text]):
                    count += np.bincount(bucket, minlength=len(count))
                used = np.flatnonzero(count)
                yield pa.RecordBatch.from_pylist([{"lang": lang.as_py(), "buckets": used.astype(np.int32), "counts": count[used]}], pa.schema(
                    [("lang", pa.string()), ("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]))

    chosen = known.sampleBy("lang", {lang: min(1.0, per_language / n) for lang, n in sizes.items()}, seed) if sizes else known
    found = chosen.mapInArrow(bags, "lang string, buckets array<int>, counts array<long>").where("size(buckets) > 0").toArrow()
    if not found.num_rows:
        return None
    # A fixed order, whatever order tasks end in.
    names = sorted(set(found["lang"].to_pylist()))
    rows = [(names.index(lang), b.values.to_numpy(), c.values.to_numpy() / c.values.to_numpy().sum()) for lang, b, c in zip(found["lang"].to_pylist(), found["buckets"], found["counts"])]
    rows.sort(key=lambda r: (r[0], len(r[1]), r[1].tolist()))
    language, data = np.array([r[0] for r in rows]), [(r[1], r[2].astype(np.float32)) for r in rows]
    kept = np.arange(len(rows)) % 5 == 4
    pick = lambda flags: ([d for d, f in zip(data, flags) if f], language[flags])
    return calibrate(train(*pick(~kept), names), *pick(kept), precision)


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its chance ``score`` and ``accepted`` (false where the
    chance is too low to be trusted); names that are taken get underscores.

    A null text and one without letters are 'und' with score 0, and so is every
    text without a model. Every other text gets one of the learned languages."""
    names = [free_name(docs, c) for c in ("lang_pred", "score", "accepted")]
    if model is None:
        return docs.select("*", F.lit("und").alias(names[0]), F.lit(0.0).alias(names[1]), F.lit(False).alias(names[2]))
    ship_package(docs.sparkSession)
    languages = pa.array(model.languages)

    def answers(texts: pa.Array) -> pa.Array:
        chance = [np.zeros((0, len(languages)))]
        for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], 0):
            chance.append(model.chances(model.means(part.column(0).to_pylist())))
        chance = np.concatenate(chance)
        return pa.StructArray.from_arrays([languages.take(pa.array(chance.argmax(axis=1))), pa.array(chance.max(axis=1, initial=0))], ["lang", "score"])

    told = free_name(docs, "told")
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    scored = docs.withColumn(told, F.arrow_udf(answers, "lang string, score double")(F.col(text_col)))
    score = F.when(lettered, F.col(f"{told}.score")).otherwise(0.0)
    values = (F.when(lettered, F.col(f"{told}.lang")).otherwise("und"), score, lettered & (score >= model.threshold))
    return scored.select(*(F.col(f"`{c}`") for c in docs.columns), *(v.alias(c) for v, c in zip(values, names)))
