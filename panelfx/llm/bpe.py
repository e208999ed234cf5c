"""Byte-pair encoding and decoding of whole documents as a stream.

A merge can only change tokens near the end of what has been read: how far back
is fixed by the merge list (``sufficient_lookahead``). The encoder therefore
emits a token as soon as that many symbols follow it, and never holds more than
a bounded stretch of a word, however long the word is. The decoder turns tokens
back into text with a byte state machine that keeps at most one unfinished
character."""

from __future__ import annotations

import codecs
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.frames import text_slices
from panelfx.session import ship_package

# Unicode white space. Python's own set also holds the four separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = regex.compile(f"[{SPACE}]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_NEVER = 1 << 60
# Encoded words that a worker remembers, and the length up to which it does.
CACHED_WORDS, CACHED_CHARS = 300_000, 48
# Symbols up to which a plain search for the next merge beats a heap.
SHORT = 48
# Tokens that are decoded at once.
STRETCH = 4096


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 for itself, the others from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], length: dict[int, int]) -> int:
    """Symbols after a token beyond which nothing can change it.

    ``merges`` holds (left, right, result) in order of priority. Two texts with
    a common beginning differ from some frontier on. A merge moves the frontier
    left, by its left part, only if its right part starts at the frontier in one
    of the texts; afterwards its result starts there in one text and its left
    part in the other. Following these distances through the list bounds them
    all."""
    reach = dict.fromkeys(length, 0)
    for left, right, result in merges:
        moved = reach[right] + length[left]
        reach[result] = max(reach[result], reach[left], moved)
        reach[left] = max(reach[left], moved)
    return max(reach.values(), default=0) + 1


class WordEncoder(dict):
    """Maps a stretch of text without white space to its token ids, packed as
    little-endian 32-bit integers. Reads the tokenizer's JSON description:
    lower-cased NFC text, split by its pattern, byte-level symbols, a suffix on
    the last symbol of a word."""

    def __init__(self, description: str):
        told = json.loads(description)
        model, vocab = told["model"], told["model"]["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pattern = next(p["pattern"]["Regex"] for p in told["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", SPACE))
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        characters = byte_characters()
        self.inner, self.final = [vocab[c] for c in characters], [vocab[c + suffix] for c in characters]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(pairs)}
        self.result = [vocab[a + b] for a, b in pairs]
        length = {i: len(t.removesuffix(suffix)) if suffix else len(t) for t, i in vocab.items()}
        self.lookahead = sufficient_lookahead([(vocab[a], vocab[b], r) for (a, b), r in zip(pairs, self.result)], length)
        self.length = length

    def __missing__(self, stretch: str) -> bytes:
        ids: list[int] = []
        for part in self.specials.split(stretch) if self.specials and "<" in stretch else (stretch,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.finditer(part):
                ids.extend(self.stream(word[0].encode()))
        packed = np.array(ids, "<u4").tobytes()
        if len(stretch) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[stretch] = packed
        return packed

    def stream(self, word: bytes) -> Iterator[int] | list[int]:
        """Token ids of one word, each as soon as it is stable."""
        hold = 4 * self.lookahead
        if len(word) <= hold:
            return self.merged([*map(self.inner.__getitem__, word[:-1]), self.final[word[-1]]])
        return self._long(word, hold)

    def _long(self, word: bytes, hold: int) -> Iterator[int]:
        start = 0
        while len(word) - start > hold:
            emitted = 0
            for token in self.merged([*map(self.inner.__getitem__, word[start : start + hold])]):
                if emitted + self.length[token] > hold - self.lookahead:
                    break
                emitted += self.length[token]
                yield token
            start += emitted
        yield from self.merged([*map(self.inner.__getitem__, word[start:-1]), self.final[word[-1]]])

    def merged(self, ids: list[int]) -> list[int]:
        """Applies the merges, lowest rank first and leftmost first."""
        if len(ids) > SHORT:
            return self._merged_long(ids)
        rank, result = self.rank.get, self.result
        ranks = [rank(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) < _NEVER:
            i = ranks.index(lowest)
            ids[i] = result[lowest]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), _NEVER)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of candidate pairs over a linked list."""
        n = len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.result[r], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := self.rank.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (found, a, (ids[a], ids[b])))
        return [t for t in ids if t >= 0]

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text."""
        odd = any(c in text for c in _SEPARATORS)
        return b"".join(map(self.__getitem__, filter(None, _SPACES.split(text)) if odd else text.split()))


class TokenDecoder:
    """Turns token ids into text. ``spell`` writes the tokens as the vocabulary
    does, one space between them, as the tokenizers library decodes files that
    name no decoder. ``text`` is the incremental form that gives plain text."""

    def __init__(self, description: str):
        told = json.loads(description)
        suffix = told["model"].get("end_of_word_suffix") or ""
        value = {c: b for b, c in enumerate(byte_characters())}
        special = {t["id"]: t["content"] for t in told["added_tokens"]}
        tokens = {i: t for t, i in told["model"]["vocab"].items()} | special
        self.spelled, self.bytes = [b""] * (max(tokens) + 1), [b""] * (max(tokens) + 1)
        for i, token in tokens.items():
            self.spelled[i] = token.encode()
            ends = bool(suffix) and token.endswith(suffix)
            self.bytes[i] = token.encode() if i in special else bytes(value[c] for c in token.removesuffix(suffix if ends else "")) + b" " * ends

    def spell(self, packed: bytes) -> bytes:
        return b" ".join(map(self.spelled.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of each stretch of tokens, a space after each word; bytes of a
        character that is not complete wait for the next stretch."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for stretch in batched(ids, STRETCH):
            yield state.decode(b"".join(map(self.bytes.__getitem__, stretch)))
        yield state.decode(b"", True)


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    Returns ``id_col``, ``n_tokens``, ``ids`` (binary: little-endian unsigned
    32-bit integers), ``decoded`` (the tokens as the vocabulary spells them, one
    space between them) and ``plain`` (readable text: lower-case, a space after
    each word or mark). Null counts as the empty text, which has
    no tokens; repeated rows are encoded each for itself; other columns play no
    part. ``tokenizer_file`` is read on Spark's driver only; by default it is
    word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        description = spark.sparkContext.broadcast(f.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = WordEncoder(description.value), TokenDecoder(description.value)
        for batch in text_slices(batches, 1):
            packed = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary()),
                 pa.array([decoder.spell(p).decode() for p in packed], pa.string()),
                 pa.array(["".join(decoder.text(np.frombuffer(p, "<u4").tolist())) for p in packed], pa.string())], ["id", "n_tokens", "ids", "decoded", "plain"])

    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(rows, f"id {id_type}, n_tokens long, ids binary, decoded string, plain string").withColumnRenamed("id", id_col)
