"""Vectorised word splitting and hashing of Arrow text columns.

Texts are read as UTF-8 bytes. Hashes are 64-bit polynomials over the bytes of
a word, and over the words of a phrase, taken from running sums, so a whole
column costs a few NumPy passes and no Python loop."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
# Byte for byte: A-Z become a-z, and bytes outside words become spaces.
NORMAL = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the number each byte counts as."""
    in_word: np.ndarray
    code: np.ndarray


@functools.cache
def _codes() -> np.ndarray:
    return np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.cache
def plain_words() -> Alphabet:
    """Words end at ASCII white space only and count exactly as written."""
    in_word = np.ones(256, bool)
    in_word[[0x20, *range(0x09, 0x0E)]] = False
    return Alphabet(in_word, _codes())


@functools.cache
def folded_words() -> Alphabet:
    """Words are runs of ASCII letters, digits and non-ASCII characters; A-Z
    count as a-z."""
    in_word = np.zeros(256, bool)
    for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        in_word[low:high] = True
    code = _codes().copy()
    code[0x41:0x5B] = code[0x61:0x7B]
    return Alphabet(in_word, code)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 1 << 23:
            _POWERS[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit numbers over all of their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each span, whatever its place."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(base, n), out=sums[1:])
    inverse = _powers(pow(base, -1, 2**64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass(frozen=True)
class Words:
    """Words of a column of texts in order: hash of each, and for text i the
    words first[i] up to first[i + 1]."""
    hashes: np.ndarray
    first: np.ndarray

    def phrase_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase of ``length`` words that starts at each word, and
        whether the phrase lies within one text (else the hash means nothing)."""
        n = len(self.hashes)
        place = np.arange(n)
        whole = place + length <= np.repeat(self.first[1:], np.diff(self.first))
        return _span_hashes(self.hashes, place, np.minimum(place + length, n), _WORD_BASE), whole

    def text_hashes(self) -> np.ndarray:
        """Hash of all words of each text."""
        return _span_hashes(self.hashes, self.first[:-1], self.first[1:], _WORD_BASE)


def hash_words(texts: pa.Array | pa.ChunkedArray, alphabet: Alphabet) -> Words:
    """Words of a string column; null and empty texts have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if n == 0 or texts.buffers()[2] is None:
        return Words(np.zeros(0, np.uint64), np.zeros(n + 1, np.int64))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = alphabet.in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(_span_hashes(alphabet.code[data], starts, ends, _BYTE_BASE), np.searchsorted(starts, bounds))
