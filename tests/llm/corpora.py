"""Small texts made up for the tests, with odd rows, and plain versions of the
operators to compare with."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

SYLLABLES = ["ka", "lo", "mi", "né", "ru", "ta", "x\x00y", "Va", "o'b"]


def made_up_documents(seed: int, passages: int = 5, documents: int = 60) -> list[tuple[int | None, str | None]]:
    """Random words with shared passages, exact and near copies, a null, empty
    and repetitive texts, and a row that comes twice."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(n)]
    shared = [" ".join(words(rng.randint(30, 90))) for _ in range(passages)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(documents):
        parts = [" ".join(words(rng.randint(0, 30))), *rng.choices(shared, k=rng.randint(0, 3)), " ".join(words(20))]
        rows.append((i, rng.choice(["\n", " "]).join(parts)))
    long = words(150)
    for i in range(40):
        near = list(long)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(150)] = f"edit{rng.random()}"
        rows.append((200 + i, " ".join(near)))
    rows += [(100, None), (101, ""), (102, "na " * 80), (103, "na " * 50), (104, shared[0]), (104, shared[0]), (105, " \n "), (106, "One, two!"), (107, "one two")]
    return rows


def _root(parent: dict, x):
    while parent[x] != x:
        x = parent[x]
    return x


def join(a, b, parent: dict) -> None:
    a, b = _root(parent, a), _root(parent, b)
    parent[max(a, b)] = min(a, b)


def folded(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def repeated_passages(rows, window: int) -> list[tuple]:
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (key, _), words in zip(rows, texts):
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append((key, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=str)


def repeated_lines(rows, min_words: int) -> dict:
    first, found, gone = {}, [], defaultdict(set)
    for key, text in sorted(set(rows), key=lambda r: r[0]):
        lines = [line.strip() for line in (text or "").split("\n")]
        for a in range(len(lines)):
            for end in range(a, len(lines)):
                run = tuple(lines[a : end + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    found.append((key, a, end, run))
                    first.setdefault(run, (key, a))
    for key, a, end, run in found:
        if first[run] != (key, a):
            gone[key].update(range(a, end + 1))
    return {k: (t if t is None else "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone[k]), len(gone[k])) for k, t in rows}


def benchmark_hits(rows, items, window: int) -> list[tuple]:
    windows = defaultdict(set)
    for item, text in items:
        words = folded(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item)
    out = []
    for key, text in rows:
        words, hit, found = folded(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        out.append((key, len(words), len(hit), sorted(str(f) for f in found if f is not None)))
    return sorted(out, key=str)


def similar_texts(rows, n: int, threshold: float) -> list[tuple]:
    sets = {}
    for i, (key, text) in enumerate(rows):
        words = folded(text)
        grams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        sets[key, i] = grams or ({tuple(words)} if words else set())
    links, parent = Counter(), {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
            links[a] += 1
            links[b] += 1
            join(a, b, parent)
    return sorted((k[0], _root(parent, k)[0], links[k], _root(parent, k)[0] == k[0]) for k in sets)
