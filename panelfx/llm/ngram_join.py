"""Jaccard join of documents on word n-grams by chosen paths.

Documents with equal n-gram sets are one set. In each of several runs, sets are
split on tokens (hashed n-grams) that they sample by a common random function:
sets that share a sampled token go on together. Groups that are still large are
split again on further tokens; small ones, and those that stay together because
they are alike, are compared in full. A pair at the threshold shares on average
one sampled token or more in each step, which gives its chance to meet in one
run and hence the number of runs for the wanted recall.

Groups are compared on short min-wise sketches with room for their error. What
they link forms clusters, and inside a cluster the whole n-gram sets decide on
every pair."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.components import connected_components, gathered, in_blocks, linked_roots, pairs, whole_groups
from panelfx.llm.frames import row_keys, text_slices
from panelfx.llm.words import folded_words, hash_words, mix
from panelfx.session import ensure_checkpoint_dir, ship_package

SMALL = 128          # groups up to this size are compared at once
DEPTH = 3            # splits before a group counts as alike
BLOCK = 256          # sets of a cluster compared in one task
SAMPLE = 64          # tokens of a set that splits choose from
BINS = 64            # bytes of a sketch
SLACK = 4            # standard deviations by which a sketch may miss the threshold
_NODE = "node long, copies long, sketch binary, sample binary"


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability
    ``recall``. A step offers it a Poisson number of common tokens, one on
    average, and it must survive ``DEPTH`` steps."""
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def token_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text; a text of fewer
    words has one, of all its words."""
    words = hash_words(texts, folded_words())
    grams, whole = words.phrase_hashes(n)
    full = words.text_hashes()
    out = []
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        out.append(np.unique(grams[a:b][whole[a:b]]) if b - a >= n else full[i : i + (b > a)])
    return out


def _sketch(tokens: np.ndarray) -> bytes:
    """For each bin of the hash range one byte of its smallest token; 0: empty."""
    at = np.searchsorted(tokens, np.arange(BINS, dtype=np.uint64) << np.uint64(58))
    held = np.append(tokens, np.uint64(2**64 - 1))[at]
    return np.where(held >> np.uint64(58) == np.arange(BINS), mix(held) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes()


def _alike(sketches: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    x, y = sketches[a], sketches[b]
    used = ((x | y) > 0).sum(axis=1)
    return ((x == y) & (x > 0)).sum(axis=1) >= (threshold - SLACK * np.sqrt(threshold * (1 - threshold) / used)) * used


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets. Tokens of many sets are
    counted by matrix products, those of few by their pairs."""
    n = len(sets)
    common = np.zeros((n, n))
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    owner, tokens = owner[order], np.concatenate(sets)[order]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    held = np.diff(np.append(starts, len(tokens)))
    for size in range(2, min(16, n) + 1):
        rows = owner[starts[held == size][:, None] + np.arange(size)]
        for i in range(size):
            for j in range(i + 1, size):
                common += np.bincount(rows[:, i] * n + rows[:, j], minlength=n * n).reshape(n, n)
    many = np.flatnonzero(held > 16)
    for k in range(0, len(many), 4096):
        part = many[k : k + 4096]
        column = np.repeat(np.arange(len(part)), held[part])
        place = np.repeat(starts[part] - np.cumsum(held[part]) + held[part], held[part]) + np.arange(len(column))
        present = np.zeros((n, len(part)), np.float32)
        present[owner[place], column] = 1
        common += np.triu(present @ present.T, 1)
    return common


def join_similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.999,
) -> DataFrame:
    """Links every two documents whose sets of word ``n``-grams have a Jaccard
    similarity of at least ``threshold``.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z as a-z; a document of fewer than ``n`` words counts as one n-gram.
    Returns one row per input row: ``id_col``, ``class_id`` (smallest id
    reachable by links, its own included), ``n_links`` (other documents linked
    directly), ``kept`` (whether its id is the class's) and ``text_key`` (the
    text's hash as in ``row_keys``, to tell rows with equal ids apart). Texts that are null
    or without words link with nothing. Rows equal in id and text are repeats of
    each other like any other copies. Other columns play no part."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    key_id, key_text = row_keys(id_col, text_col)
    source = docs.select(F.col(id_col).alias("id"), key_id.alias("key_id"), key_text.alias("key_text"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 3):
            sets = token_sets(batch.column(3), n)
            node = [int(mix(s + np.uint64(len(s))).sum().view(np.int64)) if len(s) else None for s in sets]
            sample = [np.partition(m, SAMPLE)[:SAMPLE].tobytes() if len(m := mix(s)) > SAMPLE else m.tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(node, pa.int64()), pa.array([_sketch(s) for s in sets], pa.binary()), pa.array(sample, pa.binary())],
                ["id", "key_id", "key_text", "node", "sketch", "sample"])

    rows = source.mapInArrow(signed, f"id {id_type}, key_id long, key_text long, node long, sketch binary, sample binary").checkpoint()
    sets = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("key_id", "key_text")).alias("text_of"), F.first("sketch").alias("sketch"), F.first("sample").alias("sample"), F.count("*").alias("copies"))

    runs = runs_needed(threshold, recall)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Samples tokens for each path a set has followed: (node, path, sample)."""
        for batch in batches:
            node, path = [], []
            for at, way, sample in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(), batch.column(2)):
                tokens = np.frombuffer(sample.as_py(), np.uint64)
                chosen = mix(tokens ^ mix(np.array([way]).view(np.uint64)))
                chosen = chosen[chosen < np.uint64(min(2**64 - 1, int(2**64 / (threshold * len(tokens)))))]
                node += [at] * len(chosen)
                path.append(chosen.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *path]))], ["node", "path"])

    samples = sets.select("node", "sample")
    ways = samples.select("node", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("path"), "sample")
    groups = None
    for depth in range(1, DEPTH + 1):
        paths = ways.mapInArrow(split, "node long, path long").distinct()
        sizes = paths.groupBy("path").count().where("count > 1")
        shared = paths.join(sizes, "path").checkpoint()
        done = shared if depth == DEPTH else shared.where(F.col("count") <= SMALL)
        groups = done.select("node", "path") if groups is None else groups.unionAll(done.select("node", "path"))
        ways = shared.where(F.col("count") > SMALL).join(samples, "node").select("node", "path", "sample")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, "path"):
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
            near = [(a[keep], b[keep]) for a, b in pairs(table, group) if len(keep := _alike(sketches, a, b, threshold))]
            yield _links(table, *(np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*near) if near else ((), ()))))

    met = in_blocks(groups, "path", "node", 2 * BLOCK).join(sets.select("node", "sketch"), "node")
    clusters = connected_components(gathered(met, "path").mapInArrow(candidates, "a long, b long"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, "component"):
            ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
            for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
                own = table.slice(start, end - start).combine_chunks()
                tokens = token_sets(own["text"], n)
                size, common = np.array([len(t) for t in tokens]), overlaps(tokens)
                common += common.T
                part = own["part"].to_numpy()
                near = common >= threshold * (size[:, None] + size - common) - 1e-9
                np.fill_diagonal(near, False)
                if own["left"][0].as_py() != own["right"][0].as_py():
                    near &= part[:, None] != part
                root = linked_roots(len(size), *np.nonzero(near))
                node = own["node"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[root]), pa.array(near @ own["copies"].to_numpy())], ["a", "b", "others"])

    dealt = in_blocks(clusters.join(sets.select("node", "text_of", "copies"), "node"), "component", "node", BLOCK)
    dealt = dealt.select("component", "node", "copies", "part", "left", "right", F.col("text_of.key_id").alias("key_id"), F.col("text_of.key_text").alias("key_text"))
    once = source.select("key_id", "key_text", "text").dropDuplicates(["key_id", "key_text"])
    texts = once.join(dealt, ["key_id", "key_text"])
    links = gathered(texts, "component").mapInArrow(exact, "a long, b long, others long").checkpoint()
    classes = connected_components(links.select("a", "b"))
    others = links.groupBy(F.col("a").alias("node")).agg(F.sum("others").alias("others"))
    told = sets.select("node", "copies").join(classes, "node", "left").join(others, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    placed = rows.select("id", "key_text", "node").join(told, "node", "left")
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("smallest", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "id").eqNullSafe(F.col("id")).alias("kept"), F.col("key_text").alias("text_key"))


def _links(table: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    node, root = table["node"].to_numpy(), linked_roots(table.num_rows, a, b)
    far = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(node[far]), pa.array(node[root[far]])], ["a", "b"])
