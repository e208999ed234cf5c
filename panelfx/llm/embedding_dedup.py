"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is turned by a random rotation and kept as signs, with one correction
factor: the inner product of the turned unit vector and its own signs. Signs of
one vector times the coordinates of another, divided by the factor, estimate
their cosine without bias, and the factor also gives the width of the
confidence interval. Only pairs whose upper bound reaches the threshold are
computed exactly.

Which pairs are looked at: signs of several rotations are cut into bands, and
vectors meet if they agree in one. The length of a band follows the number of
vectors, so groups stay small, and the number of bands follows from the wanted
recall at the threshold. Links found so form components, and within a component
every two vectors are compared, so the links of a dense group are counted in
full."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.components import connected_components, gathered, in_blocks, linked_roots, pairs, whole_groups
from panelfx.session import ensure_checkpoint_dir, ship_package

BLOCK = 512
# Half width of the confidence interval in standard deviations of the estimate.
CONFIDENCE = 4.0


@functools.cache
def rotation(dims: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([dims, number]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def band_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits for each band and number of bands, so that two vectors at the
    threshold share a band with probability ``recall``."""
    bits = min(48, max(4, math.ceil(math.log2(max(rows, 1) / 16))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def band_keys(vectors: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """Signs of the turned vectors, packed into one number for each band."""
    dims = vectors.shape[1]
    turns = -(-bits * bands // dims)
    signs = np.concatenate([vectors @ rotation(dims, 1 + t) > 0 for t in range(turns)], axis=1)[:, : bits * bands]
    return signs.reshape(len(vectors), bands, bits) @ (1 << np.arange(bits, dtype=np.int64))


class Codes:
    """Binary codes of vectors with their correction factors."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        self.length = np.sqrt(np.einsum("ij,ij->i", self.exact, self.exact))
        self.turned = (self.exact / self.length[:, None]) @ rotation(vectors.shape[1], 0)
        self.signs = np.where(self.turned > 0, 1.0, -1.0) / math.sqrt(vectors.shape[1])
        self.factor = np.einsum("ij,ij->i", self.signs, self.turned)

    def estimate(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unbiased estimates of the cosines and their standard deviations."""
        factor, dims = self.factor[a], self.signs.shape[1]
        spread = np.sqrt(np.maximum(0, 1 - factor**2) / max(1, dims - 1)) / factor
        return np.einsum("ij,ij->i", self.signs[a], self.turned[b]) / factor, spread

    def linked(self, a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose cosine is at least ``threshold``."""
        estimate, spread = self.estimate(a, b)
        open_ = estimate + CONFIDENCE * spread >= threshold
        a, b = a[open_], b[open_]
        near = np.einsum("ij,ij->i", self.exact[a], self.exact[b]) / (self.length[a] * self.length[b]) >= threshold
        return a[near], b[near]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    threshold: float = 0.98, recall: float = 0.9999,
) -> DataFrame:
    """Links every two vectors of one label whose cosine, in double precision, is
    at least ``threshold``.

    Returns one row per input row: ``id_col``, ``n_links`` (others linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own id). Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a
    label, link with nothing; nor do vectors of different length. Equal vectors
    are compared once and count for all their rows. Other columns play no part."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.select("id", "label", "vector", F.when(usable, F.xxhash64("label", F.size("vector"), "vector")).alias("node"))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("vector").alias("vector"), F.first("label").alias("label"), F.count("*").alias("copies")).checkpoint()
    bits, bands = band_plan(nodes.count(), threshold, recall)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for dims in np.unique(sizes):
                own = batch.filter(pa.array(sizes == dims))
                keys = band_keys(_matrix(own.column(1)).astype(np.float64), bits, bands)
                made = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*own.columns, made], ["node", "vector", "label", "keys"])

    kind = f"array<{vectors.schema[vector_col].dataType.elementType.simpleString()}>"
    label = vectors.schema[label_col].dataType.simpleString()
    in_bands = nodes.select("node", "vector", "label").mapInArrow(keyed, f"node long, vector {kind}, label {label}, keys array<long>")
    in_bands = in_bands.select("node", "vector", "label", F.posexplode("keys").alias("band", "bits"))
    meeting = in_bands.select("node", "vector", F.xxhash64("label", F.size("vector"), "band", "bits").alias("key"))

    def compared(table: pa.Table, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = Codes(_matrix(table["vector"]))
        found = [codes.linked(a, b, threshold) for a, b in pairs(table, group)]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    def by_length(table: pa.Table, group: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray]]:
        sizes = np.diff(table["vector"].combine_chunks().offsets.to_numpy())
        for dims in np.unique(sizes):
            own = sizes == dims
            yield table.filter(pa.array(own)).combine_chunks(), group[own]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, "key"):
            for table, group in by_length(*whole):
                a, b = compared(table, group)
                node, root = table["node"].to_numpy(), linked_roots(len(group), a, b)
                far = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(node[far]), pa.array(node[root[far]])], ["a", "b"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, "component"):
            for table, group in by_length(*whole):
                a, b = compared(table, group)
                copies, n = table["copies"].to_numpy(), np.zeros(len(group), np.int64)
                np.add.at(n, a, copies[b])
                np.add.at(n, b, copies[a])
                yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(n)], ["node", "others"])

    found = gathered(in_blocks(meeting, "key", "node", BLOCK), "key").mapInArrow(links, "a long, b long")
    components = connected_components(found)
    dense = gathered(in_blocks(nodes.join(components, "node"), "component", "node", BLOCK), "component")
    others = dense.mapInArrow(counts, "node long, others long").groupBy("node").agg(F.sum("others").alias("others"))
    told = nodes.select("node", "copies").join(components, "node", "left").join(others, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    placed = rows.select("id", "node").join(told, "node", "left")
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "id").alias("component_id"),
        F.coalesce("smallest", "id").eqNullSafe(F.col("id")).alias("kept"))
