"""DataFrame and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text handed to one vectorised step; bounds the working memory of a task.
SLICE_BYTES = 1 << 19


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def row_keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Two never-null hashes that stand for a row in joins. Rows that agree in
    id and text share them; a null id or text has a key as well."""
    return F.xxhash64(F.lit("id"), F.col(id_col)), F.xxhash64(F.lit("text"), F.col(text_col))


def byte_sizes(column: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_slices(batches: Iterable[pa.RecordBatch], column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about ``max_bytes`` of text at most
    (a longer text stands alone)."""
    for batch in batches:
        ends = np.cumsum(byte_sizes(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def shard_count(df: DataFrame, text_col: str, bytes_per_shard: int) -> int:
    """Number of shards of about ``bytes_per_shard`` of text that ``df`` fills."""
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, -(-total // bytes_per_shard))
