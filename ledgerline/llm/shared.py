"""Helpers of the text operators: Arrow batches as byte arrays, word hashing, and tables in the shared folder.

Texts are handled as one byte array per batch, so that splitting and hashing words run as a
few numpy passes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import has_shared_dir, scratch_path

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240131)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back: cuts lineage and survives lost executors.

    Without a shared folder (a session that sets no ``spark.checkpoint.dir``) the rows are cached.
    """
    spark = frame.sparkSession
    if not has_shared_dir(spark):
        return frame.cache()
    path = scratch_path(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_missing_columns(frame: DataFrame, spark: SparkSession, schema: str) -> DataFrame:
    """An empty frame of ``schema`` when ``frame`` has no columns at all, else ``frame``."""
    return frame if frame.columns else spark.createDataFrame([], schema)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, longer by as many underscores as it takes to differ from all columns of ``frame``."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_pieces(batch: pa.RecordBatch, column: str = "text",
                limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with about ``limit`` text bytes each, as (rows, bytes, offsets); a null text is empty.

    A text longer than the limit forms a slice of its own, so memory is bounded by the longest text.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        own = offsets[start:end + 1]
        yield batch.slice(start, end - start), data[own[0]:own[-1]], own - own[0]
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than white space, and the number of the first word of each text."""
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of byte spans, from running sums of a polynomial over the whole batch."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) <= n:
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(n + n // 2 + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        codes = _BYTE_CODES[_LOWER] if fold_case else _BYTE_CODES
        np.cumsum(codes[data] * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def per_batch(make: Callable[[], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]]):
    """A function for ``mapInArrow`` that builds its worker state once per task and then handles batch after batch.

    Workers go on to other tasks, so buffers that Arrow keeps for reuse are given back at the end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = make()
        for batch in batches:
            if batch.num_rows:
                yield from handle(batch)
        del handle
        pa.default_memory_pool().release_unused()
    return run
