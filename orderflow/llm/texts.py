"""Shared steps of the text operators: reading documents, hashing words in bulk, sized broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import work_path

# Rows of about 50 bytes that may be broadcast: some 50 MB in each executor.
BROADCAST_ROWS = 1_000_000

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_ROOT_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECE = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats one step at most.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def saved(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``save``, but the files go at the end of the block.

    For large intermediate results: save what is derived from them within the block.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Read, and send to Python tasks, at most ``rows`` rows at a time in jobs that start within the block.

    For rows of many kilobytes, of which the usual number would take much memory.
    """
    usual = {key: spark.conf.get(key) for key in (
        "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")}
    for key, number in usual.items():
        spark.conf.set(key, min(rows, int(number)) if int(number) > 0 else rows)
    try:
        yield
    finally:
        for key, number in usual.items():
            spark.conf.set(key, number)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is counted to hold ``max_rows`` rows at most.

    Larger inputs are left to a shuffle join. Give a saved table of a few plain
    columns: it is counted here and read again by the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def fold_table() -> np.ndarray:
    """Maps the bytes A-Z to a-z and leaves the others."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")
FOLD = fold_table()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if "up" not in cache or len(cache["up"]) < n:
        size = max(n, _PIECE + 4096)
        up, down = np.full(size, _ROOT), np.full(size, _ROOT_INVERSE)
        up[0] = down[0] = 1
        cache["up"], cache["down"] = np.cumprod(up), np.cumprod(down)
    return cache["up"], cache["down"]


def hash_words(data: np.ndarray, bounds: np.ndarray,
               inside: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of many texts at once, A-Z counted as a-z.

    ``data`` holds the UTF-8 bytes of the texts end to end, ``bounds`` the start
    of each text and the end of the last. Returns each word's start, length in
    bytes and 64-bit hash. Works through the bytes in pieces that end between
    words, so memory does not grow with the length of a text.
    """
    starts, lengths, hashes = [], [], []
    lo, n = 0, len(data)
    while lo < n:
        hi = min(n, lo + _PIECE)
        while hi < n and inside[data[hi]] and inside[data[hi - 1]]:
            step = inside[data[hi:hi + 4096]]
            hi += len(step) if step.all() else int(np.argmin(step))
        part = data[lo:hi]
        word = inside[part]
        cut = np.zeros(len(part) + 1, bool)  # where a text begins
        cut[bounds[np.searchsorted(bounds, lo):np.searchsorted(bounds, hi, "right")] - lo] = True
        first = word.copy()
        first[1:] &= ~word[:-1] | cut[1:-1]
        last = word.copy()
        last[:-1] &= ~word[1:] | cut[1:-1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((FOLD[part].astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + lo)
        lengths.append(e - s)
        lo = hi
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(lengths), np.concatenate(hashes)


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of many runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def text_groups(batch, column: str = "text", size: int = 1 << 21) -> Iterator[tuple]:
    """Cut an Arrow batch into runs of texts of about ``size`` bytes.

    Yields (first row, row after the last, bytes, bounds) without copying text;
    a null text has no bytes.
    """
    array = batch.column(batch.schema.get_field_index(column))
    n = len(array)
    if not n:
        return
    _, offsets, data = array.buffers()
    width = np.int64 if pa.types.is_large_string(array.type) else np.int32
    bounds = np.frombuffer(offsets, width)[array.offset:array.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        to = min(to, n)
        yield at, to, raw[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to
