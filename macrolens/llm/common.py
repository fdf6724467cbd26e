"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.session import fresh_dir


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the cluster's shared scratch folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, never the steps
    before the written table.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame) -> DataFrame:
    """``df`` as a written table with ``row_id``, a number that each row has alone."""
    return save(df.withColumn("row_id", F.monotonically_increasing_id()), "rows")


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], list]],
             schema: str, arrow: pa.Schema) -> DataFrame:
    """Run ``make()`` once per task and its function on every batch of rows.

    The function returns one list or array per output column.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            columns = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                       for c, f in zip(work(batch), arrow)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def runs_by_key(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple]:
    """Split rows sorted by ``keys`` into ``(key, rows)``; rows is an iterator
    of dicts, so that a caller need not hold a whole run."""
    rows = chain.from_iterable(b.to_pylist() for b in batches)
    row = next(rows, None)
    while row is not None:
        key = tuple(row[k] for k in keys)
        pending = [row]

        def run() -> Iterator[dict]:
            while pending:
                yield pending.pop()
                following = next(rows, None)
                if following is None:
                    return
                if tuple(following[k] for k in keys) != key:
                    held.append(following)
                    return
                pending.append(following)

        held: list[dict] = []
        group = run()
        yield key, group
        for _ in group:  # what the caller left
            pass
        row = held[0] if held else None


_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 256


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hash of each of many words at once, taken in steps of eight bytes."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.append(np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    out = np.empty(len(words), np.uint64)
    for first in range(0, len(words), 1 << 14):  # so many stay in the processor's cache
        block = ends[first:first + (1 << 14) + 1].astype(np.int64)
        at, left = block[:-1], np.diff(block)
        rows, value = np.arange(first, first + len(at)), left.astype(np.uint64) * _SPREAD
        if left.max() > _LONG_WORD:
            for i in rows[left > _LONG_WORD]:
                out[i] = xxhash.xxh3_64_intdigest(data[ends[i]:ends[i + 1]])
            rows, at, left, value = (x[left <= _LONG_WORD] for x in (rows, at, left, value))
        while len(rows):
            value = (value ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)])) * _STEP
            value ^= value >> np.uint64(32)
            value *= _SPREAD
            value ^= value >> np.uint64(29)
            out[rows] = value
            more = np.flatnonzero(left > 8)
            rows, at, left, value = rows[more], at[more] + 8, left[more] - 8, value[more]
    return out


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
