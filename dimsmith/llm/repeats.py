"""What the two exact repeat removers share: addresses and removed ranges.

Both ask, for every window of a corpus, whether it also starts elsewhere.
Windows are gathered by content in buckets, and the answers travel back as
ranges of places in a row. A row is addressed by a 64-bit hash of its id and
text: rows that are equal in both have equal answers, so ids may repeat or be
null.

Buckets are chosen by a minimiser, which equal windows share. One that stands
in very many places with different text around it would fill its bucket, so
crowded minimisers are found in a first pass, and their windows are dealt out
by a hash of the whole window, which equal windows share as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm import textkernel as tk
from dimsmith.llm.frames import keyed_text

RANGES_SCHEMA = "row_key long, ranges binary"
#: Places from which a minimiser is crowded, and how many are told apart.
CROWDED_PLACES, CROWDED_MINIMISERS = 1_000, 100_000


def addressed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return keyed_text(docs, id_col, text_col).withColumn("row_key", F.xxhash64("doc_id", "text"))


def content_buckets(docs: DataFrame) -> int:
    """A few buckets for each shuffle partition, which users size to fit in
    memory; small buckets even out what the partitions get."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def crowded_minimisers(rows: DataFrame, places: Callable[[tk.TextSlice], np.ndarray], slice_bytes: int) -> np.ndarray:
    """The minimisers with the most different surroundings, sorted.

    ``places`` gives the minimiser of each run that a slice would send. Those
    seen once in a slice are not counted: they are many, and never crowded.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in tk.text_slices(b.column(0), slice_bytes):
                found, n = np.unique(places(s), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[n > 1].astype(np.int64)), pa.array(n[n > 1].astype(np.int64))], ["minimiser", "places"])

    found = rows.select("text").mapInArrow(count, "minimiser long, places long").groupBy("minimiser").agg(
        F.sum("places").alias("places")).where(F.col("places") >= CROWDED_PLACES)
    top = found.orderBy(F.desc("places"), "minimiser").limit(CROWDED_MINIMISERS).collect()
    return np.sort(np.array([r["minimiser"] for r in top], np.int64).astype(np.uint64))


def among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which values are in a sorted list."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def merge_ranges(key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single places as (key, start, length) of consecutive ones."""
    order = np.lexsort((place, key))
    key, place = key[order], place[order]
    if not len(key):
        return key, place, place
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    return key[first], place[first], np.diff(np.append(first, len(key)))


def range_rows(key: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Table:
    """One row for each key, its ranges packed as pairs of 32-bit integers."""
    order = np.argsort(key, kind="stable")
    key = key[order].astype(np.int64)
    pairs = np.stack([start[order], length[order]], 1).astype(np.int32) if len(key) else np.zeros((0, 2), np.int32)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    offsets = (np.append(first, len(key)) * 8).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(pairs.tobytes())])
    return pa.table({"row_key": pa.array(key[first]), "ranges": packed})


def with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the list of packed ranges found for the row."""
    found = ranges.groupBy("row_key").agg(F.collect_list("ranges").alias("ranges"))
    return rows.join(found, "row_key", "left").select("doc_id", "text", "ranges")


def unpack_ranges(column: pa.Array, first: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, length) of the ranges of ``n`` rows from ``first``."""
    found = column.slice(first, n).to_pylist()
    parts = [np.frombuffer(b"".join(x), np.int32).reshape(-1, 2) for x in found if x]
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    row = np.repeat([i for i, x in enumerate(found) if x], [len(p) for p in parts])
    pairs = np.concatenate(parts).astype(np.int64)
    return row, pairs[:, 0], pairs[:, 1]
