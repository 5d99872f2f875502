"""Removal of byte strings that occur more than once in a corpus.

The question, for every window of a fixed number of bytes, is whether it also
starts elsewhere. Suffix arrays answer it, but sorting all suffixes of a
corpus would move every text many times over. So the work is narrowed first,
without losing any answer:

1. Consecutive windows around the same minimiser (the leftmost place of the
   least hash among the shorter strings in them) form a run. Equal windows
   have equal minimisers at equal offsets, so a window repeats only in other
   runs with the same one, never in its own. Only a run's
   address and two hashes are sent to the minimiser's bucket.
2. A run whose whole string occurs again repeats in all its windows. A
   minimiser with one run cannot repeat. Both are settled there.
3. What is left are different strings around a shared passage. One copy of
   each is fetched and goes to its minimiser's shard, where a suffix array is
   built by induced sorting; windows that share their whole length with a
   neighbour in it occur more than once.

A minimiser in very many different contexts would fill one bucket and shard.
Its windows are runs of their own, dealt out and settled by hashes of the whole
window.

Runs that repeat within a slice of the input are settled before any shuffle,
and only one of them is sent on, so a passage in a third of all rows costs
its bucket one entry for each slice.

Texts are UTF-8 bytes, null texts are empty, matches never cross rows, and
texts shorter than a window lose nothing. What remains is bytes, since a cut
may split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm import textkernel as tk
from dimsmith.llm.frames import small_batches
from dimsmith.llm.repeats import (
    RANGES_SCHEMA, addressed, among, content_buckets, crowded_minimisers, merge_ranges, range_rows, unpack_ranges, with_ranges,
)
from dimsmith.llm.suffixarray import common_prefix_reaches, suffix_array
from dimsmith.session import materialize
from dimsmith.sources.tables import read_table

RUN = np.dtype([("minimiser", "u8"), ("content", "u8"), ("row_key", "i8"), ("start", "i4"), ("windows", "i4"), ("asks", "i4")])
OPEN_SCHEMA = "row_key long, ranges binary, minimiser long, start int, windows int, asks int"
SLICE_BYTES = 2 << 20
NONE = np.zeros(0, np.uint64)


def joined(runs: np.ndarray) -> np.ndarray:
    """Runs in the order of their places, those that touch made one."""
    new = np.ones(len(runs), bool)
    new[1:] = (runs["row_key"][1:] != runs["row_key"][:-1]) | (runs["start"][1:] != runs["start"][:-1] + runs["windows"][:-1])
    out = runs[new]
    if len(out):
        out["windows"] = np.add.reduceat(runs["windows"], np.flatnonzero(new))
    return out


def slice_runs(
    s: tk.TextSlice, keys: np.ndarray, size: int, gram: int, crowded: np.ndarray = NONE
) -> tuple[np.ndarray, np.ndarray]:
    """Runs to send, and those that are known to repeat."""
    n = len(s.data) - size + 1
    if n < 1:
        return np.zeros(0, RUN), np.zeros(0, RUN)
    codes = tk.PrefixHash(tk.CODES[s.data])
    inside = tk.window_starts(s.offsets, size)[:n]
    minimiser, anchor = tk.sliding_argmin(codes.windows(gram, 1), size - gram + 1)
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))
    start = np.flatnonzero(change)
    split = among(minimiser[start], crowded)
    if split.any():
        start = np.flatnonzero(change | np.repeat(split, np.diff(np.append(start, n))))
    end = np.append(start[1:], n)
    start, end = start[inside[start]], end[inside[start]]
    row = np.searchsorted(s.offsets, start, "right") - 1
    runs = np.zeros(len(start), RUN)
    runs["minimiser"], runs["content"] = minimiser[start], codes.ranges(start, end - 1 + size)
    split = among(runs["minimiser"], crowded)
    runs["minimiser"][split] = codes.ranges(start[split], end[split] - 1 + size, 2)
    runs["row_key"], runs["start"], runs["windows"] = keys[row], start - s.offsets[row], end - start
    _, first, same, count = np.unique(runs["content"], return_index=True, return_inverse=True, return_counts=True)
    repeated = count[same] > 1
    runs["asks"] = ~repeated
    sent = ~repeated
    sent[first] = True
    return runs[sent], joined(runs[repeated])


def settle_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(runs that repeat as a whole, runs whose strings must be compared)."""
    runs = runs[np.lexsort((runs["content"], runs["minimiser"]))]
    if not len(runs):
        return runs, runs
    group = np.cumsum(np.append(True, runs["minimiser"][1:] != runs["minimiser"][:-1])) - 1
    fresh = np.append(True, (runs["content"][1:] != runs["content"][:-1]) | (group[1:] != group[:-1]))
    content = np.cumsum(fresh) - 1
    alone = np.bincount(content)[content] == 1
    waits = alone & (runs["asks"] > 0)
    several = np.bincount(group[fresh], minlength=group[-1] + 1) > 1
    opens = several & (np.bincount(group[waits], minlength=group[-1] + 1) > 0)
    asked = runs[opens[group] & fresh]
    asked["asks"] = waits[opens[group] & fresh]
    return runs[~alone & (runs["asks"] > 0)], asked


def repeated_strings(rows: DataFrame, size: int, gram: int, buckets: int, shard_bytes: int) -> DataFrame:
    """The ranges of window starts, in bytes, that also start elsewhere."""
    crowded = rows.sparkSession.sparkContext.broadcast(crowded_minimisers(
        rows, lambda s: slice_runs(s, np.zeros(len(s), np.int64), size, gram)[0]["minimiser"], SLICE_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = b.column(0).to_numpy()
            for s in tk.text_slices(b.column(1), SLICE_BYTES):
                sent, known = slice_runs(s, keys[s.first : s.first + len(s)], size, gram, crowded.value)
                bucket = (sent["minimiser"] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                out = [(k, sent[order[i:j]].tobytes(), b"") for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
                if len(known):  # passes through any bucket unchanged
                    out.append((int(known["content"][0] % np.uint64(buckets)), b"", known.tobytes()))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([x[0] for x in out], pa.int32()),
                    "runs": pa.array([x[1] for x in out], pa.binary()),
                    "known": pa.array([x[2] for x in out], pa.binary())})

    def settle(bucket: pa.Table) -> pa.Table:
        runs, known = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), RUN) for c in ("runs", "known"))
        whole, asked = settle_runs(runs)
        done = np.concatenate([whole, known])
        found = range_rows(done["row_key"], done["start"], done["windows"])
        none = lambda n, kind: pa.nulls(n, kind)
        answers = found.append_column("minimiser", none(len(found), pa.int64()))
        for c in ("start", "windows", "asks"):
            answers = answers.append_column(c, none(len(found), pa.int32()))
        questions = pa.table({
            "row_key": asked["row_key"].copy(), "ranges": none(len(asked), pa.binary()),
            "minimiser": asked["minimiser"].astype(np.int64),
            **{c: asked[c].copy() for c in ("start", "windows", "asks")}})
        return pa.concat_tables([answers, questions])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, 64):
            texts, asked = [t.encode() for t in b.column(0).to_pylist()], b.column(1)
            count = asked.value_lengths().to_numpy()
            one = pa.RecordBatch.from_struct_array(asked.flatten())
            places = zip(np.repeat(np.arange(len(texts)), count), one["start"].to_pylist(), one["windows"].to_pylist())
            strings = pa.array([texts[i][at : at + n + size - 1] for i, at, n in places], pa.binary())
            yield one.append_column("string", strings)

    def compare(shard: pa.Table) -> pa.Table:
        text = np.frombuffer(b"".join(shard.column("string").to_pylist()), np.uint8)
        start, windows, asks, key = (shard.column(c).to_numpy() for c in ("start", "windows", "asks", "row_key"))
        length = windows.astype(np.int64) + size - 1
        begin = np.cumsum(length) - length
        run = np.repeat(np.arange(len(begin)), length)
        order = suffix_array(text, size)
        offset = order - begin[run[order]]
        order = order[offset < windows[run[order]]]  # where a window starts
        shared = common_prefix_reaches(text, order, size)
        repeated = order[shared | np.append(shared[1:], False)]
        repeated = repeated[asks[run[repeated]] > 0]
        owner = run[repeated]
        return range_rows(*merge_ranges(key[owner], start[owner] + repeated - begin[owner]))

    settled = materialize(
        rows.select("row_key", "text").mapInArrow(send, "bucket int, runs binary, known binary")
        .groupBy("bucket").applyInArrow(settle, OPEN_SCHEMA))
    asked = settled.where("minimiser is not null").drop("ranges")
    total = asked.agg(F.sum(F.col("windows").cast("long") + size)).first()[0] or 0
    # Each text is fetched once, with all that is asked of it.
    shard = F.pmod(F.xxhash64("minimiser"), F.lit(1 + total // shard_bytes)).cast("int").alias("shard")
    by_row = asked.groupBy("row_key").agg(F.collect_list(F.struct("row_key", "start", "windows", "asks", shard)).alias("asked"))
    strings = rows.select("row_key", "text").join(by_row, "row_key").select("text", "asked").mapInArrow(
        fetch, "row_key long, start int, windows int, asks int, shard int, string binary")
    compared = strings.groupBy("shard").applyInArrow(compare, RANGES_SCHEMA)
    return settled.where("minimiser is null").select("row_key", "ranges").unionByName(compared)


def remove_repeated_bytes(
    docs: DataFrame, size: int = 200, gram: int = 80, shard_bytes: int = 4 << 20,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the bytes that no repeated window covers."""
    rows = addressed(docs, id_col, text_col)
    found = repeated_strings(rows, size, min(gram, size), content_buckets(docs), shard_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in tk.text_slices(b.column(1)):
                row, start, length = unpack_ranges(b.column(2), s.first, len(s))
                removed = tk.covered(s.offsets[row] + start, length + size - 1, len(s.data))
                opens = removed.copy()
                opens[1:] &= ~removed[:-1]
                first = s.offsets[:-1][np.diff(s.offsets) > 0]
                opens[first] = removed[first]
                count = lambda marks: np.append(0, np.cumsum(marks))[s.offsets]
                offsets = count(~removed).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(s.first, len(s)), pa.array(np.diff(s.offsets)),
                    pa.array(np.diff(count(removed))), pa.array(np.diff(count(opens))),
                    pa.Array.from_buffers(pa.binary(), len(s), [
                        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(s.data[~removed].tobytes())]),
                ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return with_ranges(rows, found).mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def run_remove_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere."""
    cut = remove_repeated_bytes(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
