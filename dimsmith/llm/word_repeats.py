"""Removal of word windows that occur more than once in a corpus.

A window is a fixed number of consecutive words. Every window is assigned the
least hash among the short word grams in it, its minimiser. Equal windows
have equal minimisers, and neighbouring windows mostly share theirs, so a run
of consecutive windows with one minimiser travels as one packed string of
window hashes to the minimiser's bucket. There, sorting shows exactly which
windows occur more than once, and the answer goes back to the row.

Before the shuffle, windows that repeat within a slice of the input are known
to repeat; only one of them is sent, so that others can be compared with it.
A passage that stands in a third of all rows thus costs its bucket one entry
for each slice, not for each row.

A minimiser in very many different contexts would fill one bucket. Its windows
are dealt out by a second hash of all their words, which takes its place.

Windows are compared by their minimiser and a hash of all their words, 128
bits together. Words are runs of non-white-space bytes and are not altered.
Null and empty texts have no words; texts shorter than a window lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm import textkernel as tk
from dimsmith.llm.repeats import (
    RANGES_SCHEMA, addressed, among, content_buckets, crowded_minimisers, merge_ranges, range_rows, unpack_ranges, with_ranges,
)
from dimsmith.sources.tables import read_table

RUN = np.dtype([("minimiser", "u8"), ("row_key", "i8"), ("start", "i4"), ("windows", "i4"), ("asks", "i4")])
RUNS_SCHEMA = "bucket int, runs binary, hashes binary, known binary"
SLICE_BYTES = 4 << 20
NONE = np.zeros(0, np.uint64)


def slice_runs(
    s: tk.TextSlice, keys: np.ndarray, size: int, gram: int, crowded: np.ndarray = NONE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs to send, the hashes of their windows, and the (key, start,
    length) of windows known to repeat."""
    words = tk.split_words(s)
    codes = tk.PrefixHash(tk.word_hashes(s, words))
    hashes = codes.windows(size)
    at = np.flatnonzero(tk.window_starts(words.rows, size)[: len(hashes)])
    if not len(at):
        return np.zeros(0, RUN), np.zeros(0, np.uint64), np.zeros((0, 3), np.int64)
    minimiser = tk.sliding_min(codes.windows(gram, 1), size - gram + 1)[at]
    split = among(minimiser, crowded)
    minimiser[split] = codes.ranges(at[split], at[split] + size, 2)
    hashes, row = hashes[at], words.row_of()[at]
    key, place = keys[row], at - words.rows[row]
    _, first, same, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = count[same] > 1
    known = np.stack(merge_ranges(key[repeated], place[repeated]), 1)
    sent = ~repeated
    sent[first] = True
    sent = np.flatnonzero(sent)
    asks = ~repeated[sent]
    new = np.ones(len(sent), bool)
    new[1:] = (np.diff(at[sent]) != 1) | (np.diff(row[sent]) != 0) | (minimiser[sent][1:] != minimiser[sent][:-1]) \
        | (asks[1:] != asks[:-1])
    begin = np.flatnonzero(new)
    runs = np.zeros(len(begin), RUN)
    runs["minimiser"], runs["row_key"] = minimiser[sent][begin], key[sent][begin]
    runs["start"], runs["asks"] = place[sent][begin], asks[begin]
    runs["windows"] = np.diff(np.append(begin, len(sent)))
    return runs, hashes[sent], known


def repeated_windows(rows: DataFrame, size: int, gram: int, buckets: int) -> DataFrame:
    """The ranges of window starts, in words, that also start elsewhere."""
    crowded = rows.sparkSession.sparkContext.broadcast(crowded_minimisers(
        rows, lambda s: slice_runs(s, np.zeros(len(s), np.int64), size, gram)[0]["minimiser"], SLICE_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = b.column(0).to_numpy()
            for s in tk.text_slices(b.column(1), SLICE_BYTES):
                runs, hashes, known = slice_runs(s, keys[s.first : s.first + len(s)], size, gram, crowded.value)
                bucket = (runs["minimiser"] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(runs["windows"])
                lengths = runs["windows"][order]
                # The windows' hashes in the order of the sorted runs.
                skip = np.repeat((ends - runs["windows"])[order] - (np.cumsum(lengths) - lengths), lengths)
                hashes, runs, bucket = hashes[np.arange(len(hashes)) + skip], runs[order], bucket[order]
                cut = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, int)
                last = np.append(cut[1:], len(bucket)) if len(cut) else cut
                begins = np.append(0, np.cumsum(lengths))
                out = [(int(bucket[i]), runs[i:j].tobytes(), hashes[begins[i] : begins[j]].tobytes(), b"")
                       for i, j in zip(cut, last)]
                if len(known):  # passes through any bucket unchanged
                    out.append((int(known[0, 0]) % buckets, b"", b"", known.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4,
                                                    (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    ["bucket", "runs", "hashes", "known"])

    def compare(bucket: pa.Table) -> pa.Table:
        joined = lambda c, kind: np.frombuffer(b"".join(bucket.column(c).to_pylist()), kind)
        runs, hashes, known = joined("runs", RUN), joined("hashes", np.uint64), joined("known", np.int64).reshape(-1, 3)
        run = np.repeat(np.arange(len(runs)), runs["windows"])
        order = np.argsort(hashes)
        h, m = hashes[order], runs["minimiser"][run[order]]
        same = (h[1:] == h[:-1]) & (m[1:] == m[:-1])
        found = np.zeros(len(h), bool)
        found[order[1:]] |= same
        found[order[:-1]] |= same
        found &= runs["asks"][run] > 0
        place = np.arange(len(run)) - np.repeat(np.cumsum(runs["windows"]) - runs["windows"], runs["windows"])
        answers = merge_ranges(runs["row_key"][run[found]], (runs["start"][run] + place)[found])
        return range_rows(*(np.concatenate([a, k]) for a, k in zip(answers, known.T)))

    return rows.select("row_key", "text").mapInArrow(send, RUNS_SCHEMA).groupBy("bucket").applyInArrow(
        compare, RANGES_SCHEMA)


def remove_repeated_words(
    docs: DataFrame, size: int = 35, gram: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words that no
    repeated window covers, joined by one space."""
    rows = addressed(docs, id_col, text_col)
    found = repeated_windows(rows, size, min(gram, size), content_buckets(docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in tk.text_slices(b.column(1)):
                words = tk.split_words(s)
                row, start, length = unpack_ranges(b.column(2), s.first, len(s))
                removed = tk.covered(words.rows[row] + start, length + size - 1, len(words.start))
                count = np.append(0, np.cumsum(removed))
                data = np.array(s.data)
                keep = tk.covered(words.start[~removed], (words.end - words.start)[~removed], len(data))
                # The white space before a kept word stays as one space, but
                # for the first kept word of a row.
                kept = np.flatnonzero(~removed)
                later = kept[1:][np.diff(words.row_of()[kept]) == 0]
                data[words.start[later] - 1] = 0x20
                keep[words.start[later] - 1] = True
                offsets = np.append(0, np.cumsum(keep))[s.offsets].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(s.first, len(s)),
                    pa.array(np.diff(words.rows)),
                    pa.array(np.diff(count[words.rows])),
                    pa.Array.from_buffers(pa.string(), len(s), [
                        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[keep].tobytes())]),
                ], ["doc_id", "n_words", "n_removed", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return with_ranges(rows, found).mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def run_remove_repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 35-word passages that occur elsewhere."""
    cut = remove_repeated_words(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
