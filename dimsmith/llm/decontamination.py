"""Benchmark items that leaked into texts, whole or slightly edited.

A leak is a window of a text, about as long as an item, that at most a given
share of word edits turns into the item. Edit distance is costly, so windows
are first embedded by CGK random walks: the walk writes the word it stands
on, and a random bit of that word decides whether it moves on. Walks over two
sequences with few edits meet again after each edit, so their outputs differ
in few places, and edit distance becomes Hamming distance.

Sampling a few places of the output is then a locality-sensitive hash. Every
repetition has its own walk and places, and their number follows from the
wanted recall. Short walks start at every word of an item and of a text, so
wherever the edits are, some walk runs over words that they left alone. A walk
goes on only while its sampled words agree with those of some item. Each hit
says where the whole item would lie in the text; there the exact edit distance
decides. An unaltered leak always agrees, so it is never missed.

Words are runs of letters and digits, in lower case for A-Z. In scripts that
put no spaces between words, such as Chinese, every character is a word. Items
with fewer than ``walk_words`` words leave no room for edits and are found only
word for word; those with fewer than ``min_words``, null ones among them, are
left out. Items are broadcast in blocks of bounded size, one pass for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm import textkernel as tk
from dimsmith.llm.frames import ship_package
from dimsmith.sources.tables import read_table

#: Steps of a walk, and the places in texts that are compared at a time.
WALK_STEPS, PORTION = 8, 1 << 18
#: One edit, and more edits than any item has words.
EDIT, FAR = 1 << 32, 1 << 61
LEAKS = pa.list_(pa.struct([("item", pa.int64()), ("start", pa.int32()), ("edits", pa.int32())]))


@dataclass(frozen=True)
class LeakSettings:
    """``edit_share``: edits allowed for each word of an item. ``min_words``:
    the shortest items that are searched; very short ones also occur by chance.
    ``walk_words``: the shortest items that may be edited. ``agreement``:
    the expected share of equal places in the outputs of an item and its
    edited copy; with ``recall`` it gives the number of repetitions."""

    edit_share: float = 0.2
    min_words: int = 1
    walk_words: int = 8
    samples: int = 3
    agreement: float = 0.75
    recall: float = 0.95
    block_bytes: int = 16 << 20

    @property
    def repetitions(self) -> int:
        return max(1, math.ceil(math.log(1 - self.recall) / math.log(1 - self.agreement**self.samples)))


def split_characters(s: tk.TextSlice, words: tk.Words) -> tk.Words:
    """Cut words where a character of a script without spaces begins or ends:
    those from U+3000 on, and Thai and Lao."""
    lead = np.flatnonzero((s.data & 0xC0) != 0x80)
    first, second = s.data[lead], s.data[np.minimum(lead + 1, len(s.data) - 1)]
    alone = (first >= 0xE3) | ((first == 0xE0) & (second >= 0xB8) & (second < 0xBC))
    if not alone.any():
        return words
    inside = np.zeros(len(s.data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    within = np.cumsum(inside[:-1])[lead] > 0
    cut = lead[within & (alone | np.append(False, alone[:-1]))]
    start = np.union1d(words.start, cut)
    # A word ends where the next one starts, or where its run ends.
    run = words.end[np.searchsorted(words.start, start, "right") - 1]
    return tk.Words(start, np.minimum(np.append(start[1:], len(s.data)), run), np.searchsorted(start, s.offsets))


def word_codes(s: tk.TextSlice) -> tuple[tk.Words, np.ndarray]:
    words = split_characters(s, tk.split_words(s, tk.NOT_ALNUM))
    return words, tk.word_hashes(s, words, tk.LOWER_CODES)


def distinct(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.append(True, (rows[1:] != rows[:-1]).any(1))] if len(rows) else rows


def portions(rows: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Cut rows where their sizes add up to what is worked on at a time."""
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // PORTION)) + 1
    return (p for p in np.split(rows, cuts) if len(p))


class LeakFinder:
    """Search slices of texts for a block of items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], settings: LeakSettings):
        self.settings, self.items = settings, items
        self.length = np.array([len(codes) for _, codes in items], np.int64)
        self.most = (self.length * settings.edit_share).astype(np.int64)
        self.codes = np.concatenate([codes for _, codes in items])
        self.first = np.cumsum(self.length) - self.length
        self.tables = [self._table(r) for r in range(settings.repetitions)]
        # Which words an item has, by a hash of both; a stray hit does no harm.
        self.has = np.zeros(1 << 22, bool)
        self.has[self._pair(self.codes, np.repeat(np.arange(len(items)), self.length))] = True

    @staticmethod
    def _pair(words: np.ndarray, item: np.ndarray) -> np.ndarray:
        mixed = (words + item.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(42)).astype(np.int64)

    def _table(self, repetition: int) -> tuple:
        # No walk is longer than the shortest item, so each item has a whole one.
        steps = min(WALK_STEPS, self.settings.walk_words)
        random = np.random.default_rng([repetition, steps])
        bits = random.permutation(64)[:steps].astype(np.uint64)
        places = sorted(random.choice(steps, min(self.settings.samples, steps), replace=False).tolist())
        item = np.repeat(np.arange(len(self.items)), self.length)
        offset = np.arange(len(self.codes)) - self.first[item]
        outputs, end = self._walk(np.append(self.codes, np.zeros(steps, np.uint64)), np.arange(len(self.codes)), bits, places)
        inside = end < (self.first + self.length)[item]
        # A walk that stood still says little, and is used only where an item
        # has no other.
        moved = inside & np.all([a != b for a, b in zip(outputs, outputs[1:])] or [inside], axis=0)
        kept = np.flatnonzero(moved | (inside & (np.bincount(item[moved], minlength=len(self.items)) == 0)[item]))
        outputs = [o[kept] for o in outputs]
        seen = np.zeros((len(places), 1 << 16), bool)
        for i, o in enumerate(outputs):
            seen[i, (o & np.uint64(0xFFFF)).astype(np.int64)] = True
        keys = self._key(outputs)
        order = np.argsort(keys, kind="stable")
        return bits, places, seen, keys[order], item[kept][order], offset[kept][order]

    @staticmethod
    def _walk(codes: np.ndarray, at: np.ndarray, bits: np.ndarray, places: list[int]) -> tuple[list[np.ndarray], np.ndarray]:
        """The sampled words, and where the last of them stands."""
        outputs = []
        for step in range(places[-1] + 1):
            word, end = codes[at], at
            if step in places:
                outputs.append(word)
            at = at + ((word >> bits[step]) & np.uint64(1)).astype(np.int64)
        return outputs, end

    @staticmethod
    def _key(outputs: list[np.ndarray]) -> np.ndarray:
        key = np.zeros(len(outputs[0]), np.uint64)
        for o in outputs:
            key = tk.mix64(key * np.uint64(31) + o)
        return key

    def candidates(self, codes: np.ndarray, row_of: np.ndarray) -> np.ndarray:
        """(row, item, start) of the places where an item would lie by a walk
        that agrees; a start can precede its row."""
        found = [np.zeros((0, 3), np.int64)]
        padded = np.append(codes, np.zeros(WALK_STEPS, np.uint64))
        for bits, places, seen, keys, items, offsets in self.tables:
            start = at = np.arange(len(codes))
            outputs: list[np.ndarray] = []
            for step in range(places[-1] + 1):
                word = padded[at]
                if step in places:
                    kept = np.flatnonzero(seen[len(outputs)][(word & np.uint64(0xFFFF)).astype(np.int64)])
                    start, at, word = start[kept], at[kept], word[kept]
                    outputs = [o[kept] for o in outputs] + [word]
                at = at + ((word >> bits[step]) & np.uint64(1)).astype(np.int64)
            key = self._key(outputs)
            lo = np.searchsorted(keys, key, "left")
            hit = np.flatnonzero(keys[np.minimum(lo, len(keys) - 1)] == key)
            lo, start = lo[hit], start[hit]
            n = np.searchsorted(keys, key[hit], "right") - lo
            entry = np.repeat(lo - (np.cumsum(n) - n), n) + np.arange(n.sum())
            start = np.repeat(start, n)
            found.append(distinct(np.stack([row_of[start], items[entry], start - offsets[entry]], 1)))
        return distinct(np.concatenate(found))

    def _windows(self, found: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that a leak near each candidate can reach."""
        row, item, start = found.T
        return (np.maximum(start - self.most[item], rows[row]),
                np.minimum(start + self.length[item] + self.most[item], rows[row + 1]))

    def plausible(self, found: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Candidates with enough of the item's words around them."""
        begin, end = self._windows(found, rows)
        size, item = end - begin, found[:, 1]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(begin - first, size)
        has = self.has[self._pair(codes[place], np.repeat(item, size))]
        return found[np.add.reduceat(has.astype(np.int64), first) >= self.length[item] - self.most[item]]

    def measure(self, found: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least edits between each candidate's item and a window that
        starts and ends near it, and the first start of such a window.

        All candidates advance together, one item word at a time. A cell holds
        the edits in its upper half and the window's start in the lower one,
        so that the least cell has both.
        """
        item, most = found[:, 1], self.most[found[:, 1]]
        begin, end = (x[:, None] for x in self._windows(found, rows))
        shift = np.arange(2 * most.max() + 1)
        outside = shift > 2 * most[:, None]
        base = (found[:, 2] - most)[:, None] + shift
        cell = np.where(outside, FAR, shift)
        best = np.zeros(len(found), np.int64)
        for i in range(self.length[item].max()):
            word = self.codes[self.first[item] + np.minimum(i, self.length[item] - 1)][:, None]
            place = base + i
            same = (place >= begin) & (place < end) & (codes[np.clip(place, 0, len(codes) - 1)] == word)
            new = cell + np.where(same, 0, EDIT)
            new[:, :-1] = np.minimum(new[:, :-1], cell[:, 1:] + EDIT)
            new = np.minimum.accumulate(new - shift * EDIT, axis=1) + shift * EDIT
            cell = np.where(outside, FAR, new)
            done = self.length[item] == i + 1
            best[done] = cell[done].min(axis=1)
        return best // EDIT, np.maximum(base[:, 0] + best % EDIT, rows[found[:, 0]])

    def search(self, s: tk.TextSlice) -> list[dict]:
        """The best window of each item in each row of the slice."""
        words, codes = word_codes(s)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        found = self.candidates(codes, words.row_of())
        for part in portions(found, self.length[found[:, 1]] + 2 * self.most[found[:, 1]]):
            part = self.plausible(part, codes, words.rows)
            part = part[np.argsort(self.length[part[:, 1]], kind="stable")]
            for few in portions(part, 2 * self.most[part[:, 1]] + 1):
                edits, start = self.measure(few, codes, words.rows)
                place = start - words.rows[few[:, 0]]
                fits = edits <= self.most[few[:, 1]]
                for row, k, e, p in zip(*(x[fits].tolist() for x in (few[:, 0], few[:, 1], edits, place))):
                    key = row, self.items[k][0]
                    best[key] = min(best.get(key, (e, p)), (e, p))
        out: list[list] = [[] for _ in range(len(s))]
        for (row, item), (edits, place) in sorted(best.items()):
            out[row].append({"item": item, "start": place, "edits": edits})
        return out


class VerbatimFinder:
    """Search slices of texts for a block of short items, word for word."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.tables = []
        for size in sorted({len(codes) for _, codes in items}):
            same = [(i, codes) for i, codes in items if len(codes) == size]
            keys = np.array([tk.PrefixHash(codes).windows(size)[0] for _, codes in same], np.uint64)
            order = np.argsort(keys, kind="stable")
            self.tables.append((size, keys[order], np.array([i for i, _ in same], np.int64)[order]))

    def search(self, s: tk.TextSlice) -> list[dict]:
        """The first place of each item in each row of the slice."""
        words, codes = word_codes(s)
        first: dict[tuple[int, int], int] = {}
        row_of, lo = words.row_of(), 0
        while lo < len(codes):
            piece = tk.PrefixHash(codes[lo : lo + PORTION + self.tables[-1][0] - 1])
            for size, keys, items in self.tables:
                found = piece.windows(size)[:PORTION]
                at = np.searchsorted(keys, found, "left")
                hit = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == found)
                hit = hit[row_of[lo + hit] == row_of[lo + hit + size - 1]]
                # Only the first place of a text in a row counts.
                _, once = np.unique(np.stack([row_of[lo + hit], at[hit]], 1), axis=0, return_index=True)
                for place, k in zip(hit[once], at[hit][once]):
                    row = int(row_of[lo + place])
                    for item in items[k : np.searchsorted(keys, keys[k], "right")].tolist():
                        first.setdefault((row, item), int(lo + place - words.rows[row]))
            lo += PORTION
        out: list[list] = [[] for _ in range(len(s))]
        for (row, item), place in sorted(first.items()):
            out[row].append({"item": item, "start": place, "edits": 0})
        return out


def leak_finders(items: DataFrame, settings: LeakSettings, id_col: str, text_col: str) -> list[LeakFinder | VerbatimFinder]:
    """A finder for each block of items, and one for its short items."""
    rows = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, finders = 1 + size // settings.block_bytes, []
    for k in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).orderBy("item", "text").collect()
        coded = []
        for s in tk.text_slices(pa.array([r["text"] for r in found], pa.string())):
            words, codes = word_codes(s)
            coded += [(found[s.first + i]["item"], codes[words.rows[i] : words.rows[i + 1]]) for i in range(len(s))]
        long = [(i, c) for i, c in coded if len(c) >= max(settings.min_words, settings.walk_words)]
        short = [(i, c) for i, c in coded if max(1, settings.min_words) <= len(c) < settings.walk_words]
        finders += [LeakFinder(long, settings)] if long else []
        finders += [VerbatimFinder(short)] if short else []
    return finders


def find_leaks(
    text: Column, items: DataFrame, settings: LeakSettings = LeakSettings(), id_col: str = "item_id", text_col: str = "text"
) -> Column:
    """The leaks in a text: item, first word of its best window, edits."""
    spark, kind = items.sparkSession, "array<struct<item:bigint,start:int,edits:int>>"
    ship_package(spark)

    def search_for(finder: LeakFinder | VerbatimFinder) -> Column:
        shared = spark.sparkContext.broadcast(finder)

        @F.arrow_udf(kind)
        def search(texts: pa.Array) -> pa.Array:
            return pa.array([x for s in tk.text_slices(texts) for x in shared.value.search(s)], LEAKS)

        return search(text)

    found = [search_for(f) for f in leak_finders(items, settings, id_col, text_col)]
    return F.concat(*found) if found else F.array().cast(kind)


def run_find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with each benchmark item that it holds."""
    docs, items = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    leaks = docs.select("doc_id", F.explode(find_leaks(F.col("text"), items)).alias("leak"))
    return leaks.select(
        "doc_id", F.col("leak.item").alias("item_id"), F.col("leak.start").alias("first_word"), F.col("leak.edits").alias("edits"))
