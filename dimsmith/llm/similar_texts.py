"""Exact Jaccard links between texts, found through groups of similar ones.

A text is the set of its word shingles; two texts link if the overlap of
their sets is a given share of the union. Comparing all pairs is out of the
question, so texts are partitioned into groups and a token-group matrix says
which groups can hold a partner at all:

1. Equal sets are one node from the start, however many texts have them.
2. In one order of all shingles, rare ones first, linked sets share one of
   the first few (a known bound: a set of n needs n - ceil(share * n) + 1).
   These are the node's tokens. Nodes of about one size whose least shingles
   agree under some of a few hashes are in one group, so near copies nearly
   always meet in one. All shingles count there: an edit makes rare ones, which
   fill the tokens of a short text. Very large groups are split.
3. The matrix holds the union of each group's tokens and its range of sizes.
   The tokens that two unions share bound the overlap of any two members.
   Linked sets of similar size must share many of their tokens, so most
   pairs of groups are ruled out; only those that qualify are opened.
4. Opened groups meet in pools, with all shingles: two large ones, or a group
   and a bounded number of texts from small ones, however many groups it meets
   in all. A search that visits every text once finds a pool's components
   exactly: a text that is known to belong is never compared again, so n near
   copies take about n steps.

Which shingles count as common is estimated in a first pass over all texts;
it decides only the order, hence the cost, never a link.

Null and empty texts have no set and link with nothing. Texts with fewer
words than a shingle have their whole sequence as the only one. Rows without
an id take part in no component but their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm import textkernel as tk
from dimsmith.llm.components import connected_components
from dimsmith.llm.frames import bound_memory
from dimsmith.llm.repeats import addressed, content_buckets
from dimsmith.session import materialize
from dimsmith.sources.tables import read_table

#: Common shingles that are told apart at most, the nodes of one group, and
#: the hashes that form groups.
COMMON_SHINGLES, GROUP_NODES, GROUP_HASHES = 100_000, 5_000, 4
_LEVEL = np.uint64(61)
ENTRY = np.dtype([("token", "u8"), ("group", "i8"), ("nodes", "i4"), ("least", "i4"), ("most", "i4")])


def shingles(s: tk.TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every shingle, A-Z in lower case; pairs may repeat."""
    words = tk.split_words(s)
    codes = tk.PrefixHash(tk.word_hashes(s, words, tk.LOWER_CODES))
    hashes = codes.windows(size)
    at = np.flatnonzero(tk.window_starts(words.rows, size)[: len(hashes)])
    count = np.diff(words.rows)
    short = np.flatnonzero((count > 0) & (count < size))
    row = np.concatenate([words.row_of()[at], short])
    return row, np.concatenate([hashes[at], codes.ranges(words.rows[short], words.rows[short + 1])])


def ordered_sets(s: tk.TextSlice, size: int, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, rare ones first, and where each
    row's begin. The upper bits of a token hold how common it is."""
    row, token = shingles(s, size)
    token = token >> np.uint64(3)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], token), len(common[0]) - 1)
        token = token | (np.where(common[0][at] == token, common[1][at], 0).astype(np.uint64) << _LEVEL)
    order = np.lexsort((token, row))
    row, token = row[order], token[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
    return token[new], np.searchsorted(row[new], np.arange(len(s) + 1))


def common_shingles(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles seen in several texts of one slice, by hash, with a level
    from 1 to 7 that grows with their number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in tk.text_slices(b.column(0), 4 << 20):
                row, token = shingles(s, size)
                token = token >> np.uint64(3)
                order = np.lexsort((row, token))
                row, token = row[order], token[order]
                first = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.zeros(0, int)
                texts = np.append(False, (row[1:] != row[:-1]) | (token[1:] != token[:-1])).cumsum() if len(token) else first
                n = np.diff(np.append(texts[first], texts[-1] + 1)) if len(token) else first
                kept = n > 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token[first][kept].astype(np.int64)), pa.array(n[kept].astype(np.int64))], ["token", "texts"])

    found = rows.select("text").mapInArrow(count, "token long, texts long").groupBy("token").agg(
        F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "token").limit(COMMON_SHINGLES).collect()
    token = np.array([r["token"] for r in found], np.uint64)
    level = np.clip(np.log2([max(1, r["texts"]) for r in found]) / 2, 1, 7).astype(np.int64) if found else token
    order = np.argsort(token)
    return token[order], level[order]


def group_keys(token: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A few keys for each set, which near copies of about the same size are
    likely to share: the least shingles under two hashes, and the size in
    steps of a tenth. Sets that only have a passage in common seldom agree."""
    size = (np.log(n) / np.log(1.1)).astype(np.uint64)
    least = [np.minimum.reduceat(tk.mix64(token, seed), first) for seed in range(2 * GROUP_HASHES)]
    return np.stack([tk.mix64(a * np.uint64(31) + b, 1) ^ tk.mix64(size) for a, b in zip(least[::2], least[1::2])], 1).astype(np.int64)


def tokens_needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens two groups share at least if they hold a link.

    Sets of m <= n items link only with an overlap of share * (m + n) /
    (1 + share); at most share * n of it lies beyond the tokens.
    """
    less = np.minimum(a["least"], b["least"]).astype(np.int64)
    more = np.maximum(a["most"], b["most"]).astype(np.int64)
    return np.maximum(1, percent * (100 * less - percent * more) // (100 * (100 + percent)))


def link_pool(start: np.ndarray, token: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect every component among the given sets."""
    n = np.diff(start)
    _, token = np.unique(token, return_inverse=True)
    mark = np.zeros(int(token.max()) + 1 if len(token) else 0, bool)
    left, links = np.arange(len(n)), []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            own = token[start[x] : start[x + 1]]
            fits = (100 * n[left] >= percent * n[x]) & (percent * n[left] <= 100 * n[x])
            near = left[fits]
            if not len(near):
                continue
            mark[own] = True
            size = n[near]
            begin = np.cumsum(size) - size
            flat = np.arange(size.sum()) + np.repeat(start[near] - begin, size)
            shared = np.add.reduceat(mark[token[flat]].astype(np.int64), begin)
            mark[own] = False
            found = 100 * shared >= percent * (size + n[x] - shared)
            links += [(x, int(y)) for y in near[found]]
            queue += near[found].tolist()
            left = np.concatenate([left[~fits], near[~found]])
    return links


def meeting_pools(opened: DataFrame, groups: DataFrame) -> DataFrame:
    """``pool`` and ``group``: where the texts of each group are compared.

    Every opened pair (``place``, ``group``) shares a pool. A large group has
    one of its own with each place; small ones share pools of about
    ``GROUP_NODES`` visiting texts. Groups without a partner stay alone.
    """
    visits = opened.join(groups.select("group", "nodes"), "group").withColumn("large", F.col("nodes") * 2 > GROUP_NODES)
    # Only places with several pools are listed: at most one for so many texts.
    several = visits.where("not large").groupBy("place").agg(
        F.ceil(F.sum("nodes") / GROUP_NODES).alias("pools")).where("pools > 1")
    part = F.when(F.col("large"), F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.coalesce("pools", F.lit(1))))
    met = visits.join(F.broadcast(several), "place", "left").select(
        F.xxhash64("place", "large", part).alias("pool"), "place", "group")
    hosts = met.select("pool", F.col("place").alias("group")).distinct()
    paired = opened.select("group").unionByName(opened.select(F.col("place").alias("group"))).distinct()
    alone = groups.where("nodes > 1").join(paired, "group", "left_anti").select(F.xxhash64("group").alias("pool"), "group")
    return met.select("pool", "group").unionByName(hosts).unionByName(alone)


def similar_components(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that
    links of at least ``percent`` Jaccard similarity lead to."""
    spark, buckets = docs.sparkSession, content_buckets(docs)
    rows = addressed(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    common = spark.sparkContext.broadcast(common_shingles(rows, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in tk.text_slices(b.column(1)):
                token, start = ordered_sets(s, size, common.value)
                n = np.diff(start)
                total = [np.append(np.uint64(0), np.cumsum(tk.mix64(token, seed), dtype=np.uint64)) for seed in (1, 2)]
                sums = np.stack([t[start[1:]] - t[start[:-1]] for t in total], 1)
                ids = [sums[i].tobytes() if k else None for i, k in enumerate(n.tolist())]
                few = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                first = np.cumsum(few) - few
                own = token[np.arange(few.sum()) + np.repeat(start[:-1] - first, few)]
                tokens = [own[i : i + k].tobytes() if k else None for i, k in zip(first.tolist(), few.tolist())]
                full = np.flatnonzero(few)
                keys = np.full((len(n), GROUP_HASHES), None)
                if len(full):
                    keys[full] = group_keys(token, start[full], n[full])
                keys = [k if f else None for k, f in zip(keys.tolist(), few)]
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(s.first, len(s)), b.column(2).slice(s.first, len(s)), pa.array(n.astype(np.int64)),
                    pa.array(ids, pa.binary()), pa.array(tokens, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "row_key", "n_shingles", "set_id", "tokens", "keys"])

    described = materialize(rows.select("doc_id", "text", "row_key").mapInArrow(
        describe, f"doc_id {id_type}, row_key long, n_shingles long, set_id binary, tokens binary, keys array<bigint>"))
    # Equal sets have equal tokens, so any row stands for its node. Groups are
    # formed from narrow rows; the tokens join them once.
    sets = materialize(described.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"),
        F.first("keys").alias("keys")).drop("set_id"))
    keyed = sets.select("node", F.posexplode("keys").alias("hash", "key"))
    hubs = keyed.groupBy("hash", "key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    clusters = connected_components(
        keyed.join(hubs, ["hash", "key"]).select(F.col("node").alias("a"), F.col("hub").alias("b"))).toDF("node", "cluster")
    splits = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / GROUP_NODES).alias("parts"))
    clustered = sets.drop("keys").join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    nodes = materialize(clustered.join(splits, "cluster", "left").withColumn(
        "group", F.xxhash64("cluster", F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))))).drop("cluster", "parts"))
    groups = nodes.groupBy("group").agg(
        F.count(F.lit(1)).cast("int").alias("nodes"), F.min("n").cast("int").alias("least"), F.max("n").cast("int").alias("most"))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = b.column(0).to_pylist()
            size_of = np.array([len(t) // 8 for t in packed], np.int64)
            entries = np.zeros(size_of.sum(), ENTRY)
            entries["token"] = np.frombuffer(b"".join(packed), np.uint64)
            for i, c in enumerate(("group", "nodes", "least", "most"), 1):
                entries[c] = np.repeat(b.column(i).to_numpy(), size_of)
            entries = entries[np.lexsort((entries["group"], entries["token"]))]
            new = np.append(True, (np.diff(entries["token"]) != 0) | (np.diff(entries["group"]) != 0)) if len(entries) else []
            entries = entries[new] if len(entries) else entries
            bucket = tk.mix64(entries["token"]) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            out = [(k, entries[order[i:j]].tobytes()) for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.binary())], ["bucket", "entries"])

    def qualify(bucket: pa.Table) -> pa.Table:
        e = np.frombuffer(b"".join(bucket.column("entries").to_pylist()), ENTRY)
        e = e[np.lexsort((e["group"], e["token"]))]
        new = np.append(True, (e["token"][1:] != e["token"][:-1]) | (e["group"][1:] != e["group"][:-1]))
        e = e[new]
        pairs, gap = [np.zeros((0, 3), np.int64)], 1
        # Entries of one token stand together; compare those 1, 2, ... apart.
        at = np.arange(len(e) - 1)
        while len(at):
            at = at[at + gap < len(e)]
            at = at[e["token"][at] == e["token"][at + gap]]
            a, b = e[at], e[at + gap]
            fits = (100 * a["most"].astype(np.int64) >= percent * b["least"].astype(np.int64)) & (
                100 * b["most"].astype(np.int64) >= percent * a["least"].astype(np.int64))
            a, b = a[fits], b[fits]
            # The larger group is the place, where smaller ones share pools.
            swap = (a["nodes"] < b["nodes"]) | ((a["nodes"] == b["nodes"]) & (a["group"] < b["group"]))
            pairs.append(np.stack([np.where(swap, b["group"], a["group"]), np.where(swap, a["group"], b["group"]),
                                   tokens_needed(a, b, percent)], 1))
            gap += 1
        found = np.concatenate(pairs)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        first = np.flatnonzero(np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(1))) if len(found) else []
        shared = np.diff(np.append(first, len(found)))
        found = found[first] if len(found) else found
        return pa.table({"place": found[:, 0].copy(), "group": found[:, 1].copy(), "needed": found[:, 2].copy(),
                         "shared": pa.array(shared if len(found) else [], pa.int64())})

    opened = materialize(
        described.select("row_key", "tokens").join(nodes.select("row_key", "group").join(groups, "group"), "row_key")
        .select("tokens", "group", "nodes", "least", "most")
        .mapInArrow(enter, "bucket int, entries binary").groupBy("bucket")
        .applyInArrow(qualify, "place long, group long, needed long, shared long")
        .groupBy("place", "group").agg(F.sum("shared").alias("shared"), F.first("needed").alias("needed"))
        .where("shared >= needed").select("place", "group"))
    visits = nodes.select("node", "row_key", "group").join(meeting_pools(opened, groups), "group").groupBy("row_key").agg(
        F.first("node").alias("node"), F.collect_set("pool").alias("pools"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in tk.text_slices(b.column(0)):
                token, start = ordered_sets(s, size, common.value)
                to = b.column(2).slice(s.first, len(s)).to_pylist()
                row = np.repeat(np.arange(len(s)), [len(p) for p in to])
                pool = np.array([p for ps in to for p in ps], np.int64)
                packed = [token[i:j].tobytes() for i, j in zip(start[:-1], start[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array((tk.mix64(pool.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)), pa.array(pool),
                    b.column(1).slice(s.first, len(s)).take(pa.array(row)), pa.array([packed[i] for i in row], pa.binary())],
                    ["bucket", "pool", "node", "tokens"])

    def link(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("pool").combine_chunks()
        pool, packed = bucket.column("pool").to_numpy(), bucket.column("tokens").to_pylist()
        start = np.append(0, np.cumsum([len(t) // 8 for t in packed]))
        token = np.frombuffer(b"".join(packed), np.uint64)
        cut = np.append(np.flatnonzero(np.append(True, pool[1:] != pool[:-1])), len(pool))
        links = [(i + x, i + y) for i, j in zip(cut[:-1].tolist(), cut[1:].tolist())
                 for x, y in link_pool(start[i : j + 1] - start[i], token[start[i] : start[j]], percent)]
        node = bucket.column("node")
        return pa.table({c: node.take(pa.array([x[k] for x in links], pa.int64())) for k, c in enumerate("ab")})

    links = (
        rows.select("row_key", "text").join(visits, "row_key").select("text", "node", "pools")
        .mapInArrow(send, f"bucket int, pool long, node {id_type}, tokens binary")
        .groupBy("bucket").applyInArrow(link, f"a {id_type}, b {id_type}"))
    components = connected_components(links)
    of_set = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node")).join(
        components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def run_link_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    bound_memory(spark)
    return similar_components(read_table(spark, source_dir, "documents"), size=4, percent=85)
