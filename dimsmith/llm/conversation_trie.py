"""A trie of conversations: which openings do how many conversations share?

A node stands for a distinct sequence of first turns. Training on a shared
opening once instead of once for each conversation saves tokens; the table
of nodes tells how many.

A prefix is known by a 128-bit digest: the exclusive or of one hash for each
turn and its place. Nodes are the distinct digests. To sum values over
subtrees, paths are dealt out to shards by conversation, so a first turn that
most conversations share is spread over all shards. A shard lays its distinct
digests out by a minimal perfect hash in flat arrays and adds every node to
its parent's slot, deepest first; the shards' partial sums are then added up.
Very long conversations are cut into segments, and what lies below a segment
enters it at its last turn.

Turns are ordered by ``turn`` (null first), ties by role and text. A null role
or text counts as empty, a repeated row is a turn of its own, and rows without
a conversation id are left out. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.llm.frames import ship_package
from dimsmith.operators.ranks import with_position
from dimsmith.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation that one shard holds together.
SEGMENT = 1024
ROWS_PER_SHARD = 500_000
#: Conversation ids that are joined to one text before they are hashed.
ID_BLOCK = 1000

TURN_COLUMNS = ("conv_id", "place", "turn_a", "turn_b", "words")
_KEY = ["a", "b"]


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), a digest of the turn and its words.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The rows are
    sorted over all tasks, so one conversation may hold most of them.
    """
    ship_package(turns.sparkSession)
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = with_position(
        said.withColumns({
            "turn_a": F.xxhash64(F.lit("a"), "role", "text"),
            "turn_b": F.xxhash64(F.lit("b"), "role", "text"),
            "words": F.regexp_count("text", F.lit(WORD)).cast("long"),
        }),
        ["conv_id", "turn", "role", "text"],
        "position",
        keep=["conv_id", "turn_a", "turn_b", "words"],
        range_by=[F.col("conv_id"), F.col("turn"), F.substring("role", 1, 40), F.substring("text", 1, 40)],
    )
    first = rows.groupBy("conv_id").agg(F.min("position").alias("first"))
    return rows.join(first, "conv_id").select(
        "conv_id", (F.col("position") - F.col("first") + 1).alias("place"), "turn_a", "turn_b", "words")


def _segment(place):
    return F.floor((place - 1) / SEGMENT)


def _paths(numbered: DataFrame) -> DataFrame:
    """Each conversation's prefixes: digest, parent's digest, last turn's words."""
    placed = numbered.select(
        "conv_id", "place", "words", _segment(F.col("place")).alias("segment"),
        F.xxhash64("place", "turn_a").alias("own_a"), F.xxhash64("place", "turn_b").alias("own_b"))
    # What the segments before this one add; most conversations have only one.
    sums = placed.where(F.col("place") % SEGMENT == 0).select("conv_id").distinct()
    sums = placed.join(sums, "conv_id", "left_semi").groupBy("conv_id", "segment").agg(
        F.bit_xor("own_a").alias("sum_a"), F.bit_xor("own_b").alias("sum_b"))
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        "conv_id", "segment",
        F.bit_xor("sum_a").over(earlier).alias("before_a"), F.bit_xor("sum_b").over(earlier).alias("before_b"))
    so_far = Window.partitionBy("conv_id", "segment").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    key = {
        k: F.bit_xor(f"own_{k}").over(so_far).bitwiseXOR(F.coalesce(f"before_{k}", F.lit(0).cast("long"))) for k in _KEY}
    return placed.join(before, ["conv_id", "segment"], "left").withColumns(key).select(
        "conv_id", "segment", F.col("place").alias("depth"), "words", "a", "b",
        F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"))


class SlotTable:
    """A minimal perfect hash: distinct 128-bit digests to slots 0 to n-1.

    Level by level, digests that land alone keep their cell and the others go
    on to the next level; a slot is the rank of its cell. ``find`` compares
    the stored digest, so an unknown one gives -1.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots = np.empty(len(a), np.int64)
        left, used = np.arange(len(a)), 0
        while len(left):
            cell = self._cells(a[left], b[left], len(self.levels), 2 * len(left))
            single = np.bincount(cell, minlength=2 * len(left)) == 1
            rank = used + np.cumsum(single) - 1
            alone = single[cell]
            self.slots[left[alone]] = rank[cell[alone]]
            self.levels.append((single, rank))
            used += int(alone.sum())
            left = left[~alone]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.a[self.slots], self.b[self.slots] = a, b

    @staticmethod
    def _cells(a: np.ndarray, b: np.ndarray, level: int, width: int) -> np.ndarray:
        x = a.view(np.uint64) + b.view(np.uint64) * np.uint64(2 * level + 3)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(width)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slot = np.full(len(a), -1)
        open_ = np.arange(len(a))
        for level, (single, rank) in enumerate(self.levels):
            cell = self._cells(a[open_], b[open_], level, len(single))
            hit = single[cell]
            slot[open_[hit]] = rank[cell[hit]]
            open_ = open_[~hit]
        known = slot >= 0
        known[known] = (self.a[slot[known]] == a[known]) & (self.b[slot[known]] == b[known])
        return np.where(known, slot, -1)


def sum_subtrees(nodes: pa.Table) -> pa.Table:
    """One shard: each node's sums over all nodes below it and itself.

    ``nodes`` has distinct digests. Those at level 0 or below pass nothing on.
    """
    col = lambda name: nodes[name].to_numpy()
    table = SlotTable(col("a"), col("b"))
    has_parent = np.flatnonzero(col("level") > 0)
    up = np.full(len(nodes), -1)
    up[table.slots[has_parent]] = table.find(col("parent_a")[has_parent], col("parent_b")[has_parent])
    level = np.empty(len(nodes), np.int64)
    level[table.slots] = col("level")
    totals = np.zeros((2, len(nodes)), np.int64)
    totals[0, table.slots], totals[1, table.slots] = col("saved"), col("leaves")
    order = np.argsort(-level, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        same = same[up[same] >= 0]
        for row in totals:
            np.add.at(row, up[same], row[same])
    return pa.table({"a": table.a, "b": table.b, "saved": totals[0], "leaves": totals[1]})


def _subtree_sums(paths: DataFrame, own: DataFrame) -> DataFrame:
    """Partial subtree sums by shard. ``own`` has each node's own values under
    its first conversation, whose path leads from the node to the root."""
    spark = paths.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // ROWS_PER_SHARD))
    shard = F.pmod(F.xxhash64("conv_id", "segment"), F.lit(shards)).cast("int").alias("shard")
    zero = F.lit(0).cast("long")
    # Below the last turn of a full segment lie the conversation's later ones.
    totals = own.where(F.col("segment") > 0).groupBy("conv_id", "segment").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    ends = paths.where(F.col("depth") % SEGMENT == 0).select("conv_id", "segment", *_KEY)
    below = Window.partitionBy("conv_id").orderBy(F.desc("segment"), F.desc("is_end")).rowsBetween(
        Window.unboundedPreceding, 0)
    carried = (
        ends.select("*", zero.alias("saved"), zero.alias("leaves"), F.lit(True).alias("is_end"))
        .unionByName(totals.withColumn("is_end", F.lit(False)), allowMissingColumns=True)
        .withColumns({v: F.sum(v).over(below) for v in ("saved", "leaves")})
        .where("is_end")
    )
    nothing = {"saved": zero, "leaves": zero}
    # A segment's first turn has no parent in the shard, but a conversation's has the root.
    level = F.when((F.col("depth") > 1) & (F.col("depth") % SEGMENT == 1), -1).otherwise((F.col("depth") - 1) % SEGMENT + 1)
    values = ["saved", "leaves"]
    rows = (
        paths.withColumns(nothing).select(shard, *_KEY, "parent_a", "parent_b", level.alias("level"), *values)
        .unionByName(own.select(shard, *_KEY, *values), allowMissingColumns=True)
        .unionByName(carried.select(shard, *_KEY, *values), allowMissingColumns=True)
        .unionByName(spark.range(shards).select(  # every shard has a root
            F.col("id").cast("int").alias("shard"), *[zero.alias(c) for c in (*_KEY, *values)]), allowMissingColumns=True)
    )
    nodes = rows.repartition(shards, "shard").groupBy("shard", *_KEY).agg(
        *[F.coalesce(F.max(c), zero).alias(c) for c in ("parent_a", "parent_b", "level")], *[F.sum(v).alias(v) for v in values])
    return nodes.groupBy("shard").applyInArrow(sum_subtrees, "a long, b long, saved long, leaves long")


def hash_members(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each digest.

    Blocks of ids are joined before they meet. One digest's blocks then pass
    through one task as a stream, because the hash has to read them in turn.
    """
    blocks = members.groupBy(*_KEY, (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_BLOCK))).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    sha.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, sha.hexdigest()))
                key, sha = (a, b), hashlib.sha256(ids.encode())
            yield pack(done)
        if key is not None:
            yield pack([(*key, sha.hexdigest())])

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        a, b, sha = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())], ["a", "b", "ends_sha256"])

    ordered = blocks.repartition(*_KEY).sortWithinPartitions(*_KEY, "block").select(*_KEY, "ids")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_nodes(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node, the textless root included.

    ``numbered`` has ``TURN_COLUMNS``; ``conversations`` has every ``conv_id``
    once, also of conversations without turns. ``conv_id`` of a node is its
    smallest member, ``n_leaves`` counts the nodes without children in its
    subtree, and ``saved_tokens`` the words that need not be repeated there.
    ``ends_sha256`` names the members that end at the node.
    """
    paths = materialize(_paths(numbered))
    zero = F.lit(0).cast("long")
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "depth").alias("end"))
    ends = conversations.select("conv_id").join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("end.a", zero).alias("a"), F.coalesce("end.b", zero).alias("b"))
    one = F.lit(1).cast("long")
    seen = (
        paths.select("conv_id", "depth", "words", *_KEY, "parent_a", "parent_b", one.alias("members"), zero.alias("ended"))
        .unionByName(
            conversations.select("conv_id", zero.alias("depth"), zero.alias("words"), zero.alias("a"), zero.alias("b"),
                                 one.alias("members"), zero.alias("ended")), allowMissingColumns=True)
        .unionByName(ends.select(*_KEY, one.alias("ended")), allowMissingColumns=True)
    )
    nodes = materialize(seen.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        F.sum("members").alias("n_convs"), F.sum("ended").alias("ended")))
    own = nodes.select(
        "conv_id", F.greatest(_segment(F.col("depth")), zero).alias("segment"), *_KEY,
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        (F.col("ended") == F.col("n_convs")).cast("long").alias("leaves"))
    facts = (
        nodes.select(*_KEY, "conv_id", "depth", "parent_a", "parent_b", "n_convs")
        .unionByName(
            nodes.where("depth > 0").select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), one.alias("children")),
            allowMissingColumns=True)
        .unionByName(_subtree_sums(paths, own), allowMissingColumns=True)
        .unionByName(hash_members(ends), allowMissingColumns=True)
    )
    table = materialize(facts.groupBy(*_KEY).agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_a", "parent_b", "n_convs", "ends_sha256")],
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("children", "leaves", "saved")],
    ).where("n_convs > 0"))  # without conversations, no shard's root is a node
    parents = table.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return table.join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """The nodes of all conversations of ``turns`` (see ``prefix_nodes``)."""
    numbered = number_turns(turns)
    return prefix_nodes(numbered, numbered.select("conv_id").distinct())
