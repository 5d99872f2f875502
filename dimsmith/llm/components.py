"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.frames import ship_package
from dimsmith.session import materialize

#: Pairs that one task links in memory at a time.
CHUNK_PAIRS = 1 << 20


def stars(a: pa.ChunkedArray, b: pa.ChunkedArray) -> pa.RecordBatch:
    """Replace pairs by one pair from every id to the least it leads to.

    The same ids stay connected, while cycles, chains and repeats go.
    """
    ids, code = np.unique(np.concatenate([x.to_numpy() for x in (a, b)]), return_inverse=True)
    x, y = code[: len(a)], code[len(a) :]
    label = np.arange(len(ids))
    while (label[x] != label[y]).any():
        least = np.minimum(label[x], label[y])
        np.minimum.at(label, np.concatenate([label[x], label[y]]), np.concatenate([least, least]))
        while (label[label] != label).any():
            label = label[label]
    inner = np.flatnonzero(label != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[inner], a.type), pa.array(ids[label[inner]], a.type)], ["a", "b"])


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link what a task holds, a bounded number of pairs at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= CHUNK_PAIRS:
            yield stars(*pa.Table.from_batches(held).columns)
            held, n = [], 0
    if n:
        yield stars(*pa.Table.from_batches(held).columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node with a link
    in ``edges`` (``a``, ``b``).

    Each round first links the pairs that lie in one chunk, then takes a
    large-star and a small-star step: nodes are linked to the least neighbour
    until every component is a star around its least node. Rounds grow with
    the logarithm of the longest chain of chunks. Each is written to the
    shared checkpoint folder, so a lost executor repeats one round only.
    """
    ship_package(edges.sparkSession)
    pairs = edges.where("a <> b").select("a", "b")
    schema = pairs.schema
    pairs = materialize(pairs.mapInArrow(contract, schema))
    while True:
        chunks = -(-pairs.count() // CHUNK_PAIRS)
        pairs = materialize(pairs.coalesce(max(1, chunks)).mapInArrow(contract, schema))
        # Stars are complete when every node knows one centre, itself or another.
        centres = pairs.unionByName(pairs.select(F.col("b").alias("a"), "b")).groupBy("a").agg(
            F.min("b").alias("least"), F.max("b").alias("most"))
        if centres.where("least <> most").isEmpty():
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).distinct().unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = _least(large)
        pairs = materialize(near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            near.select("a", F.col("least").alias("b"))).distinct())


def _least(pairs: DataFrame) -> DataFrame:
    """Add the least of each ``a`` and its neighbours."""
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a").withColumn("least", F.least("a", "least"))
