"""Exact nearest vectors by inner product, with a table of pivot distances.

Each vector's distances to a few pivots are computed once. By the triangle
inequality, the largest difference between two vectors' pivot distances is a
lower bound of their distance, and so gives an upper bound of their inner
product. A query evaluates candidates in the order of that bound and stops
when no later one can enter its result, so the result is exact whatever the
pivots are; they only decide how early it stops.

Queries and candidates are packed in blocks of fixed size. Every pair of a
query block and a candidate block is one unit of work, and sends on only the
best few of each query.

Vectors that are null, or hold null or non-finite components, take no part,
nor do rows without an id. A shorter vector counts as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.frames import hash_sample, ship_package
from dimsmith.session import materialize
from dimsmith.sources.tables import read_table

BLOCK_SCHEMA = "ids binary, width int, vectors binary, distances binary"


def pack_blocks(vectors: DataFrame, pivots: np.ndarray, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors with their pivot distances."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, rows):
                b = whole.slice(lo, rows)
                block = as_matrix(b.column(1).to_pylist(), shared.value.shape[1])
                yield pa.RecordBatch.from_pydict({
                    "ids": [np.asarray(b.column(0).to_pylist(), np.int64).tobytes()],
                    "width": pa.array([block.shape[1]], pa.int32()),
                    "vectors": [block.tobytes()],
                    "distances": [pivot_distances(block, shared.value).tobytes()],
                })

    return vectors.mapInArrow(pack, BLOCK_SCHEMA)


def as_matrix(vectors: list, width: int = 0) -> np.ndarray:
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def pivot_distances(block: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    out = np.empty((len(block), len(pivots)))
    for j, p in enumerate(pivots):
        out[:, j] = np.sqrt(((block[:, : len(p)] - p) ** 2).sum(1) + (block[:, len(p) :] ** 2).sum(1))
    return out


def best_of_block(
    query: np.ndarray, query_distances: np.ndarray, own_id: int, ids: np.ndarray, block: np.ndarray,
    norms: np.ndarray, distances: np.ndarray, k: int, step: int = 256,
) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of one block, ties to smaller ids."""
    least = np.abs(distances - query_distances).max(1) if distances.shape[1] else np.zeros(len(ids))
    # Rounding may only loosen the bound.
    bound = (query @ query + norms - least**2) / 2 * (1 + 1e-9) + 1e-3 * (1 + np.abs(norms))**0.5 + 1
    order = np.argsort(-bound, kind="stable")
    scores, found = np.zeros(0), np.zeros(0, np.int64)
    for lo in range(0, len(order), step):
        part = order[lo : lo + step]
        if len(scores) >= k and bound[part[0]] < scores[-1]:
            break
        part = part[ids[part] != own_id]
        scores, found = np.append(scores, block[part] @ query), np.append(found, ids[part])
        kept = np.lexsort((found, -scores))[:k]
        scores, found = scores[kept], found[kept]
    return [(int(s), int(i)) for s, i in zip(scores, found)]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 16, query_rows: int = 2048,
    block_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "components",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` best
    among all other rows. Components must be whole numbers whose products'
    sum is below 2**53, where floating-point sums of them are exact."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("components")).where(
        F.col("vec_id").isNotNull() & F.col("components").isNotNull()
        & F.forall("components", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    chosen = hash_sample(rows, "vec_id", pivots)
    table = as_matrix([r[0] for r in rows.join(F.broadcast(chosen), "vec_id").select("components").limit(pivots).collect()])
    # Written once: each block meets every block of the other side.
    queries = materialize(pack_blocks(rows.where(is_query), table, query_rows)).toDF(
        "q_ids", "q_width", "q_vectors", "q_distances")
    blocks = materialize(pack_blocks(rows, table, block_rows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for pair in b.to_pylist():
                q_ids, ids = (np.frombuffer(pair[c], np.int64) for c in ("q_ids", "ids"))
                q = np.frombuffer(pair["q_vectors"]).reshape(len(q_ids), -1)
                block = np.frombuffer(pair["vectors"]).reshape(len(ids), -1)
                width = max(q.shape[1], block.shape[1])
                q, block = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, block))
                q_far = np.frombuffer(pair["q_distances"]).reshape(len(q_ids), -1)
                far, norms = np.frombuffer(pair["distances"]).reshape(len(ids), -1), (block**2).sum(1)
                best = [(int(i), *x) for i, v, d in zip(q_ids, q, q_far)
                        for x in best_of_block(v, d, i, ids, block, norms, far, k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[c] for x in best], pa.int64()) for c in (0, 2, 1)], ["query_id", "vec_id", "score"])

    # The stated queries against all rows, a block at a time.
    found = queries.crossJoin(blocks).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, in steps of 1/256."""
    vectors = read_table(spark, source_dir, "embeddings").withColumn(
        "components", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return top_inner_products(vectors.where(usable), F.col("vec_id") % 50 == 0)
