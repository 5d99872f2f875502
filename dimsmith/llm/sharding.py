"""A global shuffle of a corpus into equal shards, in two passes.

The first pass scatters rows uniformly into buckets that fit in memory, by a
seeded hash. The second shuffles each bucket with Fisher-Yates and writes it.
Together that is a uniform shuffle of the whole table, though no task ever
holds more than one bucket. Buckets follow each other in one global order,
which is cut into shards whose row counts differ by one at most.

A retried task writes the same rows in the same order: a bucket is sorted
before it is shuffled with its own seed. Null ids and null texts are kept.
Rows that are equal in id and text share a bucket; ids are expected to tell
rows apart, equal texts alone may be as many as they like.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.llm.frames import ship_package
from dimsmith.session import work_folder
from dimsmith.sources.tables import read_table


def write_shuffled_shards(
    rows: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write ``rows`` under ``path``, a folder for each shard, and return what
    was written: the columns of ``rows``, ``slot`` (the place in the shard,
    from 0) and ``shard``. Columns of these two names are replaced."""
    ship_package(rows.sparkSession)
    rows = rows.drop("slot", "shard", "scatter_bucket")
    size = rows.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    scattered = rows.withColumn(
        "scatter_bucket", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(buckets)))
    # One number for each bucket, not for each row.
    counts = np.zeros(buckets, np.int64)
    for r in scattered.groupBy("scatter_bucket").count().collect():
        counts[r["scatter_bucket"]] = r["count"]
    begins = rows.sparkSession.sparkContext.broadcast(np.cumsum(counts) - counts)
    cuts = np.arange(shards + 1) * int(counts.sum()) // shards
    names = rows.columns

    def shuffle(key: tuple, bucket: pa.Table) -> pa.Table:
        number = key[0].as_py()
        bucket = bucket.select(names)
        bucket = bucket.sort_by([(id_col, "ascending"), (text_col, "ascending")])
        bucket = bucket.take(np.random.default_rng([seed, number]).permutation(bucket.num_rows))
        place = begins.value[number] + np.arange(bucket.num_rows)
        shard = np.searchsorted(cuts, place, "right") - 1
        return bucket.append_column("slot", pa.array(place - cuts[shard])).append_column(
            "shard", pa.array(shard.astype(np.int32)))

    schema = T.StructType([*rows.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    shuffled = scattered.groupBy("scatter_bucket").applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def run_shard_documents(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Shuffle all documents into shards and report each one's place."""
    written = write_shuffled_shards(
        read_table(spark, source_dir, "documents"), work_folder(spark, "shards"), shards)
    return written.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
