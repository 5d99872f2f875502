"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE = Path(__file__).resolve().parents[1]
#: Texts that are handed to Python at once; rows of long texts fill memory.
BATCH_BYTES = 8 << 20
#: Python workers serve many stages and would keep what one of them once needed.
RETURN_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "1", "MALLOC_MMAP_THRESHOLD_": str(1 << 20)}


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package, installed there
    or not. Spark copies the small archive; it is sent once per session."""
    context = spark.sparkContext
    if not getattr(context, "_corpus_package_sent", False):
        archive = f"{tempfile.mkdtemp(prefix='package-')}/{PACKAGE.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", PACKAGE.parent, PACKAGE.name))
        context._corpus_package_sent = True


def bound_memory(spark: SparkSession) -> None:
    """Hand texts to Python in small batches, and let its workers give memory
    back to the executor as soon as an array is done with."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.sparkContext.environment.update(RETURN_MEMORY)


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null: empty), under fixed names.

    Every other column is left behind here, so it is never read from the
    source and its name cannot clash with those an operator adds.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` keys with the least hashes: a random sample that is the
    same in every run. Only the key column is read."""
    return rows.select(key).orderBy(F.xxhash64(F.lit("sample"), F.col(key)), key).limit(size)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches, so that what is built for one piece stays small."""
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)
