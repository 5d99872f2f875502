"""Drop lines that many documents repeat: menus, notices, footers.

A line is compared by its key: stripped of white space at both ends, with
A-Z lower-cased. The documents that hold a key are counted over the whole
corpus. A common key's lines stay only in the document with the greatest id,
so one copy survives. Only hashes of keys travel, and of the texts only those
that lose lines are taken apart.

A null text is one empty line. Rows that share an id count as one document; a
null id is a document of its own that comes before all others. Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.sources.tables import read_table

STRIPPED = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _keys(rows: DataFrame, min_chars: int) -> DataFrame:
    """A 128-bit hash of every line key that is long enough, with its place."""
    key = F.translate(F.btrim("line", F.lit(STRIPPED)), UPPER, LOWER)
    return (
        rows.select("doc", "text_hash", F.posexplode(_lines("text")).alias("place", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc", "text_hash", "place", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc", "text_hash", "place", F.xxhash64(F.lit("a"), "key").alias("a"), F.xxhash64(F.lit("b"), "key").alias("b"))
    )


def _without(lines: str, dropped: str) -> Column:
    """The lines between the dropped places: one slice for each gap."""
    begin = lambda i: F.coalesce(F.get(F.col(dropped), i - 1) + 1, F.lit(0))
    gaps = F.transform(
        F.concat(F.col(dropped), F.array(F.size(lines))), lambda end, i: F.slice(F.col(lines), begin(i) + 1, end - begin(i)))
    return F.array_join(F.flatten(gaps), "\n")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the text that is left.

    Lines whose key has ``min_chars`` characters and stands in ``min_docs``
    documents are dropped from all but the last of these.
    """
    # A struct is compared and counted even where the id in it is null.
    rows = docs.select(
        F.struct(F.col(id_col).alias("id")).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    keys = _keys(rows, min_chars)
    common = (
        keys.groupBy("a", "b").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = (
        keys.join(common, ["a", "b"]).where(F.col("doc") < F.col("last"))
        .groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set("place")).alias("dropped"))
    )
    return (
        rows.join(dropped, ["doc", "text_hash"], "left")
        .select(F.col("doc.id").alias("doc_id"), "text", "dropped", _lines("text").alias("lines"))
        .select(
            "doc_id", F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without("lines", "dropped")).alias("kept"))
    )


def run_drop_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that others repeat."""
    cut = drop_repeated_lines(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
