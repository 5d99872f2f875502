"""Prepare a corpus for training: filter, deduplicate, clean and tokenize.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last one returns token ids. Between stages the rows are
written as Parquet under the shared checkpoint folder, so a lost executor
never repeats more than one stage.

Stages decide on rows, not on ids, which may be null or repeated. A null text
counts as empty; empty texts are neither toxic nor copies and stay. Further
columns pass through whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.bpe import encode_texts, local_file
from dimsmith.llm.decontamination import LeakSettings, find_leaks
from dimsmith.llm.frames import bound_memory
from dimsmith.llm.secrets import scan_versions
from dimsmith.llm.similar_texts import similar_components
from dimsmith.llm.toxicity import ToxicitySettings, is_held_out, toxicity_scorer, train
from dimsmith.session import materialize, work_folder
from dimsmith.sources.tables import read_table

REDACTED = "[SECRET]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    bound_memory(spark)
    settings = ToxicitySettings()
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    score = toxicity_scorer(spark, train(docs, labels, settings), settings)
    return docs.where(score("text") < settings.threshold)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first, of each group of near copies: those that share
    80 % of their five-word shingles."""
    bound_memory(spark)
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    texts = rows.select("row", F.col("doc.text").alias("text"))
    copies = similar_components(texts, size=5, percent=80, id_col="row").where("component_id <> doc_id")
    return rows.join(copies.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whole or slightly edited. Items
    under eight words also occur in clean documents and remove none."""
    bound_memory(spark)
    leaks = find_leaks(F.col("text"), read_table(spark, sf_dir, "benchmark"), LeakSettings(min_words=8))
    return docs.where(F.size(leaks) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret replaced by a mark."""
    bound_memory(spark)
    found = scan_versions(docs, work_folder(spark, "secret-ledger"), "doc_id").where(F.size("spans") > 0)

    @F.arrow_udf("string")
    def redact(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, places in zip(text.to_pylist(), spans.to_pylist()):
            end, parts = 0, []
            for s in sorted(places or [], key=lambda s: (s["start"], s["end"])):
                if s["start"] >= end:
                    parts += [t[end : s["start"]], REDACTED]
                end = max(end, s["end"])
            out.append("".join([*parts, t[end:]]) if parts else t)
        return pa.array(out, pa.string())

    spans = found.groupBy("blob").agg(F.first("spans").alias("spans"))
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    clean = rows.join(spans, "blob", "left").withColumn("text", F.when(F.col("spans").isNotNull(), redact("doc.text", "spans")))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(*[
        F.when(F.col("spans").isNotNull(), changed[c].cast(docs.schema[c].dataType)).otherwise(F.col(f"doc.{c}")).alias(c)
        if c in changed else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, packed as in token files."""
    bound_memory(spark)
    ranks = local_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_texts(docs, ranks).withColumn("n_tokens", F.expr("octet_length(tokens) div 4").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
