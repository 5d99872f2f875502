"""Secret scanning of every historical version, once per content.

A text is addressed by its SHA-256 digest. The ledger, a Parquet folder,
holds one row for each pair of blob and rule version that was ever scanned.
A run scans only the pairs that the ledger lacks, appends them, and joins the
findings back to every path that has the content. Unchanged files, copies
and reverted edits cost a digest and a lookup; changed rules scan again
without touching the older findings.

Null texts count as empty. Repeated rows and null paths each keep their own
row in the result. Matching is leftmost and non-overlapping within a kind.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.frames import keyed_text, small_batches
from dimsmith.session import work_folder
from dimsmith.sources.tables import read_table

#: kind: (pattern, group whose length counts, least length). Letters of the
#: assignment's names match in either case, ASCII only.
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
#: A text without any of these (in lower case) has no match of the kind.
_NEEDS = {
    "assign": ("passw", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "private_key": ("-----begin",),
    "web_token": ("eyj",),
}

SCAN_SCHEMA = "blob string, spans array<struct<kind:string,start:int,end:int>>"


def rule_version(rules: dict = RULES) -> str:
    return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: dict = RULES) -> list[dict]:
    """Matches by start, then by the order of the kinds; code points."""
    lower, found = text.lower(), []
    for order, (kind, (pattern, group, least)) in enumerate(rules.items()):
        if kind in _NEEDS and not any(x in lower for x in _NEEDS[kind]):
            continue
        for m in re.finditer(pattern, text):
            if len(m[group]) >= least:
                found.append((m.start(), order, {"kind": kind, "start": m.start(), "end": m.end()}))
    return [x[2] for x in sorted(found, key=lambda x: x[:2])]


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    schema = f"{SCAN_SCHEMA}, rules string"
    try:
        return spark.read.schema(schema).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(
    versions: DataFrame, ledger: str, path_col: str = "path", text_col: str = "text", rules: dict = RULES
) -> DataFrame:
    """Scan what ``ledger`` lacks; return ``doc_id`` (the path), ``blob`` and
    ``spans`` for every row of ``versions``."""
    spark, version = versions.sparkSession, rule_version(rules)
    rows = keyed_text(versions, path_col, text_col).withColumn("blob", F.sha2("text", 256))
    seen = _read_ledger(spark, ledger).where(F.col("rules") == version)
    # One path stands for each unseen blob, so each text is fetched once.
    fresh = (
        rows.groupBy("blob").agg(F.min("doc_id").alias("first_path"))
        .join(seen.select("blob"), "blob", "left_anti")
        .withColumnRenamed("blob", "fresh_blob")
    )
    chosen = rows.join(
        fresh, (F.col("blob") == F.col("fresh_blob")) & F.col("doc_id").eqNullSafe(F.col("first_path"))
    ).select("blob", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for b in small_batches(batches):
            spans = [find_secrets(t, rules) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, kind)], ["blob", "spans"])

    # A path listed twice with the same text was fetched twice.
    scanned = chosen.mapInArrow(scan, SCAN_SCHEMA).dropDuplicates(["blob"])
    scanned.withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger)
    # Two runs that overlap may both have scanned a blob.
    findings = (
        _read_ledger(spark, ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
        .dropDuplicates(["blob"]).select("blob", "spans")
    )
    return rows.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("spans")
    )


def span_list(spans, kinds: tuple[str, ...] | None = None):
    """Spans as ``kind:start:end``, comma-joined in their order."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(
        F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def run_scan_secrets(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, by a ledger that is new unless given."""
    found = scan_versions(
        read_table(spark, source_dir, "documents"), ledger or work_folder(spark, "secret-ledger"), "doc_id"
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(k) for k in BASE_KINDS),
        F.sha2(span_list(F.col("spans"), BASE_KINDS), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
