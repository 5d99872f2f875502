"""Byte-level BPE encoding and decoding as a tree reduction.

Encoding is almost a homomorphism from texts to token sequences: only tokens
near a seam depend on both sides. A text is therefore halved until its parts
are short, the parts are encoded by themselves, and neighbours are joined by
encoding again a window around the seam. The window grows until it ends, on
both sides, at a *firm cut*: a place where the split pattern starts a new
piece whatever stands before or after (for example at white space that
follows a letter). Pieces are encoded separately, so tokens beyond a firm cut
cannot change; everything inside is replaced. If no firm cut exists, the
window grows to the whole node, and the result is still exact. Joining is
associative, so any shape of the tree gives the same tokens.

Decoding is a true homomorphism: bytes are concatenated up the tree.

Null texts count as empty and give no tokens. A text is never cut short.
Special-token strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.frames import keyed_text, small_batches
from dimsmith.sources.tables import read_table

#: The split pattern that belongs to the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Where a piece starts under any surroundings. After an apostrophe a letter
#: may continue a contraction, and one space may belong to the next word.
FIRM_CUT = regex.compile(
    r"""(?V1)(?<=[\p{L}\p{N}\p{P}\p{S}])(?=[ \t\r\n])
      |(?<=\p{L})(?=[\p{N}\p{P}\p{S}])
      |(?<=\p{N})(?=[\p{L}\p{P}\p{S}])
      |(?<=[[\p{P}\p{S}]--[']])(?=[\p{L}\p{N}])""",
    regex.VERBOSE,
)


class TreeBPE:
    """Encode and decode with the given ranks; ``leaf`` is in characters."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = 2048, window: int = 32):
        self.leaf, self.window = max(1, leaf), max(1, window)
        self._encode_leaf = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, lo: int, hi: int) -> list[int]:
        if hi - lo <= self.leaf:
            return self._encode_leaf(text[lo:hi])
        seam = (lo + hi) // 2
        return self._join(text, lo, seam, hi, self._encode(text, lo, seam), self._encode(text, seam, hi))

    def _join(self, text: str, lo: int, seam: int, hi: int, left: list[int], right: list[int]) -> list[int]:
        start = end = None
        reach = self.window
        while start is None or end is None:
            a, b = max(lo, seam - reach), min(hi, seam + reach)
            cuts = [m.start() for m in FIRM_CUT.finditer(text, a, b)]
            start = max((c for c in cuts if a < c <= seam), default=lo if a == lo else None)
            end = min((c for c in cuts if seam <= c < b), default=hi if b == hi else None)
            reach *= 2
        keep_left = len(left) - self._tokens_spanning(reversed(left), text[start:seam])
        skip_right = self._tokens_spanning(right, text[seam:end])
        return left[:keep_left] + self._encode_leaf(text[start:end]) + right[skip_right:]

    def _tokens_spanning(self, tokens, part: str) -> int:
        """How many tokens, in the given order, make up ``part``."""
        size, n = len(part.encode()), 0
        if size:
            for t in tokens:
                n += 1
                size -= len(self._bytes[t])
                if size <= 0:
                    break
        return n

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= self.leaf:
            return b"".join(map(self._bytes.__getitem__, tokens))
        mid = len(tokens) // 2
        return self.decode(tokens[:mid]) + self.decode(tokens[mid:])


def local_file(path: str) -> str:
    """A path without a scheme names a local file, whatever Spark's default."""
    return path if "://" in path else f"file://{os.path.abspath(path)}"


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's content; read by Spark, so any store works. Public
    vocabularies have a few hundred thousand entries at most."""
    return "\n".join(r[0] for r in spark.read.text(path).collect()).encode()


@lru_cache(maxsize=2)
def _model(ranks: bytes) -> TreeBPE:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return TreeBPE({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``tokens``: the ids as packed little-endian 32-bit
    integers, the layout of token files for training."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(ranks.value)
        for b in small_batches(batches):
            ids = [np.asarray(model.encode(t), dtype="<u4").tobytes() for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "tokens"])

    rows = keyed_text(docs, id_col, text_col)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the packed ``tokens`` stand for."""
    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    rows = encoded.select("doc_id", "tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(ranks.value)
        for b in small_batches(batches):
            texts = [model.decode(np.frombuffer(t, "<u4").tolist()) for t in b.column(1).to_pylist()]
            yield b.append_column("decoded", pa.array(texts, pa.binary()))

    return rows.mapInArrow(
        decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary, decoded binary"
    )


def run_encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes."""
    path = local_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, source_dir, "documents"), path)
    return decode_tokens(encoded, path).select(
        "doc_id",
        F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
