"""Personal data in texts: checked formats, and candidates judged by trees.

Four formats with hard rules (e-mail and IP addresses, card numbers, phone
numbers) are always redacted. Beyond them, generators with high recall
propose overlapping spans, such as any long group of digits. Boosted trees
judge a proposal by its format and its surroundings, and a threshold that is
calibrated for each kind on held-back texts selects what is added.

There are no labels for personal data, so the trees learn from the checked
formats with their marks removed: a proposal is right if it is such a span
without its plus sign or country code, and wrong if it cuts or joins such
spans or breaks a rule that holds for all of its kind. Every other proposal
has no label and is left out of the training. So the trees accept what looks
and stands like the rest without its marks, and tell numbers apart that
stand side by side, which the hard rules read as one and drop.

The time grows with the length of a text, with or without spaces.
Offsets are code points, ends exclusive. Null texts count as empty.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.boosting import fit_trees, margin, precise_threshold
from dimsmith.llm.frames import hash_sample, keyed_text, small_batches
from dimsmith.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts where a run starts and never gives back what it took,
# so no part of a text is read again from every position in it.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: What a text must hold for a kind to be possible.
_NEEDS = {"ip": ".", "card": "", "phone": "+"}
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
_NUMBERS = re.compile(r"[0-9 ().-]+")
_GROUP = re.compile("[0-9]+")
_NO_ADDRESS = re.compile(r"[\s@|<>\"',;]")
#: The longest parts of an e-mail address, and the most groups of a number.
LOCAL_CHARS, DOMAIN_CHARS, NUMBER_GROUPS = 64, 255, 6
_DIGIT = re.compile("[0-9]")
SPANS = "spans array<struct<kind:string,start:int,end:int,base:boolean>>"


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in found.split("."))
    digits = "".join(_DIGIT.findall(found))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _signs(text: str) -> Iterator[int]:
    at = text.find("@")
    while at >= 0:
        yield at
        at = text.find("@", at + 1)


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Addresses, found from their sign: the local part reaches back to the
    sign or the address before it at most."""
    free = 0
    for at in _signs(text):
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free


def checked_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the formats with hard rules, by kind and start. Matches are
    leftmost; one that fails its rule is dropped and not tried again."""
    out = list(_emails(text))
    if _DIGIT.search(text):
        for kind, pattern in _PATTERNS.items():
            if _NEEDS[kind] in text:
                out += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return out


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Whatever could be personal data: words around an at sign, dotted
    numbers, and neighbouring groups of digits in every combination that has
    as many digits as a phone or card number."""
    out = set()
    for at in _signs(text):
        before = _NO_ADDRESS.split(text[max(0, at - LOCAL_CHARS - 1) : at])[-1]
        after = _NO_ADDRESS.split(text[at + 1 : at + DOMAIN_CHARS + 2], maxsplit=1)[0]
        if 0 < len(before) <= LOCAL_CHARS and 0 < len(after) <= DOMAIN_CHARS:
            out.add(("email", at - len(before), at + 1 + len(after)))
    if _DIGIT.search(text):
        out.update(("ip", *m.span()) for m in _DOTTED.finditer(text))
        for run in _NUMBERS.finditer(text):
            groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
            for i, (start, _) in enumerate(groups):
                digits, start = 0, start - (text[max(run.start(), start - 1) : start] == "(")
                for a, b in groups[i : i + NUMBER_GROUPS]:
                    digits += b - a
                    if digits > 19:
                        break
                    if 9 <= digits <= 15:
                        out.add(("phone", start, b))
                    if digits >= 13:
                        out.add(("card", start, b))
    return sorted(out)


def _clear_miss(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a proposal breaks a rule that needs no mark."""
    found = text[start:end]
    if kind == "email":
        return "." not in found.rpartition("@")[2]
    if (text[start - 1 : start] if start else "").isalnum() or text[end : end + 1].isalnum():
        return True
    return kind != "phone" and not ((kind == "card" or found.count(".") == 3) and _valid(kind, found))


def labelled(text: str) -> Iterator[tuple[tuple[str, int, int], bool]]:
    """The proposals of which the checked spans tell whether they are right."""
    base = checked_spans(text)
    of_kind = {kind: [s[1:] for s in base if s[0] == kind] for kind in KINDS}
    for kind, start, end in proposals(text):
        right, overlaps = False, False
        for other, spans in of_kind.items():
            # Spans of one kind never overlap, so their ends are in order too.
            i = bisect_right(spans, start, key=lambda s: s[1])
            while i < len(spans) and spans[i][0] < end:
                # A phone number stays one without its plus sign and country code.
                (a, b), lost = spans[i], 5 if kind == "phone" else 1
                right |= other == kind and abs(end - b) <= 1 and a - 1 <= start <= a + lost
                overlaps, i = True, i + 1
        if right or overlaps or _clear_miss(text, kind, start, end):
            yield (kind, start, end), right


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a span, without its leading mark."""
    found, before, after = text[start:end], text[max(0, start - 40) : start].rstrip("+("), text[end : end + 40]
    digits = "".join(_DIGIT.findall(found))
    groups = [len(g) for g in re.findall("[0-9]+", found)] or [0]
    return [
        float(KINDS.index(kind)), len(found), len(digits), len(groups), max(groups), min(groups),
        found.count(" "), found.count("."), found.count("-"), found.count("(") + found.count(")"),
        float(bool(digits) and luhn(digits)), max((int(g) for g in re.findall("[0-9]{1,4}", found)), default=0),
        len(set(digits)), float(before[-1:].isspace()), float(after[:1].isspace()),
        float(before[-1:].isalnum()), float(after[:1].isalnum()),
        len(_DIGIT.findall(before)), len(_DIGIT.findall(after)), found.rpartition("@")[2].count("."),
    ]


@dataclass
class SpanModel:
    trees: list = field(default_factory=list)
    thresholds: dict = field(default_factory=dict)

    def added(self, text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Accepted proposals that overlap neither ``base`` nor a better one."""
        if not self.trees:
            return []
        found, scored = proposals(text), []
        taken = bytearray(len(text) if found else 0)
        for _, a, b in base if found else ():
            taken[a:b] = b"\1" * (b - a)
        for kind, a, b in found:
            if taken.find(1, a, b) < 0:
                score = margin(self.trees, features(text, kind, a, b))
                if score >= self.thresholds.get(kind, float("inf")):
                    scored.append((-score, a, -b, kind))
        out = []
        for _, a, b, kind in sorted(scored):
            b = -b
            if taken.find(1, a, b) < 0:
                taken[a:b] = b"\1" * (b - a)
                out.append((kind, a, b))
        return out


def train(docs: DataFrame, sample_rows: int = 20_000, precision: float = 0.98) -> SpanModel:
    """Fit to the proposals in at most ``sample_rows`` texts; every third text
    is held back for the thresholds. Searching covers all texts."""
    rows = keyed_text(docs)
    chosen = rows.join(F.broadcast(hash_sample(rows, "doc_id", sample_rows)), "doc_id")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            out = []
            for i, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                out += [(str(i), right, features(text, *span)) for span, right in labelled(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.bool_()),
                 pa.array([o[2] for o in out], pa.list_(pa.float64()))], ["doc_id", "right", "features"])

    found = sorted(map(tuple, chosen.mapInArrow(collect, "doc_id string, right boolean, features array<double>").collect()))
    if len({r for _, r, _ in found}) < 2:
        return SpanModel()
    x, y = np.array([f for *_, f in found], float), np.array([r for _, r, _ in found], float)
    text_no = np.cumsum([i > 0 and found[i][0] != found[i - 1][0] for i in range(len(found))])
    held = text_no % 3 == 0
    if not held.any() or held.all():
        return SpanModel()
    trees = fit_trees(x[~held], y[~held])
    scores = np.array([margin(trees, row) for row in x[held]])
    of_kind = x[held][:, 0]
    return SpanModel(trees, {
        kind: precise_threshold(scores[of_kind == k], y[held][of_kind == k], precision) for k, kind in enumerate(KINDS)})


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` by kind and start; ``base`` marks those of a
    checked format, the others come from the trees."""
    spark, rows = docs.sparkSession, keyed_text(docs, id_col, text_col)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            out = []
            for text in b.column(1).to_pylist():
                base = checked_spans(text)
                found = [(*s, True) for s in base] + [(*s, False) for s in shared.value.added(text, base)]
                found.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
                out.append([dict(zip(("kind", "start", "end", "base"), s)) for s in found])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SPANS}")


def run_find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, source_dir, "documents")
    found = find_personal_data(docs, train(docs))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
