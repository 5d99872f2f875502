"""Corpus operators against brute force, round trips and held-out labels.

All texts, credentials and personal data here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimsmith.llm import (
    bpe, byte_repeats, decontamination, pii, repeats, secrets, sharding, similar_texts, suffixarray, topk, toxicity, word_repeats,
)
from dimsmith.llm import textkernel as tk

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, slot string, tokens string"


def sample_texts() -> list[tuple[int, str | None]]:
    """Prose with copies, edited copies, shared passages and odd rows."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choice("abcdeé中") for _ in range(rnd.randint(1, 6))) for _ in range(300)]
    prose = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    base, passage, out = prose(120), prose(30), []
    for k in range(12):  # near copies
        words = list(base)
        words[rnd.randrange(len(words))] = f"edit{k}"
        out.append(" ".join(words))
    out += [" ".join(prose(20) + passage + prose(20)) for _ in range(8)]
    out += ["same text twice over"] * 3 + ["", None, None, "one", "Und " * 90, "\n\t ", "x" * 5000, " ".join(prose(6000))]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns have names that operators use themselves.
    return spark.createDataFrame([(i, t, "a", "b") for i, t in sample_texts()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def removed_by_brute_force(items, size):
    places = collections.Counter(tuple(x[i : i + size]) for x in items for i in range(len(x) - size + 1))
    for x in items:
        hit = [False] * len(x)
        for i in range(len(x) - size + 1):
            if places[tuple(x[i : i + size])] > 1:
                hit[i : i + size] = [True] * size
        yield hit


def test_suffix_array_equals_sorting():
    rnd = np.random.default_rng(1)
    for _ in range(300):
        text = rnd.integers(97, 97 + rnd.integers(1, 5), rnd.integers(0, 40)).astype(np.uint8)
        raw = text.tobytes()
        assert suffixarray.suffix_array(text).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_repeated_words_are_removed_exactly(docs, nothing):
    got = {r["doc_id"]: r for r in word_repeats.remove_repeated_words(docs, size=10).collect()}
    texts = [WORD.findall(t or "") for _, t in sample_texts()]
    for i, (words, hit) in enumerate(zip(texts, removed_by_brute_force(texts, 10))):
        kept = " ".join(w for w, h in zip(words, hit) if not h)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(words), sum(hit), kept)
    assert word_repeats.remove_repeated_words(nothing).count() == 0


def test_repeated_bytes_are_removed_exactly(docs, nothing):
    got = {r["doc_id"]: r for r in byte_repeats.remove_repeated_bytes(docs, size=50, gram=20).collect()}
    texts = [(t or "").encode() for _, t in sample_texts()]
    for i, (text, hit) in enumerate(zip(texts, removed_by_brute_force(texts, 50))):
        spans = len(re.findall("1+", "".join("01"[h] for h in hit)))
        kept = bytes(b for b, h in zip(text, hit) if not h)
        assert tuple(got[i])[1:4] == (len(text), sum(hit), spans) and bytes(got[i]["kept"]) == kept
    assert byte_repeats.remove_repeated_bytes(nothing).count() == 0


def test_crowded_bytes_are_dealt_out_and_removed_exactly(spark, docs, monkeypatch):
    rnd = random.Random(3)
    other = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    passage = other(45)
    texts = [other(60) + passage + other(60) for _ in range(400)] + [f"{passage} and on" * 2] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "CROWDED_PLACES", 50)
    places = lambda crowded: byte_repeats.slice_runs(
        next(tk.text_slices(pa.array(texts))), np.arange(len(texts)), 50, 20, crowded)[0]["minimiser"]
    most = lambda crowded: np.unique(places(crowded), return_counts=True)[1].max()
    crowded = repeats.crowded_minimisers(rows, lambda s: places(byte_repeats.NONE), 1 << 20)
    assert most(byte_repeats.NONE) >= 300 and most(crowded) < 50
    monkeypatch.setattr(repeats, "CROWDED_PLACES", 2)
    for table in (rows, docs):
        table = table.select("doc_id", "text").repartition(5)
        got = {r["doc_id"]: bytes(r["kept"]) for r in byte_repeats.remove_repeated_bytes(table, size=50, gram=20).collect()}
        given = dict(map(tuple, table.collect()))
        raw = [(given[i] or "").encode() for i in sorted(given)]
        for i, text, hit in zip(sorted(given), raw, removed_by_brute_force(raw, 50)):
            assert got[i] == bytes(c for c, h in zip(text, hit) if not h)


def test_crowded_words_are_dealt_out_and_removed_exactly(spark, monkeypatch):
    rnd = random.Random(3)
    other = lambda n: [f"{rnd.choice('bcdfg')}{rnd.randrange(5000)}" for _ in range(n)]
    phrase, shared = other(9), other(14)
    texts = [other(12) + phrase + other(12) for _ in range(400)] + [other(k) + shared + phrase + other(5) for k in range(9)]
    raw = [" ".join(t) for t in texts]
    rows = spark.createDataFrame(list(enumerate(raw)), "doc_id long, text string").repartition(5)
    monkeypatch.setattr(repeats, "CROWDED_PLACES", 50)
    places = lambda crowded: word_repeats.slice_runs(
        next(tk.text_slices(pa.array(raw))), np.arange(len(raw)), 10, 4, crowded)[0]["minimiser"]
    most = lambda crowded: np.unique(places(crowded), return_counts=True)[1].max()
    crowded = repeats.crowded_minimisers(rows, lambda s: places(word_repeats.NONE), 1 << 20)
    assert most(word_repeats.NONE) >= 300 and most(crowded) < 50
    got = {r["doc_id"]: r["kept"] for r in word_repeats.remove_repeated_words(rows, size=10).collect()}
    for i, (words, hit) in enumerate(zip(texts, removed_by_brute_force(texts, 10))):
        assert got[i] == " ".join(w for w, h in zip(words, hit) if not h)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similar_texts_equal_all_pairs(docs, nothing, size, percent):
    sets = []
    for _, t in sample_texts():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((component[i], component[j]))[::-1]
                component = [new if c == old else c for c in component]
    got = {r["doc_id"]: tuple(r)[1:] for r in similar_texts.similar_components(docs, size, percent).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert similar_texts.similar_components(nothing, size, percent).count() == 0


def test_pools_stay_bounded_and_bring_every_pair_together(spark):
    full = similar_texts.GROUP_NODES
    # Twelve parts of one family, 9,000 single texts near the first part, and
    # groups without a partner.
    nodes = {**{k: full - k for k in range(12)}, **{k: 1 for k in range(100, 9100)}, 10_000: 7, 10_001: 1}
    pairs = {(a, b) for a in range(12) for b in range(a + 1, 12)} | {(0, k) for k in range(100, 9100)}
    pools = collections.defaultdict(set)
    for r in similar_texts.meeting_pools(spark.createDataFrame(sorted(pairs), "place long, group long"),
                                         spark.createDataFrame(sorted(nodes.items()), "group long, nodes int")).collect():
        pools[r["pool"]].add(r["group"])
    assert max(sum(nodes[g] for g in groups) for groups in pools.values()) < 2.5 * full
    assert all(any({a, b} <= groups for groups in pools.values()) for a, b in pairs if b < 12 or b % 50 == 0)
    assert {10_000} in pools.values() and not any(10_001 in groups for groups in pools.values())


def test_split_groups_give_the_same_components(spark, docs, monkeypatch):
    whole = sorted(map(tuple, similar_texts.similar_components(docs).collect()), key=str)
    monkeypatch.setattr(similar_texts, "GROUP_NODES", 3)
    assert sorted(map(tuple, similar_texts.similar_components(docs).collect()), key=str) == whole


def test_group_bound_never_rules_out_a_link():
    kinds = np.dtype([("least", "i4"), ("most", "i4")])
    for n in range(1, 60):
        for m in range(n, 60):
            for both in range(n + 1):
                if 100 * both >= 85 * (n + m - both):
                    few = [x - (85 * x + 99) // 100 + 1 for x in (n, m)]
                    # At worst, all items beyond one side's tokens are shared.
                    least = min(both - (n - few[0]), both - (m - few[1]))
                    a, b = np.array([(n, n)], kinds), np.array([(m, m)], kinds)
                    assert similar_texts.tokens_needed(a, b, 85)[0] <= max(1, least)


def test_tree_encoding_equals_one_pass(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe._model(bpe.read_ranks(spark, bpe.local_file(path)))
    whole = ranks._encode_leaf
    tree = bpe.TreeBPE({t: i for i, t in enumerate(ranks._bytes)}, leaf=3, window=1)
    rnd, parts = random.Random(1), ["a", "'", "l", "s", " ", "  ", "\n", "9", "é", "中", "。", "!", "re", "\t", "'ll", "🙂", "\r\n"]
    for _ in range(2000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 30)))
        assert tree.encode(text) == whole(text) and tree.decode(tree.encode(text)) == text.encode()
    encoded = bpe.encode_texts(docs, bpe.local_file(path))
    got = {r["doc_id"]: r for r in bpe.decode_tokens(encoded, bpe.local_file(path)).collect()}
    for i, t in sample_texts():
        assert np.frombuffer(got[i]["tokens"], "<u4").tolist() == whole(t or "")
        assert bytes(got[i]["decoded"]) == (t or "").encode()


def test_shards_are_even_complete_and_repeatable(spark, docs, tmp_path):
    write = lambda name: {r["doc_id"]: (r["shard"], r["slot"], r["text"]) for r in sharding.write_shuffled_shards(
        docs, str(tmp_path / name), shards=4, bucket_bytes=4000).collect()}
    first = write("a")
    assert {i: x[2] for i, x in first.items()} == dict(sample_texts()) and first == write("b")
    slots = collections.defaultdict(list)
    for shard, slot, _ in first.values():
        slots[shard].append(slot)
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_top_k_equals_full_search(spark):
    rnd = np.random.default_rng(3)
    rows = [(i, rnd.integers(-9, 9, 6).astype(float).tolist()) for i in range(200)]
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (None, [9.0] * 6), (203, rows[7][1]), (250, [2.0])]
    got = collections.defaultdict(list)
    found = topk.top_inner_products(
        spark.createDataFrame(rows, "vec_id long, components array<double>"), F.col("vec_id") % 50 == 0, pivots=4, block_rows=32)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    usable = {i: np.array(v + [0.0] * (6 - len(v))) for i, v in rows if i is not None and v and None not in v and v[0] == v[0]}
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in best]


def test_toxicity_generalises_to_held_out_texts(spark):
    rnd, rows, labels = random.Random(2), [], []
    vocabulary = [f"w{k}" for k in range(200)]
    for i in range(1200):
        words, toxic = [rnd.choice(vocabulary) for _ in range(30)], i % 5 == 0
        words[3:5] = ["dreadful", "blockhead!"] if toxic else words[3:5]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(spark, toxicity.train(docs, known.where("doc_id % 3 <> 1")))
    got = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    held = [(got[i], t) for i, t in labels if i % 3 == 1]
    assert sum((s >= 0.7) == bool(t) for s, t in held) >= 0.97 * len(held)
    assert got[5000] == got[5001] < 0.7
    empty = toxicity.train(docs, known.limit(0))
    assert docs.select(toxicity.toxicity_scorer(spark, empty)("text").alias("s")).where("s = 0.5").count() == docs.count()


def test_leaks_are_found_whole_and_edited(spark):
    rnd = random.Random(4)
    words = lambda n: [f"{rnd.choice('bcdfg')}{rnd.randrange(500)}" for _ in range(n)]
    items, rows = [words(40) for _ in range(30)], []
    for k, item in enumerate(items):
        edited = list(item)
        edited[rnd.randrange(40)] = "changed"
        rows += [(k, " ".join(words(50) + item + words(9))), (100 + k, ", ".join(words(50) + edited)), (200 + k, " ".join(words(99)))]
    benchmark = spark.createDataFrame([*((k, " ".join(i).upper()) for k, i in enumerate(items)), (98, None), (99, "too short"), (97, " ")],
                                      "item_id long, text string")
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = docs.select("doc_id", F.explode(decontamination.find_leaks(F.col("text"), benchmark)).alias("x")).collect()
    got = {(r["doc_id"], r["x"]["item"]): r["x"]["edits"] for r in found}
    assert all(got[k, k] == 0 for k in range(30))
    assert sum(got.get((100 + k, k)) == 1 for k in range(30)) >= 27
    assert all(i % 100 == item for i, item in got) and not any(i >= 200 for i, _ in got)
    none = decontamination.find_leaks(F.col("text"), benchmark.limit(0))
    assert docs.where(F.size(none) > 0).count() == 0


@pytest.mark.parametrize("size", [10, 25, 50])
@pytest.mark.parametrize("place", ["start", "middle", "end", "spread"])
def test_leaks_are_found_wherever_their_edits_are(place, size):
    rnd, most = random.Random(size), size // 5
    words = lambda n: [f"{rnd.choice('bcdfg')}{rnd.randrange(5000)}" for _ in range(n)]
    items = [words(size) for _ in range(100)]
    first = {"start": 0, "middle": (size - most) // 2, "end": size - most}
    at = range(2, size, 5) if place == "spread" else range(first[place], first[place] + most)
    changed = [[f"new{i}" if i in at else w for i, w in enumerate(item)] for item in items]
    cut = [[w for i, w in enumerate(item) if i not in at] for item in items]
    coded = lambda texts: next(tk.text_slices(pa.array([" ".join(t) for t in texts])))
    split, codes = decontamination.word_codes(coded(items))
    finder = decontamination.LeakFinder(
        [(k, codes[i:j]) for k, (i, j) in enumerate(zip(split.rows, split.rows[1:]))], decontamination.LeakSettings())
    for copies in (changed, cut):
        found = finder.search(coded([words(30) + c + words(k % 3) for k, c in enumerate(copies)]))
        assert all(x["item"] == k and x["edits"] <= most for k, leaks in enumerate(found) for x in leaks)
        assert sum(map(len, found)) >= 95
        if copies is changed:
            assert all(x["edits"] == most and x["start"] == 30 for leaks in found for x in leaks)


def test_personal_data_by_hard_rules():
    text = "é ann.9@mail.example.org, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (555) 010-0199 +12 3"
    found = [(k, text[a:b]) for k, a, b in pii.checked_spans(text)]
    assert found == [("email", "ann.9@mail.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-0199")]
    # A card's digits are taken with those before them, and dropped as a whole.
    assert pii.checked_spans("pay 4111 1111 1111 1111 now") == [("card", 4, 23)]
    assert pii.checked_spans("") == [] and pii.checked_spans("9" * 5000 + ".1.1.1") == []


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "Zebra"), (2, "one two three four five six seven"), (3, "天地玄黃宇宙洪荒日月盈昃"), (4, "寒來暑往"), (5, "ONE two"), (6, "one two")]
    rows = [
        (1, "a zebra, here"), (2, "so one two three, four five six seven end"), (3, "前言。天地玄黃宇宙洪水日月盈昃，後"), (4, "abc寒來暑往def"),
        (5, "zebras one"), (6, "two"), (7, "寒來，暑往"), (8, "寒來暑"), (9, None), (10, "天" * 9000 + "寒來暑往" * 2),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = decontamination.find_leaks(F.col("text"), spark.createDataFrame(items, "item_id long, text string"))
    found = docs.select("doc_id", F.explode(leaks).alias("x")).select("doc_id", "x.*").collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 1, 0), (2, 2, 1, 0), (2, 5, 1, 0), (2, 6, 1, 0), (3, 3, 3, 1), (4, 4, 1, 0), (10, 4, 9000, 0)]


def test_checked_formats_equal_their_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rnd = random.Random(3)
    for _ in range(20_000):
        text = "".join(rnd.choice("a@.0123456789 é-+()5.@") for _ in range(rnd.randrange(50)))
        found = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text)]
        assert pii.checked_spans(text) == [s for s in found if s[0] == "email" or pii._valid(s[0], text[s[1] : s[2]])]


@pytest.mark.parametrize("text", ["中" * 500_000 + "@" + "中" * 500_000, "a" * 1_000_000 + "1@", "(" * 1_000_000 + "1", "9" * 1_000_000])
def test_long_texts_without_spaces_take_no_time(text):
    began = time.process_time()
    assert pii.checked_spans(text) == [] and pii.proposals(text) == []
    assert time.process_time() - began < 2


def test_personal_data_is_added_where_the_hard_rules_miss_it(spark):
    # Invented numbers and addresses.
    rnd = random.Random(8)
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    phone = lambda: f"1 ({digits(3)}) 555-{digits(4)}"
    def card():
        start = "4" + digits(14)
        return next(start + d for d in "0123456789" if pii.luhn(start + d))
    known = [f"word {digits(3)} call +{phone()} or pay {card()} to a{i}@example.org key {digits(14)}ab{digits(9)}c" for i in range(600)]
    missed = [f"please call {phone()} today" for _ in range(50)]
    joined = [f"numbers {card()} {card()} end" for _ in range(50)]
    clean = [f"key ab{digits(10)}cd{digits(13)}e and {digits(4)} of {digits(6)}" for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(known + missed + joined + clean)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs, pii.train(docs)).collect()}
    added = [[s["kind"] for s in found[i] if not s["base"]] for i in range(600, 750)]
    assert sum(a == ["phone"] for a in added[:50]) >= 45
    assert sum(a == ["card", "card"] for a in added[50:100]) >= 45
    assert not any(added[100:])


def test_added_personal_data_never_overlaps_checked_spans(spark):
    rows = [(i, f"call +1 (555) 010-{i:04d} or write a{i}@example.org ref {i * 7919:07d} end") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs, pii.train(docs)).collect()}
    assert len(found) == 302 and found[900] == found[901] == []
    for i, _ in rows:
        spans = sorted((s["start"], s["end"]) for s in found[i])
        assert sum(s["base"] for s in found[i]) == 2 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_ledger_scans_each_content_once(spark, tmp_path):
    key = "token = 'abcdef0123456789abcd'"  # an invented credential
    versions = [("a", f"x {key}"), ("b", f"x {key}"), ("b", f"x {key}"), (None, key), ("c", None), ("d", "API_KEY:short")]
    read = lambda rows: spark.createDataFrame(rows, "path string, text string")
    ledger = str(tmp_path / "ledger")
    got = secrets.scan_versions(read(versions), ledger).collect()
    assert len(got) == 6 and [len(r["spans"]) for r in sorted(got, key=lambda r: r["doc_id"] or "")] == [2, 2, 2, 2, 0, 0]
    scanned = lambda: spark.read.parquet(ledger).groupBy("rules").count().orderBy("count").collect()
    assert [r["count"] for r in scanned()] == [4]
    again = secrets.scan_versions(read([*versions, ("e", "new"), ("f", "new")]), ledger)
    assert again.count() == 8 and [r["count"] for r in scanned()] == [5]
    secrets.scan_versions(read(versions), ledger, rules={"hex": secrets.RULES["hex"]})
    assert [r["count"] for r in scanned()] == [4, 5]
    digest = hashlib.sha256(f"x {key}".encode()).hexdigest()
    assert {r["blob"] for r in got if r["doc_id"] == "a"} == {digest}


def test_crc_third_is_held_out(spark):
    rows = spark.range(50).select("id", toxicity.is_held_out(F.col("id")).alias("held")).collect()
    assert all(r["held"] == (zlib.crc32(str(r["id"]).encode()) % 3 == 1) for r in rows)


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    before = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert 0.6 * before < out.count() <= before and out.where("n_tokens is null").count() == 0
