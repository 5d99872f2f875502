"""Operators checked against brute-force versions on rows the tests build."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from dimsmith.operators.aggregates import best_row_per_key, dedupe_by_key, gap_stats, sort_key
from dimsmith.plans.products import top_sku_pairs


def test_gap_stats_matches_sorted_differences(spark):
    rng = random.Random(3)
    rows = []
    for key in ("a", "b", "hot"):
        n = 400 if key == "hot" else 5
        rows += [(key, rng.randrange(0, 40 * 86400)) for _ in range(n)]
    rows += [("one", 5), ("tie", 10), ("tie", 10)]
    got = {r["k"]: r for r in gap_stats(spark.createDataFrame(rows, "k string, t long"), "k", "t", 3600).collect()}
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        r = got[key]
        assert r["events"] == len(ts) and r["first"] == ts[0] and r["last"] == ts[-1]
        assert r["max_gap"] == (max(gaps) if gaps else None)


def test_best_row_per_key_prefers_named_then_latest(spark):
    rows = [("s", None, 30), ("s", "b", 20), ("s", "a", 20), ("t", None, 5)]
    df = spark.createDataFrame(rows, "k string, name string, t long")
    out = best_row_per_key(df, "k", [F.col("name").isNull(), -F.col("t"), F.col("name")], ["name"])
    assert {tuple(r) for r in out.collect()} == {("s", "a"), ("t", None)}


def test_dedupe_by_key_smallest_nulls_last(spark):
    rows = [(1, "b", 0), (1, None, 0), (1, "a", None), (1, "a", 1), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, area string, flag int")
    assert {tuple(r) for r in dedupe_by_key(df, "k").collect()} == {(1, "a", 1), (2, None, None)}
    assert len(sort_key("x")) == 2


def test_top_pairs_is_exact_beyond_the_first_skus(spark):
    rng = random.Random(11)
    skus = [f"S{i:03d}" for i in range(60)]
    lines = []
    for order in range(600):
        basket = rng.sample(skus[:8], 2) + rng.sample(skus, rng.randrange(0, 4))
        lines += [(order, 1, s.lower() if rng.random() < 0.3 else s) for s in basket]
    # One very large order, as a skewed key would be.
    lines += [(10_000, 1, s) for s in skus]
    items = spark.createDataFrame(lines, "orderid long, storenr int, sku string")
    got = [tuple(r) for r in top_sku_pairs(items, k=25, first_skus=2).collect()]
    baskets = {}
    for o, s, sku in lines:
        baskets.setdefault((o, s), set()).add(sku.capitalize())
    counts = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:25]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(expected)]
