"""Line removal against brute force, on made-up texts with odd rows."""

import random
from collections import defaultdict

from dimsmith.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, lines string, dropped string"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def kept_by_brute_force(rows, min_chars=20, min_docs=3):
    rank = lambda doc: (doc is not None, doc or 0)
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(doc))
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == rank(doc)]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_lines_equal_brute_force(spark):
    rnd = random.Random(3)
    common = ["Subscribe to our newsletter today", "  ALL RIGHTS RESERVED everywhere\t", "All rights reserved everywhere",
              "short line", "É accented footer of the page", "é accented footer of the page", "x" * 19, "x" * 20, "", " " * 30]
    rows = [(i, "\n".join(rnd.choice(common + [f"own line number {i} of this text"]) for _ in range(rnd.randint(0, 12))), "a", "b")
            for i in range(60)]
    rows += [(100, None, "a", "b"), (101, "", "a", "b"), (102, "\n\n", "a", "b"), (103, (common[0] + "\n") * 3000, "a", "b"),
             (None, common[0], "a", "b"), (None, common[1], "a", "b"), (5, common[0], "a", "b"), (5, common[0], "a", "b")]
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(kept_by_brute_force(rows), key=str)


def test_two_documents_keep_their_lines(spark):
    rows = [(1, "a line that two documents share", "", ""), (2, "a line that two documents share", "", "")]
    assert {r["n_dropped"] for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
