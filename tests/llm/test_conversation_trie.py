"""The prefix trie against brute force. All chat turns are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimsmith.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def nodes_by_brute_force(rows):
    said = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [x[2:] for x in sorted(turns)] for c, turns in said.items()}
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(convs) - 1) * words
            leaves[p[:d]] += p not in children
    for p, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(p))
        yield (min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p],
               hashlib.sha256(ends.encode()).hexdigest())


def made_up_turns():
    rnd = random.Random(5)
    texts = ["hello there", "a b\tc", "", None, "how  are you", "é 中\n"]
    rows = [(c, t, rnd.choice(["user", "assistant", None]), rnd.choice(texts), "x", "y")
            for c in range(60) for t in range(rnd.randint(1, 5))]
    rows += [(c, t, "user", "the same", "x", "y") for c in range(100, 130) for t in range(6)]
    rows += [(7, None, "user", "no turn", "x", "y"), (7, None, "user", "another", "x", "y"), (7, 1, "user", "twice", "x", "y"),
             (7, 1, "user", "twice", "x", "y"), (None, 0, "user", "nobody", "x", "y"), (-3, 0, "user", "the same", "x", "y")]
    return rows


@pytest.mark.parametrize("segment", [2, 1024])  # 2: every conversation is a long one
def test_trie_equals_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(trie, "SEGMENT", segment)
    rows = made_up_turns()
    found = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(nodes_by_brute_force(rows), key=str)


def test_no_turns_have_no_nodes(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_unknown_digests_are_not_found():
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(-(2**63), 2**63 - 1, (2, 5000))
    table = trie.SlotTable(a[:4000], b[:4000])
    assert sorted(table.slots) == list(range(4000))
    assert (table.find(a[:4000], b[:4000]) == table.slots).all()
    assert (table.find(a[4000:], b[4000:]) == -1).all()
