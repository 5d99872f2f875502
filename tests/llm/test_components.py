"""Connected components of chains, stars, cycles and text ids."""

import random

import pytest

from dimsmith.llm import components


def least_reachable(pairs):
    parent = {x: x for p in pairs for x in p}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for p in pairs if p[0] != p[1] for x in p}


@pytest.mark.parametrize("chunk", [components.CHUNK_PAIRS, 40])
@pytest.mark.parametrize("kind,make", [("long", int), ("string", "id-{:04d}".format)])
def test_components_equal_union_find(spark, monkeypatch, chunk, kind, make):
    rnd = random.Random(3)
    chain = rnd.sample(range(200), 200)
    pairs = list(zip(chain, chain[1:])) + [(300, i) for i in range(301, 380)] + [(400, 401), (401, 402), (402, 400), (500, 500)]
    pairs = [(make(a), make(b)) for a, b in rnd.sample(pairs, len(pairs))] + [(make(400), make(401))]
    monkeypatch.setattr(components, "CHUNK_PAIRS", chunk)
    edges = spark.createDataFrame([*pairs, (None, make(1))], f"a {kind}, b {kind}")
    got = components.connected_components(edges).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == least_reachable(pairs)


def test_no_pairs_have_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
