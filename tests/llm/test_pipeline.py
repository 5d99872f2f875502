"""Pipeline stages on odd rows. All texts and credentials are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, spans string, row string, blob string"
SECRET = "token = abcdefgh12345678"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def prose(seed, n=60):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t), "a", "b", "c") for i, t in rows], SCHEMA)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays_though_ids_repeat(spark, folder):
    near = prose(1) + " edited"
    rows = [(1, prose(1)), (1, near), (1, prose(2)), (2, prose(2)), (None, prose(3)), (None, prose(3)), (3, None), (4, ""), (4, ""), (5, prose(4))]
    out = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), folder)
    assert out.schema == table(spark, []).schema
    texts = [t for _, t in kept(out)]
    assert len(texts) == 7 and texts.count("") == 2 and texts.count(None) == 1
    assert sum(t in (prose(1), near) for t in texts) == 1
    assert all(texts.count(prose(k)) == 1 for k in (2, 3, 4))


def test_secrets_are_redacted_beside_clashing_names(spark, folder):
    rows = [(1, f"a {SECRET} b"), (1, f"a {SECRET} b"), (None, SECRET), (2, None), (3, ""), (4, "clean")]
    out = corpus_pipeline.redact_secrets(spark, table(spark, rows), folder)
    assert out.columns == table(spark, []).columns
    found = kept(out)
    assert len(found) == 6 and (2, None) in found and (3, "") in found and (4, "clean") in found
    assert sum("[SECRET]" in (t or "") for _, t in found) == 3 and not any("abcdefgh12345678" in (t or "") for _, t in found)
    assert out.where("spans <> 'a' or n_chars <> length(text)").count() == 0


def test_leaks_go_and_odd_rows_stay(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    rows = [(1, f"{prose(1)} {item} {prose(2)}"), (1, prose(1)), (None, prose(1)), (2, None), (3, "")]
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, table(spark, rows), folder)) == sorted(rows[1:], key=str)


def test_every_stage_takes_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, table(spark, []), folder).collect() == []


def test_toxicity_keeps_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    out = corpus_pipeline.drop_toxic(spark, docs.unionByName(odd).unionByName(odd), folder)
    assert out.where("text is null").count() == 2 and out.count() > 0.9 * docs.count()
