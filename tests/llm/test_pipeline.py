"""The corpus pipeline's stages on odd documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHES = ("score", "copies", "lines_removed", "class_id", "token_ids", "size", "at")


def odd_documents(spark):
    """Made-up documents: NULLs in every column, empty and long texts, repeated rows and copies."""
    rng = random.Random(1)
    prose = [" ".join(rng.choices(["tree", "river", "walks", "under", "light", "stone"], k=60)) for _ in range(40)]
    texts = [*prose, prose[0], prose[1] + " end", None, "", " \n ", "word " * 50_000, "x" * 100_000]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose[5], None, None, None), (None, None, None, None, None), (900, prose[6], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.lit("clash") for name in CLASHES})


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, i % 2, 0) for i in range(0, 40)] + [(None, 1, 0), (3, None, 0)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, labels, name, stage):
    docs = odd_documents(spark)
    kept = stage(spark, docs, labels)
    last = name == pipeline.STAGES[-1][0]
    assert last or kept.columns == list(pipeline.COLUMNS)
    # The mix may take a document twice.
    assert 0 < kept.count() <= docs.count() * (2 if name == "source mix" else 1)
    assert stage(spark, docs.limit(0), labels).count() == 0


def test_each_decision_takes_effect(spark, labels):
    docs = odd_documents(spark)
    ids = {r["doc_id"] for r in pipeline.keep_one_of_each_class(spark, docs, labels).collect()}
    assert 0 in ids and 40 not in ids and 1 in ids and 41 not in ids and 2 in ids
    lines = {r["doc_id"]: r for r in pipeline.drop_repeated_passages(spark, docs, labels).collect()}
    assert 0 in lines and 40 not in lines and 900 not in lines
    assert lines[42]["text"] is None and lines[None]["lang"] is None
    tokens = {r["doc_id"]: r["n_tokens"] for r in pipeline.tokenise(spark, docs, labels).collect()}
    assert tokens[42] == tokens[43] == 0 and tokens[45] >= 50_000


def test_mix_follows_the_weights(spark, docs_of):
    texts = [f"{i} " + "word " * (10 + i % 7) for i in range(900)]
    docs = docs_of(texts, ["abc"[i % 3] for i in range(900)]).withColumn("lang", F.lit("en"))
    mixed = pipeline.mix(spark, docs, "")
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    total = docs.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    # Weights 3, 1 and 2 of 150%, but no source more than twice: 67%, 28% and 56% of the words.
    assert sum(words.values()) == pytest.approx(1.5 * total, rel=0.01)
    assert words["a"] == pytest.approx(2 * total / 3, rel=0.01)
    assert words["c"] == pytest.approx(2 * words["b"], rel=0.01)
    assert mixed.groupBy("doc_id").count().where("count > 2").isEmpty()
